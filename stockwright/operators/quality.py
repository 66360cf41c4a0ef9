"""Checks a person runs on a history table: counts, schema drift, sample rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SCHEMA_REPORT = StructType([StructField(c, StringType()) for c in
                            ["column", "expected_type", "actual_type", "status"]])


def row_count(df: DataFrame) -> int:
    return df.count()


def distinct_key_counts(df: DataFrame, columns: Sequence[str] = ("ItemCode", "WhsCode")) -> DataFrame:
    """Exact distinct counts of each column in one aggregation; null counts as a value."""
    present = [c for c in columns if c in df.columns]
    return df.agg(*[F.count_distinct(F.struct(c)).alias(f"distinct_{c}") for c in present])


def schema_report(df: DataFrame, expected: StructType) -> DataFrame:
    """One row per column of either schema: expected type, actual type and status.

    Status is ``ok``, ``type_mismatch``, ``missing`` or ``unexpected``.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wanted = {f.name: f.dataType.simpleString() for f in expected.fields}
    rows = []
    for name in list(wanted) + [c for c in actual if c not in wanted]:
        e, a = wanted.get(name), actual.get(name)
        status = ("missing" if a is None else "unexpected" if e is None
                  else "ok" if a == e else "type_mismatch")
        rows.append((name, e, a, status))
    return df.sparkSession.createDataFrame(rows, SCHEMA_REPORT)


def sample_rows(df: DataFrame, keys: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order, so the sample is repeatable."""
    return df.orderBy(*keys).limit(n)
