"""What must change in one table so that it equals another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def row_changes(table: DataFrame, wanted: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The rows to insert into, update in and delete from ``table`` so that it equals ``wanted``.

    Both hold one row per key at most; a null key part matches a null, and so
    does a null value. Output: ``action``, then ``columns`` (keys included) with
    the wanted values, or with the table's for a delete. Unchanged keys give no
    row. The rows of both sides meet in one aggregation by key, so each side is
    shuffled once and nulls in keys need no special join.
    """
    values = [c for c in columns if c not in keys]
    row = F.struct(*values)
    both = wanted.select(*keys, row.alias("new"), F.lit(None).cast(wanted.select(row).schema[0].dataType).alias("old")).union(
        table.select(*keys, F.lit(None).cast(table.select(row).schema[0].dataType), row))
    met = both.groupBy(*keys).agg(F.max("new").alias("new"), F.max("old").alias("old"))
    action = F.when(F.col("old").isNull(), INSERT).when(F.col("new").isNull(), DELETE).otherwise(UPDATE)
    kept = F.coalesce("new", "old")
    return met.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        action.alias("action"), *[F.col(c) if c in keys else kept.getField(c).alias(c) for c in columns])
