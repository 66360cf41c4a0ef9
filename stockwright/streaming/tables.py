"""Keyed tables maintained by the streaming jobs, stored as partitioned Parquet.

A batch touches a few partitions; those are recomputed, materialised with a
reliable checkpoint (which cuts the lineage back to the files being replaced)
and swapped in with dynamic partition overwrite.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwright.session import ensure_checkpoint_dir
from stockwright.sinks.parquet import read_parquet, write_partitions

BUCKET = "bucket"
BATCH = "batch_id"
DEFAULT_BUCKETS = 8


def year_bucket(year: str, keys: Sequence[str], n_buckets: int = DEFAULT_BUCKETS) -> Column:
    """A stable number for a key within its year; no two years share one."""
    within = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n_buckets))
    return (F.coalesce(F.col(year), F.lit(0)) * n_buckets + within).cast("int")


def read_partitions(spark: SparkSession, path: str, schema: StructType, column: str,
                    values: Iterable) -> DataFrame:
    """Rows of the listed partitions of a table (empty when the table is new)."""
    values = list(values)
    table = read_parquet(spark, path, schema)
    if table is None or not values:
        return spark.createDataFrame([], schema)
    return table.filter(F.col(column).isin(values))


def replace_partitions(rows: DataFrame, path: str, column: str, values: Iterable) -> None:
    """Swap in the new content of the listed partitions (emptied when ``rows`` has none)."""
    ensure_checkpoint_dir(rows.sparkSession)
    write_partitions(rows.checkpoint(eager=True), path, column, values)
