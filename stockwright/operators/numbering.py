"""Numbering the distinct values of a column without gaps, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.session import ensure_checkpoint_dir


def number_values(df: DataFrame, column: str, number: str = "number") -> DataFrame:
    """Each distinct non-null value of ``column`` with its place in ascending order, from 0.

    Texts are ordered by code point. The values are dealt out in ranges, each
    sorted by its own task, and a range's numbers start after all earlier ones.
    Only the ranges' sizes meet in one task. The ranges are written to the
    checkpoint folder first, so that a lost executor can't change them later.
    """
    ensure_checkpoint_dir(df.sparkSession)
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    # The id is the partition's number times 2^33, plus the row's place in the partition.
    placed = values.repartitionByRange(column).sortWithinPartitions(column).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("id", 33)
    sizes = placed.groupBy(part.alias("part")).agg((F.max(F.col("id").bitwiseAND(F.lit((1 << 33) - 1))) + 1).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = F.broadcast(sizes.select("part", before.alias("before")))  # one row for each partition
    return placed.withColumn("part", part).join(offsets, "part").select(
        column, (F.col("before") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))).alias(number))
