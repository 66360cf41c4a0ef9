"""Distinct counts cheap enough for every load, from sketches stored for each year.

A year's sketches take a few kilobytes, however many rows it has. A load renews
the sketches of the years that it wrote; the counts of the whole history then come
from the sketches alone, without reading a row of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import tables
from stockwright.sinks.parquet import write_partitions

#: Sketches have 2^12 registers: 95% of estimates are within 3.3% of the count.
LOG_REGISTERS = 12
COUNTED = {"ItemCode": "distinct_items", "WhsCode": "distinct_warehouses"}


def year_sketches(yearly: DataFrame) -> DataFrame:
    """Per source year its number of rows, and for items and warehouses a sketch and whether one is missing."""
    parts = [F.count(F.lit(1)).alias("row_count")]
    for column in COUNTED:
        parts += [F.hll_sketch_agg(column, LOG_REGISTERS).alias(column), F.count_if(F.col(column).isNull()).alias(f"null_{column}")]
    return yearly.groupBy("source_year").agg(*parts)


def run_update_sketches(yearly: DataFrame, path: str) -> set:
    """Replace the stored sketches of the years in ``yearly``; returns the years."""
    return write_partitions(year_sketches(yearly).coalesce(1), path, "source_year")


def estimated_counts(sketches: DataFrame) -> DataFrame:
    """Rows, and about how many distinct items and warehouses, over all years of a table of sketches.

    The row count is exact. As in the exact report, a missing code counts as one value.
    """
    estimates = [(F.hll_sketch_estimate(F.hll_union_agg(c)) + (F.sum(f"null_{c}") > 0).cast("long")).alias(name) for c, name in COUNTED.items()]
    return sketches.agg(F.sum("row_count").alias("row_count"), *estimates)


def estimate_history_counts(spark: SparkSession, folder: str) -> DataFrame:
    """About what validate_history reports on the yearly history, by way of one sketch for each year."""
    return estimated_counts(year_sketches(tables.yearly_history(spark, folder)))
