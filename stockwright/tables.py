"""Readers for the stock tables of a data folder, each with its declared schema.

A data folder holds one Parquet dataset per table, named after the table
(``<folder>/stock_readings.parquet`` and so on). Declaring the schema keeps
every read independent of file footers and lets Spark prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockwright import schema as S

TABLE_SCHEMAS: dict[str, StructType] = {
    "stock_readings": S.STOCK_READINGS,
    "sheet_rows": S.SHEET_ROWS,
    "stock_levels": S.STOCK_LEVELS,
    "yearly_history": S.YEARLY_HISTORY,
    "input_files": S.INPUT_FILES,
    "log_files": S.LOG_FILES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def stock_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_readings")


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_rows")


def stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_levels")


def yearly_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "yearly_history")


def input_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "input_files")
