"""Declared schemas of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Business key of one stock reading, and of one series of readings.
SERIES_KEY = ["ItemCode", "WhsCode"]
HISTORY_KEY = ["ItemCode", "WhsCode", "RecordDate"]
YEAR_SERIES_KEY = ["source_year", "ItemCode", "WhsCode"]
YEAR_HISTORY_KEY = ["source_year", "ItemCode", "WhsCode", "RecordDate"]

MEASURES = ["OnHand", "IsCommited", "OnOrder", "AvgPrice"]

# The canonical stock history, in its fixed column order.
HISTORY = StructType([
    StructField("ItemCode", StringType()),
    StructField("WhsCode", StringType()),
    StructField("OnHand", DoubleType()),
    StructField("IsCommited", DoubleType()),
    StructField("OnOrder", DoubleType()),
    StructField("AvgPrice", DoubleType()),
    StructField("ValidFor", StringType()),
    StructField("RecordDate", DateType()),
])
HISTORY_COLUMNS = HISTORY.fieldNames()

# The history as written per source year.
YEARLY_HISTORY = StructType(HISTORY.fields + [StructField("source_year", IntegerType())])
YEARLY_HISTORY_COLUMNS = YEARLY_HISTORY.fieldNames()

# One line of a daily stock log, every value as typed.
STOCK_READINGS = StructType([
    StructField("source", StringType()),
    StructField("source_year", IntegerType()),
    StructField("line_no", LongType()),
    StructField("ItemCode", StringType()),
    StructField("WhsCode", StringType()),
    StructField("OnHand", StringType()),
    StructField("RecordDate", StringType()),
    StructField("captured_at", TimestampNTZType()),
])

# One spreadsheet row of a yearly workbook; row_idx 0 is the header.
SHEET_ROWS = StructType([
    StructField("source", StringType()),
    StructField("source_year", IntegerType()),
    StructField("row_idx", LongType()),
    StructField("cells", ArrayType(StringType())),
])

# One row of the nightly capture of current stock, measures as exported text.
STOCK_LEVELS = StructType([
    StructField("ItemCode", StringType()),
    StructField("WhsCode", StringType()),
    StructField("OnHand", StringType()),
    StructField("IsCommited", StringType()),
    StructField("OnOrder", StringType()),
    StructField("AvgPrice", StringType()),
    StructField("ValidFor", StringType()),
    StructField("captured_at", TimestampNTZType()),
])

# A listing of files in the input folders.
INPUT_FILES = StructType([
    StructField("path", StringType()),
    StructField("length", LongType()),
    StructField("modification_time", TimestampNTZType()),
])

# Daily log files with their text.
LOG_FILES = StructType([
    StructField("path", StringType()),
    StructField("modification_time", TimestampNTZType()),
    StructField("content", StringType()),
])

# Long readings after unpivoting a workbook, values still text.
RAW_READINGS = StructType([
    StructField("ItemCode", StringType()),
    StructField("WhsCode", StringType()),
    StructField("OnHand", StringType()),
    StructField("RecordDate", StringType()),
])


def add_default_measures(df: DataFrame) -> DataFrame:
    """Add the measures a reading does not carry as 0.0 and ValidFor as 'Y'."""
    return df.withColumns({
        "IsCommited": F.lit(0.0),
        "OnOrder": F.lit(0.0),
        "AvgPrice": F.lit(0.0),
        "ValidFor": F.lit("Y"),
    })


def fill_defaults(df: DataFrame) -> DataFrame:
    """Null IsCommited, OnOrder, AvgPrice become 0.0 and null ValidFor 'Y'."""
    return df.withColumns({
        "IsCommited": F.coalesce(F.col("IsCommited"), F.lit(0.0)),
        "OnOrder": F.coalesce(F.col("OnOrder"), F.lit(0.0)),
        "AvgPrice": F.coalesce(F.col("AvgPrice"), F.lit(0.0)),
        "ValidFor": F.coalesce(F.col("ValidFor"), F.lit("Y")),
    })


def project(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    cols: list[Column] = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def project_history(df: DataFrame, with_year: bool = False) -> DataFrame:
    """Keep the canonical history columns (plus source_year) in order."""
    return project(df, YEARLY_HISTORY if with_year else HISTORY)
