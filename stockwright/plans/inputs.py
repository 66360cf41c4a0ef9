"""Finding the yearly inputs and reading the raw log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright import tables
from stockwright.sources.files import yearly_inputs
from stockwright.sources.logs import decode_log_files


def discover_yearly_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly workbooks of the input file listing, tagged with their year."""
    return yearly_inputs(tables.input_files(spark, folder))


def ingest_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw CSV log file as text readings, whatever its separator, quoting and column order."""
    return decode_log_files(tables.read_table(spark, folder, "log_files"))


_DIGIT = ("(CASE WHEN unicode({c}) BETWEEN 48 AND 57 THEN unicode({c}) - 48 "
          "WHEN unicode({c}) BETWEEN 65296 AND 65305 THEN unicode({c}) - 65296 END)")
_NAME = "regexp_extract(path, '[^/]*$', 0)"

# Check SQL: covers ASCII and full-width digits, the scripts in the listing.
DISCOVER_YEARLY_INPUTS_SQL = f"""
SELECT path, CAST({_DIGIT.format(c=f'substr({_NAME}, 1, 1)')} * 1000
                + {_DIGIT.format(c=f'substr({_NAME}, 2, 1)')} * 100
                + {_DIGIT.format(c=f'substr({_NAME}, 3, 1)')} * 10
                + {_DIGIT.format(c=f'substr({_NAME}, 4, 1)')} AS INTEGER) AS source_year
FROM input_files WHERE regexp_full_match({_NAME}, '\\p{{Nd}}{{4}}\\.xlsx')"""
