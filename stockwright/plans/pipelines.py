"""Jobs that write: yearly cleaning runs, staging, merge, checks and restarts.

Each job takes its input DataFrame or path and its output paths explicitly,
writes with Spark's save modes, and returns what it wrote.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from stockwright import schema as S
from stockwright import tables
from stockwright.operators import quality as Q
from stockwright.operators import sheets as SH
from stockwright.operators.readings import rejected_readings
from stockwright.plans.history import merge_yearly, upsert_year
from stockwright.plans.levels import DAILY_LEVELS, capture_rows, rows_without_key_in, snapshot_rows
from stockwright.plans.readings import CLEAN_STOCK_READINGS_SQL, STANDARD, CleaningOptions, clean_readings
from stockwright.plans.workbooks import CLEAN_YEAR_WORKBOOKS_SQL, clean_workbooks
from stockwright.sqlparts import merged_history_sql
from stockwright.session import work_folder
from stockwright.sinks import jdbc
from stockwright.sinks.parquet import read_parquet, write_by_year, write_counted, write_parquet
from stockwright.streaming.tables import read_partitions, replace_partitions

log = logging.getLogger(__name__)


def run_clean_stock_readings(readings: DataFrame, output_path: str,
                             options: CleaningOptions = STANDARD) -> dict[int, int]:
    """Clean log readings and replace the years present in the yearly history."""
    return write_by_year(clean_readings(readings, options), output_path)


def run_clean_with_quarantine(readings: DataFrame, history_path: str, quarantine_path: str,
                              options: CleaningOptions = STANDARD) -> tuple[dict[int, int], int]:
    """Clean log readings and keep every dropped reading, with its reason, alongside.

    Both outputs replace the years present in ``readings`` and leave others alone.
    """
    years = [r[0] for r in readings.select("source_year").distinct().collect()]
    n_rejected = sum(write_by_year(rejected_readings(readings, also=["source_year"]),
                                   quarantine_path, years).values())
    log.info("quarantined %d readings to %s", n_rejected, quarantine_path)
    return write_by_year(clean_readings(readings, options), history_path), n_rejected


def stage_normalised_sheet(sheet: DataFrame, stage_path: str, mode: str = SH.STRIP) -> DataFrame:
    """Write the normalised sheets and read them back with the fixed sheet schema."""
    write_parquet(SH.normalised_sheet(sheet, mode), stage_path)
    return sheet.sparkSession.read.schema(S.SHEET_ROWS).parquet(stage_path)


def unusable_workbooks(sheet: DataFrame) -> DataFrame:
    """Workbooks with no usable block or no data row."""
    report = SH.layout_report(sheet)
    return report.filter((F.col("blocks") == 0) | (F.col("data_rows") == 0)).select(
        "source", "source_year", "blocks", "data_rows")


@dataclass
class WorkbookRun:
    rows_per_year: dict[int, int]
    unusable: list[str]


def run_clean_year_workbooks(sheet: DataFrame, stage_path: str, output_path: str,
                             options: CleaningOptions = STANDARD) -> WorkbookRun:
    """Clean every workbook in one run and replace the processed years.

    The normalised sheets are staged first with the fixed schema; a processed
    year whose workbooks yield no rows still replaces that year's output.
    """
    staged = stage_normalised_sheet(sheet, stage_path)
    unusable = [r["source"] for r in unusable_workbooks(staged).collect()]
    for source in unusable:
        log.warning("workbook without a usable block or data row: %s", source)
    years = [r[0] for r in staged.select("source_year").distinct().collect()]
    counts = write_by_year(clean_workbooks(staged, options), output_path, years)
    return WorkbookRun(counts, unusable)


# The consolidated history is stored by the year of RecordDate; undated rows are under 0.
RECORD_YEAR = "record_year"
STORED_HISTORY = StructType([*S.HISTORY.fields, StructField(RECORD_YEAR, IntegerType())])


def _with_record_year(history: DataFrame) -> DataFrame:
    return history.withColumn(RECORD_YEAR, F.coalesce(F.year("RecordDate"), F.lit(0)))


def run_merge_history(spark: SparkSession, yearly_path: str, output_path: str) -> int | None:
    """Merge every yearly output into the consolidated history, replacing it.

    With no yearly input nothing is written and None is returned.
    """
    yearly = read_parquet(spark, yearly_path, S.YEARLY_HISTORY)
    if yearly is None or yearly.isEmpty():
        log.warning("no yearly history under %s; nothing merged", yearly_path)
        return None
    merged = _with_record_year(S.project_history(merge_yearly(yearly)))
    merged.write.partitionBy(RECORD_YEAR).mode("overwrite").parquet(output_path)
    n = spark.read.parquet(output_path).count()
    log.info("wrote %d merged rows to %s", n, output_path)
    return n


def consolidated(yearly: DataFrame, levels: DataFrame) -> DataFrame:
    """The merged yearly history, and the captured levels of keys that it lacks.

    A yearly row wins over a captured one, whatever their quantities; among rows of
    one kind the largest OnHand wins. Everything meets in one aggregation by key, so
    the merged history is not built first and joined with the captures after.
    """
    columns = [c for c in S.HISTORY_COLUMNS if c not in S.HISTORY_KEY]
    cleaned = S.project_history(yearly).withColumn("cleaned", F.lit(True))
    rows = cleaned.unionByName(S.project_history(capture_rows(levels)).withColumn("cleaned", F.lit(False)))
    best = F.max(F.struct("cleaned", F.col("OnHand").isNotNull().alias("known"), *columns)).alias("best")
    return rows.groupBy(*S.HISTORY_KEY).agg(best).select(
        *[F.col(c) if c in S.HISTORY_KEY else F.col(f"best.{c}").alias(c) for c in S.HISTORY_COLUMNS])


def rebuild_history(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated history from all raw sources: workbooks, daily logs and nightly captures."""
    yearly = clean_workbooks(tables.sheet_rows(spark, folder)).unionByName(clean_readings(tables.stock_readings(spark, folder)))
    return consolidated(yearly, tables.stock_levels(spark, folder))


@dataclass
class RebuildRun:
    rows_per_year: dict[str, dict[int, int]]
    rows: int


def run_rebuild_history(sheet: DataFrame, readings: DataFrame, levels: DataFrame, yearly_path: str,
                        history_path: str, options: CleaningOptions = STANDARD) -> RebuildRun:
    """Clean workbooks and logs into yearly outputs, and write the whole history from them and the captures.

    The outputs lie in ``yearly_path``, one folder for each source, and replace the
    previous ones whole, years that no longer have rows included. The rows are
    counted while they are written. Every step depends on the raw sources and the
    finished step before it only, so a run that stopped is simply started again.
    """
    spark = sheet.sparkSession
    counts, outputs = {}, []
    for source, cleaned in (("workbooks", clean_workbooks(sheet, options)), ("logs", clean_readings(readings, options))):
        path = f"{yearly_path.rstrip('/')}/{source}"
        counts[source] = write_counted(cleaned, path, "source_year")
        outputs.append(spark.read.schema(S.YEARLY_HISTORY).parquet(path))
    written = write_counted(_with_record_year(consolidated(outputs[0].unionByName(outputs[1]), levels)), history_path, RECORD_YEAR)
    n = sum(written.values())
    log.info("rebuilt the history with %d rows in %s", n, history_path)
    return RebuildRun(counts, n)


def run_replace_year(new_year: DataFrame, year: int, yearly_path: str, history_path: str) -> list[int]:
    """Fold a newly cleaned year into the history that run_merge_history wrote, and store it as that year's output.

    Only the record years that the old or the new version of the year has rows
    in are read and rewritten; their numbers are returned. The history is
    written first, so a stopped run can be repeated, and a repeated run changes
    nothing.
    """
    spark = new_year.sparkSession
    source_year = F.col("source_year") == year
    new_year = new_year.withColumn("source_year", F.lit(year)).select(S.YEARLY_HISTORY.fieldNames())
    yearly = read_parquet(spark, yearly_path, S.YEARLY_HISTORY)
    if yearly is None:
        yearly = spark.createDataFrame([], S.YEARLY_HISTORY)
    old_year = yearly.filter(source_year)
    both = _with_record_year(old_year.select("RecordDate").unionByName(new_year.select("RecordDate")))
    touched = sorted(r[0] for r in both.select(RECORD_YEAR).distinct().collect())
    others = _with_record_year(yearly.filter(~source_year)).filter(F.col(RECORD_YEAR).isin(touched))
    stored = read_partitions(spark, history_path, STORED_HISTORY, RECORD_YEAR, touched)
    merged = upsert_year(stored, others, new_year, old_year)
    replace_partitions(_with_record_year(merged), history_path, RECORD_YEAR, touched)
    write_by_year(new_year, yearly_path, [year])
    return touched


def run_append_daily_snapshot(levels: DataFrame, history_path: str) -> int:
    """Append captured levels to the consolidated history, but for keys that it holds; returns the rows added.

    A second run on the same capture adds nothing.
    """
    spark = levels.sparkSession
    history = read_parquet(spark, history_path, S.HISTORY)
    fresh = snapshot_rows(levels)
    if history is not None:
        fresh = rows_without_key_in(fresh, history)
    written = Observation("appended")
    counted = _with_record_year(fresh).observe(written, F.count(F.lit(1)).alias("n"))
    counted.write.partitionBy(RECORD_YEAR).mode("append").parquet(history_path)
    return written.get["n"]


@dataclass
class HistoryReport:
    metrics: DataFrame
    schema: DataFrame
    sample: DataFrame


def history_report(history: DataFrame, sample_size: int = 10) -> HistoryReport:
    """Row count, distinct items and warehouses, schema check and sample rows."""
    metrics = history.agg(F.count(F.lit(1)).alias("row_count"),
                          F.count_distinct(F.struct("ItemCode")).alias("distinct_items"),
                          F.count_distinct(F.struct("WhsCode")).alias("distinct_warehouses"))
    return HistoryReport(metrics, Q.schema_report(history, S.HISTORY),
                         Q.sample_rows(history, S.HISTORY_KEY, sample_size))


def run_validate_history(spark: SparkSession, history_path: str, sample_size: int = 10
                         ) -> HistoryReport:
    """Report on a consolidated history dataset; asserts nothing and never fails on data."""
    return history_report(spark.read.parquet(history_path).drop(RECORD_YEAR), sample_size)


def run_publish_history(spark: SparkSession, history_path: str, url: str, table: str,
                        skip_existing: bool = False, **connection) -> int:
    """Append a consolidated history dataset to a reporting table; returns rows appended.

    By default every row is appended (a second run doubles the table); with
    ``skip_existing`` only rows whose key the table lacks are appended.
    """
    history = spark.read.schema(S.HISTORY).parquet(history_path)
    if skip_existing:
        return jdbc.append_new_keys(history, url, table, **connection)
    return jdbc.publish_history(history, url, table, **connection)


# --- resumable yearly cleaning -----------------------------------------------

PROGRESS = "_progress"


def current_run(spark: SparkSession, output_path: str) -> tuple[int, set[int]]:
    """The number of the run to go on with, and the years it has committed.

    A run that recorded its end (a row without a year) is over; the next one
    starts afresh, so corrected workbooks are cleaned again.
    """
    done = read_parquet(spark, f"{output_path.rstrip('/')}/{PROGRESS}")
    recorded = [] if done is None else done.select("run", "year").collect()
    run = max((r["run"] for r in recorded), default=0)
    years = {r["year"] for r in recorded if r["run"] == run}
    return (run + 1, set()) if None in years else (run, years)


def run_clean_years_resumable(sheet: DataFrame, output_path: str,
                              options: CleaningOptions = STANDARD,
                              stop_after: int | None = None) -> list[int]:
    """Clean the workbooks year by year, recording each committed year.

    Each year is its own job writing its own partition with dynamic overwrite,
    so a stopped run never leaves a partly written year visible. A finished
    year is recorded in a progress table next to the output (not a partition
    of it); a restart skips recorded years and resumes at the first unfinished
    one. Once all years are done, the next run cleans them again. ``stop_after``
    ends the run after that many years (for drills).
    Returns the years written by this run.
    """
    spark = sheet.sparkSession
    history_path = f"{output_path.rstrip('/')}/history"
    years = sorted(r[0] for r in sheet.select("source_year").distinct().collect())
    run, done = current_run(spark, output_path)
    written: list[int] = []

    def record(year: int | None, n: int) -> None:
        row = spark.createDataFrame([(run, year, n)], "run long, year int, rows long")
        row.write.mode("append").parquet(f"{output_path.rstrip('/')}/{PROGRESS}")

    for year in years:
        if year in done:
            continue
        if stop_after is not None and len(written) >= stop_after:
            log.warning("stopping before year %s", year)
            break
        counts = write_by_year(clean_workbooks(sheet.filter(F.col("source_year") == year), options),
                               history_path, [year])
        record(year, counts.get(year, 0))
        written.append(year)
    else:
        record(None, 0)
    return written


def resumable_output(spark: SparkSession, output_path: str) -> DataFrame:
    """The yearly history written by the resumable run."""
    return spark.read.schema(S.YEARLY_HISTORY).parquet(f"{output_path.rstrip('/')}/history")


def restart_clean_years(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the workbooks year by year, stop after the first year, then restart.

    The restarted run skips the finished year and completes the rest; the
    final yearly history equals one uninterrupted run.
    """
    out = work_folder(spark, "restart-clean-years")
    sheet = tables.sheet_rows(spark, folder)
    run_clean_years_resumable(sheet, out, stop_after=1)
    run_clean_years_resumable(sheet, out)
    return resumable_output(spark, out)


RESTART_CLEAN_YEARS_SQL = CLEAN_YEAR_WORKBOOKS_SQL

REBUILD_HISTORY_SQL = f"""
WITH yearly_outputs AS (SELECT * FROM ({CLEAN_YEAR_WORKBOOKS_SQL}) w UNION ALL BY NAME SELECT * FROM ({CLEAN_STOCK_READINGS_SQL}) l),
m AS ({merged_history_sql('yearly_outputs')}),
c AS (SELECT ItemCode, WhsCode, OnHand, IsCommited, OnOrder, AvgPrice, ValidFor, capture_day AS RecordDate FROM ({DAILY_LEVELS}) d)
SELECT * FROM m UNION ALL BY NAME
SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.ItemCode = c.ItemCode AND m.WhsCode = c.WhsCode AND m.RecordDate = c.RecordDate)"""
