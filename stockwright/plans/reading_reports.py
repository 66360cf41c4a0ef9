"""Reports over the raw daily log readings: what the cleaning drops and why,
late and conflicting readings, code spellings, capture times, gaps and jump
statistics. All are single-pass aggregations or windows over the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright import schema as S
from stockwright import tables
from stockwright.functions import code_key, reformat_as_iso, warehouse_code
from stockwright.operators import readings as R
from stockwright.operators.series import series_window
from stockwright.plans.readings import (
    CLEAN_STOCK_READINGS_SQL,
    OUTLIER_REPORT_SQL,
    clean_stock_readings,
    outlier_report,
)
from stockwright.sqlparts import WHITE_SPACE_SQL, month_name_date_sql, tagged_readings_sql


def quarantine_rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw reading the cleaning drops, fields as read, with the first failed rule."""
    return R.rejected_readings(tables.stock_readings(spark, folder))


def reading_quality_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: raw, missing, invalid, not numeric, zero, usable and undated counts."""
    tagged = R.tag_readings(tables.stock_readings(spark, folder))
    reason = F.col("reason")
    return tagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(reason == R.MISSING).alias("missing_rows"),
        F.count_if(reason == R.INVALID).alias("invalid_rows"),
        F.count_if(reason == R.NOT_NUMERIC).alias("not_numeric_rows"),
        F.count_if(reason == R.ZERO).alias("zero_rows"),
        F.count_if(reason.isNull()).alias("usable_rows"),
        F.count_if(reason.isNull() & F.col("record_day").isNull()).alias("undated_rows"),
    )


def late_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Usable dated readings logged at least one day after the day they describe."""
    usable = R.usable_readings(tables.stock_readings(spark, folder))
    late = usable.filter(F.col("RecordDate").isNotNull()).withColumn(
        "days_late", F.date_diff(F.to_date("captured_at"), F.col("RecordDate")).cast("int"))
    return late.filter(F.col("days_late") >= 1).select(
        "source", "line_no", "ItemCode", "WhsCode", "RecordDate", "captured_at", "days_late")


def first_logged_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The reading logged first for each item, warehouse and day: stock as first reported."""
    usable = R.usable_readings(tables.stock_readings(spark, folder)).filter(F.col("RecordDate").isNotNull())
    first = F.min(F.struct("captured_at", "source", "line_no", "OnHand")).alias("first")
    return usable.groupBy(*S.HISTORY_KEY).agg(first).select(
        *S.HISTORY_KEY, "first.OnHand", "first.captured_at", "first.source", "first.line_no")


def duplicate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys logged more than once with different quantities, and when they were captured."""
    usable = R.usable_readings(tables.stock_readings(spark, folder))
    grouped = usable.groupBy(*S.YEAR_HISTORY_KEY).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("OnHand").alias("n_values"),
        F.min("OnHand").alias("min_onhand"),
        F.max("OnHand").alias("max_onhand"),
        F.min("captured_at").alias("first_capture"),
        F.max("captured_at").alias("last_capture"),
    )
    return grouped.filter(F.col("n_values") >= 2)


def _spelling_variants(readings: DataFrame, column: str, key) -> DataFrame:
    spelled = readings.filter(F.col(column).isNotNull()).select(
        F.col(column).alias("spelling"), key.alias("code_key"))
    # Count each spelling first: the shuffle then carries one row per spelling.
    per_spelling = spelled.groupBy("code_key", "spelling").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_spelling.groupBy("code_key").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.sum("n").alias("n_rows"),
        F.sort_array(F.collect_list("spelling")).alias("spellings"),
    )
    return grouped.filter(F.col("n_spellings") >= 2)


def item_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Item codes typed in several ways that differ only in white space or case."""
    return _spelling_variants(tables.stock_readings(spark, folder), "ItemCode",
                              code_key(F.col("ItemCode")))


def warehouse_code_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse codes typed in several ways: white space, case or a dotted suffix."""
    return _spelling_variants(tables.stock_readings(spark, folder), "WhsCode",
                              code_key(warehouse_code(F.col("WhsCode"))))


def capture_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per hour of capture for each source year, with the share of the year."""
    readings = tables.stock_readings(spark, folder)
    hourly = readings.groupBy("source_year", F.hour("captured_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    # A year holds at most 24 rows here, so this window is tiny.
    year_total = F.sum("n_rows").over(Window.partitionBy("source_year"))
    return hourly.withColumn("share", F.col("n_rows") / year_total)


def reformat_record_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's text date rewritten as ISO 'yyyy-MM-dd' text (null when unreadable)."""
    readings = tables.stock_readings(spark, folder)
    return readings.select("source", "line_no", "RecordDate",
                           reformat_as_iso(F.col("RecordDate")).alias("record_day"))


def reading_gaps(spark: SparkSession, folder: str, min_gap_days: int = 7) -> DataFrame:
    """Stretches longer than ``min_gap_days`` with no reading of an item in a warehouse."""
    dated = (clean_stock_readings(spark, folder).filter(F.col("RecordDate").isNotNull())
             .select(*S.SERIES_KEY, "RecordDate").distinct())
    w = series_window(S.SERIES_KEY)
    steps = dated.select(*S.SERIES_KEY, F.lag("RecordDate").over(w).alias("gap_start"),
                         F.col("RecordDate").alias("gap_end"))
    steps = steps.withColumn("gap_days", F.date_diff("gap_end", "gap_start").cast("int"))
    return steps.filter(F.col("gap_days") > min_gap_days)


# Candidate thresholds compared by the sensitivity report.
SENSITIVITY_ABS_JUMPS = [100.0, 250.0, 500.0, 1000.0, 2000.0]
SENSITIVITY_REL_JUMPS = [1.0, 2.0, 5.0, 10.0]


def threshold_sensitivity(spark: SparkSession, folder: str,
                          abs_jumps=SENSITIVITY_ABS_JUMPS, rel_jumps=SENSITIVITY_REL_JUMPS
                          ) -> DataFrame:
    """How many readings each pair of jump thresholds would flag.

    One aggregation computes every pair's count in a single pass; the result
    row is then turned into one row per pair.
    """
    report = outlier_report(spark, folder)
    a, r = F.col("abs_change"), F.col("rel_change")
    pairs = [(x, y) for x in abs_jumps for y in rel_jumps]
    counts = report.agg(F.count(F.lit(1)).alias("total"), *[
        F.count_if((a > x) | (r > y)).alias(f"f{i}") for i, (x, y) in enumerate(pairs)])
    rows = F.array(*[F.struct(F.lit(x).cast("double").alias("abs_jump"),
                              F.lit(y).cast("double").alias("rel_jump"),
                              F.col(f"f{i}").alias("flagged"))
                     for i, (x, y) in enumerate(pairs)])
    out = counts.select("total", F.inline(rows))
    return out.select("abs_jump", "rel_jump", "flagged", "total",
                      F.try_divide(F.col("flagged"), F.col("total")).alias("share"))


def approx_change_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000
                            ) -> DataFrame:
    """Approximate median, 90th and 99th percentile of day-on-day changes per warehouse.

    ``percentile_approx`` keeps a bounded sketch per warehouse and merges
    sketches map-side, so the cost does not grow with the group size; its rank
    error is at most ``n / accuracy``.
    """
    changes = outlier_report(spark, folder).filter(F.col("abs_change").isNotNull())
    q = F.percentile_approx("abs_change", [0.5, 0.9, 0.99], accuracy)
    agg = changes.groupBy("WhsCode").agg(F.count(F.lit(1)).alias("n_changes"), q.alias("q"))
    return agg.select("WhsCode", "n_changes", F.col("q")[0].alias("q50"),
                      F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def approx_distinct_items_by_warehouse(spark: SparkSession, folder: str, rsd: float = 0.01
                                       ) -> DataFrame:
    """HyperLogLog estimate of distinct items logged per warehouse and year."""
    usable = R.usable_readings(tables.stock_readings(spark, folder))
    return usable.groupBy("WhsCode", "source_year").agg(
        F.approx_count_distinct("ItemCode", rsd).alias("est_items"))


def approx_frequent_item_codes(spark: SparkSession, folder: str, min_share: float = 0.01
                               ) -> DataFrame:
    """Item codes holding at least ``min_share`` of all raw log rows.

    Counts are combined map-side, so the shuffle carries one partial count per
    code and task; the counts are exact, which is within any error bound.
    """
    readings = tables.stock_readings(spark, folder)
    n = readings.select(F.count(F.lit(1))).scalar()
    counts = readings.filter(F.col("ItemCode").isNotNull()).groupBy("ItemCode").agg(
        F.count(F.lit(1)).alias("est_rows"))
    return (counts.withColumn("share", F.col("est_rows") / n)
            .filter(F.col("share") >= min_share))


# --- check SQL (DuckDB) -----------------------------------------------------

_TAGGED = tagged_readings_sql()
_USABLE = f"""SELECT source, source_year, line_no, captured_at, item AS ItemCode, whs AS WhsCode,
       quantity AS OnHand, record_day AS RecordDate FROM ({_TAGGED}) t WHERE reason IS NULL"""

FIRST_LOGGED_READINGS_SQL = f"""
SELECT ItemCode, WhsCode, RecordDate, OnHand, captured_at, source, line_no FROM ({_USABLE}) u
WHERE RecordDate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ItemCode, WhsCode, RecordDate ORDER BY captured_at, source, line_no) = 1"""

QUARANTINE_REJECTED_READINGS_SQL = f"""
SELECT source, line_no, raw_item AS ItemCode, raw_whs AS WhsCode, raw_onhand AS OnHand,
       raw_date AS RecordDate, reason
FROM ({_TAGGED}) t WHERE reason IS NOT NULL"""

READING_QUALITY_BY_SOURCE_SQL = f"""
SELECT source, count(*) AS raw_rows,
       count(*) FILTER (WHERE reason = 'missing') AS missing_rows,
       count(*) FILTER (WHERE reason = 'invalid') AS invalid_rows,
       count(*) FILTER (WHERE reason = 'not_numeric') AS not_numeric_rows,
       count(*) FILTER (WHERE reason = 'zero') AS zero_rows,
       count(*) FILTER (WHERE reason IS NULL) AS usable_rows,
       count(*) FILTER (WHERE reason IS NULL AND record_day IS NULL) AS undated_rows
FROM ({_TAGGED}) t GROUP BY source"""

LATE_READINGS_REPORT_SQL = f"""
SELECT source, line_no, ItemCode, WhsCode, RecordDate, captured_at,
       CAST(CAST(captured_at AS DATE) - RecordDate AS INTEGER) AS days_late
FROM ({_USABLE}) u
WHERE RecordDate IS NOT NULL AND CAST(captured_at AS DATE) - RecordDate >= 1"""

DUPLICATE_KEY_CONFLICTS_SQL = f"""
SELECT source_year, ItemCode, WhsCode, RecordDate, count(*) AS n_readings,
       count(DISTINCT OnHand) AS n_values, min(OnHand) AS min_onhand, max(OnHand) AS max_onhand,
       min(captured_at) AS first_capture, max(captured_at) AS last_capture
FROM ({_USABLE}) u GROUP BY ALL HAVING count(DISTINCT OnHand) >= 2"""


def _variants_sql(column: str, key: str) -> str:
    return f"""
SELECT code_key, count(DISTINCT spelling) AS n_spellings, count(*) AS n_rows,
       list_sort(list(DISTINCT spelling)) AS spellings
FROM (SELECT {column} AS spelling, {key} AS code_key FROM stock_readings WHERE {column} IS NOT NULL) s
GROUP BY code_key HAVING count(DISTINCT spelling) >= 2"""


ITEM_CODE_COLLISIONS_SQL = _variants_sql(
    "ItemCode", f"upper(regexp_replace(ItemCode, '{WHITE_SPACE_SQL}', '', 'g'))")
WAREHOUSE_CODE_VARIANTS_SQL = _variants_sql(
    "WhsCode", f"upper(regexp_replace(split_part(WhsCode, '.', 1), '{WHITE_SPACE_SQL}', '', 'g'))")

CAPTURE_HOUR_PROFILE_SQL = """
SELECT source_year, hour, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY source_year) AS share
FROM (SELECT source_year, CAST(hour(captured_at) AS INTEGER) AS hour, count(*) AS n_rows
      FROM stock_readings GROUP BY ALL) h"""

REFORMAT_RECORD_DATES_SQL = f"""
SELECT source, line_no, RecordDate, strftime({month_name_date_sql('RecordDate')}, '%Y-%m-%d') AS record_day
FROM stock_readings"""

READING_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT ItemCode, WhsCode, RecordDate FROM ({CLEAN_STOCK_READINGS_SQL}) c
           WHERE RecordDate IS NOT NULL),
s AS (SELECT ItemCode, WhsCode,
             lag(RecordDate) OVER (PARTITION BY ItemCode, WhsCode ORDER BY RecordDate) AS gap_start,
             RecordDate AS gap_end FROM d)
SELECT ItemCode, WhsCode, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS gap_days
FROM s WHERE gap_end - gap_start > 7"""

THRESHOLD_SENSITIVITY_SQL = f"""
WITH o AS ({OUTLIER_REPORT_SQL}),
t AS (SELECT a.abs_jump, r.rel_jump
      FROM (SELECT unnest([100.0, 250.0, 500.0, 1000.0, 2000.0])::DOUBLE AS abs_jump) a,
           (SELECT unnest([1.0, 2.0, 5.0, 10.0])::DOUBLE AS rel_jump) r)
SELECT t.abs_jump, t.rel_jump,
       (SELECT count(*) FROM o WHERE o.abs_change > t.abs_jump OR o.rel_change > t.rel_jump) AS flagged,
       (SELECT count(*) FROM o) AS total,
       (SELECT count(*) FROM o WHERE o.abs_change > t.abs_jump OR o.rel_change > t.rel_jump)
         / (SELECT count(*) FROM o) AS share
FROM t"""
