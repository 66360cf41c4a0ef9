"""Cleaning of the daily stock logs into the canonical daily history.

The plan is: tag and drop unusable readings (one projection and filter right
behind the scan), keep one reading per (year, item, warehouse, day) with the
largest quantity (an aggregation that combines map-side, so the busiest item
is collapsed before the shuffle), then repair jumps with one window per
(year, item, warehouse) series. After the dedup a series holds at most one row
per calendar day, so no task ever holds more than one series' days.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import schema as S
from stockwright import tables
from stockwright.operators import readings as R
from stockwright.operators.dedup import largest_per_key
from stockwright.operators.series import (
    DEFAULT_ABS_JUMP,
    DEFAULT_REL_JUMP,
    repair_against_accepted,
    repair_both_ways,
    repair_jumps,
)
from stockwright.sqlparts import jump_sql, tagged_readings_sql


@dataclass(frozen=True)
class CleaningOptions:
    """How log readings are cleaned; the defaults are the standard rules."""

    abs_jump: float = DEFAULT_ABS_JUMP
    rel_jump: float = DEFAULT_REL_JUMP
    inclusive: bool = False          # flag changes exactly at a threshold too
    keep_zero: bool = False          # keep zero stock as 0.0
    keep_invalid: bool = False       # keep DC readings as ValidFor 'N' rows
    fill_missing: bool = False       # keep unreadable quantities, fill from neighbours
    drop_bad_dates: bool = False     # drop readings whose date does not parse
    across_years: bool = False       # one series per item and warehouse over all years
    baseline: str = "raw"            # "raw" previous value or last "accepted" value

    def __post_init__(self) -> None:
        if self.baseline not in ("raw", "accepted"):
            raise ValueError(f"baseline must be 'raw' or 'accepted', not {self.baseline!r}")
        if self.fill_missing and (self.keep_invalid or self.baseline == "accepted"):
            raise ValueError("fill_missing takes values from raw neighbours: it can't be combined "
                             "with keep_invalid or baseline='accepted'")


STANDARD = CleaningOptions()


def series_keys(options: CleaningOptions) -> list[str]:
    return list(S.SERIES_KEY if options.across_years else S.YEAR_SERIES_KEY)


def daily_readings(usable: DataFrame, options: CleaningOptions = STANDARD) -> DataFrame:
    """One reading per (series, day): the largest quantity."""
    if options.drop_bad_dates:
        usable = usable.filter(F.col("RecordDate").isNotNull())
    return largest_per_key(usable, series_keys(options) + ["RecordDate"], "OnHand")


def clean_readings(readings: DataFrame, options: CleaningOptions = STANDARD,
                   details: bool = False) -> DataFrame:
    """Raw readings to the canonical history (plus source_year unless across years).

    With ``details`` the rows carry the repair columns of the outlier report
    instead of the canonical layout.
    """
    usable = R.usable_readings(readings, keep_zero=options.keep_zero,
                               keep_unreadable=options.fill_missing)
    if options.keep_invalid:
        dc = R.invalid_readings(readings).withColumn("OnHand", F.lit(None).cast("double"))
        usable = usable.select(*S.YEAR_HISTORY_KEY, "OnHand").unionByName(
            dc.select(*S.YEAR_HISTORY_KEY, "OnHand"))
    return clean_usable(usable, options, details)


def clean_usable(usable: DataFrame, options: CleaningOptions = STANDARD,
                 details: bool = False) -> DataFrame:
    """Usable readings (cleaned fields, typed values) to the cleaned history."""
    keys = series_keys(options)
    daily = daily_readings(usable, options)
    if options.baseline == "accepted":
        repaired = repair_against_accepted(daily, keys, abs_jump=options.abs_jump,
                                           rel_jump=options.rel_jump, inclusive=options.inclusive)
    elif options.baseline == "raw":
        repaired = repair_jumps(daily, keys, abs_jump=options.abs_jump, rel_jump=options.rel_jump,
                                inclusive=options.inclusive, fill_missing=options.fill_missing,
                                details=details)
    else:
        raise ValueError(f"unknown baseline {options.baseline!r}")
    if details:
        return repaired.select(*S.YEAR_HISTORY_KEY, F.col("OnHand").alias("value"), "prev_value",
                               "abs_change", "rel_change", "is_outlier", "repaired")
    out = S.add_default_measures(repaired)
    if options.keep_invalid:
        out = out.withColumn("ValidFor", F.when(F.col("OnHand").isNull(), "N").otherwise("Y"))
    return S.project_history(out, with_year=not options.across_years)


def outlier_rows(usable: DataFrame, options: CleaningOptions = STANDARD) -> DataFrame:
    """The outlier report rows that count as a jump."""
    return clean_usable(usable, options, details=True).filter(F.col("is_outlier"))


def _clean(spark: SparkSession, folder: str, options: CleaningOptions) -> DataFrame:
    return clean_readings(tables.stock_readings(spark, folder), options)


def clean_stock_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily log readings to the clean daily stock history."""
    return _clean(spark, folder, STANDARD)


def clean_keep_zero(spark: SparkSession, folder: str) -> DataFrame:
    """As the standard cleaning, but zero stock stays as 0.0 (sold-out days visible)."""
    return _clean(spark, folder, replace(STANDARD, keep_zero=True))


def clean_keep_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """As the standard cleaning, plus a ValidFor 'N' row for each key only marked DC."""
    return _clean(spark, folder, replace(STANDARD, keep_invalid=True))


def clean_drop_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """As the standard cleaning, but readings with an unreadable date are dropped."""
    return _clean(spark, folder, replace(STANDARD, drop_bad_dates=True))


def fill_missing_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Keep readings with an unreadable quantity and fill them from their neighbours."""
    return _clean(spark, folder, replace(STANDARD, fill_missing=True))


def repair_inclusive_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """As the standard cleaning, with thresholds that also flag changes at the limit."""
    return _clean(spark, folder, replace(STANDARD, inclusive=True))


def repair_across_years(spark: SparkSession, folder: str) -> DataFrame:
    """As the standard cleaning, with one series per item and warehouse over all years."""
    return _clean(spark, folder, replace(STANDARD, across_years=True))


def repair_accepted_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Repair jumps against the last accepted value, so a lone spike is removed."""
    return _clean(spark, folder, replace(STANDARD, baseline="accepted"))


def outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every cleaned reading: previous value, change, jump flag, repaired value."""
    return clean_readings(tables.stock_readings(spark, folder), STANDARD, details=True)


def negative_stock_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned history rows with negative stock (usually booking errors)."""
    return clean_stock_readings(spark, folder).filter(F.col("OnHand") < 0)


def repair_method_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where repairing against the raw and the accepted previous value differ.

    Both repairs come from one pass over each series, so the readings are
    cleaned and shuffled once.
    """
    usable = R.usable_readings(tables.stock_readings(spark, folder))
    both = repair_both_ways(daily_readings(usable), S.YEAR_SERIES_KEY)
    differ = both.filter(~F.col("raw").eqNullSafe(F.col("accepted")))
    return differ.select(*S.YEAR_HISTORY_KEY, F.col("raw").alias("raw_baseline_onhand"),
                         F.col("accepted").alias("accepted_baseline_onhand"))


# --- check SQL (DuckDB) -----------------------------------------------------

def clean_sql(keep_zero=False, inclusive=False, drop_bad_dates=False, across_years=False,
              relation: str = "stock_readings") -> str:
    """Check SQL of the log cleaning over a relation of raw readings."""
    keys = "ItemCode, WhsCode" if across_years else "source_year, ItemCode, WhsCode"
    year_col = "" if across_years else ", source_year"
    date_filter = " AND record_day IS NOT NULL" if drop_bad_dates else ""
    return f"""
WITH tagged AS ({tagged_readings_sql(keep_zero=keep_zero, relation=relation)}),
daily AS (
  SELECT {'' if across_years else 'source_year, '}item AS ItemCode, whs AS WhsCode,
         record_day AS RecordDate, max(quantity) AS OnHand
  FROM tagged WHERE reason IS NULL{date_filter}
  GROUP BY ALL),
lagged AS (
  SELECT *, lag(OnHand) OVER (PARTITION BY {keys} ORDER BY RecordDate ASC NULLS FIRST) AS p
  FROM daily)
SELECT ItemCode, WhsCode,
       CASE WHEN {jump_sql('OnHand', 'p', inclusive=inclusive)} THEN p ELSE OnHand END AS OnHand,
       0.0::DOUBLE AS IsCommited, 0.0::DOUBLE AS OnOrder, 0.0::DOUBLE AS AvgPrice,
       'Y' AS ValidFor, RecordDate{year_col}
FROM lagged"""


CLEAN_STOCK_READINGS_SQL = clean_sql()
CLEAN_KEEP_ZERO_SQL = clean_sql(keep_zero=True)
CLEAN_DROP_BAD_DATES_SQL = clean_sql(drop_bad_dates=True)
REPAIR_INCLUSIVE_THRESHOLDS_SQL = clean_sql(inclusive=True)
REPAIR_ACROSS_YEARS_SQL = clean_sql(across_years=True)
NEGATIVE_STOCK_READINGS_SQL = f"SELECT * FROM ({CLEAN_STOCK_READINGS_SQL}) c WHERE OnHand < 0"

OUTLIER_REPORT_SQL = f"""
WITH tagged AS ({tagged_readings_sql()}),
daily AS (
  SELECT source_year, item AS ItemCode, whs AS WhsCode, record_day AS RecordDate,
         max(quantity) AS value
  FROM tagged WHERE reason IS NULL GROUP BY ALL),
lagged AS (
  SELECT *, lag(value) OVER (PARTITION BY source_year, ItemCode, WhsCode
                             ORDER BY RecordDate ASC NULLS FIRST) AS prev_value
  FROM daily)
SELECT source_year, ItemCode, WhsCode, RecordDate, value, prev_value,
       abs(value - prev_value) AS abs_change,
       CASE WHEN prev_value <> 0 THEN abs((value - prev_value) / prev_value) END AS rel_change,
       {jump_sql('value', 'prev_value')} AS is_outlier,
       CASE WHEN {jump_sql('value', 'prev_value')} THEN prev_value ELSE value END AS repaired
FROM lagged"""

CLEAN_KEEP_INVALID_SQL = f"""
WITH tagged AS ({tagged_readings_sql()}),
clean AS ({CLEAN_STOCK_READINGS_SQL}),
dc AS (
  SELECT DISTINCT source_year, item AS ItemCode, whs AS WhsCode, record_day AS RecordDate
  FROM tagged WHERE reason = 'invalid')
SELECT * FROM clean
UNION ALL
SELECT dc.ItemCode, dc.WhsCode, NULL::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 'N',
       dc.RecordDate, dc.source_year
FROM dc ANTI JOIN clean c
  ON dc.source_year = c.source_year AND dc.ItemCode = c.ItemCode AND dc.WhsCode = c.WhsCode
 AND dc.RecordDate IS NOT DISTINCT FROM c.RecordDate"""

FILL_MISSING_READINGS_SQL = f"""
WITH tagged AS ({tagged_readings_sql(keep_unreadable=True)}),
daily AS (
  SELECT source_year, item AS ItemCode, whs AS WhsCode, record_day AS RecordDate,
         max(quantity) AS OnHand
  FROM tagged WHERE reason IS NULL GROUP BY ALL),
around AS (
  SELECT *,
    last(OnHand IGNORE NULLS) OVER (PARTITION BY source_year, ItemCode, WhsCode
        ORDER BY RecordDate ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p,
    first(OnHand IGNORE NULLS) OVER (PARTITION BY source_year, ItemCode, WhsCode
        ORDER BY RecordDate ASC NULLS FIRST ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n
  FROM daily)
SELECT ItemCode, WhsCode,
       CASE WHEN OnHand IS NULL THEN coalesce(p, n)
            WHEN {jump_sql('OnHand', 'p')} THEN p ELSE OnHand END AS OnHand,
       0.0::DOUBLE AS IsCommited, 0.0::DOUBLE AS OnOrder, 0.0::DOUBLE AS AvgPrice,
       'Y' AS ValidFor, RecordDate, source_year
FROM around"""

# The accepted-baseline repair is a recurrence over each series.
REPAIR_ACCEPTED_BASELINE_SQL = f"""
WITH RECURSIVE tagged AS ({tagged_readings_sql()}),
daily AS (
  SELECT source_year, item AS ItemCode, whs AS WhsCode, record_day AS RecordDate,
         max(quantity) AS v
  FROM tagged WHERE reason IS NULL GROUP BY ALL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY source_year, ItemCode, WhsCode
                               ORDER BY RecordDate ASC NULLS FIRST) AS k
  FROM daily),
walk AS (
  SELECT source_year, ItemCode, WhsCode, RecordDate, k, v AS a FROM ordered WHERE k = 1
  UNION ALL
  SELECT o.source_year, o.ItemCode, o.WhsCode, o.RecordDate, o.k,
         CASE WHEN {jump_sql('o.v', 'w.a')} THEN w.a ELSE o.v END
  FROM walk w JOIN ordered o
    ON o.source_year = w.source_year AND o.ItemCode = w.ItemCode AND o.WhsCode = w.WhsCode
   AND o.k = w.k + 1)
SELECT ItemCode, WhsCode, a AS OnHand, 0.0::DOUBLE AS IsCommited, 0.0::DOUBLE AS OnOrder,
       0.0::DOUBLE AS AvgPrice, 'Y' AS ValidFor, RecordDate, source_year
FROM walk"""

REPAIR_METHOD_DIFF_SQL = f"""
WITH raw AS ({CLEAN_STOCK_READINGS_SQL}),
acc AS ({REPAIR_ACCEPTED_BASELINE_SQL.replace('WITH RECURSIVE', 'WITH RECURSIVE', 1)})
SELECT r.source_year, r.ItemCode, r.WhsCode, r.RecordDate,
       r.OnHand AS raw_baseline_onhand, a.OnHand AS accepted_baseline_onhand
FROM raw r JOIN acc a
  ON r.source_year = a.source_year AND r.ItemCode = a.ItemCode AND r.WhsCode = a.WhsCode
 AND r.RecordDate IS NOT DISTINCT FROM a.RecordDate
WHERE r.OnHand IS DISTINCT FROM a.OnHand"""
