"""The consolidated stock history: merging the yearly outputs, folding in one
year, checking, publishing, and the analytics built on the merged history.

The merge keeps one whole row per (item, warehouse, day) with the largest
quantity. It is an aggregation of a struct, so rows are combined map-side and
a key that recurs under many years or loads never piles up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright import schema as S
from stockwright import tables
from stockwright.operators.dedup import largest_per_key, top_row_per_key
from stockwright.operators.joins import rows_without_key
from stockwright.operators.series import series_window
from stockwright.sqlparts import history_base_sql, merged_history_sql


def merge_yearly(history: DataFrame) -> DataFrame:
    """One row per (ItemCode, WhsCode, RecordDate): the largest OnHand, nulls losing.

    A null date is its own group per item and warehouse. The kept row is one
    real input row (ties broken on the other columns); source_year is dropped
    and nothing is repaired again.
    """
    return top_row_per_key(history, S.HISTORY_KEY, "OnHand", columns=S.HISTORY_COLUMNS)


def history_base(history: DataFrame) -> DataFrame:
    """The merged quantity of each item, warehouse and day that has one.

    The same values as :func:`merge_yearly`, from four columns and without whole rows.
    """
    known = history.filter(F.col("RecordDate").isNotNull() & F.col("OnHand").isNotNull())
    return largest_per_key(known, S.HISTORY_KEY, "OnHand")


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return history_base(tables.yearly_history(spark, folder))


def merge_history(spark: SparkSession, folder: str) -> DataFrame:
    """All yearly outputs merged into one history, one row per item, warehouse, day."""
    return S.project_history(merge_yearly(tables.yearly_history(spark, folder)))


# --- folding one year into the consolidated history -------------------------

def _same_key(a: DataFrame, b: DataFrame) -> list[Column]:
    """Join condition on the history key; a null date matches a null date."""
    return [a[k].eqNullSafe(b[k]) for k in S.HISTORY_KEY]


def upsert_year(consolidated: DataFrame, other_years: DataFrame, new_year: DataFrame,
                old_year: DataFrame) -> DataFrame:
    """Replace one year's contribution to the consolidated history.

    ``consolidated`` was merged from ``other_years`` plus ``old_year``. Keys the
    old or new version of the year touches are merged again from the other
    years' rows for those keys and the new rows; every other key keeps its row.
    The result equals a full merge of ``other_years`` plus ``new_year``.
    """
    touched = (old_year.select(*S.HISTORY_KEY).unionByName(new_year.select(*S.HISTORY_KEY))
               .distinct())
    kept = consolidated.join(touched, _same_key(consolidated, touched), "left_anti")
    others = other_years.join(touched, _same_key(other_years, touched), "left_semi")
    remerged = merge_yearly(S.project_history(others).unionByName(S.project_history(new_year)))
    return S.project_history(kept).unionByName(S.project_history(remerged))


def latest_year(history: DataFrame) -> int:
    return history.select(F.max("source_year")).first()[0]


def upsert_year_into_history(spark: SparkSession, folder: str, year: int | None = None
                             ) -> DataFrame:
    """Fold a newly cleaned year into a history built from an older version of it.

    The older version stands in as the year's rows with OnHand doubled; the
    year defaults to the latest source year present.
    """
    history = tables.yearly_history(spark, folder)
    year = latest_year(history) if year is None else year
    this_year = F.col("source_year") == F.lit(year)
    others = history.filter(~this_year)
    new = history.filter(this_year)
    old = new.withColumn("OnHand", F.col("OnHand") * 2)
    before = merge_yearly(others.unionByName(old))
    return upsert_year(before, others, new, old)


# --- checks and publishing --------------------------------------------------

def validate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and exact distinct item and warehouse counts (null counts once)."""
    history = tables.yearly_history(spark, folder)
    return history.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct("ItemCode")).alias("distinct_items"),
        F.count_distinct(F.struct("WhsCode")).alias("distinct_warehouses"),
    )


def publish_history(spark: SparkSession, folder: str) -> DataFrame:
    """The rows one publishing run appends: every yearly row, in canonical columns."""
    return S.project_history(tables.yearly_history(spark, folder))


def rows_without_key_in(dataset: DataFrame, target: DataFrame) -> DataFrame:
    """Dataset rows whose (item, warehouse, day) the target lacks; null dates match."""
    return rows_without_key(dataset, target, S.HISTORY_KEY)


def publish_history_skip_existing(spark: SparkSession, folder: str,
                                  published_through: int = 2022) -> DataFrame:
    """Rows to append when years up to ``published_through`` were published before."""
    history = tables.yearly_history(spark, folder)
    target = S.project_history(history.filter(F.col("source_year") <= published_through))
    return rows_without_key_in(S.project_history(history), target)


def history_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per source year: rows, distinct keys, undated and valueless rows, date range."""
    history = tables.yearly_history(spark, folder)
    return history.groupBy("source_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*S.HISTORY_KEY)).alias("distinct_keys"),
        F.count_if(F.col("RecordDate").isNull()).alias("null_dates"),
        F.count_if(F.col("OnHand").isNull()).alias("null_onhand"),
        F.min("RecordDate").alias("min_date"),
        F.max("RecordDate").alias("max_date"),
    )


def overlap_years_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys recorded under more than one source year, and the value the merge keeps."""
    history = tables.yearly_history(spark, folder).filter(F.col("RecordDate").isNotNull())
    grouped = history.groupBy(*S.HISTORY_KEY).agg(
        F.sort_array(F.collect_set("source_year")).alias("source_years"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("OnHand").alias("min_onhand"),
        F.max("OnHand").alias("max_onhand"),
    )
    return (grouped.filter(F.size("source_years") >= 2)
            .withColumn("kept_onhand", F.col("max_onhand")))


# --- analytics on the merged history -----------------------------------------

def daily_stock_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Total stock per warehouse and recorded day (keys are unique, so rows = items)."""
    return _base(spark, folder).groupBy("WhsCode", "RecordDate").agg(
        F.sum("OnHand").alias("total_onhand"), F.count(F.lit(1)).alias("n_items"))


def daily_stock_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Total stock per item over its warehouses on each recorded day."""
    return _base(spark, folder).groupBy("ItemCode", "RecordDate").agg(
        F.sum("OnHand").alias("total_onhand"), F.count(F.lit(1)).alias("n_warehouses"))


def stock_as_of(base: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest row on or before ``as_of`` of every series that has one."""
    dated = base.filter(F.col("RecordDate") <= F.lit(as_of))
    latest = dated.groupBy(*S.SERIES_KEY).agg(F.max(F.struct("RecordDate", "OnHand")).alias("l"))
    return latest.select(*S.SERIES_KEY, F.lit(as_of).alias("as_of"),
                         F.col("l.RecordDate").alias("RecordDate"), F.col("l.OnHand").alias("OnHand"))


def stock_as_of_date(spark: SparkSession, folder: str,
                     as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Latest known stock of every item in every warehouse as of a date."""
    return stock_as_of(_base(spark, folder), as_of)


def daily_levels_carried_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar day of each series, carrying the last reading forward.

    One window gives each reading the date of the next one; each reading then
    expands into the days up to that next date. No join and no second pass.
    """
    base = _base(spark, folder)
    w = series_window(S.SERIES_KEY)
    spans = base.select(*S.SERIES_KEY, "RecordDate", "OnHand",
                        F.lead("RecordDate").over(w).alias("next_date"))
    last_day = F.coalesce(F.date_sub("next_date", 1), F.col("RecordDate"))
    days = spans.select(*S.SERIES_KEY, "RecordDate", "OnHand",
                        F.explode(F.sequence("RecordDate", last_day)).alias("day"))
    return days.select(*S.SERIES_KEY, F.col("day").alias("RecordDate"), "OnHand",
                       (F.col("day") == F.col("RecordDate")).alias("observed"))


def _month(c: str = "RecordDate") -> Column:
    return F.trunc(F.col(c), "month")


def month_end(base: DataFrame) -> DataFrame:
    last = base.groupBy(*S.SERIES_KEY, _month().alias("month")).agg(
        F.max(F.struct("RecordDate", "OnHand")).alias("l"))
    return last.select(*S.SERIES_KEY, "month", F.col("l.RecordDate").alias("RecordDate"),
                       F.col("l.OnHand").alias("OnHand"))


def month_end_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' stock at its last reading in each month."""
    return month_end(_base(spark, folder))


def monthly_stock_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, lowest, highest, average, first and last stock per series and month."""
    base = _base(spark, folder)
    point = F.struct("RecordDate", "OnHand")
    agg = base.groupBy(*S.SERIES_KEY, _month().alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("OnHand").alias("min_onhand"),
        F.max("OnHand").alias("max_onhand"),
        F.avg("OnHand").alias("avg_onhand"),
        F.min(point).alias("first"),
        F.max(point).alias("last"),
    )
    return agg.select(*S.SERIES_KEY, "month", "n_days", "min_onhand", "max_onhand", "avg_onhand",
                      F.col("first.OnHand").alias("first_onhand"),
                      F.col("last.OnHand").alias("last_onhand"))


def year_over_year_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Each warehouse's month-end stock against the same month a year earlier."""
    totals = month_end(_base(spark, folder)).groupBy("WhsCode", "month").agg(
        F.sum("OnHand").alias("total"))
    shifted = totals.select("WhsCode", F.add_months("month", 12).alias("month"),
                            F.col("total").alias("prev_year_total"))
    joined = totals.join(shifted, ["WhsCode", "month"], "left")
    return joined.select("WhsCode", "month", "total", "prev_year_total",
                         (F.col("total") - F.col("prev_year_total")).alias("change"))


def with_movements(base: DataFrame) -> DataFrame:
    """Adds prev_date, prev_onhand, change, outflow and inflow to each reading."""
    w = series_window(S.SERIES_KEY)
    moved = base.withColumns({"prev_date": F.lag("RecordDate").over(w),
                              "prev_onhand": F.lag("OnHand").over(w)})
    change = F.col("OnHand") - F.col("prev_onhand")
    return moved.withColumns({"change": change,
                              "outflow": F.greatest(-change, F.lit(0.0)),
                              "inflow": F.greatest(change, F.lit(0.0))})


def daily_outflow(spark: SparkSession, folder: str) -> DataFrame:
    """Stock movement between consecutive readings of each series."""
    moved = with_movements(_base(spark, folder)).filter(F.col("prev_date").isNotNull())
    return moved.select(*S.SERIES_KEY, "RecordDate", "prev_date", "prev_onhand", "change",
                        "outflow", "inflow")


def top_moving_items(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` items with the largest outflow per warehouse and year."""
    flows = daily_outflow(spark, folder).withColumn("year", F.year("RecordDate"))
    totals = flows.groupBy("WhsCode", "year", "ItemCode").agg(
        F.sum("outflow").alias("total_outflow"))
    w = F.row_number().over(
        Window.partitionBy("WhsCode", "year")
        .orderBy(F.col("total_outflow").desc(), F.col("ItemCode").asc()))
    ranked = totals.withColumn("rank", w.cast("int")).filter(F.col("rank") <= top)
    return ranked.select("WhsCode", "year", "rank", "ItemCode", "total_outflow")


def cover(base: DataFrame, window_days: int = 90) -> DataFrame:
    """Per series: last date, stock there, average daily outflow over the last days."""
    moved = with_movements(base)
    last_date = F.max("RecordDate").over(
        Window.partitionBy(*S.SERIES_KEY))
    moved = moved.withColumn("last_date", last_date)
    recent = (F.col("prev_date").isNotNull()
              & (F.col("RecordDate") > F.date_sub("last_date", window_days)))
    per_series = moved.groupBy(*S.SERIES_KEY).agg(
        F.max("last_date").alias("last_date"),
        F.max(F.struct("RecordDate", "OnHand")).getField("OnHand").alias("onhand"),
        (F.sum(F.when(recent, F.col("outflow")).otherwise(F.lit(0.0))) / F.lit(float(window_days))
         ).alias("avg_daily_outflow"),
    )
    return per_series.withColumn("days_of_cover",
                                 F.try_divide(F.col("onhand"), F.col("avg_daily_outflow")))


def days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    """How long each series' stock lasts at its outflow over the last 90 days."""
    return cover(_base(spark, folder))


def stockout_risk_items(spark: SparkSession, folder: str, lead_time_days: int = 120,
                        window_days: int = 90) -> DataFrame:
    """Items whose recent outflow empties their stock before a sea reorder could arrive."""
    base = _base(spark, folder)
    latest = base.select(F.max("RecordDate")).scalar()
    series = cover(base, window_days).filter(
        F.col("last_date") > F.date_sub(latest, window_days))
    items = series.groupBy("ItemCode").agg(
        F.sum("onhand").alias("onhand"),
        F.sum("avg_daily_outflow").alias("avg_daily_outflow"),
        F.count(F.lit(1)).alias("n_warehouses"),
    ).withColumn("days_of_cover", F.try_divide(F.col("onhand"), F.col("avg_daily_outflow")))
    risky = items.filter((F.col("avg_daily_outflow") > 0) & (F.col("days_of_cover") < lead_time_days))
    return risky.select("ItemCode", "onhand", "avg_daily_outflow", "days_of_cover", "n_warehouses")


def dead_stock_items(spark: SparkSession, folder: str, idle_days: int = 180) -> DataFrame:
    """Series holding stock whose level has not changed for ``idle_days`` or more."""
    base = _base(spark, folder)
    w = series_window(S.SERIES_KEY)
    marked = base.withColumn("prev", F.lag("OnHand").over(w))
    changed = F.col("prev").isNotNull() & (F.col("OnHand") != F.col("prev"))
    per_series = marked.groupBy(*S.SERIES_KEY).agg(
        F.min("RecordDate").alias("first_date"),
        F.max("RecordDate").alias("last_date"),
        F.max(F.struct("RecordDate", "OnHand")).getField("OnHand").alias("onhand"),
        F.max(F.when(changed, F.col("RecordDate"))).alias("last_change_date"),
    )
    idle = F.date_diff("last_date", F.coalesce("last_change_date", "first_date")).cast("int")
    out = per_series.withColumn("idle_days", idle)
    return (out.filter((F.col("onhand") > 0) & (F.col("idle_days") >= idle_days))
            .select(*S.SERIES_KEY, "last_date", "onhand", "last_change_date", "idle_days"))


def item_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """First and last appearance of each item, its warehouses and its days."""
    return _base(spark, folder).groupBy("ItemCode").agg(
        F.min("RecordDate").alias("first_date"),
        F.max("RecordDate").alias("last_date"),
        F.count_distinct("WhsCode").alias("n_warehouses"),
        F.count_distinct("RecordDate").alias("n_days"),
    )


def warehouse_item_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct items and history rows per warehouse and year."""
    return _base(spark, folder).groupBy("WhsCode", F.year("RecordDate").alias("year")).agg(
        F.count_distinct("ItemCode").alias("n_items"), F.count(F.lit(1)).alias("n_rows"))


def stock_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory turnover per series and year: outflow divided by average stock.

    ``outflow`` sums the decreases between consecutive readings dated in the
    year; ``avg_onhand`` averages the year's readings; ``turnover`` is null when
    the average is not positive.
    """
    moved = with_movements(_base(spark, folder)).withColumn("year", F.year("RecordDate"))
    per_year = moved.groupBy(*S.SERIES_KEY, "year").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.coalesce(F.col("outflow"), F.lit(0.0))).alias("outflow"),
        F.avg("OnHand").alias("avg_onhand"))
    turnover = F.when(F.col("avg_onhand") > 0, F.col("outflow") / F.col("avg_onhand"))
    return per_year.withColumn("turnover", turnover)


def restock_events(spark: SparkSession, folder: str, min_inflow: float = 0.0) -> DataFrame:
    """Every replenishment: a reading above the one before it, with the days since the last one."""
    moved = with_movements(_base(spark, folder)).filter(F.col("inflow") > min_inflow)
    w = series_window(S.SERIES_KEY)
    return moved.select(*S.SERIES_KEY, "RecordDate", "prev_onhand", "OnHand",
                        F.col("inflow").alias("restocked"),
                        F.date_diff("RecordDate", F.lag("RecordDate").over(w)).cast("int")
                        .alias("days_since_last_restock"))


# --- check SQL (DuckDB) -----------------------------------------------------

_MERGED = merged_history_sql()
_BASE = history_base_sql()

MERGE_HISTORY_SQL = _MERGED

UPSERT_YEAR_INTO_HISTORY_SQL = _MERGED

VALIDATE_HISTORY_SQL = """
SELECT count(*) AS row_count,
       count(DISTINCT ItemCode) + max(CASE WHEN ItemCode IS NULL THEN 1 ELSE 0 END) AS distinct_items,
       count(DISTINCT WhsCode) + max(CASE WHEN WhsCode IS NULL THEN 1 ELSE 0 END) AS distinct_warehouses
FROM yearly_history"""

PUBLISH_HISTORY_SQL = """
SELECT ItemCode, WhsCode, OnHand, IsCommited, OnOrder, AvgPrice, ValidFor, RecordDate
FROM yearly_history"""

PUBLISH_HISTORY_SKIP_EXISTING_SQL = """
SELECT d.ItemCode, d.WhsCode, d.OnHand, d.IsCommited, d.OnOrder, d.AvgPrice, d.ValidFor, d.RecordDate
FROM yearly_history d
WHERE NOT EXISTS (SELECT 1 FROM yearly_history t
                  WHERE t.source_year <= 2022 AND t.ItemCode = d.ItemCode AND t.WhsCode = d.WhsCode
                    AND t.RecordDate IS NOT DISTINCT FROM d.RecordDate)"""

HISTORY_COUNTS_BY_YEAR_SQL = """
SELECT source_year, count(*) AS rows,
       count(DISTINCT (ItemCode, WhsCode, RecordDate)) AS distinct_keys,
       count(*) FILTER (WHERE RecordDate IS NULL) AS null_dates,
       count(*) FILTER (WHERE OnHand IS NULL) AS null_onhand,
       min(RecordDate) AS min_date, max(RecordDate) AS max_date
FROM yearly_history GROUP BY source_year"""

OVERLAP_YEARS_REPORT_SQL = """
SELECT ItemCode, WhsCode, RecordDate, list_sort(list(DISTINCT source_year)) AS source_years,
       count(*) AS n_rows, min(OnHand) AS min_onhand, max(OnHand) AS max_onhand,
       max(OnHand) AS kept_onhand
FROM yearly_history WHERE RecordDate IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT source_year) >= 2"""

DAILY_STOCK_BY_WAREHOUSE_SQL = f"""
SELECT WhsCode, RecordDate, sum(OnHand) AS total_onhand, count(DISTINCT ItemCode) AS n_items
FROM ({_BASE}) b GROUP BY ALL"""

DAILY_STOCK_BY_ITEM_SQL = f"""
SELECT ItemCode, RecordDate, sum(OnHand) AS total_onhand, count(DISTINCT WhsCode) AS n_warehouses
FROM ({_BASE}) b GROUP BY ALL"""

STOCK_AS_OF_DATE_SQL = f"""
SELECT ItemCode, WhsCode, DATE '2024-06-30' AS as_of, RecordDate, OnHand FROM (
  SELECT *, row_number() OVER (PARTITION BY ItemCode, WhsCode ORDER BY RecordDate DESC) AS rn
  FROM ({_BASE}) b WHERE RecordDate <= DATE '2024-06-30') r WHERE rn = 1"""

DAILY_LEVELS_CARRIED_FORWARD_SQL = f"""
WITH b AS ({_BASE}),
span AS (SELECT ItemCode, WhsCode, min(RecordDate) AS f, max(RecordDate) AS l FROM b GROUP BY ALL),
days AS (SELECT ItemCode, WhsCode, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d
         FROM span)
SELECT days.ItemCode, days.WhsCode, days.d AS RecordDate,
       (SELECT b2.OnHand FROM b b2 WHERE b2.ItemCode = days.ItemCode AND b2.WhsCode = days.WhsCode
          AND b2.RecordDate <= days.d ORDER BY b2.RecordDate DESC LIMIT 1) AS OnHand,
       EXISTS (SELECT 1 FROM b b3 WHERE b3.ItemCode = days.ItemCode AND b3.WhsCode = days.WhsCode
                AND b3.RecordDate = days.d) AS observed
FROM days"""

MONTH_END_STOCK_SQL = f"""
SELECT ItemCode, WhsCode, month, RecordDate, OnHand FROM (
  SELECT *, CAST(date_trunc('month', RecordDate) AS DATE) AS month,
         row_number() OVER (PARTITION BY ItemCode, WhsCode, date_trunc('month', RecordDate)
                            ORDER BY RecordDate DESC) AS rn
  FROM ({_BASE}) b) r WHERE rn = 1"""

MONTHLY_STOCK_SUMMARY_SQL = f"""
SELECT ItemCode, WhsCode, CAST(date_trunc('month', RecordDate) AS DATE) AS month,
       count(*) AS n_days, min(OnHand) AS min_onhand, max(OnHand) AS max_onhand,
       avg(OnHand) AS avg_onhand, arg_min(OnHand, RecordDate) AS first_onhand,
       arg_max(OnHand, RecordDate) AS last_onhand
FROM ({_BASE}) b GROUP BY ALL"""

YEAR_OVER_YEAR_MONTH_END_SQL = f"""
WITH t AS (SELECT WhsCode, month, sum(OnHand) AS total FROM ({MONTH_END_STOCK_SQL}) m GROUP BY ALL)
SELECT t.WhsCode, t.month, t.total, p.total AS prev_year_total, t.total - p.total AS change
FROM t LEFT JOIN t p ON p.WhsCode = t.WhsCode AND p.month = CAST(t.month - INTERVAL 12 MONTH AS DATE)"""

_MOVES = f"""
SELECT *, OnHand - prev_onhand AS change,
       greatest(-(OnHand - prev_onhand), 0.0) AS outflow, greatest(OnHand - prev_onhand, 0.0) AS inflow
FROM (SELECT *, lag(RecordDate) OVER w AS prev_date, lag(OnHand) OVER w AS prev_onhand
      FROM ({_BASE}) b WINDOW w AS (PARTITION BY ItemCode, WhsCode ORDER BY RecordDate)) l"""

DAILY_OUTFLOW_SQL = f"""
SELECT ItemCode, WhsCode, RecordDate, prev_date, prev_onhand, change, outflow, inflow
FROM ({_MOVES}) m WHERE prev_date IS NOT NULL"""

TOP_MOVING_ITEMS_SQL = f"""
SELECT WhsCode, year, CAST(rank AS INTEGER) AS rank, ItemCode, total_outflow FROM (
  SELECT *, row_number() OVER (PARTITION BY WhsCode, year ORDER BY total_outflow DESC, ItemCode) AS rank
  FROM (SELECT WhsCode, CAST(year(RecordDate) AS INTEGER) AS year, ItemCode, sum(outflow) AS total_outflow
        FROM ({DAILY_OUTFLOW_SQL}) o GROUP BY ALL) t) r
WHERE rank <= 10"""

_COVER = f"""
SELECT ItemCode, WhsCode, max(RecordDate) AS last_date, arg_max(OnHand, RecordDate) AS onhand,
       coalesce(sum(outflow) FILTER (WHERE prev_date IS NOT NULL AND RecordDate > last_d - 90), 0) / 90.0
         AS avg_daily_outflow
FROM (SELECT *, max(RecordDate) OVER (PARTITION BY ItemCode, WhsCode) AS last_d FROM ({_MOVES}) m) x
GROUP BY ItemCode, WhsCode"""

DAYS_OF_COVER_SQL = f"""
SELECT *, CASE WHEN avg_daily_outflow <> 0 THEN onhand / avg_daily_outflow END AS days_of_cover
FROM ({_COVER}) c"""

STOCKOUT_RISK_ITEMS_SQL = f"""
WITH c AS ({_COVER}),
used AS (SELECT * FROM c WHERE last_date > (SELECT max(RecordDate) FROM ({_BASE}) b) - 90),
i AS (SELECT ItemCode, sum(onhand) AS onhand, sum(avg_daily_outflow) AS avg_daily_outflow,
             count(*) AS n_warehouses FROM used GROUP BY ItemCode)
SELECT ItemCode, onhand, avg_daily_outflow, onhand / avg_daily_outflow AS days_of_cover, n_warehouses
FROM i WHERE avg_daily_outflow > 0 AND onhand / avg_daily_outflow < 120"""

DEAD_STOCK_ITEMS_SQL = f"""
WITH l AS (SELECT *, lag(OnHand) OVER (PARTITION BY ItemCode, WhsCode ORDER BY RecordDate) AS prev
           FROM ({_BASE}) b),
s AS (SELECT ItemCode, WhsCode, min(RecordDate) AS first_date, max(RecordDate) AS last_date,
             arg_max(OnHand, RecordDate) AS onhand,
             max(RecordDate) FILTER (WHERE prev IS NOT NULL AND OnHand <> prev) AS last_change_date
      FROM l GROUP BY ALL)
SELECT ItemCode, WhsCode, last_date, onhand, last_change_date,
       CAST(last_date - coalesce(last_change_date, first_date) AS INTEGER) AS idle_days
FROM s WHERE onhand > 0 AND last_date - coalesce(last_change_date, first_date) >= 180"""

ITEM_LIFECYCLE_SQL = f"""
SELECT ItemCode, min(RecordDate) AS first_date, max(RecordDate) AS last_date,
       count(DISTINCT WhsCode) AS n_warehouses, count(DISTINCT RecordDate) AS n_days
FROM ({_BASE}) b GROUP BY ItemCode"""

WAREHOUSE_ITEM_COVERAGE_SQL = f"""
SELECT WhsCode, CAST(year(RecordDate) AS INTEGER) AS year, count(DISTINCT ItemCode) AS n_items,
       count(*) AS n_rows
FROM ({_BASE}) b GROUP BY ALL"""

STOCK_TURNOVER_SQL = f"""
SELECT ItemCode, WhsCode, CAST(year(RecordDate) AS INTEGER) AS year, count(*) AS n_readings,
       coalesce(sum(outflow), 0) AS outflow, avg(OnHand) AS avg_onhand,
       CASE WHEN avg(OnHand) > 0 THEN coalesce(sum(outflow), 0) / avg(OnHand) END AS turnover
FROM ({_MOVES}) m GROUP BY ALL"""

RESTOCK_EVENTS_SQL = f"""
SELECT ItemCode, WhsCode, RecordDate, prev_onhand, OnHand, inflow AS restocked,
       CAST(RecordDate - lag(RecordDate) OVER (PARTITION BY ItemCode, WhsCode ORDER BY RecordDate)
            AS INTEGER) AS days_since_last_restock
FROM ({_MOVES}) m WHERE inflow > 0"""
