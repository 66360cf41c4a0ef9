"""The nightly capture of current stock levels: typed measures, defaults, the
per-day view, audits of the capture runs, and stamping captures into the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright import schema as S
from stockwright import tables
from stockwright.functions import strip_spaces, to_number
from stockwright.operators.dedup import top_row_per_key
from stockwright.plans.history import merge_yearly, rows_without_key_in
from stockwright.sqlparts import merged_history_sql, number_sql


def coerce_measures(levels: DataFrame) -> DataFrame:
    """Whichever of the four measures exist, to doubles (plain decimal or exponent
    notation), else null; no row is lost."""
    return levels.withColumns({c: to_number(F.col(c)) for c in S.MEASURES if c in levels.columns})


def capture_defaults(levels: DataFrame) -> DataFrame:
    """Typed measures with defaults: null IsCommited, OnOrder, AvgPrice 0.0, ValidFor 'Y'."""
    return S.fill_defaults(coerce_measures(levels))


def daily_levels(levels: DataFrame) -> DataFrame:
    """One captured row per (ItemCode, WhsCode, capture_day): the largest OnHand.

    ItemCode loses its spaces; a null OnHand loses to any number; ties keep
    one whole row.
    """
    typed = capture_defaults(levels).withColumns({
        "ItemCode": strip_spaces(F.col("ItemCode")),
        "capture_day": F.to_date("captured_at"),
    })
    return top_row_per_key(typed, ["ItemCode", "WhsCode", "capture_day"], "OnHand",
                           columns=["ItemCode", "WhsCode", "capture_day", "OnHand", "IsCommited",
                                    "OnOrder", "AvgPrice", "ValidFor", "captured_at"])


def coerce_level_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly capture rows with their text measures as numbers; no row is lost."""
    return coerce_measures(tables.stock_levels(spark, folder))


def fill_level_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly capture rows with typed measures and default values filled in."""
    return capture_defaults(tables.stock_levels(spark, folder))


def latest_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently captured row of each item and warehouse."""
    typed = capture_defaults(tables.stock_levels(spark, folder)).withColumn(
        "ItemCode", strip_spaces(F.col("ItemCode")))
    return top_row_per_key(typed, S.SERIES_KEY, "captured_at",
                           columns=["ItemCode", "WhsCode", "OnHand", "IsCommited", "OnOrder",
                                    "AvgPrice", "ValidFor", "captured_at"])


def available_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock free to promise per item, warehouse and capture day."""
    daily = daily_levels(tables.stock_levels(spark, folder)).filter(F.col("OnHand").isNotNull())
    return daily.select("ItemCode", "WhsCode", "capture_day", "OnHand", "IsCommited", "OnOrder",
                        (F.col("OnHand") - F.col("IsCommited") + F.col("OnOrder")).alias("available"))


def replenishment_orders(spark: SparkSession, folder: str, lead_days: int = 120) -> DataFrame:
    """How much of each item to order now so that stock lasts through the lead time.

    An item's daily use is how much its stock fell between captures, over the days
    between its first and last capture, summed over its warehouses. Where rows of
    one capture day tie for the largest stock, the smallest available amount counts.
    """
    typed = capture_defaults(tables.stock_levels(spark, folder)).filter(F.col("OnHand").isNotNull())
    free = -(F.col("OnHand") - F.col("IsCommited") + F.col("OnOrder"))
    daily = typed.groupBy(strip_spaces(F.col("ItemCode")).alias("ItemCode"), "WhsCode",
                          F.to_date("captured_at").alias("day")).agg(F.max(F.struct("OnHand", free.alias("free"))).alias("top"))
    in_order = Window.partitionBy("ItemCode", "WhsCode").orderBy("day")
    falls = F.greatest(F.lag("top.OnHand").over(in_order) - F.col("top.OnHand"), F.lit(0.0))
    span = F.date_diff(F.max("day"), F.min("day"))
    series = daily.withColumn("fall", falls).groupBy("ItemCode", "WhsCode").agg(
        (-F.max_by("top.free", "day")).alias("available"),
        F.when(span > 0, F.sum("fall") / span).otherwise(0.0).alias("use"))
    items = series.groupBy("ItemCode").agg(F.sum("available").alias("available"), F.sum("use").alias("daily_use"))
    return items.withColumn("order_qty", F.greatest(lead_days * F.col("daily_use") - F.col("available"), F.lit(0.0)))


def stock_valuation_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Value of the stock held in each warehouse on each capture day, at average price."""
    daily = daily_levels(tables.stock_levels(spark, folder)).filter(F.col("OnHand").isNotNull())
    return daily.groupBy("WhsCode", "capture_day").agg(
        F.sum(F.col("OnHand") * F.col("AvgPrice")).alias("stock_value"),
        F.count(F.lit(1)).alias("n_items"))


def pair_day_counts(levels: DataFrame) -> DataFrame:
    """Rows and first/last capture per (capture day, item, warehouse)."""
    lv = levels.select(strip_spaces(F.col("ItemCode")).alias("ItemCode"), "WhsCode",
                       F.to_date("captured_at").alias("capture_day"), "captured_at")
    return lv.groupBy("capture_day", "ItemCode", "WhsCode").agg(
        F.count(F.lit(1)).alias("n"), F.min("captured_at").alias("first"),
        F.max("captured_at").alias("last"))


def audit_from_pair_days(pair_days: DataFrame) -> DataFrame:
    """The capture audit from per-pair counts (partial counts of one pair-day add up).

    A pair is missing on a capture day when it was captured on the previous
    capture day but not on this one. Each pair's next capture day comes from one
    window over the pair; the list of capture days is one row per calendar day.
    """
    pair_days = pair_days.groupBy("capture_day", "ItemCode", "WhsCode").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    days = pair_days.groupBy("capture_day").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("n") > 1).alias("repeated_pairs"),
        F.min("first").alias("first_capture"), F.max("last").alias("last_capture"))
    # One row per capture day: small by construction (bounded by the calendar).
    by_day = Window.orderBy("capture_day")
    calendar = days.select("capture_day", F.lead("capture_day").over(by_day).alias("next_day"),
                           F.lag("capture_day").over(by_day).alias("prev_day"))
    seen_next = pair_days.select("capture_day", F.lead("capture_day").over(
        Window.partitionBy("ItemCode", "WhsCode").orderBy("capture_day")).alias("pair_next"))
    gone = (seen_next.join(calendar.select("capture_day", "next_day"), "capture_day")
            .filter(F.col("next_day").isNotNull()
                    & ~F.col("pair_next").eqNullSafe(F.col("next_day")))
            .groupBy(F.col("next_day").alias("capture_day")).agg(F.count(F.lit(1)).alias("gone")))
    out = days.join(calendar.select("capture_day", "prev_day"), "capture_day").join(
        gone, "capture_day", "left")
    missing = F.when(F.col("prev_day").isNotNull(), F.coalesce(F.col("gone"), F.lit(0)))
    return out.select("capture_day", "rows", "pairs", "repeated_pairs", "first_capture",
                      "last_capture", missing.cast("long").alias("missing_pairs"))


def capture_audit(levels: DataFrame) -> DataFrame:
    """Per capture day: rows, pairs, repeated pairs, first and last capture, missing pairs."""
    return audit_from_pair_days(pair_day_counts(levels))


def nightly_capture_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each nightly capture run: size, reruns and pairs missing since the night before."""
    return capture_audit(tables.stock_levels(spark, folder))


def capture_rows(levels: DataFrame) -> DataFrame:
    """Every captured row with typed measures and defaults, dated by its capture day; keys may recur."""
    return capture_defaults(levels).withColumns({
        "ItemCode": strip_spaces(F.col("ItemCode")), "RecordDate": F.to_date("captured_at")})


def snapshot_rows(levels: DataFrame) -> DataFrame:
    """Captured levels in the canonical history layout, dated by their capture day."""
    daily = daily_levels(levels).withColumn("RecordDate", F.col("capture_day"))
    return S.project_history(daily)


def append_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Captured levels whose (item, warehouse, day) the history does not hold yet."""
    history = tables.yearly_history(spark, folder)
    return rows_without_key_in(snapshot_rows(tables.stock_levels(spark, folder)), history)


def snapshot_history_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where the captured level and the history disagree on the stock."""
    level = daily_levels(tables.stock_levels(spark, folder)).select(
        "ItemCode", "WhsCode", F.col("capture_day").alias("RecordDate"),
        F.col("OnHand").alias("level_onhand"))
    hist = merge_yearly(tables.yearly_history(spark, folder)).select(
        *S.HISTORY_KEY, F.col("OnHand").alias("history_onhand"))
    both = level.join(hist, S.HISTORY_KEY).filter(
        F.col("level_onhand").isNotNull() & F.col("history_onhand").isNotNull()
        & (F.col("level_onhand") != F.col("history_onhand")))
    return both.withColumn("diff", F.col("level_onhand") - F.col("history_onhand"))


# --- check SQL (DuckDB) -----------------------------------------------------

COERCE_LEVEL_MEASURES_SQL = f"""
SELECT ItemCode, WhsCode, {number_sql('OnHand')} AS OnHand, {number_sql('IsCommited')} AS IsCommited,
       {number_sql('OnOrder')} AS OnOrder, {number_sql('AvgPrice')} AS AvgPrice, ValidFor, captured_at
FROM stock_levels"""

FILL_LEVEL_DEFAULTS_SQL = f"""
SELECT ItemCode, WhsCode, OnHand, coalesce(IsCommited, 0.0) AS IsCommited,
       coalesce(OnOrder, 0.0) AS OnOrder, coalesce(AvgPrice, 0.0) AS AvgPrice,
       coalesce(ValidFor, 'Y') AS ValidFor, captured_at
FROM ({COERCE_LEVEL_MEASURES_SQL}) c"""

TYPED_LEVELS = f"""
SELECT replace(ItemCode, ' ', '') AS ItemCode, WhsCode, OnHand, IsCommited, OnOrder,
       AvgPrice, ValidFor, captured_at, CAST(captured_at AS DATE) AS capture_day
FROM ({FILL_LEVEL_DEFAULTS_SQL}) f"""

DAILY_LEVELS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ItemCode, WhsCode, capture_day
            ORDER BY OnHand DESC NULLS LAST, IsCommited DESC, OnOrder DESC, AvgPrice DESC,
                     ValidFor DESC, captured_at DESC) AS rn
  FROM ({TYPED_LEVELS}) x) r WHERE rn = 1"""

LATEST_LEVELS_SQL = f"""
SELECT ItemCode, WhsCode, OnHand, IsCommited, OnOrder, AvgPrice, ValidFor, captured_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ItemCode, WhsCode
            ORDER BY captured_at DESC, OnHand DESC NULLS LAST, IsCommited DESC, OnOrder DESC,
                     AvgPrice DESC, ValidFor DESC) AS rn
  FROM (SELECT * REPLACE (replace(ItemCode, ' ', '') AS ItemCode) FROM ({FILL_LEVEL_DEFAULTS_SQL}) f) x
) r WHERE rn = 1"""

AVAILABLE_STOCK_SQL = f"""
SELECT ItemCode, WhsCode, capture_day, OnHand, IsCommited, OnOrder,
       OnHand - IsCommited + OnOrder AS available
FROM ({DAILY_LEVELS}) d WHERE OnHand IS NOT NULL"""

REPLENISHMENT_ORDERS_SQL = f"""
WITH l AS ({TYPED_LEVELS}),
d AS (SELECT ItemCode, WhsCode, capture_day AS day, max(OnHand) AS stock,
             min(OnHand - IsCommited + OnOrder) FILTER (WHERE OnHand = top) AS free
      FROM (SELECT *, max(OnHand) OVER (PARTITION BY ItemCode, WhsCode, capture_day) AS top FROM l
            WHERE OnHand IS NOT NULL) GROUP BY ALL),
f AS (SELECT *, greatest(lag(stock) OVER (PARTITION BY ItemCode, WhsCode ORDER BY day) - stock, 0) AS fall FROM d),
s AS (SELECT ItemCode, WhsCode, arg_max(free, day) AS free,
             CASE WHEN max(day) > min(day) THEN sum(fall) / (max(day) - min(day)) ELSE 0 END AS use
      FROM f GROUP BY ALL)
SELECT ItemCode, sum(free) AS available, sum(use) AS daily_use,
       greatest(120 * sum(use) - sum(free), 0) AS order_qty FROM s GROUP BY ALL"""

STOCK_VALUATION_BY_WAREHOUSE_SQL = f"""
SELECT WhsCode, capture_day, sum(OnHand * AvgPrice) AS stock_value, count(*) AS n_items
FROM ({DAILY_LEVELS}) d WHERE OnHand IS NOT NULL GROUP BY ALL"""

NIGHTLY_CAPTURE_AUDIT_SQL = """
WITH lv AS (SELECT replace(ItemCode, ' ', '') AS item, WhsCode AS whs,
                   CAST(captured_at AS DATE) AS day, captured_at FROM stock_levels),
pd AS (SELECT day, item, whs, count(*) AS n FROM lv GROUP BY ALL),
d AS (SELECT day, sum(n) AS rows, count(*) AS pairs, count(*) FILTER (WHERE n > 1) AS repeated_pairs
      FROM pd GROUP BY day),
cap AS (SELECT day, min(captured_at) AS first_capture, max(captured_at) AS last_capture
        FROM lv GROUP BY day),
prev AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev_day FROM d)
SELECT d.day AS capture_day, d.rows, d.pairs, d.repeated_pairs, cap.first_capture, cap.last_capture,
       CASE WHEN prev.prev_day IS NOT NULL THEN
         (SELECT count(*) FROM pd p WHERE p.day = prev.prev_day AND NOT EXISTS (
            SELECT 1 FROM pd q WHERE q.day = d.day AND q.item = p.item AND q.whs = p.whs)) END
         AS missing_pairs
FROM d JOIN cap USING (day) JOIN prev USING (day)"""

APPEND_DAILY_SNAPSHOT_SQL = f"""
SELECT ItemCode, WhsCode, OnHand, IsCommited, OnOrder, AvgPrice, ValidFor, capture_day AS RecordDate
FROM ({DAILY_LEVELS}) d
WHERE NOT EXISTS (SELECT 1 FROM yearly_history h WHERE h.ItemCode = d.ItemCode
                  AND h.WhsCode = d.WhsCode AND h.RecordDate = d.capture_day)"""

SNAPSHOT_HISTORY_RECONCILE_SQL = f"""
SELECT l.ItemCode, l.WhsCode, l.capture_day AS RecordDate, l.OnHand AS level_onhand,
       h.OnHand AS history_onhand, l.OnHand - h.OnHand AS diff
FROM ({DAILY_LEVELS}) l JOIN ({merged_history_sql()}) h
  ON h.ItemCode = l.ItemCode AND h.WhsCode = l.WhsCode AND h.RecordDate = l.capture_day
WHERE l.OnHand IS NOT NULL AND h.OnHand IS NOT NULL AND l.OnHand <> h.OnHand"""
