"""Where stock runs out, grows old or lies in the wrong warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright import schema as S
from stockwright import tables
from stockwright.functions import strip_spaces
from stockwright.operators.dedup import largest_per_key
from stockwright.operators.series import series_window
from stockwright.plans.history import history_base, with_movements
from stockwright.plans.levels import TYPED_LEVELS, capture_defaults
from stockwright.plans.readings import CLEAN_KEEP_ZERO_SQL, STANDARD, clean_readings
from stockwright.sqlparts import history_base_sql

#: Quantities below this are rounding, not stock.
LEAST = 0.001


def stockouts(history: DataFrame, use_days: int = 90) -> DataFrame:
    """Every stretch of readings without stock, and the units probably not sold during it.

    ``history`` has one row per item, warehouse and day. The use before a stock-out
    is what left the stock in the ``use_days`` up to it, per day. A series that ends
    without stock counts up to its last reading. All windows share one order, so a
    series is sorted once. Only readings where stock runs out or comes back, and the
    last one, are kept to find each end: it is the next of them.
    """
    in_order = series_window(S.SERIES_KEY)
    recent_outflow = F.expr(f"""sum(outflow) OVER (PARTITION BY {', '.join(S.SERIES_KEY)} ORDER BY RecordDate ASC NULLS FIRST
                                RANGE BETWEEN {use_days - 1} PRECEDING AND CURRENT ROW)""")
    out = F.col("OnHand") <= 0
    was_out = F.col("prev_onhand") <= 0
    turns = with_movements(history).withColumns({
        "daily_use": F.coalesce(recent_outflow, F.lit(0.0)) / use_days,
        "is_last": F.lead("RecordDate").over(in_order).isNull(),
        "begins": out & ~F.coalesce(was_out, F.lit(False)),
    }).where(F.col("begins") | (~out & was_out) | F.col("is_last"))
    starts = turns.withColumns({
        "end": F.coalesce(F.lead("RecordDate").over(in_order), F.col("RecordDate")),
        "back_in": F.lead(F.when(~out, F.col("RecordDate"))).over(in_order),
    }).where("begins")
    days = F.date_diff("end", F.col("RecordDate"))
    return starts.select(*S.SERIES_KEY, F.col("RecordDate").alias("first_out"), "back_in", days.alias("days_out"),
                         "daily_use", (F.col("daily_use") * days).alias("missed_units"))


def stockout_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock-out in the logs with its length and the sales probably missed."""
    cleaned = clean_readings(tables.stock_readings(spark, folder), replace(STANDARD, keep_zero=True))
    return stockouts(largest_per_key(cleaned.where(F.col("RecordDate").isNotNull()), S.HISTORY_KEY))


def receipts_left(base: DataFrame) -> DataFrame:
    """The receipts that each series' last stock came from, when the oldest stock leaves first.

    A rise in stock is a receipt, and so is what a series starts with. Going back from
    the last one, receipts count until they make up the last stock.
    """
    latest_first = Window.partitionBy(*S.SERIES_KEY).orderBy(F.desc("RecordDate")).rowsBetween(Window.unboundedPreceding, 0)
    received = F.when(F.col("prev_date").isNull(), F.greatest("OnHand", F.lit(0.0))).otherwise(F.col("inflow"))
    rows = with_movements(base).withColumn("received", received).withColumns({
        "last": F.first(F.struct("RecordDate", "OnHand")).over(latest_first),
        "since": F.sum("received").over(latest_first)})
    left = F.least(F.col("received"), F.col("last.OnHand") - (F.col("since") - F.col("received")))
    return rows.withColumn("remaining", left).where(F.col("remaining") >= LEAST).select(
        *S.SERIES_KEY, F.col("RecordDate").alias("receipt_date"), F.col("last.RecordDate").alias("last_date"), "remaining",
        F.date_diff("last.RecordDate", "RecordDate").alias("age_days"))


def stock_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """How long the stock on hand has been lying in each warehouse."""
    return receipts_left(history_base(tables.yearly_history(spark, folder)))


def transfers(stock: DataFrame) -> DataFrame:
    """Transfers after which each item lasts equally long in all its warehouses.

    ``stock`` has ItemCode, WhsCode, free (units) and use (units a day). Laid end to
    end in order of their warehouses, an item's spare stocks and its shortages are two
    lines of equal length; each stretch between two borders goes from one warehouse to
    one other. So the rows grow with the warehouses, not with their pairs.
    """
    item = Window.partitionBy("ItemCode")
    moving = stock.withColumns({"total_free": F.sum("free").over(item), "total_use": F.sum("use").over(item)}).where(
        "total_free > 0 and total_use > 0").withColumn("extra", F.col("free") - F.col("total_free") * F.col("use") / F.col("total_use"))
    line = Window.partitionBy("ItemCode", F.col("extra") > 0).orderBy("WhsCode")
    borders = moving.where("extra <> 0").select(
        "ItemCode", F.sum(F.abs("extra")).over(line).alias("border"),
        F.when(F.col("extra") > 0, F.col("WhsCode")).alias("giver"), F.when(F.col("extra") < 0, F.col("WhsCode")).alias("taker"))
    onwards = Window.partitionBy("ItemCode").orderBy(F.desc("border"), F.desc("giver"), F.desc("taker")).rowsBetween(Window.unboundedPreceding, 0)
    up_to = Window.partitionBy("ItemCode").orderBy("border", "giver", "taker")
    stretches = borders.select(
        "ItemCode", F.last("giver", True).over(onwards).alias("from_whs"), F.last("taker", True).over(onwards).alias("to_whs"),
        (F.col("border") - F.coalesce(F.lag("border").over(up_to), F.lit(0.0))).alias("qty"))
    known = stretches.where(F.col("from_whs").isNotNull() & F.col("to_whs").isNotNull())
    return known.groupBy("ItemCode", "from_whs", "to_whs").agg(F.sum("qty").alias("qty")).where(F.col("qty") >= LEAST)


def free_stock(levels: DataFrame) -> DataFrame:
    """Uncommitted stock at the last capture, and units used a day between captures, per item and warehouse."""
    typed = capture_defaults(levels).where(F.col("OnHand").isNotNull())
    daily = typed.groupBy(strip_spaces(F.col("ItemCode")).alias("ItemCode"), "WhsCode", F.to_date("captured_at").alias("day")).agg(
        F.max(F.struct("OnHand", "IsCommited")).alias("top"))
    in_order = Window.partitionBy("ItemCode", "WhsCode").orderBy("day")
    fall = F.greatest(F.lag("top.OnHand").over(in_order) - F.col("top.OnHand"), F.lit(0.0))
    span = F.date_diff(F.max("day"), F.min("day"))
    return daily.withColumn("fall", fall).groupBy("ItemCode", "WhsCode").agg(
        F.max_by(F.col("top.OnHand") - F.col("top.IsCommited"), "day").alias("free"),
        F.when(span > 0, F.sum("fall") / span).otherwise(0.0).alias("use"))


def transfer_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers that let each item last equally long everywhere."""
    return transfers(free_stock(tables.stock_levels(spark, folder)))


# --- check SQL (DuckDB) -----------------------------------------------------

STOCKOUT_LOSSES_SQL = f"""
WITH h AS (SELECT ItemCode, WhsCode, RecordDate AS day, max(OnHand) AS q FROM ({CLEAN_KEEP_ZERO_SQL}) c WHERE RecordDate IS NOT NULL GROUP BY ALL),
f AS (SELECT *, lag(q) OVER s AS before, greatest(lag(q) OVER s - q, 0) AS fall FROM h WINDOW s AS (PARTITION BY ItemCode, WhsCode ORDER BY day)),
o AS (SELECT ItemCode, WhsCode, day,
             (SELECT min(n.day) FROM h n WHERE n.ItemCode = f.ItemCode AND n.WhsCode = f.WhsCode AND n.day > f.day AND n.q > 0) AS back_in,
             (SELECT max(n.day) FROM h n WHERE n.ItemCode = f.ItemCode AND n.WhsCode = f.WhsCode) AS last_day,
             (SELECT coalesce(sum(n.fall), 0) / 90 FROM f n WHERE n.ItemCode = f.ItemCode AND n.WhsCode = f.WhsCode AND n.day > f.day - 90 AND n.day <= f.day) AS daily_use
      FROM f WHERE q <= 0 AND (before IS NULL OR before > 0))
SELECT ItemCode, WhsCode, day AS first_out, back_in, coalesce(back_in, last_day) - day AS days_out, daily_use,
       daily_use * (coalesce(back_in, last_day) - day) AS missed_units FROM o"""

STOCK_AGEING_SQL = f"""
WITH b AS ({history_base_sql()}),
r AS (SELECT ItemCode, WhsCode, RecordDate, OnHand,
             greatest(OnHand - coalesce(lag(OnHand) OVER (PARTITION BY ItemCode, WhsCode ORDER BY RecordDate), 0),
                      0) AS rise,
             row_number() OVER (PARTITION BY ItemCode, WhsCode ORDER BY RecordDate) AS n FROM b),
l AS (SELECT ItemCode, WhsCode, max(RecordDate) AS last_date, arg_max(OnHand, RecordDate) AS stock FROM b GROUP BY ALL),
c AS (SELECT r.*, last_date, stock, coalesce((SELECT sum(x.rise) FROM r x WHERE x.ItemCode = r.ItemCode AND x.WhsCode = r.WhsCode AND x.RecordDate > r.RecordDate), 0) AS later
      FROM r JOIN l USING (ItemCode, WhsCode) WHERE rise > 0)
SELECT ItemCode, WhsCode, RecordDate AS receipt_date, last_date, least(rise, stock - later) AS remaining, last_date - RecordDate AS age_days
FROM c WHERE least(rise, stock - later) >= {LEAST}"""

TRANSFER_PROPOSALS_SQL = f"""
WITH d AS (SELECT ItemCode, WhsCode, capture_day AS day, max(OnHand) AS stock, arg_max(IsCommited, (OnHand, IsCommited)) AS committed
           FROM ({TYPED_LEVELS}) t WHERE OnHand IS NOT NULL GROUP BY ALL),
f AS (SELECT *, greatest(lag(stock) OVER (PARTITION BY ItemCode, WhsCode ORDER BY day) - stock, 0) AS fall FROM d),
s AS (SELECT ItemCode, WhsCode, arg_max(stock - committed, day) AS free,
             CASE WHEN max(day) > min(day) THEN sum(fall) / (max(day) - min(day)) ELSE 0 END AS use FROM f GROUP BY ALL),
t AS (SELECT *, sum(free) OVER i AS all_free, sum(use) OVER i AS all_use FROM s WINDOW i AS (PARTITION BY ItemCode)),
e AS (SELECT ItemCode, WhsCode, free - all_free * use / all_use AS extra FROM t WHERE all_free > 0 AND all_use > 0),
g AS (SELECT *, sum(extra) OVER w AS high FROM e WHERE extra > 0 WINDOW w AS (PARTITION BY ItemCode ORDER BY WhsCode)),
r AS (SELECT *, sum(-extra) OVER w AS high FROM e WHERE extra < 0 WINDOW w AS (PARTITION BY ItemCode ORDER BY WhsCode))
SELECT g.ItemCode, g.WhsCode AS from_whs, r.WhsCode AS to_whs, least(g.high, r.high) - greatest(g.high - g.extra, r.high + r.extra) AS qty
FROM g JOIN r ON g.ItemCode = r.ItemCode
WHERE least(g.high, r.high) - greatest(g.high - g.extra, r.high + r.extra) >= {LEAST}"""
