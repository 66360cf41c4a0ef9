"""Sales and stock side by side, for dashboards that warn of items going out of stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.plans.history import history_base, month_end


def monthly_trend(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Units sold and stock left of each item in each month with sales or stock.

    ``sales`` has ItemCode, day and units; each of its rows counts. The stock is the
    sum over the warehouses that recorded the item in the month, by their last
    reading of it: null in a month without readings, when units_sold still tells what
    went out. Sales without an item, day or quantity are left out. Both sides are
    summed before they meet in one aggregation, so a busy item costs no more than
    its months.
    """
    stock = month_end(history_base(history)).select("ItemCode", "month", F.lit(0.0).alias("units"), F.col("OnHand").alias("stock"))
    known = sales.where(F.col("ItemCode").isNotNull() & F.col("day").isNotNull() & F.col("units").isNotNull())
    sold = known.select("ItemCode", F.trunc("day", "month").alias("month"), F.col("units").cast("double"), F.lit(None).cast("double"))
    return stock.union(sold).groupBy("ItemCode", "month").agg(F.sum("units").alias("units_sold"), F.sum("stock").alias("month_end_onhand"))
