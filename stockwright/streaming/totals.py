"""Running daily stock totals per warehouse from the log stream.

Each warehouse and day is a key of Spark's own streaming state, which holds the
largest quantity of each of its items. A reading counts
when it was logged at most ``max_days_late`` days after its day; once the newest
log is that far past a day, a timer drops the day's state and its total is final.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from stockwright import schema as S
from stockwright.operators.dedup import largest_per_key
from stockwright.operators.readings import usable_readings

# Executors need not have this package installed: functions here are shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOTALS = StructType([
    StructField("WhsCode", StringType()),
    StructField("RecordDate", DateType()),
    StructField("total_onhand", DoubleType()),
    StructField("n_items", LongType()),
])
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def accepted_readings(readings: DataFrame, max_days_late: int = 60) -> DataFrame:
    """Usable dated readings logged at most ``max_days_late`` days after their day."""
    usable = usable_readings(readings).filter(F.col("RecordDate").isNotNull())
    late = F.date_diff(F.to_date("captured_at"), F.col("RecordDate"))
    return usable.filter(late <= max_days_late).select(
        "WhsCode", "RecordDate", "ItemCode", "OnHand", "captured_at")


def daily_warehouse_totals(readings: DataFrame, max_days_late: int = 60) -> DataFrame:
    """Batch form: per (warehouse, day) the sum over items of each item's largest quantity."""
    items = largest_per_key(accepted_readings(readings, max_days_late), S.HISTORY_KEY)
    return items.groupBy("WhsCode", "RecordDate").agg(
        F.sum("OnHand").alias("total_onhand"), F.count(F.lit(1)).alias("n_items"))


class DayTotals(StatefulProcessor):
    """Keeps the largest quantity of each item of one warehouse and day, and tells the total whenever it changes.

    One value holds them all, about 30 bytes for each item: a day costs one read and
    one write in each batch that touches it. Its readings come as tables, so their
    largest quantities are found without a Python object for each reading.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.items = handle.getValueState("items", "quantities map<string,double>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last = end_of_day(key[1])
        if last <= timerValues.getCurrentWatermarkInMs():
            return      # the day is final and its state gone
        stored = self.items.get()
        before = dict(stored[0]) if stored else {}
        quantities = before.copy()
        for part in rows:
            part = part.sort_values("OnHand")   # of an item's readings the largest comes last
            for item, quantity in dict(zip(part["ItemCode"], part["OnHand"].tolist())).items():
                quantities[item] = max(quantity, quantities.get(item, quantity))
        if stored is None:
            self.handle.registerTimer(last)
        if quantities != before:
            self.items.update((quantities,))
            yield pd.DataFrame({"WhsCode": [key[0]], "RecordDate": [key[1]], "total_onhand": [sum(quantities.values())],
                                "n_items": [len(quantities)]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.items.clear()
        return iter(())


def end_of_day(day) -> int:
    """Milliseconds from 1970 to the end of a day."""
    return (day.toordinal() + 1 - 719163) * 86_400_000


def stream_daily_warehouse_totals(readings: DataFrame, table_path: str, checkpoint_path: str,
                                  max_days_late: int = 60, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-warehouse daily totals current; :func:`totals_table` reads them.

    Log files may land in any order within ``max_days_late`` days. The state is kept
    in RocksDB and saved with the checkpoint, so a restart goes on where the stream
    stopped; every batch appends only the totals that changed, exactly once.
    """
    spark = readings.sparkSession
    logged = accepted_readings(readings, max_days_late).withColumn("captured_at", F.col("captured_at").cast("timestamp"))
    totals = (logged.withWatermark("captured_at", f"{max_days_late} days").groupBy("WhsCode", "RecordDate")
              .transformWithStateInPandas(DayTotals(), TOTALS, "Append", "EventTime"))
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)    # a query keeps the settings it was started with
    try:
        writer = totals.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
        return writer.trigger(**(trigger or {"availableNow": True})).start(table_path)
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def totals_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest total of each warehouse and day.

    A day only gains items, and an item's quantity only grows: of two totals the one
    with more items, then the larger one, is the later.
    """
    latest = F.max(F.struct("n_items", "total_onhand")).alias("latest")
    stored = spark.read.schema(TOTALS).parquet(table_path)
    return stored.groupBy("WhsCode", "RecordDate").agg(latest).select(
        "WhsCode", "RecordDate", "latest.total_onhand", "latest.n_items")
