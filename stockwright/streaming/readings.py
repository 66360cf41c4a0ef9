"""Streaming cleaning of the daily logs, and jump alerts kept right under late data.

Late readings change the order of a series, so a batch recomputes the series it
touches from all their readings. Each batch adds its usable readings to a store
without a shuffle; the largest quantity of each item, warehouse and day is found
once, when its series is recomputed. Store and result are partitioned alike, by
year and series bucket, and the store by batch within them. A batch reads and
rewrites only the partitions it has readings for; a replayed batch replaces what
it added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from stockwright import schema as S
from stockwright.operators.readings import usable_readings
from stockwright.plans.readings import STANDARD, CleaningOptions, clean_usable, outlier_rows
from stockwright.sinks.parquet import write_partitions
from stockwright.streaming.tables import BATCH, BUCKET, DEFAULT_BUCKETS, read_partitions, year_bucket

USABLE = StructType([
    StructField("source_year", IntegerType()),
    StructField("ItemCode", S.HISTORY["ItemCode"].dataType),
    StructField("WhsCode", S.HISTORY["WhsCode"].dataType),
    StructField("RecordDate", S.HISTORY["RecordDate"].dataType),
    StructField("OnHand", S.HISTORY["OnHand"].dataType),
    StructField(BUCKET, IntegerType()),
    StructField(BATCH, LongType()),
])


def _series_upsert(store_path: str, table_path: str, compute: Callable[[DataFrame], DataFrame],
                   n_buckets: int):
    bucket = year_bucket("source_year", S.SERIES_KEY, n_buckets)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = usable_readings(batch).select(*S.YEAR_HISTORY_KEY, "OnHand").withColumns(
            {BUCKET: bucket, BATCH: F.lit(batch_id).cast("long")})
        seen = Observation("buckets")
        (fresh.observe(seen, F.collect_set(BUCKET).alias("buckets")).write.partitionBy(BUCKET, BATCH)
         .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(store_path))
        buckets = sorted(seen.get["buckets"] or [])
        if buckets:
            usable = read_partitions(spark, store_path, USABLE, BUCKET, buckets)
            write_partitions(compute(usable).withColumn(BUCKET, bucket), table_path, BUCKET, buckets)

    return run_batch


def _with_bucket(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(BUCKET, IntegerType())])


CLEAN_TABLE = _with_bucket(S.YEARLY_HISTORY)
ALERT_TABLE = _with_bucket(StructType([
    StructField("source_year", IntegerType()),
    StructField("ItemCode", S.HISTORY["ItemCode"].dataType),
    StructField("WhsCode", S.HISTORY["WhsCode"].dataType),
    StructField("RecordDate", S.HISTORY["RecordDate"].dataType),
    StructField("value", S.HISTORY["OnHand"].dataType),
    StructField("prev_value", S.HISTORY["OnHand"].dataType),
    StructField("abs_change", S.HISTORY["OnHand"].dataType),
    StructField("rel_change", S.HISTORY["OnHand"].dataType),
    StructField("is_outlier", BooleanType()),
    StructField("repaired", S.HISTORY["OnHand"].dataType),
]))


def stream_clean_readings(readings: DataFrame, store_path: str, table_path: str,
                          checkpoint_path: str, options: CleaningOptions = STANDARD,
                          n_buckets: int = DEFAULT_BUCKETS, trigger: dict | None = None
                          ) -> StreamingQuery:
    """Keep the cleaned history at ``table_path`` current as log readings arrive.

    ``readings`` is a streaming DataFrame of raw log readings. After every
    batch the table equals the batch cleaning over all readings seen so far.
    """
    run = _series_upsert(store_path, table_path,
                         lambda usable: clean_usable(usable, options), n_buckets)
    writer = readings.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_path)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_outlier_alerts(readings: DataFrame, store_path: str, table_path: str,
                          checkpoint_path: str, options: CleaningOptions = STANDARD,
                          n_buckets: int = DEFAULT_BUCKETS, trigger: dict | None = None
                          ) -> StreamingQuery:
    """Keep the table of jump alerts current; a late reading withdraws or adds alerts."""
    run = _series_upsert(store_path, table_path,
                         lambda usable: outlier_rows(usable, options), n_buckets)
    writer = readings.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_path)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def cleaned_history(spark, table_path: str) -> DataFrame:
    """The history maintained by :func:`stream_clean_readings`."""
    return spark.read.schema(CLEAN_TABLE).parquet(table_path).drop(BUCKET)


def alert_table(spark, table_path: str) -> DataFrame:
    """The alerts maintained by :func:`stream_outlier_alerts`."""
    return spark.read.schema(ALERT_TABLE).parquet(table_path).drop(BUCKET)
