"""Streaming jobs over the nightly stock captures: snapshots into the history,
and the capture-run audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from stockwright import schema as S
from stockwright.operators.dedup import top_row_per_key
from stockwright.plans.history import rows_without_key_in
from stockwright.plans.levels import audit_from_pair_days, pair_day_counts, snapshot_rows
from stockwright.sinks.parquet import read_parquet, write_partitions
from stockwright.streaming.tables import BATCH, read_partitions, replace_partitions

PAIR_DAYS = StructType([
    StructField("ItemCode", StringType()),
    StructField("WhsCode", StringType()),
    StructField("n", LongType()),
    StructField("first", TimestampNTZType()),
    StructField("last", TimestampNTZType()),
    StructField("capture_day", DateType()),
    StructField(BATCH, LongType()),
])
AUDIT = StructType([
    StructField("rows", LongType()),
    StructField("pairs", LongType()),
    StructField("repeated_pairs", LongType()),
    StructField("first_capture", TimestampNTZType()),
    StructField("last_capture", TimestampNTZType()),
    StructField("missing_pairs", LongType()),
    StructField("capture_day", DateType()),
])


def stream_nightly_snapshots(levels: DataFrame, history: DataFrame, table_path: str,
                             checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each landed capture to the snapshot rows of the history, once per key.

    A key seen again in a later batch keeps the row with the largest OnHand;
    keys the history already holds are never added. Rows are stored by
    RecordDate, so a batch rewrites only the days it captured, and compares
    them with those days of the history only.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        captured = snapshot_rows(batch).persist()
        try:
            days = [r[0] for r in captured.select("RecordDate").distinct().collect()]
            if days:
                same_days = history.filter(F.col("RecordDate").isin(days) | F.col("RecordDate").isNull())
                new = rows_without_key_in(captured, same_days)
                current = read_partitions(spark, table_path, S.HISTORY, "RecordDate", days)
                merged = top_row_per_key(current.unionByName(new), S.HISTORY_KEY, "OnHand",
                                         columns=S.HISTORY_COLUMNS)
                replace_partitions(merged, table_path, "RecordDate", days)
        finally:
            captured.unpersist()

    writer = levels.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint_path)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def snapshot_table(spark: SparkSession, table_path: str) -> DataFrame:
    return S.project_history(spark.read.schema(S.HISTORY).parquet(table_path))


def stream_capture_audit(levels: DataFrame, partials_path: str, audit_path: str,
                         checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the capture audit current as capture rows land, reruns included.

    Each batch stores its per-pair counts under its batch id (a replay replaces
    them), then recomputes the audit rows of the capture days it touched and of
    the capture days right after them, whose missing-pair counts depend on them.
    Of earlier days it reads only their one audit row each, and the counts of
    those next to the days it touched.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        audited = read_parquet(spark, audit_path, AUDIT)
        before = [] if audited is None else audited.select("capture_day").collect()
        seen = Observation("capture_days")
        # Rebalanced, a capture day takes a few files however many days a batch holds.
        partial = pair_day_counts(batch).withColumn(BATCH, F.lit(batch_id).cast("long")).hint("rebalance", "capture_day")
        (partial.observe(seen, F.collect_set("capture_day").alias("days"))
         .write.partitionBy("capture_day", BATCH).option("partitionOverwriteMode", "dynamic")
         .mode("overwrite").parquet(partials_path))
        touched = set(seen.get["days"] or [])
        # The capture days seen so far: one value per calendar day.
        calendar = sorted(touched | {r[0] for r in before})
        index = {d: i for i, d in enumerate(calendar)}
        affected = touched | {calendar[index[d] + 1] for d in touched if index[d] + 1 < len(calendar)}
        needed = affected | {calendar[index[d] - 1] for d in affected if index[d] > 0}
        audit = audit_from_pair_days(read_partitions(spark, partials_path, PAIR_DAYS, "capture_day", sorted(needed)))
        write_partitions(audit.filter(F.col("capture_day").isin(sorted(affected))), audit_path, "capture_day", affected)

    writer = levels.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint_path)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def audit_table(spark: SparkSession, audit_path: str) -> DataFrame:
    audit = spark.read.schema(AUDIT).parquet(audit_path)
    return audit.select("capture_day", "rows", "pairs", "repeated_pairs", "first_capture",
                        "last_capture", "missing_pairs")
