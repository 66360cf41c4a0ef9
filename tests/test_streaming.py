"""Streams end equal to their batch forms, across late data, replays and restarts."""

import datetime as dt
from pathlib import Path

import pytest
from helpers import readings_df
from oracle import normalised
from pyspark.sql import functions as F

from stockwright import schema as S
from stockwright.plans.levels import capture_audit, snapshot_rows
from stockwright.plans.history import rows_without_key_in
from stockwright.plans.readings import clean_readings, clean_usable, outlier_rows
from stockwright.streaming import levels as SL
from stockwright.streaming import readings as SR
from stockwright.streaming import totals as ST


def rows(df):
    return normalised(tuple(r) for r in df.collect())


def T(day, hour=23):
    return dt.datetime(2020, 1, 1, hour) + dt.timedelta(days=day)


# A series whose spike on day 3 is only followed by its real neighbour later:
# the reading for day 2 arrives late, after day 3 was published.
LOG = [
    [("K", "W", "100", "2020-Jan-01", 2020, T(0)), ("K", "W", "5000", "2020-Jan-04", 2020, T(3)),
     ("K", "W 1", "7", "2020-Jan-04", 2020, T(3))],
    [("K", "W", "110", "2020-Jan-05", 2020, T(4)), ("K", "W", "4990", "2020-Jan-03", 2020, T(4))],
    [("K", "W", "105", "2020-Jan-02", 2020, T(9)), ("K", "W", "120", "2020-Jan-05", 2020, T(9)),
     ("K", "W", "9", "2019-Oct-01", 2020, T(9))],
]


def _land(spark, chunks, folder):
    for chunk in chunks:
        readings_df(spark, chunk).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, root, start, chunks, schema=S.STOCK_READINGS, land=None):
    land = land or (lambda cs: _land(spark, cs, f"{root}/landing"))
    for part in (chunks[:1], chunks[1:]):           # stop after the first file, then restart
        land(part)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
        start(stream).awaitTermination()


def test_stream_clean_readings_revises_late_keys(spark, scratch_dir):
    root = scratch_dir
    _run(spark, root, lambda s: SR.stream_clean_readings(
        s, f"{root}/store", f"{root}/history", f"{root}/ck", n_buckets=4), LOG)
    everything = readings_df(spark, [r for chunk in LOG for r in chunk])
    assert rows(SR.cleaned_history(spark, f"{root}/history")) == rows(clean_readings(everything))


def test_stream_alerts_withdrawn_by_late_reading(spark, scratch_dir):
    root = scratch_dir
    _run(spark, root, lambda s: SR.stream_outlier_alerts(
        s, f"{root}/store", f"{root}/alerts", f"{root}/ck", n_buckets=4), LOG)
    everything = readings_df(spark, [r for chunk in LOG for r in chunk])
    want = clean_readings(everything, details=True).filter("is_outlier")
    assert rows(SR.alert_table(spark, f"{root}/alerts").select(*want.columns)) == rows(want)


def test_stream_replay_of_a_batch_changes_nothing(spark, scratch_dir):
    root = scratch_dir
    _land(spark, LOG, f"{root}/landing")
    batch = spark.read.schema(S.STOCK_READINGS).parquet(f"{root}/landing")
    run = SR._series_upsert(f"{root}/store", f"{root}/history", clean_usable, 4)
    run(batch, 0)
    first = rows(SR.cleaned_history(spark, f"{root}/history"))
    run(batch, 0)
    assert rows(SR.cleaned_history(spark, f"{root}/history")) == first


def test_stream_batch_leaves_other_years_files(spark, scratch_dir):
    run = SR._series_upsert(f"{scratch_dir}/store", f"{scratch_dir}/history", clean_usable, 4)
    old, new = [("K", "W", "5", "2020-Jan-01", 2020, T(0))], [("K", "W", "6", "2021-Jan-01", 2021, T(366))]

    def files():
        return {str(f) for f in Path(scratch_dir).rglob("*.parquet")}

    run(readings_df(spark, old), 0)
    before = files()
    run(readings_df(spark, new), 1)
    assert before and before < files()
    assert rows(SR.cleaned_history(spark, f"{scratch_dir}/history")) == rows(clean_readings(readings_df(spark, old + new)))


@pytest.mark.parametrize("compute", [clean_usable, outlier_rows])
def test_stream_batch_adds_to_the_store_and_keeps_its_files(spark, scratch_dir, compute):
    run = SR._series_upsert(f"{scratch_dir}/store", f"{scratch_dir}/table", compute, 4)

    def stored():
        return {str(f) for f in Path(scratch_dir, "store").rglob("*.parquet")}

    run(readings_df(spark, LOG[0]), 0)
    before = stored()
    run(readings_df(spark, LOG[1]), 1)
    assert before and before < stored()


def test_stream_batch_stores_readings_as_they_are_and_reduces_them_once(spark, scratch_dir):
    run = SR._series_upsert(f"{scratch_dir}/store", f"{scratch_dir}/history", clean_usable, 4)
    batch = readings_df(spark, [("K", "W", q, "2020-Jan-01", 2020, T(0)) for q in ("5", "7", "7", "DC")])
    run(batch, 0)
    assert sorted(r.OnHand for r in spark.read.parquet(f"{scratch_dir}/store").collect()) == [5.0, 7.0, 7.0]
    assert [r.OnHand for r in SR.cleaned_history(spark, f"{scratch_dir}/history").collect()] == [7.0]


def test_stream_daily_totals_ignore_too_late(spark, scratch_dir):
    root = scratch_dir
    chunks = LOG + [[("K2", "W", "50", "2020-Jan-02", 2020, T(80))]]
    _run(spark, root, lambda s: ST.stream_daily_warehouse_totals(s, f"{root}/totals", f"{root}/ck"), chunks)
    everything = readings_df(spark, [r for chunk in chunks for r in chunk])
    got = ST.totals_table(spark, f"{root}/totals")
    assert rows(got) == rows(ST.daily_warehouse_totals(everything))
    assert got.filter(F.col("RecordDate") == dt.date(2020, 1, 2)).first().n_items == 1


LEVELS = [
    [("A", "W", "5", "0", "0", "1.5", "Y", T(0)), ("B", "W", "7", None, None, None, None, T(0))],
    [("A", "W", "6", "0", "0", "1.5", "Y", T(1)), ("A", "W", "9", "0", "0", "1.5", "Y", T(1, 8) + dt.timedelta(days=-1) + dt.timedelta(hours=10))],
    [("B", "W", "8", "0", "0", "1", "Y", T(2)), ("A ", "W", "n/a", "0", "0", "1", "Y", T(2))],
]


def _land_levels(spark, chunks, folder):
    for chunk in chunks:
        spark.createDataFrame(chunk, S.STOCK_LEVELS).coalesce(1).write.mode("append").parquet(folder)


def test_stream_snapshots_and_audit(spark, scratch_dir):
    root = scratch_dir
    history = spark.createDataFrame([("B", "W", 1.0, 0.0, 0.0, 0.0, "Y", T(2).date())], S.HISTORY)
    def land(cs):
        _land_levels(spark, cs, f"{root}/landing")
    _run(spark, root, lambda s: SL.stream_nightly_snapshots(s, history, f"{root}/snap", f"{root}/ck1"),
         LEVELS, S.STOCK_LEVELS, land)
    everything = spark.createDataFrame([r for c in LEVELS for r in c], S.STOCK_LEVELS)
    want = rows_without_key_in(snapshot_rows(everything), history)
    assert rows(SL.snapshot_table(spark, f"{root}/snap")) == rows(want)
    stream = spark.readStream.schema(S.STOCK_LEVELS).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
    SL.stream_capture_audit(stream, f"{root}/partials", f"{root}/audit", f"{root}/ck2").awaitTermination()
    assert rows(SL.audit_table(spark, f"{root}/audit")) == rows(capture_audit(everything))


def test_state_of_a_day_goes_after_sixty_days(spark, scratch_dir):
    root = scratch_dir
    first, late = ("K", "W", "5", "2020-Jan-01", 2020, T(0)), ("K", "W", "9", "2020-Jan-01", 2020, T(59))
    chunks = [[first], [late, ("K", "W", "6", "2020-Feb-29", 2020, T(59))], [("K", "W", "7", "2020-Mar-03", 2020, T(62))], [("K2", "W", "1", "2020-Jan-01", 2020, T(60))]]
    _run(spark, root, lambda s: ST.stream_daily_warehouse_totals(s, f"{root}/totals", f"{root}/ck"), chunks)
    state = spark.read.format("statestore").option("stateVarName", "items").load(f"{root}/ck")
    assert {r.key.RecordDate for r in state.select("key").collect()} == {dt.date(2020, 2, 29), dt.date(2020, 3, 3)}
    totals = {r.RecordDate: (r.total_onhand, r.n_items) for r in ST.totals_table(spark, f"{root}/totals").collect()}
    assert totals == {dt.date(2020, 1, 1): (9.0, 1), dt.date(2020, 2, 29): (6.0, 1), dt.date(2020, 3, 3): (7.0, 1)}


def test_snapshots_compare_only_the_captured_days(spark, scratch_dir, monkeypatch):
    compared = []

    def spy(rows, target):
        compared.append({r[0] for r in target.select("RecordDate").collect()})
        return rows_without_key_in(rows, target)

    monkeypatch.setattr(SL, "rows_without_key_in", spy)
    history = spark.createDataFrame([("B", "W", 1.0, 0.0, 0.0, 0.0, "Y", T(d).date()) for d in (-9, 0, 9)], S.HISTORY)
    _land_levels(spark, LEVELS[:1], f"{scratch_dir}/landing")
    stream = spark.readStream.schema(S.STOCK_LEVELS).parquet(f"{scratch_dir}/landing")
    SL.stream_nightly_snapshots(stream, history, f"{scratch_dir}/snap", f"{scratch_dir}/ck").awaitTermination()
    assert compared == [{T(0).date()}]
    assert [r.ItemCode for r in SL.snapshot_table(spark, f"{scratch_dir}/snap").collect()] == ["A"]


def test_audit_keeps_one_file_for_a_day_and_batch(spark, scratch_dir):
    root = scratch_dir
    def night(day, items):
        return [(f"I{i}", "W", "1", "0", "0", "1", "Y", T(day)) for i in items]
    # A night between two earlier ones, and a rerun, land after them.
    chunks = [night(0, range(30)) + night(4, range(20)), night(2, range(10, 40)), night(4, range(15, 25)) + night(5, range(5))]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")    # as with tables too large for their partitions to be merged
    try:
        for k in range(len(chunks)):
            _land_levels(spark, chunks[k:k + 1], f"{root}/landing")
            stream = spark.readStream.schema(S.STOCK_LEVELS).parquet(f"{root}/landing")
            SL.stream_capture_audit(stream, f"{root}/partials", f"{root}/audit", f"{root}/ck").awaitTermination()
    finally:
        spark.conf.unset(merging)
    everything = spark.createDataFrame([r for c in chunks for r in c], S.STOCK_LEVELS)
    assert rows(SL.audit_table(spark, f"{root}/audit")) == rows(capture_audit(everything))
    files = spark.read.parquet(f"{root}/partials").inputFiles()
    assert len(files) == len({f.rsplit("/", 1)[0] for f in files}) == 5
