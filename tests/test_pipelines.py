"""Jobs that write: yearly outputs, staging, merge, restarts, quarantine and JDBC."""

import datetime as dt
import uuid
from pathlib import Path

from helpers import readings_df, sheet_df
from oracle import normalised
from pyspark.sql import functions as F

from stockwright import schema as S
from stockwright import tables
from stockwright.plans import pipelines as P
from stockwright.plans.history import merge_yearly, upsert_year
from stockwright.plans.levels import append_daily_snapshot, snapshot_rows
from stockwright.plans.readings import clean_readings
from stockwright.sinks import jdbc

D = dt.date


def rows(df):
    return normalised(tuple(r) for r in df.collect())


def test_write_by_year_replaces_only_years_present(spark, scratch_dir):
    out = f"{scratch_dir}/history"
    first = readings_df(spark, [("K", "W", "5", "2020-Jan-01", 2020), ("K", "W", "6", "2021-Jan-01", 2021)])
    assert P.run_clean_stock_readings(first, out) == {2020: 1, 2021: 1}
    again = readings_df(spark, [("K", "W", "7", "2021-Jan-02", 2021), ("K", "W", "8", "2021-Jan-03", 2021)])
    assert P.run_clean_stock_readings(again, out) == {2021: 2}
    stored = spark.read.parquet(out)
    assert sorted((r.source_year, r.OnHand) for r in stored.collect()) == [(2020, 5.0), (2021, 7.0), (2021, 8.0)]


def test_empty_workbook_year_still_replaces_that_year(spark, scratch_dir):
    out, stage = f"{scratch_dir}/history", f"{scratch_dir}/stage"
    good = sheet_df(spark, [["Item", "A", "Date"], ["K", "5", "2020-Jan-01"]])
    assert P.run_clean_year_workbooks(good, stage, out).rows_per_year == {2020: 1}
    no_blocks = sheet_df(spark, [["Item", "A", "Notes"], ["K", "5", "x"]])
    run = P.run_clean_year_workbooks(no_blocks, f"{scratch_dir}/stage2", out)
    assert run.rows_per_year == {2020: 0}
    assert run.unusable == ["/books/2020.xlsx"]
    assert spark.read.parquet(out).count() == 0
    staged = spark.read.parquet(stage)
    assert staged.schema == S.SHEET_ROWS


def test_merge_pipeline(spark, scratch_dir, sf0001):
    assert P.run_merge_history(spark, f"{scratch_dir}/missing", f"{scratch_dir}/merged") is None
    yearly = f"{scratch_dir}/yearly"
    tables.yearly_history(spark, sf0001).write.partitionBy("source_year").parquet(yearly)
    n = P.run_merge_history(spark, yearly, f"{scratch_dir}/merged")
    merged = spark.read.parquet(f"{scratch_dir}/merged")
    assert n == merged.count() == merged.select(*S.HISTORY_KEY).distinct().count()
    remerged = merge_yearly(merged.withColumn("source_year", F.lit(0)))
    assert rows(remerged.select(*S.HISTORY_COLUMNS)) == rows(merged.select(*S.HISTORY_COLUMNS))


def test_quarantine_law(spark, scratch_dir, sf0001):
    readings = tables.stock_readings(spark, sf0001)
    counts, n_rejected = P.run_clean_with_quarantine(
        readings, f"{scratch_dir}/history", f"{scratch_dir}/quarantine")
    usable = readings.count() - n_rejected
    from stockwright.operators.readings import usable_readings
    assert usable == usable_readings(readings).count()
    assert sum(counts.values()) == clean_readings(readings).count()


def test_history_report(spark, sf0001):
    history = tables.yearly_history(spark, sf0001)
    report = P.history_report(history)
    statuses = {r.column: r.status for r in report.schema.collect()}
    assert statuses["source_year"] == "unexpected" and statuses["OnHand"] == "ok"
    sample = report.sample.collect()
    assert len(sample) == 10
    assert [tuple(r[k] for k in S.HISTORY_KEY) for r in sample] == sorted(
        (tuple(r[k] for k in S.HISTORY_KEY) for r in sample), key=lambda t: tuple((x is not None, x) for x in t))


def _derby():
    return f"jdbc:derby:memory:stock{uuid.uuid4().hex[:8]};create=true"


DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_jdbc_append_twice_doubles(spark, sf0001):
    url = _derby()
    history = tables.yearly_history(spark, sf0001).limit(50)
    assert jdbc.publish_history(history, url, "STOCK_HISTORY", driver=DERBY) == 50
    jdbc.publish_history(history, url, "STOCK_HISTORY", driver=DERBY)
    back = jdbc.read_table(spark, url, "STOCK_HISTORY", driver=DERBY)
    assert back.count() == 100
    assert rows(back.select(*S.HISTORY_COLUMNS)) == rows(
        S.project_history(history).unionAll(S.project_history(history)))


def test_jdbc_skip_existing(spark):
    url = _derby()
    hist = [("K", "W", 1.0, 0.0, 0.0, 0.0, "Y", D(2020, 1, 1)), ("K", "W", 2.0, 0.0, 0.0, 0.0, "Y", None)]
    jdbc.publish_history(spark.createDataFrame(hist, S.HISTORY), url, "T", driver=DERBY)
    new = hist + [("K", "W", 3.0, 0.0, 0.0, 0.0, "Y", D(2020, 1, 2))] * 2
    df = spark.createDataFrame(new, S.HISTORY)
    assert jdbc.append_new_keys(df, url, "T", driver=DERBY) == 2
    assert jdbc.append_new_keys(df, url, "T", driver=DERBY) == 0
    assert jdbc.read_table(spark, url, "T", driver=DERBY).count() == 4


def test_upsert_equals_full_merge(spark, sf0001):
    history = tables.yearly_history(spark, sf0001)
    full = merge_yearly(history)
    for year in [r[0] for r in history.select("source_year").distinct().collect()]:
        others = history.filter(F.col("source_year") != year)
        new = history.filter(F.col("source_year") == year)
        old = new.withColumn("OnHand", F.col("OnHand") * 2)
        before = merge_yearly(others.unionByName(old))
        after = upsert_year(before, others, new, old)
        assert rows(after) == rows(full.select(*S.HISTORY_COLUMNS))
        assert rows(upsert_year(after, others, new, new)) == rows(after)


def test_replacing_a_year_rewrites_only_its_record_years(spark, scratch_dir):
    def year(number, *readings):
        return spark.createDataFrame([(i, "W", q, 0.0, 0.0, 0.0, "Y", d, number) for i, q, d in readings], S.YEARLY_HISTORY)

    yearly, merged = f"{scratch_dir}/yearly", f"{scratch_dir}/merged"
    first = year(2019, ("A", 1.0, D(2019, 5, 1)), ("A", 7.0, D(2020, 1, 2)), ("B", 3.0, None))
    old = year(2020, ("A", 9.0, D(2020, 1, 2)), ("C", 4.0, D(2020, 2, 1)), ("D", 4.0, D(2021, 1, 1)))
    P.write_by_year(first.unionByName(old), yearly)
    P.run_merge_history(spark, yearly, merged)
    untouched = {str(f) for y in (0, 2019) for f in Path(merged, f"record_year={y}").glob("*.parquet")}
    new = year(2020, ("A", 5.0, D(2020, 1, 2)), ("C", 6.0, D(2020, 2, 1)))
    want = rows(S.project_history(merge_yearly(first.unionByName(new))))
    for touched in ([2020, 2021], [2020]):      # the second run changes nothing
        assert P.run_replace_year(new, 2020, yearly, merged) == touched
        assert rows(S.project_history(spark.read.parquet(merged))) == want
    assert len(untouched) == 2 and all(Path(f).exists() for f in untouched)


def test_snapshot_rerun_adds_nothing(spark, sf0001):
    new_rows = append_daily_snapshot(spark, sf0001)
    assert new_rows.count() > 0
    history = tables.yearly_history(spark, sf0001)
    appended = history.unionByName(new_rows.withColumn("source_year", F.lit(9999)))
    from stockwright.plans.history import rows_without_key_in
    again = rows_without_key_in(snapshot_rows(tables.stock_levels(spark, sf0001)), appended)
    assert again.count() == 0


def test_validate_and_publish_from_paths(spark, scratch_dir, sf0001):
    path = f"{scratch_dir}/history"
    S.project_history(merge_yearly(tables.yearly_history(spark, sf0001))).write.parquet(path)
    report = P.run_validate_history(spark, path)
    n = report.metrics.first().row_count
    url = _derby()
    assert P.run_publish_history(spark, path, url, "H", driver=DERBY) == n
    assert P.run_publish_history(spark, path, url, "H", skip_existing=True, driver=DERBY) == 0
    assert jdbc.read_table(spark, url, "H", driver=DERBY).count() == n
