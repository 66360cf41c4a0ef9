"""Approximate and learned queries, checked against exact or held-out answers."""

import math
from collections import defaultdict

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from stockwright import schema as S
from stockwright import tables
from stockwright.operators.readings import usable_readings
from stockwright.plans import models as M
from stockwright.plans import reading_reports as RR
from stockwright.plans.history import history_base, with_movements
from stockwright.plans.levels import latest_levels
from stockwright.plans.readings import outlier_report


def test_change_quantiles_within_rank_error(spark, sf001):
    got = {r.WhsCode: r for r in RR.approx_change_quantiles(spark, sf001).collect()}
    exact = defaultdict(list)
    for r in outlier_report(spark, sf001).filter(F.col("abs_change").isNotNull()).collect():
        exact[r.WhsCode].append(r.abs_change)
    assert set(got) == set(exact)
    for whs, values in exact.items():
        values.sort()
        n = len(values)
        assert got[whs].n_changes == n
        for q, est in ((0.5, got[whs].q50), (0.9, got[whs].q90), (0.99, got[whs].q99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_items_within_five_percent(spark, sf001):
    got = {(r.WhsCode, r.source_year): r.est_items
           for r in RR.approx_distinct_items_by_warehouse(spark, sf001).collect()}
    exact = {(r.WhsCode, r.source_year): r.n for r in usable_readings(tables.stock_readings(spark, sf001))
             .groupBy("WhsCode", "source_year").agg(F.count_distinct("ItemCode").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_frequent_item_codes(spark, sf001):
    readings = tables.stock_readings(spark, sf001)
    n = readings.count()
    got = {r.ItemCode: r for r in RR.approx_frequent_item_codes(spark, sf001).collect()}
    true = {r.ItemCode: r["count"] for r in readings.filter(F.col("ItemCode").isNotNull())
            .groupBy("ItemCode").count().collect()}
    for code, count in true.items():
        if count >= 0.01 * n:
            assert code in got
        if count < 0.009 * n:
            assert code not in got
    for code, r in got.items():
        assert abs(r.est_rows - true[code]) <= 0.001 * n and abs(r.share - r.est_rows / n) < 1e-12


def test_forecast_rate_is_least_squares_slope(spark, sf001):
    base = history_base(tables.yearly_history(spark, sf001))
    forecast = M.outflow_forecast(base).collect()
    one = max(forecast, key=lambda r: r.readings_used)
    series = (with_movements(base.filter((F.col("ItemCode") == one.ItemCode) & (F.col("WhsCode") == one.WhsCode)))
              .orderBy("RecordDate").collect())
    days = np.array([(r.RecordDate - series[-1].RecordDate).days for r in series], dtype=float)
    cum = np.cumsum([r.outflow or 0.0 for r in series])
    keep = days > -365
    slope = np.polyfit(days[keep], cum[keep], 1)[0]
    assert abs(one.daily_outflow_rate - slope) < 1e-6 * max(1.0, abs(slope))
    assert abs(one.forecast_outflow - 120 * one.daily_outflow_rate) < 1e-9


def test_forecast_beats_no_movement_on_held_out_days(spark, sf001):
    base = history_base(tables.yearly_history(spark, sf001))
    last = base.groupBy(*S.SERIES_KEY).agg(F.max("RecordDate").alias("end"))
    dated = base.join(last, S.SERIES_KEY).withColumn("cut", F.date_sub("end", 120))
    train = dated.filter(F.col("RecordDate") <= F.col("cut")).select(base.columns)
    moved = with_movements(dated.select(*base.columns, "cut"))
    actual = (moved.filter(F.col("RecordDate") > F.col("cut")).groupBy(*S.SERIES_KEY)
              .agg(F.sum(F.coalesce("outflow", F.lit(0.0))).alias("actual")))
    pairs = M.outflow_forecast(train).join(actual, S.SERIES_KEY).collect()
    assert len(pairs) > 20
    ours = np.mean([abs(r.forecast_outflow - r.actual) for r in pairs])
    zero = np.mean([abs(r.actual) for r in pairs])
    assert ours < 0.6 * zero


def test_stockout_model_held_out_auc(spark, sf001):
    base = history_base(tables.yearly_history(spark, sf001))
    snaps = M.labelled_snapshots(base)
    cut = snaps.select(F.percentile_approx(F.date_diff("RecordDate", F.lit("1970-01-01").cast("date")), 0.7)).first()[0]
    day = F.date_diff("RecordDate", F.lit("1970-01-01").cast("date"))
    model = M.train_stockout_model(snaps.filter(day <= cut))
    held_out = snaps.filter(day > cut).withColumn("risk", model.risk())
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="risk").evaluate(held_out)
    assert auc > 0.75


def test_stockout_model_scores_every_captured_pair(spark, sf001):
    scored = M.stockout_risk_model(spark, sf001).collect()
    captured = {(r.ItemCode, r.WhsCode): r.OnHand for r in latest_levels(spark, sf001).collect()}
    assert len(scored) == len(captured) and {(r.ItemCode, r.WhsCode) for r in scored} == set(captured)
    for r in scored:
        want = captured[r.ItemCode, r.WhsCode]
        assert want is None or r.onhand == want
        assert r.onhand is None or 0 <= r.risk <= 1
        assert (r.days_of_cover is None) == (not r.avg_daily_outflow or r.onhand is None)


def test_trailing_sums_match_brute_force(spark, sf0001):
    base = history_base(tables.yearly_history(spark, sf0001))
    by_series = defaultdict(list)
    for r in M.series_features(base).collect():
        by_series[r.ItemCode, r.WhsCode].append(r)
    for series in list(by_series.values())[:40]:
        for r in series:
            for days, got in ((30, r.rate_30), (90, r.rate_90), (365, r.rate_365)):
                used = sum(o.outflow or 0.0 for o in series if 0 <= (r.RecordDate - o.RecordDate).days < days)
                assert abs(got - used / days) < 1e-6


def test_anomaly_scores_match_brute_force(spark, sf0001):
    scored = M.learned_anomaly_scores(spark, sf0001).collect()
    by_series = defaultdict(list)
    for r in scored:
        by_series[(r.source_year, r.ItemCode, r.WhsCode)].append(r)
    for rows in list(by_series.values())[:40]:
        changes = sorted(r.change for r in rows if r.change is not None)
        if not changes:
            continue
        median = changes[math.ceil(0.5 * len(changes)) - 1]
        devs = sorted(abs(c - median) for c in changes)
        mad = devs[math.ceil(0.5 * len(devs)) - 1]
        for r in rows:
            if r.change is None:
                assert r.score is None and not r.is_anomaly
            else:
                want = abs(r.change - median) / max(1.4826 * mad, 1.0)
                assert abs(r.score - want) < 1e-9 and r.is_anomaly == (want > 3.5)
