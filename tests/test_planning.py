"""Small cases of stock-outs, ageing stock and transfers, and the laws they keep."""

import datetime as dt

import pytest

from stockwright import tables
from stockwright.operators.dedup import spread_by_key
from stockwright.plans.history import history_base
from stockwright.plans.planning import free_stock, receipts_left, stockouts, transfers

HISTORY = "ItemCode string, WhsCode string, RecordDate date, OnHand double"


def day(n):
    return dt.date(2023, 1, 1) + dt.timedelta(n)


def series(spark, *values, item="K"):
    return spark.createDataFrame([(item, "W", day(n), q) for n, q in values], HISTORY)


def test_stockouts(spark):
    found = stockouts(series(spark, (0, 100.0), (50, 10.0), (100, 0.0), (103, -1.0), (110, 5.0), (120, 0.0))).orderBy("first_out").collect()
    assert [tuple(r)[2:5] for r in found] == [(day(100), day(110), 10), (day(120), None, 0)]
    assert found[0].daily_use == pytest.approx((90 + 10) / 90) and found[0].missed_units == pytest.approx(1000 / 90)
    assert found[1].daily_use == pytest.approx((90 + 10 + 1 + 5) / 90)
    only = stockouts(series(spark, (0, 0.0), (9, 0.0))).collect()
    assert [tuple(r)[2:] for r in only] == [(day(0), None, 9, 0.0, 0.0)]


def test_oldest_stock_leaves_first(spark):
    found = receipts_left(series(spark, (0, 10.0), (1, 4.0), (2, 9.0), (3, 12.0), (9, 7.0))).orderBy("receipt_date").collect()
    assert [(r.receipt_date, r.remaining, r.age_days) for r in found] == [(day(2), 4.0, 7), (day(3), 3.0, 6)]
    assert receipts_left(series(spark, (0, 10.0), (1, 0.0))).count() == 0


def test_remaining_receipts_add_up(spark, sf001):
    base = history_base(tables.yearly_history(spark, sf001))
    left = receipts_left(base).groupBy("ItemCode", "WhsCode").agg({"remaining": "sum"})
    last = base.groupBy("ItemCode", "WhsCode").agg({"RecordDate": "max"}).withColumnRenamed("max(RecordDate)", "RecordDate").join(base, ["ItemCode", "WhsCode", "RecordDate"])
    both = last.where("OnHand > 0").join(left, ["ItemCode", "WhsCode"], "left").toPandas()
    assert len(both) > 100 and (both["sum(remaining)"] - both.OnHand).abs().max() < 0.01


def test_transfers_let_stock_last_equally_long(spark, sf0001):
    stock = free_stock(tables.stock_levels(spark, sf0001)).toPandas()
    moved = transfers(spark.createDataFrame(stock)).toPandas()
    after = stock.set_index(["ItemCode", "WhsCode"]).free
    after = after.sub(moved.groupby(["ItemCode", "from_whs"]).qty.sum().rename_axis(after.index.names), fill_value=0)
    after = after.add(moved.groupby(["ItemCode", "to_whs"]).qty.sum().rename_axis(after.index.names), fill_value=0)
    use = stock.set_index(["ItemCode", "WhsCode"]).use
    totals = stock.groupby("ItemCode")[["free", "use"]].sum()
    wanted = totals.free / totals.use
    checked = 0
    for (item, whs), units in after.items():
        if totals.free[item] > 0 and totals.use[item] > 0:
            assert units == pytest.approx(wanted[item] * use[item, whs], abs=0.01)
            checked += 1
    assert checked > 50 and len(moved) > 20


def test_stockouts_sort_each_series_once(spark):
    plan = stockouts(series(spark, (0, 0.0)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_rows_are_spread_by_their_number(spark):
    assert spread_by_key(spark.range(3), ["id"], 50_000_000).rdd.getNumPartitions() == 50
