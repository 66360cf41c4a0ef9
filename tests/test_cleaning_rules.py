"""The cleaning rules, one by one, on small hand-made inputs."""

import datetime as dt

import pytest
from helpers import readings_df, series_of
from pyspark.sql import functions as F

from stockwright import schema as S
from stockwright.functions import parse_month_name_date, reformat_as_iso, warehouse_code
from stockwright.operators import readings as R
from stockwright.operators.dedup import largest_per_key, top_row_per_key
from stockwright.operators.series import repair_against_accepted, repair_jumps
from stockwright.plans.history import merge_yearly
from stockwright.plans.levels import coerce_measures
from stockwright.plans.readings import STANDARD, CleaningOptions, clean_readings

D = dt.date

# The worked example sheet: blank header, a numeric header, a trailing notes
# column, a repeated item, a row without a code and a later row's stray date.
GOLDEN = [
    ["Item", "A", "B", "", "Date", "A", "B", "7", "Date", "A", "B", "Date", "Notes"],
    ["K 1", "100", "DC", "x", "2020-Jan-06", "5000", "0", "9", "2020-Jan-07", "110", "8", "2020-Jan-08", "hi"],
    ["K2", "10", "1 200", "", "", "60", "tbc", "", "", "361", "700", "", ""],
    ["K1", "999", "999", "", "", "999", "999", "", "", "999", "999", "", ""],
    ["", "5", "5", "", "", "5", "5", "", "", "5", "5", "", ""],
    ["K3", "-2", "4", "", "2021-Mar-01", "9", "4", "", "", "", "505", "", ""],
]
GOLDEN_RESULT = {
    ("K1", "A", D(2020, 1, 6)): 100.0, ("K1", "A", D(2020, 1, 7)): 100.0,
    ("K1", "A", D(2020, 1, 8)): 5000.0, ("K1", "B", D(2020, 1, 8)): 8.0,
    ("K2", "A", D(2020, 1, 6)): 10.0, ("K2", "A", D(2020, 1, 7)): 60.0,
    ("K2", "A", D(2020, 1, 8)): 60.0, ("K2", "B", D(2020, 1, 6)): 1200.0,
    ("K2", "B", D(2020, 1, 8)): 700.0, ("K3", "A", D(2020, 1, 6)): -2.0,
    ("K3", "A", D(2020, 1, 7)): -2.0, ("K3", "B", D(2020, 1, 6)): 4.0,
    ("K3", "B", D(2020, 1, 7)): 4.0, ("K3", "B", D(2020, 1, 8)): 4.0,
}


def test_coerce_measures_keeps_rows(spark):
    df = spark.createDataFrame([("a", "w", v, v, v, v, "Y", None) for v in ["12", "1.5", "abc", None]],
                               S.STOCK_LEVELS)
    assert series_of(coerce_measures(df).withColumn("k", F.monotonically_increasing_id()),
                     order="k") == [12.0, 1.5, None, None]


def test_quantity_rules(spark):
    qty = ["DC", "dc", "0", "-0.0", "1,200", "-3", "1e3", "5d", "NaN", "1_000", "DC "]
    df = readings_df(spark, [("K", "W", q, "2020-Jan-05") for q in qty])
    assert sorted(r.OnHand for r in R.usable_readings(df).collect()) == [-3.0, 1000.0]
    reasons = {r.OnHand: r.reason for r in R.rejected_readings(df).collect()}
    assert reasons["DC"] == "invalid" and reasons["DC "] == "invalid"
    assert reasons["dc"] == "not_numeric" and reasons["-0.0"] == "zero"


def test_warehouse_code(spark):
    df = spark.createDataFrame([("W1",), ("W1.2",), ("A.East",)], "h string")
    assert [r[0] for r in df.select(warehouse_code("h")).collect()] == ["W1", "W1", "A"]


@pytest.mark.parametrize("text, expected", [
    ("2020-Jan-05", D(2020, 1, 5)), ("2020-Jan-5", D(2020, 1, 5)), ("2020-JAN-05", D(2020, 1, 5)),
    ("2020-January-05", D(2020, 1, 5)), ("2020-Feb-30", None), ("2020-01-05", None),
    ("2022-Sept-05", None), ("23-Mar-05", None), ("2024-Mar-05x", None), ("2020-Feb-29", D(2020, 2, 29)),
])
def test_month_name_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_month_name_date("t").alias("d"), reformat_as_iso("t").alias("s")).first()
    assert row.d == expected
    assert row.s == (expected.isoformat() if expected else None)


def test_largest_per_key_and_whole_row(spark):
    df = spark.createDataFrame([("k", 3.0, "x"), ("k", 7.0, "y"), ("k", None, "z")], "k string, v double, o string")
    assert largest_per_key(df, ["k"], "v").first().v == 7.0
    assert top_row_per_key(df, ["k"], "v").first().asDict() == {"k": "k", "v": 7.0, "o": "y"}
    only_null = spark.createDataFrame([("k", None, "z")], "k string, v double, o string")
    assert top_row_per_key(only_null, ["k"], "v").first().o == "z"


def _series(spark, values):
    rows = [("K", "W", 2020, D(2020, 1, i + 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ItemCode string, WhsCode string, source_year int, RecordDate date, OnHand double")


@pytest.mark.parametrize("values, expected", [
    ([100.0, 5000.0, 110.0], [100.0, 100.0, 5000.0]),
    ([100.0, 900.0, 900.0], [100.0, 100.0, 900.0]),
    ([400.0, 1.0], [400.0, 1.0]),
    ([0.0, 400.0], [0.0, 400.0]),
])
def test_repair_against_raw_previous(spark, values, expected):
    assert series_of(repair_jumps(_series(spark, values), S.YEAR_SERIES_KEY)) == expected


def test_jump_metrics_after_zero(spark):
    row = repair_jumps(_series(spark, [0.0, 400.0]), S.YEAR_SERIES_KEY, details=True).orderBy("RecordDate").collect()[1]
    assert (row.abs_change, row.rel_change, row.is_outlier) == (400.0, None, False)


def test_inclusive_thresholds(spark):
    assert series_of(repair_jumps(_series(spark, [100.0, 600.0]), S.YEAR_SERIES_KEY, inclusive=True)) == [100.0, 100.0]
    assert series_of(repair_jumps(_series(spark, [10.0, 60.0]), S.YEAR_SERIES_KEY, inclusive=True)) == [10.0, 10.0]
    assert series_of(repair_jumps(_series(spark, [10.0, 60.0]), S.YEAR_SERIES_KEY)) == [10.0, 60.0]


def test_accepted_repair_streams_a_series_through_several_batches(spark):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "2")
    try:
        repaired = repair_against_accepted(_series(spark, [100.0, 5000.0, 4000.0, 110.0, 900.0]), S.YEAR_SERIES_KEY)
        assert series_of(repaired) == [100.0, 100.0, 100.0, 110.0, 110.0]
    finally:
        spark.conf.set(size, before)
    assert "collect_list" not in repaired._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("values, expected", [
    ([100.0, 5000.0, 110.0], [100.0, 100.0, 110.0]),
    ([100.0, 900.0, 900.0], [100.0, 100.0, 100.0]),
])
def test_repair_against_accepted(spark, values, expected):
    assert series_of(repair_against_accepted(_series(spark, values), S.YEAR_SERIES_KEY)) == expected


@pytest.mark.parametrize("values, expected", [
    ([None, 5.0, None, 7.0, None], [5.0, 5.0, 5.0, 7.0, 7.0]),
    ([None, None], [None, None]),
])
def test_fill_missing(spark, values, expected):
    out = repair_jumps(_series(spark, values), S.YEAR_SERIES_KEY, fill_missing=True)
    assert series_of(out) == expected


def test_series_break_at_year(spark):
    df = readings_df(spark, [("K", "W", "10", "2020-Dec-31", 2020), ("K", "W", "9000", "2021-Jan-01", 2021)])
    assert sorted(r.OnHand for r in clean_readings(df).collect()) == [10.0, 9000.0]
    across = clean_readings(df, CleaningOptions(across_years=True))
    assert series_of(across) == [10.0, 10.0]


def test_keep_invalid_and_zero(spark):
    df = readings_df(spark, [("K", "W", "DC", "2020-Jan-01"), ("K", "W", "5", "2020-Jan-02"),
                             ("K", "W", "0", "2020-Jan-03"), ("K", "W", "DC", "2020-Jan-02")])
    inv = {r.RecordDate: (r.OnHand, r.ValidFor) for r in clean_readings(df, CleaningOptions(keep_invalid=True)).collect()}
    assert inv == {D(2020, 1, 1): (None, "N"), D(2020, 1, 2): (5.0, "Y")}
    zero = series_of(clean_readings(df, CleaningOptions(keep_zero=True)))
    assert zero == [5.0, 0.0]


def test_bad_dates_stay_or_go(spark):
    df = readings_df(spark, [("K", "W", "5", "tbc"), ("K", "W", "6", "2020-Jan-02")])
    assert sorted((r.RecordDate is None) for r in clean_readings(df).collect()) == [False, True]
    assert [r.RecordDate for r in clean_readings(df, CleaningOptions(drop_bad_dates=True)).collect()] == [D(2020, 1, 2)]


def test_merge_keeps_larger_across_years(spark):
    rows = [("K", "W", 5.0, 0.0, 0.0, 0.0, "Y", D(2021, 1, 2), 2020),
            ("K", "W", 9.0, 0.0, 0.0, 0.0, "Y", D(2021, 1, 2), 2021)]
    merged = merge_yearly(spark.createDataFrame(rows, S.YEARLY_HISTORY)).collect()
    assert [r.OnHand for r in merged] == [9.0]


def test_spaces_removed_everywhere(spark):
    df = readings_df(spark, [(" K 1 ", "W 1.2", " 1 200 ", " 2020-Jan-05 ")])
    row = clean_readings(df, STANDARD).first()
    assert (row.ItemCode, row.WhsCode, row.OnHand, row.RecordDate) == ("K1", "W1", 1200.0, D(2020, 1, 5))


def test_drop_rules_one_by_one_equal_the_fused_filter(spark, sf0001):
    from stockwright import tables
    raw = tables.stock_readings(spark, sf0001)
    stepwise = R.drop_zero(R.cast_quantity(R.drop_invalid(R.flag_validity(R.drop_missing(
        raw.withColumns({c: F.replace(F.col(c), F.lit(" "), F.lit("")) for c in R.READING_FIELDS}))))))
    assert stepwise.count() == R.usable_readings(raw).count()


def test_distinct_rows_keeps_earliest(spark):
    from stockwright.operators.dedup import distinct_rows, union_by_name
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "i int, v string")
    assert sorted(tuple(r) for r in distinct_rows(df, "i").collect()) == [(1, "a"), (3, "b")]
    assert union_by_name([df, df.select("v", "i")]).count() == 6
