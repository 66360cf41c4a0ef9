"""Properties of the cleaning on generated readings."""

from collections import Counter

from helpers import readings_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from oracle import normalised
from pyspark.sql import functions as F

from stockwright import schema as S
from stockwright.operators.readings import usable_readings
from stockwright.plans.history import merge_yearly
from stockwright.plans.readings import clean_readings, daily_readings

QUANTITIES = ["0", "5", "7", "-3", "12.5", "900", "6000", "DC", "tbc", "1e3", None, "1 200"]
DATES = ["2020-Jan-01", "2020-Jan-02", "2020-JAN-03", "2020-January-04", "2020-Jan-5", "2020-Feb-30",
         "junk", None]
READING = st.tuples(st.sampled_from(["K1", "K 1", "k1", "K2", None]), st.sampled_from(["W1", "W1.2", "W2"]),
                    st.sampled_from(QUANTITIES), st.sampled_from(DATES), st.sampled_from([2020, 2021]))
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(READING, min_size=1, max_size=40))
def test_keys_unique_rows_kept_values_from_series(spark, rows):
    df = readings_df(spark, rows)
    out = clean_readings(df).collect()
    keys = Counter((r.source_year, r.ItemCode, r.WhsCode, r.RecordDate) for r in out)
    assert all(n == 1 for n in keys.values())
    assert len(out) == daily_readings(usable_readings(df)).count()
    values = {}
    for r in usable_readings(df).collect():
        values.setdefault((r.source_year, r.ItemCode, r.WhsCode), set()).add(r.OnHand)
    assert all(r.OnHand in values[(r.source_year, r.ItemCode, r.WhsCode)] for r in out)


@SETTINGS
@given(st.lists(READING, min_size=1, max_size=40), st.integers(1, 7))
def test_result_does_not_depend_on_partitioning(spark, rows, parts):
    df = readings_df(spark, rows)
    assert normalised(clean_readings(df).collect()) == normalised(clean_readings(df.repartition(parts)).collect())


@SETTINGS
@given(st.lists(READING, min_size=1, max_size=40))
def test_merge_is_idempotent(spark, rows):
    yearly = clean_readings(readings_df(spark, rows))
    merged = merge_yearly(yearly)
    again = merge_yearly(merged.withColumn("source_year", F.lit(0)))
    assert normalised(S.project_history(again).collect()) == normalised(S.project_history(merged).collect())


def _jump(v, p, abs_jump=500.0, rel_jump=5.0):
    return abs(v - p) > abs_jump or (p != 0 and abs((v - p) / p) > rel_jump)


def _brute_force(values):
    raw = [values[0]] + [p if _jump(v, p) else v for p, v in zip(values, values[1:])]
    accepted, a = [], None
    for v in values:
        a = v if a is None or not _jump(v, a) else a
        accepted.append(a)
    return raw, accepted


@SETTINGS
@given(st.lists(st.sampled_from([1.0, 5.0, 10.0, 60.0, 100.0, 600.0, 900.0, 5000.0, -2.0, 3.0, 361.0]),
                min_size=1, max_size=30))
def test_repairs_match_brute_force(spark, values):
    import datetime as dt

    from stockwright.operators.series import repair_against_accepted, repair_both_ways, repair_jumps
    rows = [("K", "W", 2020, dt.date(2020, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "ItemCode string, WhsCode string, source_year int, RecordDate date, OnHand double")
    raw, accepted = _brute_force(values)
    assert [r.OnHand for r in repair_jumps(df, S.YEAR_SERIES_KEY).orderBy("RecordDate").collect()] == raw
    assert [r.OnHand for r in repair_against_accepted(df, S.YEAR_SERIES_KEY).orderBy("RecordDate").collect()] == accepted
    both = repair_both_ways(df, S.YEAR_SERIES_KEY).orderBy("RecordDate").collect()
    assert [r.raw for r in both] == raw and [r.accepted for r in both] == accepted
