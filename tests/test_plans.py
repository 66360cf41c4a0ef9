"""The physical plans have the intended shape: pushdown, map-side combining, no Python."""

from stockwright.plans import history as H
from stockwright.plans import reading_reports as RR
from stockwright.plans import readings as RD


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_jvm_only_and_combines_before_shuffle(spark, sf0001):
    plan = plan_of(RD.clean_stock_readings(spark, sf0001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_max" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "captured_at" not in scan and "line_no" not in scan
    assert "IsNotNull(ItemCode)" in scan


def test_filter_only_report_has_no_shuffle(spark, sf0001):
    assert "Exchange" not in plan_of(RR.late_readings_report(spark, sf0001))


def test_merge_combines_rows_map_side(spark, sf0001):
    plan = plan_of(H.merge_history(spark, sf0001))
    assert "partial_max" in plan and plan.count("Exchange hashpartitioning") == 1


def test_small_side_is_broadcast_only_within_its_bounds(spark):
    from pyspark.sql import functions as F

    from stockwright.operators.joins import join_small
    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.range(10).withColumnRenamed("id", "k").withColumn("cells", F.array(F.lit(1), F.lit(2)))
    within = join_small(big, small, ["k"], cells=F.size("cells"))
    beyond = join_small(big, small, ["k"], cells=F.size("cells"), max_cells=5)
    assert "ResolvedHint (strategy=broadcast)" in within._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in beyond._jdf.queryExecution().analyzed().toString()
    assert sorted(within.collect()) == sorted(beyond.collect())
