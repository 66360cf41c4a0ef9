"""Numbering values in order, and the monthly trend of sales and stock."""

import datetime as dt
import random

from stockwright import schema as S
from stockwright.operators.numbering import number_values
from stockwright.plans.trends import monthly_trend


def test_numbers_follow_the_order_without_gaps(spark):
    draw = random.Random(1)
    values = ["".join(draw.choices("aZé漢🙂 1", k=draw.randrange(4))) for _ in range(3000)]
    df = spark.createDataFrame([(v, 1) for v in [*values, None]], "code string, number int").repartition(7)
    found = number_values(df, "code", "place").collect()
    assert sorted((r.place, r.code) for r in found) == list(enumerate(sorted(set(values))))
    assert number_values(df.limit(0), "code").count() == 0


def test_no_task_orders_all_values(spark):
    numbered = number_values(spark.range(100).selectExpr("cast(id as string) code"), "code")
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window") == 1 and "Aggregate" in plan[plan.index("Window"):]  # the window is over the ranges' sizes


def day(month, n=1):
    return dt.date(2021, month, n)


def test_months_with_sales_or_stock(spark):
    rows = [("K", "W1", 9.0, day(1, 3)), ("K", "W1", 5.0, day(1, 20)), ("K", "W2", 2.0, day(1, 7)), ("K", "W1", 0.0, day(2)), ("k", "W1", 1.0, day(1)), ("K", "W1", 7.0, None)]
    history = spark.createDataFrame([(i, w, q, 0.0, 0.0, 0.0, "Y", d, 2021) for i, w, q, d in rows], S.YEARLY_HISTORY)
    sales = spark.createDataFrame([("K", day(1), 3.0), ("K", day(1, 31), 3.0), ("K", day(1, 31), 3.0), ("K", day(3), 1.5), (None, day(3), 1.0), ("K", None, 1.0), ("K", day(3), None)], "ItemCode string, day date, units double")
    assert {tuple(r) for r in monthly_trend(history, sales).collect()} == {
        ("K", day(1), 9.0, 7.0), ("K", day(2), 0.0, 0.0), ("K", day(3), 1.5, None), ("k", day(1), 0.0, 1.0)}
    assert monthly_trend(history, sales.limit(0)).count() == 3 and monthly_trend(history.limit(0), sales).count() == 2
