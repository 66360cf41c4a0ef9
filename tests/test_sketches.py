"""Counts from stored sketches against exact ones."""

import pytest

from stockwright import schema as S
from stockwright import tables
from stockwright.plans.history import validate_history
from stockwright.plans.sketches import estimate_history_counts, estimated_counts, run_update_sketches, year_sketches


def near(found, exact):
    return found.row_count == exact.row_count and all(abs(found[c] / exact[c] - 1) <= 0.033 for c in ("distinct_items", "distinct_warehouses"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.1"])
def test_estimates_are_near_the_exact_counts(spark, data_root, folder):
    assert near(estimate_history_counts(spark, f"{data_root}/{folder}").first(), validate_history(spark, f"{data_root}/{folder}").first())


def test_many_items(spark):
    rows = spark.range(300_000).selectExpr("concat('K', id % 150000) ItemCode", "'W' WhsCode", "cast(2019 + id % 5 as int) source_year")
    assert abs(estimated_counts(year_sketches(rows)).first().distinct_items / 150_000 - 1) <= 0.033


def test_a_load_renews_only_its_years(spark, sf0001, scratch_dir):
    yearly = tables.yearly_history(spark, sf0001)
    run_update_sketches(yearly, scratch_dir)
    assert run_update_sketches(yearly.where("source_year = 2021").limit(5), scratch_dir) == {2021}
    found = estimated_counts(spark.read.parquet(scratch_dir)).first()
    assert found.row_count == yearly.where("source_year <> 2021").count() + 5
    assert estimated_counts(spark.read.parquet(scratch_dir).where("source_year = 2021")).first().distinct_warehouses <= 5


def test_missing_codes_count_once(spark):
    rows = [(None, "W", 1.0, 0.0, 0.0, 0.0, "Y", None, year) for year in (2020, 2020, 2021)]
    history = spark.createDataFrame(rows, S.YEARLY_HISTORY)
    assert tuple(estimated_counts(year_sketches(history)).first()) == (3, 1, 1)
