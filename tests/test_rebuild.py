"""The whole history from raw sources: its laws, and the job that writes it."""

import pytest
from oracle import normalised

from stockwright import schema as S
from stockwright import tables
from stockwright.plans import pipelines


@pytest.fixture(scope="module")
def sources(spark, sf0001):
    return [read(spark, sf0001) for read in (tables.sheet_rows, tables.stock_readings, tables.stock_levels)]


def stored(spark, path):
    return normalised(tuple(r) for r in spark.read.schema(S.HISTORY).parquet(path).select(S.HISTORY_COLUMNS).collect())


def test_a_repeated_run_gives_the_same_history(spark, sf0001, sources, scratch_dir, monkeypatch):
    yearly, history = f"{scratch_dir}/yearly", f"{scratch_dir}/history"
    wanted = normalised(tuple(r) for r in pipelines.rebuild_history(spark, sf0001).collect())

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):  # stops between the yearly outputs and the merge
        patch.setattr(pipelines, "consolidated", stop)
        pipelines.run_rebuild_history(*sources, yearly, history)
    for _ in range(2):
        run = pipelines.run_rebuild_history(*sources, yearly, history)
        assert stored(spark, history) == wanted and run.rows == sum(wanted.values())
    assert sum(run.rows_per_year["logs"].values()) == spark.read.parquet(f"{yearly}/logs").count()
    # A source that lost its rows leaves none of its old years behind.
    run = pipelines.run_rebuild_history(sources[0].limit(0), sources[1], sources[2].limit(0), yearly, history)
    assert run.rows_per_year["workbooks"] == {} and run.rows < sum(wanted.values())


def test_repeated_input_rows_and_missing_captures(spark, sf0001, sources):
    wanted = pipelines.rebuild_history(spark, sf0001)
    sheet, readings, levels = sources
    yearly = pipelines.clean_workbooks(sheet).unionByName(pipelines.clean_readings(readings.union(readings)))
    again = pipelines.consolidated(yearly, levels.union(levels))
    rows = normalised(tuple(r) for r in wanted.collect())
    assert normalised(tuple(r) for r in again.collect()) == rows
    without = normalised(tuple(r) for r in pipelines.consolidated(yearly, levels.limit(0)).collect())
    assert without < rows


def test_a_cleaned_row_wins_over_a_larger_capture(spark):
    from datetime import date, datetime

    day = date(2024, 5, 1)
    yearly = spark.createDataFrame([("K1", "W", 2.0, 0.0, 0.0, 0.0, "Y", day, 2024), ("K2", "W", None, 0.0, 0.0, 0.0, "Y", day, 2024)], S.YEARLY_HISTORY)
    levels = spark.createDataFrame([(k, "W", q, "1", None, "x", None, datetime(2024, 5, 1, 23)) for k, q in (("K 1", "9"), ("K2", "9"), ("K3", "0"), ("K3", "-1"), ("K4", None))], S.STOCK_LEVELS)
    found = {(r.ItemCode, r.OnHand, r.IsCommited, r.ValidFor) for r in pipelines.consolidated(yearly, levels).collect()}
    assert found == {("K1", 2.0, 0.0, "Y"), ("K2", None, 0.0, "Y"), ("K3", 0.0, 1.0, "Y"), ("K4", None, 1.0, "Y")}
