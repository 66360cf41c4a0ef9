"""Bringing a reporting table in line with the history, applied by a database in memory."""

import datetime as dt

import duckdb
import pytest
from oracle import normalised

from stockwright import schema as S
from stockwright import tables
from stockwright.plans.history import merge_yearly
from stockwright.sinks.jdbc import apply_staged_changes, date_ranges, history_changes

DAY = dt.date(2021, 1, 5)


def row(item, qty, day=DAY, whs="W1", price=1.0, valid="Y"):
    return (item, whs, qty, 0.0, 0.0, price, valid, day)


def history(spark, *rows):
    return spark.createDataFrame(list(rows), S.HISTORY)


def test_each_kind_of_change(spark):
    table = history(spark, row("same", 1.0), row("qty", 1.0), row("gone", None), row("null", None), row("undated", 3.0, None), row("was null", None, valid=None))
    wanted = history(spark, row("same", 1.0), row("qty", 2.0), row("new", 4.0, None), row("null", None), row("undated", 3.0, None), row("was null", None))
    changes = history_changes(table, wanted)
    assert changes.columns == ["action", *S.HISTORY_COLUMNS]
    assert {tuple(r) for r in changes.collect()} == {
        ("update", *row("qty", 2.0)), ("delete", *row("gone", None)), ("insert", *row("new", 4.0, None)), ("update", *row("was null", None))}
    assert history_changes(wanted, wanted).count() == 0
    assert history_changes(history(spark), wanted).where("action = 'insert'").count() == 6


class Connection:
    """An in-memory database whose cursors share one transaction, as DB-API connections have it."""

    def __init__(self):
        self.own = duckdb.connect()

    def cursor(self):
        return self

    def __getattr__(self, name):
        return getattr(self.own, name)


@pytest.fixture()
def database():
    connection = Connection()
    yield connection
    connection.close()


def stored(connection, name):
    return normalised(connection.execute(f"SELECT {', '.join(S.HISTORY_COLUMNS)} FROM {name}").fetchall())


def load(connection, name, df):
    connection.register("frame", df.toPandas())
    connection.execute(f"CREATE TABLE {name} AS SELECT * FROM frame")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_applied_changes_make_the_table_equal_the_history(spark, data_root, database, folder):
    yearly = tables.yearly_history(spark, f"{data_root}/{folder}")
    old, new = (merge_yearly(yearly.where(condition)) for condition in ("source_year < 2024", "source_year > 2020"))
    load(database, "reporting", old)
    load(database, "staging", history_changes(old, new))
    actions = dict(database.execute("SELECT action, count(*) FROM staging GROUP BY 1").fetchall())
    assert set(actions) == {"insert", "update", "delete"}
    database.begin()
    apply_staged_changes(database, "reporting", "staging")
    wanted = normalised(tuple(r) for r in new.select(S.HISTORY_COLUMNS).collect())
    assert stored(database, "reporting") == wanted
    again = spark.createDataFrame(database.execute("SELECT * FROM reporting").fetchall(), old.schema)
    assert history_changes(again, new).count() == 0


def test_failed_changes_leave_the_table_alone(spark, database):
    load(database, "reporting", history(spark, row("a", 1.0)))
    before = stored(database, "reporting")
    database.execute("CREATE TABLE staging AS SELECT 'delete' AS action, ItemCode, WhsCode, RecordDate FROM reporting")
    database.begin()
    with pytest.raises(duckdb.Error):  # the insert lacks columns, after the delete went through
        apply_staged_changes(database, "reporting", "staging")
    assert stored(database, "reporting") == before


@pytest.mark.parametrize("first, last, parts", [(dt.date(2019, 1, 1), dt.date(2025, 12, 31), 16), (DAY, DAY, 4), (None, None, 4)])
def test_ranges_hold_each_row_once(data_root, database, first, last, parts):
    rows = f"read_parquet('{data_root}/odd/yearly_history.parquet')"
    total = database.execute(f"SELECT count(*) FROM {rows}").fetchone()[0]
    ranges = date_ranges(first, last, parts)
    counts = [database.execute(f"SELECT count(*) FROM {rows} WHERE {r}").fetchone()[0] for r in ranges]
    assert sum(counts) == total and (parts < 16 or max(counts) < total / 4)
    inside = [database.execute(f"SELECT count(*) FROM {rows} WHERE {r}").fetchone()[0] for r in date_ranges(first, last, parts, outside=False)]
    between = f"RecordDate BETWEEN DATE '{first}' AND DATE '{last}'" if first else "false"
    assert sum(inside) == database.execute(f"SELECT count(*) FROM {rows} WHERE RecordDate IS NULL OR {between}").fetchone()[0]
