"""Compare a Spark result with DuckDB check SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["stock_readings", "sheet_rows", "stock_levels", "yearly_history", "input_files", "lineitem"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str, columns: list[str] | None = None):
    """Assert the Spark result and the SQL result hold the same multiset of rows."""
    cols = columns or spark_df.columns
    got = normalised(tuple(r) for r in spark_df.select(*cols).collect())
    sql_cols, sql_rows = duckdb_rows(folder, sql)
    idx = [sql_cols.index(c) for c in cols]
    want = normalised(tuple(r[i] for i in idx) for r in sql_rows)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
