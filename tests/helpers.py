"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from stockwright import schema as S

T0 = dt.datetime(2020, 1, 1, 23, 0)


def readings_df(spark, rows, year=2020):
    """Raw log readings from (item, whs, qty, date[, year[, captured_at]]) tuples."""
    out = []
    for i, r in enumerate(rows):
        item, whs, qty, date = r[:4]
        y = r[4] if len(r) > 4 else year
        captured = r[5] if len(r) > 5 else T0
        out.append((f"/logs/{y}/stock.csv", y, i + 1, item, whs, qty, date, captured))
    return spark.createDataFrame(out, S.STOCK_READINGS)


def sheet_df(spark, grid, source="/books/2020.xlsx", year=2020):
    """sheet_rows from a list of rows (header first); '' stands for a blank cell."""
    rows = [(source, year, i, [None if v == "" else v for v in r]) for i, r in enumerate(grid)]
    return spark.createDataFrame(rows, S.SHEET_ROWS)


def series_of(df, value="OnHand", order="RecordDate"):
    return [r[value] for r in df.orderBy(order).collect()]
