"""One row per business key.

Both operators are aggregations, not ranking windows: Spark combines rows on
the map side before the shuffle, so a key that holds a large share of the
rows is collapsed in every task instead of landing whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def largest_per_key(df: DataFrame, keys: Sequence[str], value: str = "OnHand") -> DataFrame:
    """One row per key holding the largest ``value``; null only when all are null.

    A null key value forms its own group. Output: the keys and ``value``.
    """
    return df.groupBy(*keys).agg(F.max(value).alias(value))


def top_row_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "OnHand",
                    descending: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the one with the largest (or smallest) ``order_col``.

    A null ``order_col`` loses to any value. Ties are broken on the remaining
    columns, so the result is one real input row and does not depend on row
    order. Output: the keys followed by ``columns`` (default: all others).
    """
    rest = [c for c in (columns if columns is not None else df.columns)
            if c not in keys and c != order_col]
    present = F.col(order_col).isNotNull() if descending else F.col(order_col).isNull()
    best = F.struct(present.alias("__present"), F.col(order_col).alias(order_col), *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg((F.max if descending else F.min)(best).alias("__best"))
    out = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    return picked.select(*keys, *[F.col("__best").getField(c).alias(c) for c in out])


def spread_by_key(df: DataFrame, keys: Sequence[str], rows: int, rows_per_task: int = 1_000_000) -> DataFrame:
    """The same rows, each key in one task, and about ``rows_per_task`` of the ``rows`` in each task.

    Whole rows are merged by sorting. Spark sizes tasks by compressed bytes, and history
    rows compress so well that one task may get tens of millions of them to sort.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_task))
    return df.repartition(tasks, *keys)


def first_row_per_group(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The row with the smallest ``order_col`` per key (first in sheet order)."""
    rest = [c for c in df.columns if c not in keys and c != order_col]
    first = F.struct(F.col(order_col), *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.min(first).alias("__first"))
    return picked.select(*keys, *[F.col("__first").getField(c).alias(c)
                                  for c in df.columns if c not in keys])


def distinct_rows(df: DataFrame, order_col: str | None = None) -> DataFrame:
    """Rows that differ in some column; with ``order_col`` the earliest copy is kept.

    Without an order column this is ``dropDuplicates()``. With one, rows equal
    in every other column keep the smallest ``order_col``.
    """
    if order_col is None:
        return df.dropDuplicates()
    others = [c for c in df.columns if c != order_col]
    return df.groupBy(*others).agg(F.min(order_col).alias(order_col)).select(*df.columns)


def union_by_name(frames) -> DataFrame:
    """Bag union of any number of tables, matched by column name."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
