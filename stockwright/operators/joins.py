"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 100_000
# Largest side, in array cells (for rows that carry whole sheet rows), shipped whole.
BROADCAST_MAX_CELLS = 5_000_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, cells: Column | None = None,
               max_cells: int = BROADCAST_MAX_CELLS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is small.

    The size of ``small`` is checked first with one cheap job over an already
    reduced table: its row count, and with ``cells`` (the number of array
    elements a row carries) its total cell count. Beyond either bound the
    join is left to Spark's planner, whose adaptive execution splits skewed
    partitions of a shuffle join.
    """
    size = small.agg(F.count(F.lit(1)).alias("rows"),
                     F.sum(cells if cells is not None else F.lit(0)).alias("cells")).first()
    if size["rows"] <= max_rows and (size["cells"] or 0) <= max_cells:
        return big.join(F.broadcast(small), list(on), how)
    return big.join(small, list(on), how)


def rows_without_key(dataset: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``dataset`` whose key ``target`` lacks; a null key part matches a null.

    Repeated dataset rows with a new key are all kept. The anti join shuffles
    both sides on the key (or broadcasts ``target`` when Spark finds it small).
    """
    cond = [dataset[k].eqNullSafe(target[k]) for k in keys]
    return dataset.join(target.select(*keys), cond, "left_anti")
