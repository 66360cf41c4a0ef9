"""Time-series repair of stock readings: previous/next values, jump tests, repair.

A series is the readings of one key (for example source year, item and
warehouse) ordered by date, an undated reading first. Missing days are never
created, so a 30-day gap counts like a 1-day gap.

Everything here goes by the window of a series key, so one shuffle places each
series in one task. Callers deduplicate to one row per day first, which bounds
a series by the number of calendar days it spans, however many raw readings
an item has.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stockwright.functions.util import as_col

# Executors need not have this package installed: functions here are shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_ABS_JUMP = 500.0
DEFAULT_REL_JUMP = 5.0


def series_window(keys: Sequence[str], order_col: str = "RecordDate", descending: bool = False):
    order = F.col(order_col).desc_nulls_last() if descending else F.col(order_col).asc_nulls_first()
    return Window.partitionBy(*keys).orderBy(order)


def previous_value(value, keys: Sequence[str], order_col: str = "RecordDate") -> Column:
    """Nearest earlier non-null value of the series, the current row excluded."""
    w = series_window(keys, order_col).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(as_col(value), ignorenulls=True).over(w)


def next_value(value, keys: Sequence[str], order_col: str = "RecordDate") -> Column:
    """Nearest later non-null value, the current row excluded.

    Computed as a running frame over the reversed order; an unbounded
    following frame would cost time quadratic in the series length.
    """
    w = series_window(keys, order_col, descending=True).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(as_col(value), ignorenulls=True).over(w)


def abs_change(value, prev) -> Column:
    """|value - prev|; null without a previous value."""
    return F.abs(as_col(value) - as_col(prev))


def rel_change(value, prev) -> Column:
    """|(value - prev) / prev|; null without a previous value or when it is 0."""
    v, p = as_col(value), as_col(prev)
    return F.abs(F.try_divide(v - p, p))


def is_jump(value, prev, abs_jump: float = DEFAULT_ABS_JUMP, rel_jump: float = DEFAULT_REL_JUMP,
            inclusive: bool = False) -> Column:
    """True when the change from ``prev`` exceeds either threshold; never null.

    Thresholds are strict (``>``) unless ``inclusive``. False for a null value
    and for a series' first value.
    """
    a, r = abs_change(value, prev), rel_change(value, prev)
    if inclusive:
        hit = (a >= F.lit(abs_jump)) | (r >= F.lit(rel_jump))
    else:
        hit = (a > F.lit(abs_jump)) | (r > F.lit(rel_jump))
    return F.coalesce(hit, F.lit(False))


def repair_jumps(df: DataFrame, keys: Sequence[str], value: str = "OnHand",
                 order_col: str = "RecordDate", abs_jump: float = DEFAULT_ABS_JUMP,
                 rel_jump: float = DEFAULT_REL_JUMP, inclusive: bool = False,
                 fill_missing: bool = False, details: bool = False) -> DataFrame:
    """Replace a jump by the previous raw value, in one pass.

    The previous value is the nearest earlier non-null original value, so a
    lone spike ``100, 5000, 110`` becomes ``100, 100, 5000``. With
    ``fill_missing`` a null takes the previous value, else the next one.
    With ``details`` the columns ``value``, ``prev_value``, ``abs_change``,
    ``rel_change``, ``is_outlier`` and ``repaired`` are added and ``value``
    keeps its original meaning.
    """
    v = F.col(value)
    with_prev = df.withColumn("__prev", previous_value(value, keys, order_col))
    if fill_missing:
        with_prev = with_prev.withColumn("__next", next_value(value, keys, order_col))
    p = F.col("__prev")
    flagged = is_jump(v, p, abs_jump, rel_jump, inclusive)
    repaired = F.when(flagged, p).otherwise(v)
    if fill_missing:
        repaired = F.when(v.isNull(), F.coalesce(p, F.col("__next"))).otherwise(repaired)
    if details:
        out = with_prev.withColumns({
            "prev_value": p,
            "abs_change": abs_change(v, p),
            "rel_change": rel_change(v, p),
            "is_outlier": flagged,
            "repaired": repaired,
        })
    else:
        out = with_prev.withColumn(value, repaired)
    return out.drop("__prev", "__next")


def _with_accepted(df: DataFrame, keys: Sequence[str], value: str, order_col: str, abs_jump: float,
                   rel_jump: float, inclusive: bool) -> DataFrame:
    """Adds ``__prev``, the previous value, and ``__accepted``, the value repaired against the last accepted one.

    Each accepted value depends on the one before, which no window can express. The
    rows stream through a small loop in the order of their series, so time grows with
    the number of rows and no series is gathered.
    """
    order = [F.col(order_col).asc_nulls_first(), F.col(value).asc_nulls_first()]
    sorted_rows = (df.select(*keys, order_col, value)
                   .withColumn("__prev", F.lag(value).over(Window.partitionBy(*keys).orderBy(*order)))
                   .sortWithinPartitions(*keys, *order))     # the window's own order: no second sort

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            accepted = []
            first = batch.column("__prev").is_null().to_numpy(zero_copy_only=False).tolist()
            for v, starts in zip(batch.column(value).to_numpy(zero_copy_only=False).tolist(), first):
                if not starts:
                    change = abs(v - last)
                    relative = abs((v - last) / last) if last else 0.0
                    if inclusive:
                        jump = change >= abs_jump or (last != 0 and relative >= rel_jump)
                    else:
                        jump = change > abs_jump or (last != 0 and relative > rel_jump)
                    v = last if jump else v
                last = v
                accepted.append(v)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(accepted, pa.float64())],
                                             names=[*batch.schema.names, "__accepted"])

    return sorted_rows.mapInArrow(accept, StructType([*sorted_rows.schema, StructField("__accepted", DoubleType())]))


def repair_against_accepted(df: DataFrame, keys: Sequence[str], value: str = "OnHand",
                            order_col: str = "RecordDate", abs_jump: float = DEFAULT_ABS_JUMP,
                            rel_jump: float = DEFAULT_REL_JUMP, inclusive: bool = False
                            ) -> DataFrame:
    """Repair each value against the last accepted (output) value.

    The first value is accepted; a later value that jumps from the accepted one
    is replaced by it, so ``100, 5000, 110`` becomes ``100, 100, 110``.
    Values must be non-null. Output: the keys, ``order_col`` and ``value``.
    """
    repaired = _with_accepted(df, keys, value, order_col, abs_jump, rel_jump, inclusive)
    return repaired.select(*keys, order_col, F.col("__accepted").alias(value))


def repair_both_ways(df: DataFrame, keys: Sequence[str], value: str = "OnHand",
                     order_col: str = "RecordDate", abs_jump: float = DEFAULT_ABS_JUMP,
                     rel_jump: float = DEFAULT_REL_JUMP, inclusive: bool = False) -> DataFrame:
    """Both repairs of every value from one pass over each series.

    ``raw`` compares every value with the previous one, ``accepted`` with the
    last accepted value. Output: the keys, ``order_col``, ``raw``, ``accepted``.
    """
    both = _with_accepted(df, keys, value, order_col, abs_jump, rel_jump, inclusive)
    v, prev = F.col(value), F.col("__prev")
    raw = F.when(is_jump(v, prev, abs_jump, rel_jump, inclusive), prev).otherwise(v)
    return both.select(*keys, order_col, raw.alias("raw"), F.col("__accepted").alias("accepted"))
