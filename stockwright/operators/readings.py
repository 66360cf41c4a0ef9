"""Drop rules for raw stock readings, with the reason each dropped row fails.

A raw reading carries text exactly as typed. The rules, in the order they are
checked, are:

* ``missing``: item, warehouse, quantity or date is null;
* ``invalid``: the quantity is a discontinued marker (exactly ``DC``);
* ``not_numeric``: the quantity is not plain decimal or exponent notation;
* ``zero``: the quantity is zero (``0``, ``-0.0``, ``0e3`` ...).

All four are column expressions, so tagging a reading costs one projection
and every later filter is pushed right behind the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions import parse_month_name_date, strip_spaces, to_number, warehouse_code

MISSING = "missing"
INVALID = "invalid"
NOT_NUMERIC = "not_numeric"
ZERO = "zero"
REASONS = [MISSING, INVALID, NOT_NUMERIC, ZERO]

# Quantities that mark a discontinued reading (matched exactly, case-sensitive).
INVALID_MARKERS = ("DC",)


def reject_reason(item: Column, whs: Column, qty_text: Column, date_text: Column,
                  keep_zero: bool = False, keep_unreadable: bool = False,
                  invalid_markers: Sequence[str] = INVALID_MARKERS) -> Column:
    """First drop rule a reading fails, or null when it is usable.

    ``keep_unreadable`` keeps null and non-numeric quantities (as a null
    quantity); ``keep_zero`` keeps zero quantities.
    """
    missing = item.isNull() | whs.isNull() | date_text.isNull()
    if not keep_unreadable:
        missing = missing | qty_text.isNull()
    reason = F.when(missing, F.lit(MISSING)).when(qty_text.isin(*invalid_markers), F.lit(INVALID))
    if not keep_unreadable:
        reason = reason.when(to_number(qty_text).isNull(), F.lit(NOT_NUMERIC))
    if not keep_zero:
        reason = reason.when(to_number(qty_text) == 0.0, F.lit(ZERO))
    return reason


def tag_readings(readings: DataFrame, keep_zero: bool = False, keep_unreadable: bool = False,
                 invalid_markers: Sequence[str] = INVALID_MARKERS) -> DataFrame:
    """Add the cleaned fields and the reject reason to raw readings.

    Adds ``item``, ``whs`` (spaces removed, text before the first '.'),
    ``quantity`` (double or null), ``record_day`` (parsed date or null) and
    ``reason``. The raw columns stay as read.
    """
    qty_text = strip_spaces(F.col("OnHand"))
    date_text = strip_spaces(F.col("RecordDate"))
    item = strip_spaces(F.col("ItemCode"))
    whs = warehouse_code(strip_spaces(F.col("WhsCode")))
    return readings.withColumns({
        "item": item,
        "whs": whs,
        "quantity": to_number(qty_text),
        "record_day": parse_month_name_date(date_text),
        "reason": reject_reason(item, whs, qty_text, date_text, keep_zero, keep_unreadable,
                                invalid_markers),
    })


def usable_readings(readings: DataFrame, keep_zero: bool = False, keep_unreadable: bool = False,
                    invalid_markers: Sequence[str] = INVALID_MARKERS) -> DataFrame:
    """Readings that pass the drop rules, in canonical names and types.

    ``ItemCode``, ``WhsCode`` are cleaned, ``OnHand`` is a double and
    ``RecordDate`` a date (null when unreadable). Other columns are kept.

    The filter is the drop rules in their cheapest equivalent form: the null
    checks are on the raw columns (removing spaces never makes a value null),
    so Parquet skips them at the scan, and a marker such as ``DC`` is never a
    number, so ``quantity != 0`` covers the marker, non-numeric and zero rules.
    """
    present = (F.col("ItemCode").isNotNull() & F.col("WhsCode").isNotNull()
               & F.col("RecordDate").isNotNull())
    qty_text = strip_spaces(F.col("OnHand"))
    quantity = to_number(qty_text)
    if keep_unreadable:
        keep = ~F.coalesce(qty_text.isin(*invalid_markers), F.lit(False))
        if not keep_zero:
            keep = keep & F.coalesce(quantity != 0.0, F.lit(True))
    else:
        present = present & F.col("OnHand").isNotNull()
        keep = quantity.isNotNull() if keep_zero else (quantity != 0.0)
    kept = readings.filter(present & keep)
    return kept.withColumns({
        "ItemCode": strip_spaces(F.col("ItemCode")),
        "WhsCode": warehouse_code(strip_spaces(F.col("WhsCode"))),
        "OnHand": quantity,
        "RecordDate": parse_month_name_date(strip_spaces(F.col("RecordDate"))),
    })


def rejected_readings(readings: DataFrame, invalid_markers: Sequence[str] = INVALID_MARKERS,
                      also: Sequence[str] = ()) -> DataFrame:
    """Every raw reading the cleaning drops, fields as read, with its reason and ``also`` columns."""
    tagged = tag_readings(readings, invalid_markers=invalid_markers)
    return (tagged.filter(F.col("reason").isNotNull())
            .select("source", "line_no", "ItemCode", "WhsCode", "OnHand", "RecordDate", "reason", *also))


def invalid_readings(readings: DataFrame, invalid_markers: Sequence[str] = INVALID_MARKERS
                     ) -> DataFrame:
    """Readings dropped only for carrying a discontinued marker, in canonical names."""
    tagged = tag_readings(readings, invalid_markers=invalid_markers)
    return (tagged.filter(F.col("reason") == INVALID)
            .drop("ItemCode", "WhsCode", "OnHand", "RecordDate", "reason", "quantity")
            .withColumnsRenamed({"item": "ItemCode", "whs": "WhsCode", "record_day": "RecordDate"}))


# --- the drop rules one by one ---------------------------------------------------
# usable_readings applies all of them in one fused filter; these are the same
# rules as separate steps, for callers composing their own cleaning.

READING_FIELDS = ("ItemCode", "WhsCode", "OnHand", "RecordDate")


def drop_missing(df: DataFrame, subset: Sequence[str] = READING_FIELDS) -> DataFrame:
    """Drop readings with a null in any of ``subset``."""
    return df.na.drop(subset=list(subset))


def flag_validity(df: DataFrame, column: str = "OnHand",
                  invalid_markers: Sequence[str] = INVALID_MARKERS) -> DataFrame:
    """``ValidFor`` is 'N' when the quantity text is exactly a marker, else 'Y'."""
    return df.withColumn("ValidFor", F.when(F.col(column).isin(*invalid_markers), "N").otherwise("Y"))


def drop_invalid(df: DataFrame) -> DataFrame:
    """Drop the readings flagged 'N'; the item's other readings stay."""
    return df.filter(F.col("ValidFor") != "N")


def cast_quantity(df: DataFrame, column: str = "OnHand") -> DataFrame:
    """Quantity text to double; anything but plain decimal or exponent notation is null."""
    return df.withColumn(column, to_number(F.col(column)))


def drop_zero(df: DataFrame, column: str = "OnHand") -> DataFrame:
    """Drop zero quantities and, as a comparison with null is never true, null ones."""
    return df.filter(F.col(column) != 0.0)
