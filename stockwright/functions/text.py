"""Text clean-up expressions for codes and typed quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.util import as_col

# A quantity counts as a number only in plain decimal or exponent notation:
# optional sign, digits, optional fraction, optional exponent, nothing else.
# Spark's own cast would also accept '5d', 'NaN' or 'Infinity'.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Every Unicode White_Space character: tab to carriage return, next line
# (U+0085) and the separator categories (spaces, no-break spaces, line and
# paragraph separators). The same pattern reads the same in Java and RE2.
UNICODE_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def strip_spaces(c) -> Column:
    """Remove every U+0020 (inner ones too); nulls stay null, tabs stay."""
    return F.replace(as_col(c), F.lit(" "), F.lit(""))


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only; inner spaces stay."""
    return F.btrim(as_col(c), F.lit(" "))


def warehouse_code(c) -> Column:
    """Header or code text before its first '.', undoing '.1' style suffixes."""
    return F.substring_index(as_col(c), ".", 1)


def is_plain_number(c) -> Column:
    """True when the text is plain decimal or exponent notation."""
    return as_col(c).rlike(PLAIN_NUMBER)


def to_number(c) -> Column:
    """Text to double when plain decimal or exponent notation, else null.

    A number too large for a double is null too, and every zero is 0.0, not -0.0.
    """
    c = as_col(c)
    number = c.try_cast("double")
    return F.when(is_plain_number(c) & (F.abs(number) < F.lit(float("inf"))), number + F.lit(0.0))


def code_key(c) -> Column:
    """Spelling-insensitive key: every Unicode white space removed, upper case."""
    return F.upper(F.regexp_replace(as_col(c), UNICODE_WHITE_SPACE, ""))
