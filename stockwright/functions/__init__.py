"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from stockwright.functions.dates import parse_month_name_date, reformat_as_iso
from stockwright.functions.text import (
    code_key,
    is_plain_number,
    strip_spaces,
    to_number,
    trim_spaces,
    warehouse_code,
)

__all__ = [
    "code_key",
    "is_plain_number",
    "parse_month_name_date",
    "reformat_as_iso",
    "strip_spaces",
    "to_number",
    "trim_spaces",
    "warehouse_code",
]
