"""Reusable fragments of the DuckDB check SQL that states what the Spark queries return.

Each query that can state its result in SQL keeps that SQL as a constant
beside its Spark code; these helpers spell the shared cleaning rules once, in
the same terms as :mod:`stockwright.functions`.
"""

from __future__ import annotations

from stockwright.functions.dates import MONTH_ABBREVIATIONS, MONTH_NAMES

PLAIN_NUMBER_SQL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
WHITE_SPACE_SQL = r"[\t-\r\x{85}\p{Z}]"


def number_sql(x: str) -> str:
    """Text to DOUBLE when plain decimal or exponent notation, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '{PLAIN_NUMBER_SQL}') THEN TRY_CAST({x} AS DOUBLE) END)"


def month_name_date_sql(x: str) -> str:
    """'2021-Mar-05' style text to DATE; anything else NULL."""
    whens = " ".join(
        f"WHEN '{short}' THEN '{n:02d}' WHEN '{full}' THEN '{n:02d}'"
        for n, (short, full) in enumerate(zip(MONTH_ABBREVIATIONS, MONTH_NAMES), start=1))
    month = f"(CASE lower(regexp_extract({x}, '^[0-9]{{4}}-([A-Za-z]+)-', 1)) {whens} END)"
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[A-Za-z]+-[0-9]{{1,2}}') THEN "
            f"TRY_CAST(left({x}, 4) || '-' || {month} || '-' || "
            f"lpad(regexp_extract({x}, '-([0-9]{{1,2}})$', 1), 2, '0') AS DATE) END)")


def tagged_readings_sql(keep_zero: bool = False, keep_unreadable: bool = False,
                        relation: str = "stock_readings") -> str:
    """CTE body: raw readings (stock_readings by default) with cleaned fields and reason."""
    missing = "item IS NULL OR whs IS NULL OR date_text IS NULL"
    if not keep_unreadable:
        missing += " OR qty_text IS NULL"
    rules = [f"WHEN {missing} THEN 'missing'", "WHEN qty_text = 'DC' THEN 'invalid'"]
    if not keep_unreadable:
        rules.append("WHEN quantity IS NULL THEN 'not_numeric'")
    if not keep_zero:
        rules.append("WHEN quantity = 0 THEN 'zero'")
    return f"""
    SELECT *, CASE {' '.join(rules)} END AS reason
    FROM (
      SELECT *, {number_sql('qty_text')} AS quantity, {month_name_date_sql('date_text')} AS record_day
      FROM (
        SELECT source, source_year, line_no, captured_at,
               ItemCode AS raw_item, WhsCode AS raw_whs, OnHand AS raw_onhand, RecordDate AS raw_date,
               replace(ItemCode, ' ', '') AS item,
               split_part(replace(WhsCode, ' ', ''), '.', 1) AS whs,
               replace(OnHand, ' ', '') AS qty_text,
               replace(RecordDate, ' ', '') AS date_text
        FROM {relation}) raw) parsed"""


def jump_sql(v: str, p: str, abs_jump: float = 500.0, rel_jump: float = 5.0,
             inclusive: bool = False) -> str:
    """Never-null jump test of value ``v`` against previous ``p``."""
    op = ">=" if inclusive else ">"
    return (f"(coalesce(abs({v} - {p}) {op} {abs_jump}, false) OR "
            f"coalesce(CASE WHEN {p} <> 0 THEN abs(({v} - {p}) / {p}) END {op} {rel_jump}, false))")


def merged_history_sql(relation: str = "yearly_history") -> str:
    """CTE body: merge_history over yearly_history (largest OnHand, nulls losing), or over another relation."""
    return f"""
    SELECT ItemCode, WhsCode, OnHand, IsCommited, OnOrder, AvgPrice, ValidFor, RecordDate FROM (
      SELECT *, row_number() OVER (PARTITION BY ItemCode, WhsCode, RecordDate
                                   ORDER BY OnHand DESC NULLS LAST, IsCommited DESC, OnOrder DESC,
                                            AvgPrice DESC, ValidFor DESC) AS rn
      FROM {relation}) ranked
    WHERE rn = 1"""


def history_base_sql() -> str:
    """CTE body: merged history rows with a date and a quantity."""
    return f"SELECT * FROM ({merged_history_sql()}) m WHERE RecordDate IS NOT NULL AND OnHand IS NOT NULL"
