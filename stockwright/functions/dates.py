"""Date parsing for the 'yyyy-MMM-dd' text dates of the stock logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.util import as_col

# English month names, abbreviated and full, in calendar order.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]
MONTH_NAMES = ["january", "february", "march", "april", "may", "june",
               "july", "august", "september", "october", "november", "december"]

# Four-digit year, month word, one- or two-digit day, separated by '-', nothing else.
MONTH_NAME_DATE = r"^[0-9]{4}-[A-Za-z]+-[0-9]{1,2}\z"


def parse_month_name_date(c) -> Column:
    """'2021-Mar-05', '2021-MAR-5' or '2021-March-05' to a date; anything else is null.

    The shape is checked first; Spark's date parser then reads the month as an
    English abbreviation or full name in any case and rejects impossible days
    such as '2021-Feb-30'. ISO dates, two-digit years, trailing junk and other
    month spellings ('Sept') give null. The expression stays small, because
    Spark copies it into every filter that uses the parsed date.
    """
    c = as_col(c)
    parsed = F.coalesce(F.try_to_date(c, "yyyy-MMM-d"), F.try_to_date(c, "yyyy-MMMM-d"))
    return F.when(c.rlike(MONTH_NAME_DATE), parsed)


def reformat_as_iso(c) -> Column:
    """Rewrite a month-name text date as 'yyyy-MM-dd' text; unreadable gives null."""
    return F.date_format(parse_month_name_date(c), "yyyy-MM-dd")


def reformat_date(c, input_format: str = "yyyy-MMM-dd", output_format: str = "yyyy-MM-dd") -> Column:
    """Rewrite a text date from one pattern to another; the result is text, null if unreadable."""
    return F.date_format(F.try_to_date(as_col(c), input_format), output_format)
