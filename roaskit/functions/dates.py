"""Date text parsing.

Raw dates are text such as ``2026-01-05``, ``2026-1-5`` or `` 2026-01-05 ``.
They are parsed strictly: surrounding spaces are removed, month and day may
have one or two digits, and any other text fails the job instead of silently
becoming null. Null text stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, month and day after trimming: four digits, then one or two, then one or two.
YMD_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# The canonical stored form: four digits, dash, two digits, dash, two digits.
STANDARD_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_ymd(text: Column | str) -> Column:
    """Parse year-month-day text to a date; null for text that is not one."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(YMD_TEXT), F.try_to_date(trimmed, "yyyy-M-d"))


def parse_ymd(text: Column | str, what: str = "date") -> Column:
    """Parse year-month-day text to a date; fail the job on text that is not one.

    The error is raised lazily, only for rows whose value is computed, so text on
    rows that a filter removes first is never checked.
    """
    trimmed = F.trim(_col(text))
    parsed = try_parse_ymd(text)
    return (
        F.when(trimmed.isNull(), F.lit(None).cast("date"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"unparseable {what} text: '"), trimmed, F.lit("'"))).cast("date"))
    )


def is_standard_date_text(text: Column | str) -> Column:
    """True when the stored text is exactly ``YYYY-MM-DD`` with no spaces."""
    return _col(text).rlike(STANDARD_DATE_TEXT)


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_trunc("week", _col(d)).cast("date")


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(d), "month")
