"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from roaskit.functions.checks import has_at_sign, is_valid_order, positive_amount
from roaskit.functions.dates import is_standard_date_text, parse_ymd, week_start
from roaskit.functions.ratios import safe_divide

__all__ = [
    "has_at_sign",
    "is_valid_order",
    "positive_amount",
    "is_standard_date_text",
    "parse_ymd",
    "week_start",
    "safe_divide",
]
