"""Validation rules of the staging orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positive_amount(amount: Column | str = "amount") -> Column:
    """Amount above zero. Null and NaN fail (Spark orders NaN above every number)."""
    a = _col(amount)
    return F.coalesce((a > 0) & ~F.isnan(a), F.lit(False))


def has_at_sign(email: Column | str = "customer_email") -> Column:
    """Email text containing '@'. Null fails; a bare '@' passes."""
    return F.coalesce(_col(email).contains("@"), F.lit(False))


def is_valid_order(amount: Column | str = "amount", email: Column | str = "customer_email") -> Column:
    """Both staging rules; never null."""
    return positive_amount(amount) & has_at_sign(email)


def rejection_reason(amount: Column | str = "amount", email: Column | str = "customer_email") -> Column:
    """'bad_amount', else 'bad_email', else null for a row that passes."""
    return (
        F.when(~positive_amount(amount), F.lit("bad_amount"))
        .when(~has_at_sign(email), F.lit("bad_email"))
    )


def strip_white_space(text: Column | str) -> Column:
    """Text with leading and trailing white space removed (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")
