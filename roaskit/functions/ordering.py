"""The "latest row" order of raw orders.

Within an order_id, rows rank by transaction_date text descending (code-point
order, nulls last), then amount descending (nulls last, NaN above every
number), then customer_email ascending (nulls last). The date is compared as
stored text, so '2026-1-5' outranks '2026-01-20'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_first_order(date: str = "transaction_date", amount: str = "amount", email: str = "customer_email") -> list[Column]:
    """Sort expressions for a window or a sort, latest row first."""
    return [F.col(date).desc_nulls_last(), F.col(amount).desc_nulls_last(), F.col(email).asc_nulls_last()]


def descending_text_key(text: Column | str) -> Column:
    """A string whose ascending order is the descending code-point order of ``text``.

    The UTF-8 bytes are written as hex, each hex digit is complemented, and 'G'
    (above every hex digit) ends the key, so a prefix sorts after its extensions.
    Null stays null.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.concat(F.translate(F.hex(F.encode(t, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def latest_rank_key(date: str = "transaction_date", amount: str = "amount", email: str = "customer_email") -> Column:
    """A struct whose maximum is the latest row of the order.

    Struct comparison puts nulls first, so taking the maximum ranks null dates
    and amounts last and NaN amounts first; the email is ranked ascending with
    nulls last through ``descending_text_key``. Used by aggregations (including
    streaming ones) that must pick the same row as ``latest_first_order``.
    """
    return F.struct(
        F.col(date).alias("d"),
        F.col(amount).alias("a"),
        F.col(email).isNotNull().alias("e_present"),
        descending_text_key(F.col(email)).alias("e_key"),
    )
