"""Staging orders: latest raw row per order, then validation, then normalization.

Ranking comes before validation, so an order whose latest row is invalid is
dropped even when an older row was valid. Emails are lower-cased (not
trimmed) and date text is parsed strictly; a surviving row with unparseable
date text fails the job, while text on dropped rows is never parsed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roaskit.functions.checks import is_valid_order, rejection_reason
from roaskit.functions.dates import parse_ymd
from roaskit.functions.ordering import latest_first_order
from roaskit.operators.dedup import ORDER_COLUMNS, dedup_latest
from roaskit.operators.numbering import number_rows


def staging_values(row: str = "") -> list[Column]:
    """The staging columns besides order_id, from raw columns whose names start with ``row``."""
    return [
        F.lower(f"{row}customer_email").alias("customer_email"),
        F.col(f"{row}amount").cast("double").alias("amount"),
        parse_ymd(f"{row}transaction_date", "transaction_date").alias("transaction_date"),
    ]


def normalize_orders(valid: DataFrame) -> DataFrame:
    """Lower-case the email and parse the date of validated latest rows."""
    return valid.select("order_id", *staging_values())


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Staging orders: order_id, customer_email, amount, transaction_date (date)."""
    latest = dedup_latest(raw)
    return normalize_orders(latest.where(is_valid_order()))


def quarantine_orders(raw: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Every raw row that does not become a staging order, with its reason.

    Rows below the first of their order are 'superseded'; a first row that fails
    validation gets 'bad_amount' or 'bad_email'.
    """
    ranked = number_rows(raw.select(*ORDER_COLUMNS), "order_id", latest_first_order(), "_rn", hot_rows)
    reason = F.when(F.col("_rn") > 1, F.lit("superseded")).otherwise(rejection_reason())
    return ranked.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_rn")


def changed_rows(rows: DataFrame) -> DataFrame:
    """order_id, change and the new values, from staging rows ``old`` and ``new`` of each order (null: none).

    Two nulls compare equal; orders that stay as they are drop out.
    """
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return rows.where(~F.col("old").eqNullSafe(F.col("new"))).select("order_id", change.alias("change"), "new.*")


def staging_changes(changes: DataFrame, values: Callable[[str], list[Column]] = staging_values) -> DataFrame:
    """Orders whose staging row is inserted, updated or deleted when their latest raw row goes from ``before`` to ``after``."""

    def staged(row: str) -> Column:
        valid = F.col(row).isNotNull() & is_valid_order(f"{row}.amount", f"{row}.customer_email")
        return F.when(valid, F.struct(*values(f"{row}.")))

    return changed_rows(changes.select("order_id", staged("before").alias("old"), staged("after").alias("new")))
