"""Refunded orders: the latest row takes back an amount that an earlier row had charged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roaskit.functions.checks import is_valid_order
from roaskit.functions.dates import parse_ymd
from roaskit.functions.ordering import latest_rank_key


def refund_daily(raw: DataFrame) -> DataFrame:
    """date, refunded_orders, refunded_revenue per date of the refunding row.

    An order is refunded if its latest row has a negative amount and another of
    its rows is a valid order of exactly the opposite amount. Both rows have the
    same absolute amount, so orders are first reduced to one row per absolute
    amount and then to their latest one: the raw rows are read once, and an order
    with very many rows is combined on every task before each shuffle.
    """
    per_amount = raw.groupBy("order_id", F.abs("amount")).agg(
        F.max(latest_rank_key()).alias("latest"), F.max(is_valid_order()).alias("charged"))
    orders = per_amount.groupBy("order_id").agg(F.max(F.struct("latest", "charged")).alias("row"))
    refunded = orders.where((F.col("row.latest.a") < 0) & F.col("row.charged"))
    return refunded.groupBy(parse_ymd("row.latest.d", "transaction_date").alias("date")).agg(
        F.count(F.lit(1)).alias("refunded_orders"), F.sum(-F.col("row.latest.a")).alias("refunded_revenue"))
