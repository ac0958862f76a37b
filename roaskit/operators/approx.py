"""Approximate reports built on mergeable sketches.

Sketches are combined per task and merged after the shuffle, so their cost
does not depend on how rows are spread over keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roaskit.functions.dates import month_start

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def heavy_hitter_emails(raw: DataFrame, report_share: float = 0.0075, max_items: int = 20000) -> DataFrame:
    """Email values carrying a large share of rows, from a frequent-items sketch.

    The sketch tracks ``max_items`` counters, so each estimate is within about
    3.5 / max_items of the row total. Values whose estimated share is at least
    ``report_share`` are reported (between the 0.5% that must not appear and the
    1% that must).
    """
    k = int(1 / report_share) + 1
    sketch = raw.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(customer_email, {k}, {max_items})").alias("top"),
    )
    items = sketch.select("total", F.explode("top").alias("t")).select(
        F.col("t.item").alias("customer_email"), F.col("t.count").cast("bigint").alias("est_rows"), "total"
    )
    return items.where(F.col("customer_email").isNotNull()).select(
        "customer_email", "est_rows", (F.col("est_rows") / F.col("total")).alias("share")
    ).where(F.col("share") >= report_share)


def order_amount_quantiles(staging: DataFrame, quantiles: list[float] | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate amount quantiles per calendar month (rank error about 1/accuracy)."""
    qs = quantiles or QUANTILES
    per = staging.where(F.col("transaction_date").isNotNull()).groupBy(
        month_start("transaction_date").alias("month_start")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("amount", F.array(*[F.lit(q) for q in qs]), accuracy).alias("_values"),
    )
    return per.select(
        "month_start",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("p"), F.col("_values").alias("amount"))).alias("z"),
        "orders",
    ).select("month_start", F.col("z.p").alias("p"), "orders", F.col("z.amount").alias("amount"))


def daily_customer_sketches(staging: DataFrame, precision: int = 12) -> DataFrame:
    """date, orders and a HyperLogLog sketch of the day's customers, from which any span of days can be counted.

    A sketch has 2 ** precision places; its estimates are off by about 1.04 / sqrt(places).
    """
    return staging.where(F.col("transaction_date").isNotNull()).groupBy(F.col("transaction_date").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_email", precision).alias("customers"))


def active_customers(sketches: DataFrame, days: int = 30) -> DataFrame:
    """date, active_customers and orders of the ``days`` up to each calendar day, from ``daily_customer_sketches``.

    Every day is added to the windows it belongs to, so no window needs all days in one task.
    """
    span = sketches.agg(F.min("date").alias("first"), F.max("date").alias("last")).where(F.col("first").isNotNull())
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    windows = sketches.select(F.explode(F.sequence("date", F.date_add("date", days - 1))).alias("date"), "orders", "customers")
    return calendar.join(windows, "date", "left").groupBy("date").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"))
