"""Orders credited to the ad campaign whose link the buyer clicked last."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roaskit.functions.ordering import descending_text_key
from roaskit.functions.ratios import safe_divide
from roaskit.operators.asof import as_of


def order_clicks(visits: DataFrame, hours: int = 720) -> DataFrame:
    """order_id and the campaign_id to credit, for the orders that have a page view and a click before it.

    An order's visitor and time are those of its earliest page view (at equal times
    the smallest visitor_id). The visitor's latest click up to then counts if it is at
    most ``hours`` old; at equal times the smallest campaign_id does.
    """
    confirmed = visits.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(F.struct("visited_at", "visitor_id")).alias("first")).select("order_id", "first.*")
    clicks = visits.where(F.col("campaign_id").isNotNull()).select("visitor_id", "visited_at", F.struct(
        F.col("visited_at").alias("at"), descending_text_key("campaign_id").alias("rank"), "campaign_id").alias("click"))
    last = as_of(confirmed, clicks, "visitor_id", "visited_at", "click", F.max, F.greatest)
    age = F.unix_micros("visited_at") - F.unix_micros("click.at")
    return last.where(age <= hours * 3_600_000_000).select("order_id", "click.campaign_id")


def campaign_click_roas(staging: DataFrame, campaigns: DataFrame, visits: DataFrame) -> DataFrame:
    """campaign_id, orders, revenue, total_spend and ROAS; orders without a click are credited to null."""
    credited = staging.select("order_id", "amount").join(order_clicks(visits), "order_id", "left").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    spend = campaigns.groupBy(F.col("campaign_id").alias("spender")).agg(F.sum("ad_spend").alias("total_spend"))
    both = credited.join(spend, F.col("campaign_id").eqNullSafe(F.col("spender")), "full_outer")
    return both.select(
        F.coalesce("campaign_id", "spender").alias("campaign_id"), F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "total_spend",
    ).withColumn("ROAS", safe_divide("revenue", "total_spend"))
