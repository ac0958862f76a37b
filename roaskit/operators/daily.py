"""Daily totals and the gold ROAS table.

Both sides are totalled by day before they are joined, so the join sees one
row per day on each side; Spark aggregates partially on every map task first,
which also absorbs busy days. The join is inner on the date: days with only
sales, only spend, or a null date do not reach gold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roaskit.functions.dates import parse_ymd
from roaskit.functions.ratios import safe_divide


def money_sum(column: str, exact_scale: int | None = None) -> Column:
    """Sum of a money column.

    By default doubles are summed, so the last bits can depend on the order in
    which tasks combine their partial sums. With ``exact_scale`` each value is
    rounded to that many decimals and summed as a decimal, which is exact and
    therefore the same for any partitioning; NaN and infinite values count as
    null in that mode.
    """
    if exact_scale is None:
        return F.sum(column)
    c = F.col(column)
    finite = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    return F.sum(F.round(finite, exact_scale).cast(f"decimal(38,{exact_scale})")).cast("double")


def daily_sales(staging: DataFrame, distinct_orders: bool = False, exact_scale: int | None = None) -> DataFrame:
    """date, total_revenue, total_orders per staging transaction_date (null is a group).

    Staging keys are unique, so counting order_id equals counting distinct
    order_id; ``distinct_orders=True`` counts distinct ids for tables that may
    hold repeats, at the price of one more shuffle.
    """
    orders = F.count_distinct("order_id") if distinct_orders else F.count("order_id")
    return staging.groupBy(F.col("transaction_date").alias("date")).agg(
        money_sum("amount", exact_scale).alias("total_revenue"),
        orders.alias("total_orders"),
    )


def daily_marketing(campaigns: DataFrame, exact_scale: int | None = None) -> DataFrame:
    """date, total_spend, total_clicks, total_conversions over all raw campaign rows.

    Nothing is cleaned: copies count each time, negative spend is added, and
    campaign_id is ignored. Date text is parsed strictly (one null group).
    """
    return campaigns.groupBy(parse_ymd("date", "campaign date").alias("date")).agg(
        money_sum("ad_spend", exact_scale).alias("total_spend"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"),
    )


def daily_marketing_from_campaigns(campaign_daily: DataFrame) -> DataFrame:
    """Daily marketing totals summed from per-campaign daily totals (same values as
    ``daily_marketing`` over the raw rows, without reading them again)."""
    return campaign_daily.groupBy("date").agg(
        F.sum("total_spend").alias("total_spend"),
        F.sum("total_clicks").alias("total_clicks"),
        F.sum("total_conversions").alias("total_conversions"),
    )


def marketing_roi(sales: DataFrame, marketing: DataFrame, include_cpa: bool = True) -> DataFrame:
    """Gold rows: one per date present in both daily tables, with ROAS (and CPA)."""
    joined = sales.join(marketing, "date", "inner")
    cols = [
        "date", "total_revenue", "total_orders", "total_spend", "total_clicks", "total_conversions",
        safe_divide("total_revenue", "total_spend").alias("ROAS"),
    ]
    if include_cpa:
        cols.append(safe_divide("total_spend", "total_orders").alias("CPA"))
    return joined.select(*cols)


def gold_daily(staging: DataFrame, campaigns: DataFrame, include_cpa: bool = True,
               distinct_orders: bool = False, exact_scale: int | None = None) -> DataFrame:
    """The gold table from staging orders and raw campaign rows."""
    return marketing_roi(daily_sales(staging, distinct_orders, exact_scale), daily_marketing(campaigns, exact_scale), include_cpa)


def unmatched_days(sales: DataFrame, marketing: DataFrame) -> DataFrame:
    """Dates found on exactly one side, with side 'sales_only' or 'marketing_only'.

    A null date never matches, so each side's null group is listed on its own.
    """
    s = sales.select("date", "total_revenue", "total_orders", F.lit(True).alias("_s"))
    m = marketing.select(F.col("date").alias("m_date"), "total_spend", F.lit(True).alias("_m"))
    both = s.join(m, s["date"] == m["m_date"], "full_outer")
    return both.where(F.col("_s").isNull() | F.col("_m").isNull()).select(
        F.coalesce("date", "m_date").alias("date"),
        F.when(F.col("_s").isNotNull(), F.lit("sales_only")).otherwise(F.lit("marketing_only")).alias("side"),
        "total_revenue",
        "total_orders",
        "total_spend",
    )
