"""Roll-ups of the gold daily table.

Gold holds one row per calendar day, so its size is bounded by the calendar,
not by the raw data. Trailing and running sums are still written without a
window over the whole table: the 7-day sum spreads each day onto the seven
days it counts for and totals them, and the year-to-date sum partitions by year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roaskit.functions.dates import week_start
from roaskit.functions.ratios import safe_divide
from roaskit.session import checkpoint_dir
from roaskit.operators.topk import top_ranked


def _ratios(df: DataFrame) -> list:
    return [
        safe_divide("total_revenue", "total_spend").alias("ROAS"),
        safe_divide("total_spend", "total_orders").alias("CPA"),
    ]


def weekly_roas(gold: DataFrame) -> DataFrame:
    """Gold rolled up to ISO weeks (Monday starts)."""
    weeks = gold.groupBy(week_start("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_spend").alias("total_spend"),
        F.sum("total_clicks").alias("total_clicks"),
        F.sum("total_conversions").alias("total_conversions"),
    )
    return weeks.select("*", *_ratios(weeks))


def monthly_roas_rollup(gold: DataFrame) -> DataFrame:
    """Month, year and grand-total levels of the gold table, with ROAS and CPA at each."""
    rolled = gold.rollup(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.grouping_id().alias("_level"),
        F.count(F.lit(1)).alias("days"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_spend").alias("total_spend"),
    )
    level = F.when(F.col("_level") == 0, "month").when(F.col("_level") == 1, "year").otherwise("all")
    return rolled.select(
        level.alias("level"), F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "days", "total_revenue", "total_orders", "total_spend", *_ratios(rolled),
    )


def roas_rolling_7d(gold: DataFrame) -> DataFrame:
    """Trailing seven calendar days (d-6 .. d) of revenue, orders and spend per gold date.

    Each gold day is spread onto itself and the six days after it; a target
    day is kept when one of its rows is its own (offset 0), so gold is read once.
    """
    spread = gold.select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("offset"),
        "date", "total_revenue", "total_orders", "total_spend",
    ).select(F.date_add("date", F.col("offset")).alias("date"), "offset", "total_revenue", "total_orders", "total_spend")
    windows = spread.groupBy("date").agg(
        F.count(F.lit(1)).alias("days_7d"),
        F.sum("total_revenue").alias("revenue_7d"),
        F.sum("total_orders").alias("orders_7d"),
        F.sum("total_spend").alias("spend_7d"),
        F.max(F.col("offset") == 0).alias("_on_gold"),
    )
    on_gold = windows.where(F.col("_on_gold"))
    return on_gold.select(
        "date", "days_7d", "revenue_7d", "orders_7d", "spend_7d",
        safe_divide("revenue_7d", "spend_7d").alias("roas_7d"),
    )


def cumulative_revenue_spend(gold: DataFrame) -> DataFrame:
    """Year-to-date revenue, orders, spend and ROAS along the gold dates."""
    ytd = Window.partitionBy(F.year("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spend = F.coalesce(F.sum("total_spend").over(ytd), F.lit(0.0))
    out = gold.select(
        "date",
        F.sum("total_revenue").over(ytd).alias("ytd_revenue"),
        F.sum("total_orders").over(ytd).alias("ytd_orders"),
        spend.alias("ytd_spend"),
    )
    return out.select("*", safe_divide("ytd_revenue", "ytd_spend").alias("ytd_roas"))


def daily_calendar_roas(sales: DataFrame, marketing: DataFrame) -> DataFrame:
    """One row per calendar day between the first and last dated sale or campaign row.

    The two daily tables are joined once and checkpointed (one row per day), so
    the calendar bounds and the gap filling read the same rows without
    recomputing the staging orders.
    """
    s = sales.where(F.col("date").isNotNull()).withColumn("has_sales", F.lit(True))
    m = marketing.where(F.col("date").isNotNull()).withColumn("has_marketing", F.lit(True))
    checkpoint_dir(sales.sparkSession)
    known = s.join(m, "date", "full_outer").checkpoint(eager=True)
    bounds = known.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    cal = days.join(known, "date", "left")
    hs = F.col("has_sales").isNotNull()
    hm = F.col("has_marketing").isNotNull()
    out = cal.select(
        "date",
        hs.alias("has_sales"),
        hm.alias("has_marketing"),
        F.when(hs, F.col("total_revenue")).otherwise(F.lit(0.0)).alias("total_revenue"),
        F.when(hs, F.col("total_orders")).otherwise(F.lit(0).cast("bigint")).alias("total_orders"),
        F.when(hm, F.col("total_spend")).otherwise(F.lit(0.0)).alias("total_spend"),
        F.when(hm, F.col("total_clicks")).otherwise(F.lit(0).cast("bigint")).alias("total_clicks"),
        F.when(hm, F.col("total_conversions")).otherwise(F.lit(0).cast("bigint")).alias("total_conversions"),
    )
    return out.select("*", *_ratios(out))


def weekday_roas(gold: DataFrame) -> DataFrame:
    """Revenue, spend and ROAS by ISO day of the week (1 Monday .. 7 Sunday)."""
    per = gold.groupBy((F.weekday("date") + 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_spend").alias("total_spend"),
    )
    return per.select(
        "weekday", "days", "total_revenue", "total_spend",
        safe_divide("total_revenue", "total_spend").alias("ROAS"),
        safe_divide("total_revenue", "days").alias("avg_daily_revenue"),
    )


def daily_cost_per_conversion(gold: DataFrame) -> DataFrame:
    """Cost per reported conversion next to cost per order, and their gap, per gold date."""
    return gold.select(
        "date", "total_orders", "total_conversions",
        safe_divide("total_spend", "total_conversions").alias("cost_per_conversion"),
        "CPA",
        (F.col("total_conversions") - F.col("total_orders")).alias("conversion_gap"),
    )


def revenue_spend_correlation(gold: DataFrame) -> DataFrame:
    """Pearson correlation of daily revenue with spend, clicks and conversions.

    Built from population covariance and variances, which never divide by
    zero; null when fewer than two rows qualify or a side has no variance.
    """
    def pearson(other: str):
        """Correlation of daily revenue with ``other`` over rows where both are non-null."""
        pair = F.col("total_revenue").isNotNull() & F.col(other).isNotNull()
        x = F.when(pair, F.col("total_revenue"))
        y = F.when(pair, F.col(other).cast("double"))
        n = F.count(x)
        denom = F.sqrt(F.var_pop(x) * F.var_pop(y))
        return F.when((n >= 2) & (denom > 0), F.try_divide(F.covar_pop(x, y), denom))

    return gold.agg(
        F.count(F.lit(1)).alias("days"),
        pearson("total_spend").alias("r_spend"),
        pearson("total_clicks").alias("r_clicks"),
        pearson("total_conversions").alias("r_conversions"),
    )


def top_days_by_roas(gold: DataFrame, n: int = 10) -> DataFrame:
    """The n gold dates with the highest ROAS, ties by later date first."""
    scored = gold.where(F.col("ROAS").isNotNull())
    return top_ranked(scored, n, [("ROAS", True), ("date", True)], ["date", "ROAS", "total_revenue", "total_spend"])
