"""Per-customer reports over the staging orders.

A customer is a staging customer_email value: lower case but untrimmed. A
shared address (such as a guest checkout) can carry a large share of orders;
every step aggregates per task before shuffling, and the cohort step first
reduces each customer to one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roaskit.functions.checks import strip_white_space
from roaskit.functions.dates import month_start
from roaskit.functions.ratios import safe_divide
from roaskit.operators.numbering import number_rows
from roaskit.operators.topk import top_ranked


def customer_order_summary(staging: DataFrame) -> DataFrame:
    """customer_email, orders, revenue, avg_order, first_order, last_order."""
    per = staging.groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("revenue"),
        F.min("transaction_date").alias("first_order"),
        F.max("transaction_date").alias("last_order"),
    )
    return per.select(
        "customer_email", "orders", "revenue",
        safe_divide("revenue", "orders").alias("avg_order"),
        "first_order", "last_order",
    )


def top_customers_by_revenue(summary: DataFrame, n: int = 100) -> DataFrame:
    """The n customers with the most revenue, ranked 1..n (ties by email)."""
    return top_ranked(summary, n, [("revenue", True), ("customer_email", False)], ["customer_email", "orders", "revenue"])


def customer_rfm_scores(summary: DataFrame) -> DataFrame:
    """customer_email with scores from 1 to 5 for recency, frequency and revenue.

    A score is 1 plus the whole part of five times the share of customers with a
    strictly smaller value, so equal values share a score. It only depends on
    whether the value exceeds those at four places of the sorted customers; the
    sort is split over many tasks when there are many of them. ``summary`` is read
    several times and should be stored.
    """
    customers = summary.count()
    places = [-(-k * customers // 5) for k in range(1, 5)]

    def score(measure: Column) -> Column:
        values = summary.select(F.lit(0).alias("all"), measure.alias("value"))
        numbered = number_rows(values, "all", [F.col("value").asc_nulls_first()], "place")
        at = {r["place"]: r["value"] for r in numbered.where(F.col("place").isin(places)).collect()}
        cuts = [at.get(place) for place in places]
        return sum(((measure.isNotNull() if cut is None else F.coalesce(measure > F.lit(cut), F.lit(False))).cast("int")
                    for cut in cuts), F.lit(1))

    return summary.select(
        "customer_email", score(F.col("last_order")).alias("recency_score"), score(F.col("orders")).alias("frequency_score"),
        score(F.round("revenue", 2)).alias("monetary_score"))


def customer_monthly_cohorts(staging: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, active in each later month."""
    monthly = (
        staging.where(F.col("transaction_date").isNotNull())
        .groupBy("customer_email", month_start("transaction_date").alias("month"))
        .agg(F.sum("amount").alias("revenue"))
    )
    # One row per customer and month, so each window holds at most one customer's months.
    with_cohort = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_email")))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + (F.month("month") - F.month("cohort_month"))
    ).cast("int")
    cells = with_cohort.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("revenue").alias("revenue"),
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers", "revenue")


def email_domain_revenue(staging: DataFrame) -> DataFrame:
    """Revenue, orders and distinct customers per email domain (text after the last '@')."""
    domain = strip_white_space(F.substring_index("customer_email", "@", -1))
    per_customer = staging.groupBy(domain.alias("domain"), "customer_email").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"),
    )
    return per_customer.groupBy("domain").agg(
        F.sum("orders").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").alias("revenue"),
    )


def distinct_customers_daily(staging: DataFrame) -> DataFrame:
    """Exact distinct customers and orders per staging date (null date included).

    Counted in two steps, per (date, customer) then per date, so no distinct
    aggregate is needed and a busy customer is combined on each task first.
    """
    per_pair = staging.groupBy(F.col("transaction_date").alias("date"), "customer_email").agg(
        F.count(F.lit(1)).alias("orders")
    )
    return per_pair.groupBy("date").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").alias("orders"),
    )


def distinct_customers_daily_approx(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per staging date; orders exact."""
    return staging.groupBy(F.col("transaction_date").alias("date")).agg(
        F.approx_count_distinct("customer_email", rsd).alias("approx_customers"),
        F.count(F.lit(1)).alias("orders"),
    )


def new_customer_acquisition(staging: DataFrame, marketing: DataFrame) -> DataFrame:
    """Per date with both sales and spend: new and returning customers, their revenue, and
    the spend per newly acquired customer.

    A customer is new on the date of their first dated staging order. Orders are
    first reduced to one row per customer and date, so each customer's window
    holds at most one row per day, however many orders a shared address has.
    """
    per_day = (
        staging.where(F.col("transaction_date").isNotNull())
        .groupBy("customer_email", F.col("transaction_date").alias("date"))
        .agg(F.sum("amount").alias("revenue"))
    )
    first = F.min("date").over(Window.partitionBy("customer_email"))
    flagged = per_day.withColumn("is_new", F.col("date") == first)
    daily = flagged.groupBy("date").agg(
        F.sum(F.col("is_new").cast("long")).alias("new_customers"),
        F.sum((~F.col("is_new")).cast("long")).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("revenue"))), F.lit(0.0)).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("revenue"))), F.lit(0.0)).alias("returning_revenue"),
    )
    joined = daily.join(marketing.select("date", "total_spend"), "date", "inner")
    return joined.select(
        "date", "new_customers", "returning_customers", "new_revenue", "returning_revenue", "total_spend",
        safe_divide("total_spend", "new_customers").alias("cost_per_new_customer"),
    )
