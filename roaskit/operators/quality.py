"""Data-quality monitors of the raw feeds.

Every count is an aggregate that Spark combines on each task before
shuffling. Exact copies and repeated keys are counted by first collapsing
equal rows (a group of copies becomes one row with its count), so a group of
copies holding a large share of the table is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roaskit.functions.checks import is_valid_order, strip_white_space
from roaskit.functions.dates import is_standard_date_text
from roaskit.functions.ordering import latest_rank_key

WHITE_SPACE_EDGE = r"^\s|\s$"


def _weighted_if(cond: Column) -> Column:
    """Rows matching ``cond`` among collapsed rows carrying their count ``_n``."""
    return F.coalesce(F.sum(F.when(cond, F.col("_n")).otherwise(0)), F.lit(0)).cast("bigint")


def _collapse(df: DataFrame) -> DataFrame:
    """Equal rows (nulls equal, NaN equal) collapsed to one with their count ``_n``.

    Every rule depends only on a row's values, so the rules are counted on the
    collapsed rows weighted by ``_n``: one pass over the table, and a group of
    copies holding many rows is reduced on each task before the shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def _as_check_rows(summary: DataFrame, checks: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in checks)
    return summary.select(F.expr(f"stack({len(checks)}, {pairs}) AS (check, row_count)")).select(
        "check", F.col("row_count").cast("bigint")
    )


TRANSACTION_CHECKS = [
    "rows", "null_email", "email_without_at", "email_not_lowercase", "email_untrimmed", "null_amount",
    "nan_amount", "non_positive_amount", "null_date", "nonstandard_date", "exact_copy", "repeated_order_id",
]


def transactions_quality_summary(raw: DataFrame) -> DataFrame:
    """One row per rule with the number of raw order rows breaking it."""
    e, a, d = F.col("customer_email"), F.col("amount"), F.col("transaction_date")
    summary = _collapse(raw).agg(
        _weighted_if(F.lit(True)).alias("rows"),
        _weighted_if(e.isNull()).alias("null_email"),
        _weighted_if(e.isNotNull() & ~e.contains("@")).alias("email_without_at"),
        _weighted_if(e.isNotNull() & (F.lower(e) != e)).alias("email_not_lowercase"),
        _weighted_if(e.rlike(WHITE_SPACE_EDGE)).alias("email_untrimmed"),
        _weighted_if(a.isNull()).alias("null_amount"),
        _weighted_if(F.isnan(a)).alias("nan_amount"),
        _weighted_if(a.isNotNull() & ~F.isnan(a) & (a <= 0)).alias("non_positive_amount"),
        _weighted_if(d.isNull()).alias("null_date"),
        _weighted_if(d.isNotNull() & ~is_standard_date_text(d)).alias("nonstandard_date"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("exact_copy"),
        F.count_distinct("order_id").alias("_orders"),
    ).withColumn("repeated_order_id", F.col("rows") - F.col("_orders"))
    return _as_check_rows(summary, TRANSACTION_CHECKS)


CAMPAIGN_CHECKS = [
    "rows", "null_spend", "zero_spend", "negative_spend", "null_clicks", "null_conversions",
    "conversions_over_clicks", "null_date", "nonstandard_date", "exact_copy",
]


def campaign_quality_summary(raw: DataFrame) -> DataFrame:
    """One row per rule with the number of raw campaign rows breaking it."""
    s, c, v, d = F.col("ad_spend"), F.col("clicks"), F.col("conversions"), F.col("date")
    summary = _collapse(raw).agg(
        _weighted_if(F.lit(True)).alias("rows"),
        _weighted_if(s.isNull()).alias("null_spend"),
        _weighted_if(s == 0).alias("zero_spend"),
        _weighted_if(s < 0).alias("negative_spend"),
        _weighted_if(c.isNull()).alias("null_clicks"),
        _weighted_if(v.isNull()).alias("null_conversions"),
        _weighted_if(v > c).alias("conversions_over_clicks"),
        _weighted_if(d.isNull()).alias("null_date"),
        _weighted_if(d.isNotNull() & ~is_standard_date_text(d)).alias("nonstandard_date"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("exact_copy"),
    )
    return _as_check_rows(summary, CAMPAIGN_CHECKS)


def order_duplicate_report(raw: DataFrame) -> DataFrame:
    """Orders with more than one raw row: copies, versions, landing window, latest validity.

    Three aggregation levels: equal full rows, then equal versions (email,
    amount, date), then orders. The latest version is the maximum of the
    ranking struct, the same row the staging dedup keeps.
    """
    full = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    versions = full.groupBy("order_id", "customer_email", "amount", "transaction_date").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("full_rows"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    ranked = versions.withColumn("_rank", F.struct(latest_rank_key().alias("k"), is_valid_order().alias("valid")))
    orders = ranked.groupBy("order_id").agg(
        F.sum("n").alias("rows"),
        F.sum("full_rows").alias("_full_rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
        F.max("_rank").alias("_latest"),
    )
    return orders.where(F.col("rows") > 1).select(
        "order_id", "rows",
        (F.col("rows") - F.col("_full_rows")).alias("exact_copies"),
        "versions", "first_landed", "last_landed",
        F.col("_latest.valid").alias("latest_is_valid"),
    )


def orders_voided_by_latest_row(raw: DataFrame) -> DataFrame:
    """Orders whose latest row fails validation while another of their rows passes."""
    valid = is_valid_order()
    per = raw.groupBy("order_id").agg(
        F.max(F.struct(latest_rank_key().alias("k"), F.col("amount").alias("amount"),
                       F.col("customer_email").alias("email"), valid.alias("valid"))).alias("_latest"),
        F.sum(F.when(valid, 1).otherwise(0)).cast("bigint").alias("valid_rows"),
        F.max(F.when(valid, F.col("amount"))).alias("best_valid_amount"),
    )
    return per.where(~F.col("_latest.valid") & (F.col("valid_rows") > 0)).select(
        "order_id",
        F.col("_latest.amount").alias("latest_amount"),
        F.col("_latest.email").alias("latest_email"),
        "valid_rows", "best_valid_amount",
    )


def email_spelling_variants(raw: DataFrame) -> DataFrame:
    """Addresses typed in several spellings that differ only in case or surrounding white space.

    Spellings and orders are counted apart: two distinct counts in one aggregation would
    make each task hold every row several times.
    """
    emails = raw.where(F.col("customer_email").isNotNull())
    normalized = F.lower(strip_white_space("customer_email")).alias("normalized")
    none, one = (F.lit(n).cast("long") for n in (0, 1))
    spellings = emails.groupBy("customer_email").agg(F.count(F.lit(1)).alias("rows")).select(
        normalized, one.alias("spellings"), "rows", none.alias("orders"))
    orders = emails.where(F.col("order_id").isNotNull()).select(normalized, "order_id").distinct().select(
        "normalized", none.alias("spellings"), none.alias("rows"), one.alias("orders"))
    per = spellings.unionByName(orders).groupBy("normalized").agg(*(F.sum(c).alias(c) for c in ("spellings", "rows", "orders")))
    return per.where(F.col("spellings") >= 2)


def raw_load_audit(transactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Rows, distinct rows, distinct keys and landing window per loaded source file."""
    def per_file(df: DataFrame, feed: str, key: str) -> DataFrame:
        """Audit rows of one feed, one per source file."""
        full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        return full.groupBy("source_file").agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct(key).alias("distinct_keys"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        ).select("source_file", F.lit(feed).alias("feed"), "rows", "distinct_rows", "distinct_keys",
                 "first_landed", "last_landed")

    return per_file(transactions, "transactions", "order_id").unionByName(
        per_file(campaigns, "marketing", "campaign_id")
    )
