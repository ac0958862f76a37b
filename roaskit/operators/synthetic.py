"""Synthetic order and campaign data with deliberate defects, as Spark jobs.

Every draw is a seeded hash of the row (see ``functions.draws``), so outputs
are repeatable for any partitioning and survive task retries. Row selection
is independent per row, never a global sort or a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roaskit.functions import draws

# Email text without '@' written into malformed rows.
MALFORMED_EMAIL = "invalid_email_format"


def row_key(df: DataFrame) -> list[Column]:
    """The hash key of a row: its ``_row_hash`` and ``_row_copy`` identity when
    present (see ``sources.tables.with_row_identity``), so exact copies draw
    independently; otherwise all its columns, so equal rows draw equally."""
    if "_row_hash" in df.columns and "_row_copy" in df.columns:
        return [F.col("_row_hash"), F.col("_row_copy")]
    return [F.col(c) for c in df.columns]


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("_row_hash", "_row_copy")]


def inject_defects(df: DataFrame, *, seed: int, email_rate: float = 0.10, amount_rate: float = 0.05,
                   key: list[Column] | None = None) -> DataFrame:
    """Null email_rate/2 of emails, replace another email_rate/2 with text without '@',
    and independently redraw amount_rate of amounts over whole cents in [-50, 500]."""
    k = key or row_key(df)
    u_email = draws.uniform(seed, "email", *k)
    u_amount = draws.uniform(seed, "amount", *k)
    email = (
        F.when(u_email < email_rate / 2, F.lit(None).cast("string"))
        .when(u_email < email_rate, F.lit(MALFORMED_EMAIL))
        .otherwise(F.col("customer_email"))
    )
    amount = F.when(u_amount < amount_rate, draws.uniform_cents(seed, "new_amount", -50.0, 500.0, *k)).otherwise(F.col("amount"))
    return df.withColumns({"customer_email": email, "amount": amount}).select(*_data_columns(df))


def sample_rows(df: DataFrame, fraction: float, *, seed: int, key: list[Column] | None = None,
                purpose: str = "sample") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Draws hash the row key (see ``row_key``), so the result does not depend on
    partitioning.
    """
    k = key or row_key(df)
    return df.where(draws.uniform(seed, purpose, *k) < fraction).select(*_data_columns(df))


def inject_duplicates(df: DataFrame, fraction: float = 0.05, *, seed: int, key: list[Column] | None = None) -> DataFrame:
    """Every row once plus one exact copy of each row selected with probability ``fraction``.

    One pass: each row is emitted once, or twice when selected.
    """
    k = key or row_key(df)
    copies = F.when(draws.uniform(seed, "duplicate", *k) < fraction, 2).otherwise(1)
    cols = _data_columns(df)
    return df.select(F.explode(F.array_repeat(F.struct(*cols), copies)).alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def generate_transactions(spark: SparkSession, n: int = 1000, *, end_date: str, seed: int, days: int = 30,
                          partitions: int | None = None) -> DataFrame:
    """n clean orders: UUID-shaped id, an address, amount over cents in 10-500, a date in the last ``days`` days."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    i = F.col("id")
    user = F.concat(F.lit("user"), draws.uniform_int(seed, "user", 0, 10**9, i).cast("string"))
    date = F.date_sub(F.lit(end_date).cast("date"), draws.uniform_int(seed, "day", 0, days, i).cast("int"))
    return ids.select(
        draws.hex_id(seed, "order", i).alias("order_id"),
        F.concat(user, F.lit("@example.com")).alias("customer_email"),
        draws.uniform_cents(seed, "amount", 10.0, 500.0, i).alias("amount"),
        F.date_format(date, "yyyy-MM-dd").alias("transaction_date"),
    )


def generate_marketing(spark: SparkSession, days: int = 30, campaigns_per_day: int = 1, *, end_date: str,
                       seed: int) -> DataFrame:
    """Campaign rows back from ``end_date``: id CAMP-100..999, spend 100-1000,
    clicks = spend x 0.5-2.5, conversions = clicks x 0.01-0.1 (both truncated)."""
    ids = spark.range(0, days * campaigns_per_day)
    i = F.col("id")
    spend = draws.uniform_cents(seed, "spend", 100.0, 1000.0, i)
    clicks = F.floor(spend * (F.lit(0.5) + draws.uniform(seed, "ctr", i) * 2.0)).cast("long")
    conversions = F.floor(clicks * (F.lit(0.01) + draws.uniform(seed, "cvr", i) * 0.09)).cast("long")
    day = (i / F.lit(campaigns_per_day)).cast("int")
    return ids.select(
        F.concat(F.lit("CAMP-"), draws.uniform_int(seed, "campaign", 100, 999, i).cast("string")).alias("campaign_id"),
        spend.alias("ad_spend"),
        clicks.alias("clicks"),
        conversions.alias("conversions"),
        F.date_format(F.date_sub(F.lit(end_date).cast("date"), day), "yyyy-MM-dd").alias("date"),
    )
