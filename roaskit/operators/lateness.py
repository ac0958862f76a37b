"""How late raw rows land relative to the date they report.

Landing dates are UTC calendar dates computed from the epoch, independent of
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roaskit.functions.dates import parse_ymd


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def late_order_arrivals(raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per landing day: rows, rows landing over a week after their order date, and the largest lag."""
    rows = raw.select(
        utc_date("landed_at").alias("landing_date"),
        parse_ymd("transaction_date", "transaction_date").alias("d"),
    )
    lag = F.datediff("landing_date", "d")
    return rows.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(lag > late_after_days, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def late_spend_by_day(campaigns: DataFrame) -> DataFrame:
    """Per report date, the spend that landed after the next day's refresh."""
    rows = campaigns.select(
        parse_ymd("date", "campaign date").alias("date"),
        utc_date("landed_at").alias("landed"),
        "ad_spend",
    ).where(F.col("date").isNotNull())
    late = F.col("landed") > F.date_add("date", 1)
    per = rows.groupBy("date").agg(
        F.sum("ad_spend").alias("total_spend"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("ad_spend"))), F.lit(0.0)).alias("late_spend"),
    )
    return per.select("date", "total_spend", "late_rows", "late_spend",
                      F.try_divide("late_spend", "total_spend").alias("late_share"))
