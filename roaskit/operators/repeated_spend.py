"""Ad spend that repeated campaign rows count again, and the ROAS without it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roaskit.functions.dates import parse_ymd
from roaskit.functions.ratios import safe_divide


def repeated_spend_impact(sales: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per date with both sales and spend: gold spend and ROAS, the spend of exact copies, and both without them.

    Copies are the rows beyond the first among campaign rows equal in all columns.
    Each distinct row is counted once per task and then in total, so a row with
    very many copies is one row by the time it is shuffled.
    """
    distinct = campaigns.groupBy(*campaigns.columns).agg(F.count(F.lit(1)).alias("times"))
    copies = F.col("times") - 1
    daily = distinct.groupBy(parse_ymd("date", "campaign date").alias("date")).agg(
        F.sum(F.col("ad_spend") * F.col("times")).alias("total_spend"),
        F.sum(copies).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(copies > 0, F.col("ad_spend") * copies)), F.lit(0.0)).alias("repeated_spend"),
        F.sum("ad_spend").alias("single_spend"),
    )
    return sales.join(daily, "date").select(
        "date", "total_spend", safe_divide("total_revenue", "total_spend").alias("ROAS"),
        "repeated_rows", "repeated_spend", "single_spend",
        safe_divide("total_revenue", "single_spend").alias("single_ROAS"))
