"""Campaign flights and the shop's revenue around them.

Each flight is spread over the calendar days of its periods, which meet the daily
revenue by an equal date. A flight has as many rows as days, so no interval is
compared with all days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roaskit.functions.dates import parse_ymd


def campaign_flights(campaigns: DataFrame, gap_days: int = 7) -> DataFrame:
    """campaign_id, flight_start, flight_end: runs of active days at most ``gap_days`` apart."""
    days = campaigns.select("campaign_id", parse_ymd("date", "campaign date").alias("day")).where(F.col("day").isNotNull()).distinct()
    of_campaign = Window.partitionBy("campaign_id").orderBy("day")
    opens = F.coalesce(F.datediff("day", F.lag("day").over(of_campaign)) > gap_days, F.lit(True))
    return days.withColumn("opens", opens.cast("int")).withColumn("flight", F.sum("opens").over(of_campaign)).groupBy(
        "campaign_id", "flight").agg(F.min("day").alias("flight_start"), F.max("day").alias("flight_end")).drop("flight")


def flight_lift(flights: DataFrame, sales: DataFrame, around_days: int = 14) -> DataFrame:
    """Revenue per calendar day before, during and after each flight, from daily sales (date, total_revenue).

    A period that reaches outside the first to last day of sales has a null value.
    ``sales`` is read twice and should be stored.
    """
    def period(name: str, first: Column, last: Column) -> Column:
        return F.struct(F.lit(name).alias("period"), first.alias("first"), last.alias("last"))

    start, end = F.col("flight_start"), F.col("flight_end")
    periods = flights.select("*", F.inline(F.array(
        period("before", F.date_sub(start, around_days), F.date_sub(start, 1)), period("during", start, end),
        period("after", F.date_add(end, 1), F.date_add(end, around_days)))))
    dated = sales.where(F.col("date").isNotNull())
    opened, closed = dated.agg(F.min("date"), F.max("date")).first()
    days = periods.withColumn("date", F.explode(F.sequence("first", "last")))
    revenue = days.join(dated.select("date", "total_revenue"), "date", "left")
    inside = (F.col("first") >= F.lit(opened)) & (F.col("last") <= F.lit(closed))
    a_day = F.when(inside, F.coalesce("total_revenue", F.lit(0.0)) / (F.datediff("last", "first") + 1))

    def value(name: str) -> Column:
        return F.sum(F.when(F.col("period") == name, a_day)).alias(f"revenue_{name}")

    return revenue.groupBy("campaign_id", "flight_start", "flight_end").agg(*map(value, ("before", "during", "after")))
