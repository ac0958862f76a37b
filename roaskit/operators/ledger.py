"""Revenue booked to the cent, so that totals can be taken back exactly.

An order that is revised takes its old amount out of one date and puts the new one
into another. With decimals the difference of two totals is exact, whatever amounts
came and went between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roaskit.functions.checks import is_valid_order
from roaskit.functions.dates import parse_ymd
from roaskit.functions.ordering import latest_rank_key
from roaskit.operators.lateness import utc_date

CENTS = "decimal(38,2)"
ENTRY = ["booking_date", "date"]


def cents(amount: Column) -> Column:
    """An amount rounded to cents from its shortest decimal form, halves away from zero; fails if it is too large."""
    rounded = amount.cast("string").try_cast(CENTS)
    too_large = F.raise_error(F.concat(F.lit("amount too large to book: "), amount.cast("string"))).cast(CENTS)
    return F.when(amount.isNotNull() & rounded.isNull(), too_large).otherwise(rounded)


def revenue_adjustments(raw: DataFrame) -> DataFrame:
    """booking_date, date, revenue_change, orders_change: what the rows landed on a UTC date changed in the staging totals.

    Each order is followed over the days its rows landed. Entries without any change
    are left out; a null date is a date of its own.
    """
    row = F.struct(latest_rank_key().alias("key"), is_valid_order().alias("valid"))
    landed = raw.groupBy("order_id", utc_date("landed_at").alias("booking_date")).agg(F.max(row).alias("row"))
    days = Window.partitionBy("order_id").orderBy("booking_date")
    latest = F.max("row")
    states = landed.select(
        "booking_date", latest.over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("old"),
        latest.over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))

    def entry(side: str, sign: int) -> Column:
        return F.when(F.col(f"{side}.valid"), F.struct(
            parse_ymd(f"{side}.key.d", "transaction_date").alias("date"), (cents(F.col(f"{side}.key.a")) * sign).cast(CENTS).alias("revenue"),
            F.lit(sign).cast("long").alias("orders")))

    entries = states.select("booking_date", F.inline(F.array_compact(F.array(entry("old", -1), entry("new", 1)))))
    return summed_entries(entries.withColumnsRenamed({"revenue": "revenue_change", "orders": "orders_change"}))


def summed_entries(entries: DataFrame) -> DataFrame:
    """One entry per booking date and date, exactly summed; entries that cancel out are left out."""
    return entries.groupBy(*ENTRY).agg(
        F.sum("revenue_change").cast(CENTS).alias("revenue_change"), F.sum("orders_change").alias("orders_change"),
    ).where((F.col("revenue_change") != 0) | (F.col("orders_change") != 0))


def missing_entries(wanted: DataFrame, booked: DataFrame) -> DataFrame:
    """The entries that, added to those already ``booked``, give the ``wanted`` ones."""
    taken_back = booked.select(*ENTRY, (-F.col("revenue_change")).cast(CENTS).alias("revenue_change"), (-F.col("orders_change")).alias("orders_change"))
    return summed_entries(wanted.unionByName(taken_back))
