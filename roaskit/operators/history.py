"""The gold table as every past daily refresh left it.

Instead of recomputing gold for each refresh, every order is followed over the
days its rows landed: when its latest row changes, the old row's revenue leaves
its date and the new row's enters its own. Running totals of those changes give
all versions from one pass over the raw orders. What follows the first
aggregation holds one row per order and landing day, then at most one per gold
date and refresh date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roaskit import schemas
from roaskit.functions.checks import is_valid_order
from roaskit.functions.dates import parse_ymd
from roaskit.functions.ordering import latest_rank_key
from roaskit.functions.ratios import safe_divide
from roaskit.operators.lateness import utc_date


#: Totals per date text that orders can be taken out of again.
TOTALS = "date_text string, revenue decimal(38,10), endless bigint, orders bigint"
#: Amounts from here on are counted as endless.
ENDLESS = 1e24


def signed_totals(amount: str = "amount", sign: str = "sign") -> list[Column]:
    """revenue, endless and orders of rows that enter (sign 1) or leave (sign -1) a total.

    Amounts are summed as decimals, so that taking one out again undoes it exactly. Those
    too large for that, infinite ones above all, are counted as endless.
    """
    is_endless = F.col(amount) >= ENDLESS
    exact = F.when(~is_endless, F.col(amount)).cast("decimal(38,10)")
    return [
        F.coalesce(F.sum(F.when(F.col(sign) < 0, -exact).otherwise(exact)), F.lit(0)).cast("decimal(38,10)").alias("revenue"),
        F.sum(F.when(is_endless, F.col(sign)).otherwise(0)).alias("endless"),
        F.sum(sign).alias("orders"),
    ]


def replaced_sales(orders: DataFrame, old: str, new: str) -> DataFrame:
    """date_text, revenue, endless, orders: what replaced order rows take from and add to each date.

    ``old`` and ``new`` name each order's raw row before and after; a missing or invalid row counts nothing.
    """
    def part(row: str, sign: int) -> Column:
        return F.when(is_valid_order(f"{row}.amount", f"{row}.customer_email"), F.struct(
            F.col(f"{row}.transaction_date").alias("date_text"), F.col(f"{row}.amount").alias("amount"),
            F.lit(sign).cast("long").alias("sign")))

    parts = orders.select(F.inline(F.array_compact(F.array(part(old, -1), part(new, 1)))))
    return parts.groupBy("date_text").agg(*signed_totals())


def standing_sales(totals: DataFrame) -> DataFrame:
    """date, total_revenue, total_orders from totals per date_text; dates without an order left drop out.

    Date text is parsed strictly, so a malformed date fails only while an order with it stands.
    """
    return totals.where(F.col("orders") > 0).groupBy(parse_ymd("date_text", "transaction_date").alias("date")).agg(
        F.when(F.sum("endless") > 0, float("inf")).otherwise(F.sum("revenue").cast("double")).alias("total_revenue"),
        F.sum("orders").alias("total_orders"))


def sales_changes(raw: DataFrame) -> DataFrame:
    """date, refresh_date and what that refresh changed: revenue, endless (orders of infinite amount), orders."""
    row = F.struct(latest_rank_key().alias("key"), is_valid_order().alias("valid"))
    landed = raw.groupBy("order_id", utc_date("landed_at").alias("refresh_date")).agg(F.max(row).alias("row"))
    days = Window.partitionBy("order_id").orderBy("refresh_date")
    states = landed.select(
        "refresh_date", F.max("row").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("old"),
        F.max("row").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("new"),
    ).where(~F.col("old").eqNullSafe(F.col("new")))

    def change(side: str, sign: int) -> Column:
        return F.when(F.col(f"{side}.valid"), F.struct(
            parse_ymd(f"{side}.key.d", "transaction_date").alias("date"), F.col(f"{side}.key.a").alias("amount"),
            F.lit(sign).cast("long").alias("sign")))

    changes = states.select("refresh_date", F.inline(F.array_compact(F.array(change("old", -1), change("new", 1)))))
    return changes.where(F.col("date").isNotNull()).groupBy("date", "refresh_date").agg(*signed_totals())


def marketing_changes(campaigns: DataFrame) -> DataFrame:
    """date, refresh_date and the campaign rows, spend, clicks and conversions that landed for it."""
    return campaigns.groupBy(
        parse_ymd("date", "campaign date").alias("date"), utc_date("landed_at").alias("refresh_date")
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum("ad_spend").alias("spend"), F.sum("clicks").alias("clicks"),
          F.sum("conversions").alias("conversions")).where(F.col("date").isNotNull())


def gold_history(sales: DataFrame, marketing: DataFrame, refresh_dates: list[date]) -> DataFrame:
    """The complete gold table of every refresh date, from both sides' changes."""
    dates = sales.select("date").distinct().join(marketing.select("date").distinct(), "date")
    every = F.array(*map(F.lit, refresh_dates)).cast("array<date>")
    keys = ["date", "refresh_date"]
    grid = dates.select("date", F.explode(every).alias("refresh_date")).join(sales, keys, "left").join(marketing, keys, "left")
    so_far = Window.partitionBy("date").orderBy("refresh_date").rowsBetween(Window.unboundedPreceding, 0)
    total = {c: F.sum(c).over(so_far) for c in ("revenue", "endless", "orders", "rows", "spend", "clicks", "conversions")}
    totals = grid.select(
        "refresh_date", "date",
        F.when(total["endless"] > 0, float("inf")).otherwise(total["revenue"].cast("double")).alias("total_revenue"),
        total["orders"].alias("total_orders"), total["spend"].alias("total_spend"), total["clicks"].alias("total_clicks"),
        total["conversions"].alias("total_conversions"), total["rows"].alias("rows"))
    return totals.where((F.col("total_orders") > 0) & (F.col("rows") > 0)).withColumns({
        "ROAS": safe_divide("total_revenue", "total_spend"), "CPA": safe_divide("total_spend", "total_orders"),
    }).select("refresh_date", *schemas.GOLD_COLUMNS)
