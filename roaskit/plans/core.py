"""The daily pipeline jobs: staging orders, daily totals and the gold table.

Each job takes the session and the folder that holds the raw tables
(``transactions.parquet``, ``campaign_results.parquet``, ``landing_lines.parquet``).
Jobs whose result is a zone table write it and return the rows as written,
which also cuts the lineage for later steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roaskit.functions.checks import is_valid_order
from roaskit.functions.dates import parse_ymd
from roaskit.operators import cleaning, daily, dedup
from roaskit.operators.combine import single_row
from roaskit.sources import tables
from roaskit.session import checkpoint_dir
from roaskit.sources.zones import Zones

STAGING_TABLE = ("staging", "cleaned_transactions")
QUARANTINE_TABLE = ("staging", "rejected_transactions")
GOLD_TABLE = ("gold", "marketing_roi_dashboard")


def staging_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging orders computed from the raw orders, without writing."""
    return cleaning.clean_transactions(tables.read_transactions(spark, tables_dir))


def gold_rows(spark: SparkSession, tables_dir: str, include_cpa: bool = True) -> DataFrame:
    """Gold rows computed from the raw tables as one plan, without writing."""
    return daily.gold_daily(staging_rows(spark, tables_dir), tables.read_campaign_results(spark, tables_dir), include_cpa)


def write_staging(spark: SparkSession, tables_dir: str, zones: Zones | None = None) -> DataFrame:
    """Replace the staging orders table from the raw orders and return the rows as written."""
    zones = zones or Zones(spark)
    return zones.replace(staging_rows(spark, tables_dir), *STAGING_TABLE)


def rank_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw order row numbered within its order from latest (1) to oldest."""
    return dedup.rank_rows(tables.read_transactions(spark, tables_dir))


def dedup_latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole raw row per order_id, the latest, before any validation."""
    return dedup.dedup_latest(tables.read_transactions(spark, tables_dir))


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and replace the staging orders table; return its rows."""
    return write_staging(spark, tables_dir)


def quarantine_rejected_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return every raw order row left out of staging, with its reason."""
    rejected = cleaning.quarantine_orders(tables.read_transactions(spark, tables_dir))
    return Zones(spark).replace(rejected, *QUARANTINE_TABLE)


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging revenue and order count per transaction date."""
    return daily.daily_sales(staging_rows(spark, tables_dir))


def daily_marketing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, clicks and conversions per report date over all raw campaign rows."""
    return daily.daily_marketing(tables.read_campaign_results(spark, tables_dir))


def _refresh_gold(spark: SparkSession, tables_dir: str, include_cpa: bool) -> DataFrame:
    zones = Zones(spark)
    staging = write_staging(spark, tables_dir, zones)
    gold = daily.gold_daily(staging, tables.read_campaign_results(spark, tables_dir), include_cpa)
    return zones.replace(gold, *GOLD_TABLE)


def marketing_roi_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled refresh: replace staging, then replace gold (without CPA)."""
    return _refresh_gold(spark, tables_dir, include_cpa=False)


def roas_cpa_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard refresh: replace staging and gold; rows newest date first."""
    return _refresh_gold(spark, tables_dir, include_cpa=True).orderBy(F.col("date").desc())


def gold_unmatched_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates that only sales or only marketing has, which the gold join drops."""
    sales = daily.daily_sales(staging_rows(spark, tables_dir))
    marketing = daily.daily_marketing(tables.read_campaign_results(spark, tables_dir))
    return daily.unmatched_days(sales, marketing)


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row reconciling order revenue and ad spend from raw through staging to gold.

    The latest row of every order gives totals per staging date and one row for the
    orders left out of staging; they are checkpointed, as are the daily marketing
    totals, and the rest reads only those. Raw rows are counted without reading any
    column, which Parquet answers from the file footers.
    """
    campaigns = tables.read_campaign_results(spark, tables_dir)
    checkpoint_dir(spark)
    raw = tables.read_transactions(spark, tables_dir)
    days = dedup.dedup_latest(raw).withColumn("staged", is_valid_order()).select(
        "order_id", "staged", F.when(F.col("staged"), F.col("amount")).alias("amount"),
        F.when(F.col("staged"), parse_ymd("transaction_date")).alias("date"),
    ).groupBy("staged", "date").agg(
        F.count("order_id").alias("total_orders"), F.sum("amount").alias("total_revenue"),
    ).checkpoint(eager=True)
    sales = days.where("staged").drop("staged")
    marketing = daily.daily_marketing(campaigns).checkpoint(eager=True)
    gold = daily.marketing_roi(sales, marketing)
    rows_part = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    orders_part = days.agg(F.coalesce(F.sum("total_orders"), F.lit(0)).alias("raw_orders"))
    staging_part = sales.agg(F.sum("total_orders").alias("staging_orders"), F.sum("total_revenue").alias("staging_revenue"))
    gold_part = gold.agg(
        F.sum("total_orders").alias("gold_orders"),
        F.sum("total_revenue").alias("gold_revenue"),
        F.sum("total_spend").alias("gold_spend"),
    )
    spend_part = marketing.agg(F.sum("total_spend").alias("raw_spend"))
    one = single_row(rows_part, orders_part, staging_part, gold_part, spend_part)
    return one.select(
        "raw_rows", "raw_orders", F.coalesce("staging_orders", F.lit(0)).cast("bigint").alias("staging_orders"),
        "staging_revenue", "gold_orders", "gold_revenue",
        (F.col("staging_revenue") - F.col("gold_revenue")).alias("unmatched_revenue"),
        "raw_spend", "gold_spend",
    )


# DuckDB SQL stating what each job above returns, over the raw tables registered
# as views under their names. Tests compare each job with its statement.

RANKED_ORDER_ROWS_SQL = """
SELECT order_id, customer_email, amount, transaction_date,
       CAST(row_number() OVER (PARTITION BY order_id
                               ORDER BY transaction_date DESC NULLS LAST,
                                        amount DESC NULLS LAST,
                                        customer_email ASC NULLS LAST) AS INTEGER) AS row_num
FROM transactions
"""

LATEST_ORDER_ROWS_SQL = f"""
SELECT order_id, customer_email, amount, transaction_date
FROM ({RANKED_ORDER_ROWS_SQL}) ranked
WHERE row_num = 1
"""

STAGING_ORDERS_SQL = f"""
SELECT order_id, lower(customer_email) AS customer_email, amount,
       CAST(strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) AS transaction_date
FROM ({LATEST_ORDER_ROWS_SQL}) latest
WHERE amount > 0 AND NOT isnan(amount) AND customer_email LIKE '%@%'
"""

REJECTED_ORDER_ROWS_SQL = f"""
SELECT * FROM (
  SELECT order_id, customer_email, amount, transaction_date,
         CASE WHEN row_num > 1 THEN 'superseded'
              WHEN amount IS NULL OR isnan(amount) OR amount <= 0 THEN 'bad_amount'
              WHEN customer_email IS NULL OR customer_email NOT LIKE '%@%' THEN 'bad_email'
         END AS reason
  FROM ({RANKED_ORDER_ROWS_SQL}) ranked
) WHERE reason IS NOT NULL
"""

DAILY_SALES_SQL = f"""
SELECT transaction_date AS date, sum(amount) AS total_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders
FROM ({STAGING_ORDERS_SQL}) staging
GROUP BY transaction_date
"""

DAILY_MARKETING_SQL = """
SELECT CAST(strptime(trim(date), '%Y-%m-%d') AS DATE) AS date,
       sum(ad_spend) AS total_spend,
       CAST(sum(clicks) AS BIGINT) AS total_clicks,
       CAST(sum(conversions) AS BIGINT) AS total_conversions
FROM campaign_results
GROUP BY 1
"""

GOLD_DAILY_SQL = f"""
SELECT s.date, s.total_revenue, s.total_orders, m.total_spend, m.total_clicks, m.total_conversions,
       CASE WHEN m.total_spend = 0 THEN NULL ELSE s.total_revenue / m.total_spend END AS ROAS,
       CASE WHEN s.total_orders = 0 THEN NULL ELSE m.total_spend / s.total_orders END AS CPA
FROM ({DAILY_SALES_SQL}) s
JOIN ({DAILY_MARKETING_SQL}) m ON s.date = m.date
"""

GOLD_DAILY_NO_CPA_SQL = f"""
SELECT date, total_revenue, total_orders, total_spend, total_clicks, total_conversions, ROAS
FROM ({GOLD_DAILY_SQL}) g
"""

UNMATCHED_DAYS_SQL = f"""
SELECT s.date, 'sales_only' AS side, s.total_revenue, s.total_orders, CAST(NULL AS DOUBLE) AS total_spend
FROM ({DAILY_SALES_SQL}) s
WHERE s.date IS NULL OR s.date NOT IN (SELECT date FROM ({DAILY_MARKETING_SQL}) m0 WHERE date IS NOT NULL)
UNION ALL
SELECT m.date, 'marketing_only', CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT), m.total_spend
FROM ({DAILY_MARKETING_SQL}) m
WHERE m.date IS NULL OR m.date NOT IN (SELECT date FROM ({DAILY_SALES_SQL}) s0 WHERE date IS NOT NULL)
"""

REVENUE_RECONCILIATION_SQL = f"""
SELECT r.raw_rows, r.raw_orders, st.staging_orders, st.staging_revenue,
       g.gold_orders, g.gold_revenue, st.staging_revenue - g.gold_revenue AS unmatched_revenue,
       c.raw_spend, g.gold_spend
FROM (SELECT count(*) AS raw_rows, count(DISTINCT order_id) AS raw_orders FROM transactions) r,
     (SELECT count(*) AS staging_orders, sum(amount) AS staging_revenue FROM ({STAGING_ORDERS_SQL}) s) st,
     (SELECT CAST(sum(total_orders) AS BIGINT) AS gold_orders, sum(total_revenue) AS gold_revenue,
             sum(total_spend) AS gold_spend FROM ({GOLD_DAILY_SQL}) g0) g,
     (SELECT sum(ad_spend) AS raw_spend FROM campaign_results) c
"""
