"""Monitoring jobs over the raw feeds: quality rules, duplicates, lateness,
load audits, approximate reports and the gold table as of a cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roaskit.functions.dates import parse_ymd
from roaskit.operators import approx, cleaning, daily, differences, history, lateness, ledger, quality, refunds, repeated_spend
from roaskit.operators.asof import as_of
from roaskit.plans.core import GOLD_DAILY_SQL, LATEST_ORDER_ROWS_SQL, STAGING_ORDERS_SQL, staging_rows
from roaskit.session import checkpoint_dir
from roaskit.schemas import ORDER_COLUMNS
from roaskit.sources import landing, tables
from roaskit.sources.zones import Zones

GOLD_CUTOFF = "2026-01-01T00:00:00Z"
GOLD_HISTORY = ("gold", "marketing_roi_history")


def transactions_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order rows breaking each basic data rule."""
    return quality.transactions_quality_summary(tables.read_transactions(spark, tables_dir))


def campaign_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw campaign rows breaking each basic data rule."""
    return quality.campaign_quality_summary(tables.read_campaign_results(spark, tables_dir))


def order_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the rows of each repeated order differ, and whether its latest row is valid."""
    return quality.order_duplicate_report(tables.read_transactions(spark, tables_dir))


def orders_voided_by_latest_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders dropped only because their latest row is invalid while an older one passes."""
    return quality.orders_voided_by_latest_row(tables.read_transactions(spark, tables_dir))


def heavy_hitter_emails_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email values carrying a large share of order rows (key skew)."""
    return approx.heavy_hitter_emails(tables.read_transactions(spark, tables_dir))


def order_amount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of staging amounts per month."""
    return approx.order_amount_quantiles(staging_rows(spark, tables_dir))


def email_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses typed in several spellings that differ only in case or white space."""
    return quality.email_spelling_variants(tables.read_transactions(spark, tables_dir))


def late_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day, rows arriving more than a week after their order date."""
    return lateness.late_order_arrivals(tables.read_transactions(spark, tables_dir))


def late_spend_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, spend that missed the next daily refresh."""
    return lateness.late_spend_by_day(tables.read_campaign_results(spark, tables_dir))


def raw_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, distinct rows and keys, and landing window per loaded file."""
    return quality.raw_load_audit(tables.read_transactions(spark, tables_dir), tables.read_campaign_results(spark, tables_dir))


def gold_as_of(spark: SparkSession, tables_dir: str, cutoff: str) -> DataFrame:
    """The gold table recomputed from the rows that landed strictly before ``cutoff``.

    The landing-time filter reaches the Parquet scans of both raw tables.
    """
    before = F.col("landed_at") < F.lit(cutoff).cast("timestamp")
    raw = tables.read_transactions(spark, tables_dir).where(before)
    campaigns = tables.read_campaign_results(spark, tables_dir).where(before)
    return daily.gold_daily(cleaning.clean_transactions(raw), campaigns)


def gold_as_of_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold as it stood with the rows landed before 2026-01-01 UTC."""
    return gold_as_of(spark, tables_dir, GOLD_CUTOFF)


def gold_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the gold table as every past daily refresh left it, partitioned by refresh date.

    There is a refresh for each UTC date on which rows landed. Both sides' changes
    hold at most one row per gold date and refresh date, and are stored.
    """
    raw, campaigns = tables.read_transactions(spark, tables_dir), tables.read_campaign_results(spark, tables_dir)
    checkpoint_dir(spark)
    landed = raw.select("landed_at").unionByName(campaigns.select("landed_at"))
    refresh_dates = [r[0] for r in landed.select(lateness.utc_date("landed_at")).distinct().collect()]
    versions = history.gold_history(
        history.sales_changes(raw).checkpoint(), history.marketing_changes(campaigns).checkpoint(), sorted(refresh_dates))
    written = Zones(spark).replace(versions.repartition("refresh_date"), *GOLD_HISTORY, partition_by=["refresh_date"])
    return written.select(*versions.columns)


def refund_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunded orders and the revenue they take back, per date of the refund."""
    return refunds.refund_daily(tables.read_transactions(spark, tables_dir))


def repeated_spend_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gold date, the ad spend that repeated campaign rows count again, and the ROAS without it."""
    sales = daily.daily_sales(staging_rows(spark, tables_dir))
    return repeated_spend.repeated_spend_impact(sales, tables.read_campaign_results(spark, tables_dir))


def spend_known_at_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every raw order row, the ad spend of its date reported when it landed, and in the end."""
    orders = tables.read_transactions(spark, tables_dir).select(
        "order_id", "landed_at", parse_ymd("transaction_date", "transaction_date").alias("date"))
    spend = tables.read_campaign_results(spark, tables_dir).select(
        parse_ymd("date", "campaign date").alias("date"), "landed_at", F.col("ad_spend").alias("known_spend"))
    final = spend.groupBy("date").agg(F.sum("known_spend").alias("final_spend"))
    return as_of(orders, spend, "date", "landed_at", "known_spend").join(final, "date", "left").select(
        "order_id", "landed_at", "date", "known_spend", "final_spend")


def raw_reload_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows that a full reload from the landed files would add, drop or hold in another number of copies."""
    before = tables.read_transactions(spark, tables_dir).select(*ORDER_COLUMNS)
    after, _ = landing.load_orders(tables.read_landing_lines(spark, tables_dir))
    return differences.copy_changes(before, after.select(*ORDER_COLUMNS))


def revenue_adjustment_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's landed rows changed the revenue of every order date, to the cent.

    Entries are only ever added. A run after more rows have landed adds what its bookings differ by.
    """
    zones = Zones(spark)
    table = ("gold", f"revenue_ledger_{tables.folder_key(tables_dir)}")
    state, loads = tables.files_id(spark, tables_dir, "transactions"), zones.committed_loads(*table)
    if state not in loads:
        entries = ledger.revenue_adjustments(tables.read_transactions(spark, tables_dir))
        if loads:
            entries = ledger.missing_entries(entries, spark.read.parquet(*loads.values()))
        loads[state] = zones.write_load(entries, *table, state)
    return ledger.summed_entries(spark.read.parquet(*loads.values()))


# DuckDB SQL stating what each job above returns; tests compare the two.

TRANSACTIONS_QUALITY_SUMMARY_SQL = """
WITH c AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE customer_email IS NULL) AS null_email,
         count(*) FILTER (WHERE customer_email IS NOT NULL AND NOT contains(customer_email, '@')) AS email_without_at,
         count(*) FILTER (WHERE customer_email IS NOT NULL AND lower(customer_email) <> customer_email) AS email_not_lowercase,
         count(*) FILTER (WHERE regexp_matches(customer_email, '^\\s|\\s$')) AS email_untrimmed,
         count(*) FILTER (WHERE amount IS NULL) AS null_amount,
         count(*) FILTER (WHERE isnan(amount)) AS nan_amount,
         count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <= 0) AS non_positive_amount,
         count(*) FILTER (WHERE transaction_date IS NULL) AS null_date,
         count(*) FILTER (WHERE transaction_date IS NOT NULL
                          AND NOT regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS nonstandard_date,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS exact_copy,
         count(*) - count(DISTINCT order_id) AS repeated_order_id
  FROM transactions)
SELECT "check", CAST(row_count AS BIGINT) AS row_count FROM c
UNPIVOT (row_count FOR "check" IN (rows, null_email, email_without_at, email_not_lowercase, email_untrimmed,
         null_amount, nan_amount, non_positive_amount, null_date, nonstandard_date, exact_copy, repeated_order_id))
"""

CAMPAIGN_QUALITY_SUMMARY_SQL = """
WITH c AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE ad_spend IS NULL) AS null_spend,
         count(*) FILTER (WHERE ad_spend = 0) AS zero_spend,
         count(*) FILTER (WHERE ad_spend < 0) AS negative_spend,
         count(*) FILTER (WHERE clicks IS NULL) AS null_clicks,
         count(*) FILTER (WHERE conversions IS NULL) AS null_conversions,
         count(*) FILTER (WHERE conversions > clicks) AS conversions_over_clicks,
         count(*) FILTER (WHERE date IS NULL) AS null_date,
         count(*) FILTER (WHERE date IS NOT NULL AND NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS nonstandard_date,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_results)) AS exact_copy
  FROM campaign_results)
SELECT "check", CAST(row_count AS BIGINT) AS row_count FROM c
UNPIVOT (row_count FOR "check" IN (rows, null_spend, zero_spend, negative_spend, null_clicks, null_conversions,
         conversions_over_clicks, null_date, nonstandard_date, exact_copy))
"""

ORDER_DUPLICATE_REPORT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY transaction_date DESC NULLS LAST,
                               amount DESC NULLS LAST, customer_email ASC NULLS LAST) AS rn
  FROM transactions),
latest AS (
  SELECT order_id, coalesce(amount > 0 AND NOT isnan(amount) AND customer_email LIKE '%@%', false) AS latest_is_valid
  FROM ranked WHERE rn = 1),
per AS (
  SELECT order_id, count(*) AS rows,
         count(*) - count(DISTINCT (customer_email, amount, transaction_date, source_file, landed_at)) AS exact_copies,
         count(DISTINCT (customer_email, amount, transaction_date)) AS versions,
         min(landed_at) AS first_landed, max(landed_at) AS last_landed
  FROM transactions GROUP BY order_id HAVING count(*) > 1)
SELECT per.*, latest.latest_is_valid FROM per JOIN latest USING (order_id)
"""

ORDERS_VOIDED_BY_LATEST_ROW_SQL = """
WITH ranked AS (
  SELECT *, coalesce(amount > 0 AND NOT isnan(amount) AND customer_email LIKE '%@%', false) AS valid,
         row_number() OVER (PARTITION BY order_id ORDER BY transaction_date DESC NULLS LAST,
                            amount DESC NULLS LAST, customer_email ASC NULLS LAST) AS rn
  FROM transactions)
SELECT l.order_id, l.amount AS latest_amount, l.customer_email AS latest_email,
       v.valid_rows, v.best_valid_amount
FROM (SELECT * FROM ranked WHERE rn = 1 AND NOT valid) l
JOIN (SELECT order_id, count(*) AS valid_rows, max(amount) AS best_valid_amount
      FROM ranked WHERE valid GROUP BY order_id) v USING (order_id)
"""

EMAIL_SPELLING_VARIANTS_SQL = """
SELECT lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')) AS normalized,
       count(DISTINCT customer_email) AS spellings, count(*) AS rows, count(DISTINCT order_id) AS orders
FROM transactions WHERE customer_email IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT customer_email) >= 2
"""

LATE_ORDER_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', d, CAST(timezone('UTC', landed_at) AS DATE)) > 7) AS late_rows,
       CAST(max(date_diff('day', d, CAST(timezone('UTC', landed_at) AS DATE))) AS INTEGER) AS max_lag_days
FROM (SELECT *, CAST(strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) AS d FROM transactions) t
GROUP BY 1
"""

LATE_SPEND_BY_DAY_SQL = """
SELECT d AS date, sum(ad_spend) AS total_spend,
       count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) > d + 1) AS late_rows,
       coalesce(sum(ad_spend) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) > d + 1), 0.0) AS late_spend,
       CASE WHEN sum(ad_spend) = 0 THEN NULL
            ELSE coalesce(sum(ad_spend) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) > d + 1), 0.0) / sum(ad_spend)
       END AS late_share
FROM (SELECT *, CAST(strptime(trim(date), '%Y-%m-%d') AS DATE) AS d FROM campaign_results) c
WHERE d IS NOT NULL GROUP BY d
"""

RAW_LOAD_AUDIT_SQL = """
SELECT source_file, 'transactions' AS feed, count(*) AS rows,
       count(DISTINCT (order_id, customer_email, amount, transaction_date, landed_at)) AS distinct_rows,
       count(DISTINCT order_id) AS distinct_keys, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM transactions GROUP BY source_file
UNION ALL
SELECT source_file, 'marketing', count(*),
       count(DISTINCT (campaign_id, ad_spend, clicks, conversions, date, landed_at)),
       count(DISTINCT campaign_id), min(landed_at), max(landed_at)
FROM campaign_results GROUP BY source_file
"""

GOLD_AS_OF_CUTOFF_SQL = (
    GOLD_DAILY_SQL.replace("FROM transactions", "FROM (SELECT * FROM transactions WHERE landed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') t")
    .replace("FROM campaign_results", "FROM (SELECT * FROM campaign_results WHERE landed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') c")
)

DISTINCT_STAGING_AMOUNTS_SQL = f"""
SELECT date_trunc('month', transaction_date)::DATE AS month_start, amount,
       row_number() OVER (PARTITION BY date_trunc('month', transaction_date) ORDER BY amount) AS rnk,
       count(*) OVER (PARTITION BY date_trunc('month', transaction_date)) AS n
FROM ({STAGING_ORDERS_SQL}) s WHERE transaction_date IS NOT NULL
"""

GOLD_TABLE_HISTORY_SQL = """
WITH orders AS (SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed FROM transactions),
campaigns AS (SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed FROM campaign_results),
refreshes AS (SELECT landed AS refresh_date FROM orders UNION SELECT landed FROM campaigns),
latest AS (
  SELECT refresh_date, order_id, customer_email, amount, transaction_date FROM orders JOIN refreshes ON landed <= refresh_date
  QUALIFY row_number() OVER (PARTITION BY refresh_date, order_id ORDER BY transaction_date DESC NULLS LAST,
                             amount DESC NULLS LAST, customer_email ASC NULLS LAST) = 1),
valid AS (SELECT * FROM latest WHERE amount > 0 AND NOT isnan(amount) AND customer_email LIKE '%@%'),
sales AS (
  SELECT refresh_date, CAST(strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) AS date,
         sum(amount) AS total_revenue, count(*) AS total_orders
  FROM valid GROUP BY ALL),
marketing AS (
  SELECT refresh_date, CAST(strptime(trim(c.date), '%Y-%m-%d') AS DATE) AS date, sum(ad_spend) AS total_spend,
         CAST(sum(clicks) AS BIGINT) AS total_clicks, CAST(sum(conversions) AS BIGINT) AS total_conversions
  FROM campaigns c JOIN refreshes ON landed <= refresh_date GROUP BY ALL)
SELECT refresh_date, date, total_revenue, total_orders, total_spend, total_clicks, total_conversions,
       CASE WHEN total_spend = 0 THEN NULL ELSE total_revenue / total_spend END AS ROAS, total_spend / total_orders AS CPA
FROM sales JOIN marketing USING (refresh_date, date)
"""

REFUND_DAILY_SQL = f"""
SELECT CAST(strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) AS date,
       count(*) AS refunded_orders, sum(-amount) AS refunded_revenue
FROM ({LATEST_ORDER_ROWS_SQL}) latest
WHERE amount < 0 AND EXISTS (
  SELECT 1 FROM transactions t
  WHERE t.order_id = latest.order_id AND t.amount = -latest.amount AND t.customer_email LIKE '%@%')
GROUP BY 1
"""

REPEATED_SPEND_IMPACT_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, ad_spend, clicks, conversions, date, source_file, landed_at) AS copy
  FROM campaign_results),
spend AS (
  SELECT CAST(strptime(trim(date), '%Y-%m-%d') AS DATE) AS date, count(*) FILTER (WHERE copy > 1) AS repeated_rows,
         coalesce(sum(ad_spend) FILTER (WHERE copy > 1), 0.0) AS repeated_spend, sum(ad_spend) FILTER (WHERE copy = 1) AS single_spend
  FROM numbered GROUP BY 1)
SELECT g.date, g.total_spend, g.ROAS, repeated_rows, repeated_spend, single_spend,
       CASE WHEN single_spend = 0 THEN NULL ELSE g.total_revenue / single_spend END AS single_ROAS
FROM ({GOLD_DAILY_SQL}) g JOIN spend ON g.date = spend.date
"""

SPEND_KNOWN_AT_LANDING_SQL = """
WITH orders AS (
  SELECT row_number() OVER () AS n, order_id, landed_at, CAST(strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) AS date FROM transactions
), spend AS (SELECT CAST(strptime(trim(date), '%Y-%m-%d') AS DATE) AS date, landed_at, ad_spend FROM campaign_results)
SELECT any_value(o.order_id) AS order_id, any_value(o.landed_at) AS landed_at, any_value(o.date) AS date,
       sum(s.ad_spend) FILTER (WHERE s.landed_at <= o.landed_at) AS known_spend, sum(s.ad_spend) AS final_spend
FROM orders o LEFT JOIN spend s ON s.date = o.date
GROUP BY o.n
"""

REVENUE_ADJUSTMENT_LEDGER_SQL = """
WITH landed AS (SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_date FROM transactions),
bookings AS (SELECT landing_date AS booking_date, row_number() OVER (ORDER BY landing_date) AS version FROM (SELECT DISTINCT landing_date FROM landed)),
ranked AS (
  SELECT b.version, t.*, row_number() OVER (
           PARTITION BY b.version, order_id ORDER BY transaction_date DESC NULLS LAST, amount DESC NULLS LAST, customer_email ASC NULLS LAST) AS n
  FROM bookings b JOIN landed t ON t.landing_date <= b.booking_date
), totals AS (
  SELECT version, CAST(strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) AS date, count(*) AS orders,
         sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(28, 2))) AS revenue
  FROM ranked WHERE n = 1 AND amount > 0 AND NOT isnan(amount) AND customer_email LIKE '%@%'
  GROUP BY 1, 2
), changes AS (
  SELECT coalesce(new.version, old.version + 1) AS version, coalesce(new.date, old.date) AS date,
         coalesce(new.revenue, 0) - coalesce(old.revenue, 0) AS revenue_change, coalesce(new.orders, 0) - coalesce(old.orders, 0) AS orders_change
  FROM totals new FULL JOIN totals old ON new.version = old.version + 1 AND new.date IS NOT DISTINCT FROM old.date
)
SELECT b.booking_date, c.date, c.revenue_change, c.orders_change
FROM changes c JOIN bookings b USING (version)
WHERE c.revenue_change <> 0 OR c.orders_change <> 0
"""
