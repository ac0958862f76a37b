"""Report jobs over campaigns, customers and the gold daily table.

Reports compute their inputs (staging, gold) inside the same plan instead of
writing them, so Catalyst prunes every column a report does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roaskit.operators import approx, attribution, daily, flights, rollups
from roaskit.operators import campaigns as camp
from roaskit.operators import customers as cust
from roaskit.plans.core import DAILY_MARKETING_SQL, DAILY_SALES_SQL, GOLD_DAILY_SQL, STAGING_ORDERS_SQL, gold_rows, staging_rows
from roaskit.session import checkpoint_dir
from roaskit.sources import tables
from roaskit.sources.zones import Zones

CUSTOMER_SKETCHES = ("staging", "daily_customer_sketches")


def _campaign_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return camp.campaign_daily_totals(tables.read_campaign_results(spark, tables_dir))


def campaign_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, clicks and conversions per campaign and report date."""
    return _campaign_daily(spark, tables_dir)


def campaign_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime totals, active period and unit costs per campaign."""
    return camp.campaign_efficiency(_campaign_daily(spark, tables_dir))


def top_campaigns_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty campaigns with the largest lifetime spend."""
    return camp.top_campaigns_by_spend(camp.campaign_efficiency(_campaign_daily(spark, tables_dir)))


def campaign_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's share of the day's spend, with its rank that day."""
    return camp.campaign_spend_share(_campaign_daily(spark, tables_dir))


def campaign_attributed_roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue attributed to each campaign by daily spend share, and its ROAS.

    The per-campaign daily totals feed both the shares and the gold day totals,
    so they are checkpointed and the raw campaign rows are read once.
    """
    checkpoint_dir(spark)
    per_campaign = _campaign_daily(spark, tables_dir).checkpoint(eager=True)
    gold = daily.marketing_roi(daily.daily_sales(staging_rows(spark, tables_dir)), daily.daily_marketing_from_campaigns(per_campaign))
    return camp.campaign_attributed_roas(per_campaign, gold)


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue, average order and first and last order date per customer."""
    return cust.customer_order_summary(staging_rows(spark, tables_dir))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred customers with the most staging revenue."""
    return cust.top_customers_by_revenue(cust.customer_order_summary(staging_rows(spark, tables_dir)))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and revenue scores of every customer, to choose audiences for campaigns."""
    checkpoint_dir(spark)
    return cust.customer_rfm_scores(cust.customer_order_summary(staging_rows(spark, tables_dir)).checkpoint())


def customer_monthly_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort retention of customers."""
    return cust.customer_monthly_cohorts(staging_rows(spark, tables_dir))


def new_customer_acquisition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning customers per gold date and the spend per newly acquired customer."""
    marketing = daily.daily_marketing(tables.read_campaign_results(spark, tables_dir))
    return cust.new_customer_acquisition(staging_rows(spark, tables_dir), marketing)


def email_domain_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and customers per email domain."""
    return cust.email_domain_revenue(staging_rows(spark, tables_dir))


def distinct_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct customers and orders per staging date."""
    return cust.distinct_customers_daily(staging_rows(spark, tables_dir))


def distinct_customers_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per staging date; orders exact."""
    return cust.distinct_customers_daily_approx(staging_rows(spark, tables_dir))


def active_customers_30d_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers of the 30 days up to each day, from a stored sketch of every day."""
    sketches = Zones(spark).replace(approx.daily_customer_sketches(staging_rows(spark, tables_dir)), *CUSTOMER_SKETCHES)
    return approx.active_customers(sketches, days=30)


def campaign_click_roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of the orders whose buyer last clicked each campaign's link, and the campaign's own ROAS."""
    return attribution.campaign_click_roas(
        staging_rows(spark, tables_dir), tables.read_campaign_results(spark, tables_dir), tables.read_site_visits(spark, tables_dir))


def campaign_flight_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shop's revenue per day before, during and after each active period of a campaign."""
    checkpoint_dir(spark)
    sales = daily.daily_sales(staging_rows(spark, tables_dir)).checkpoint()
    return flights.flight_lift(flights.campaign_flights(tables.read_campaign_results(spark, tables_dir)), sales)


def weekly_roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rolled up to ISO weeks."""
    return rollups.weekly_roas(gold_rows(spark, tables_dir))


def monthly_roas_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, year and grand-total roll-up of gold."""
    return rollups.monthly_roas_rollup(gold_rows(spark, tables_dir))


def roas_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day totals and ROAS per gold date."""
    return rollups.roas_rolling_7d(gold_rows(spark, tables_dir))


def cumulative_revenue_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date totals and ROAS along the gold dates."""
    return rollups.cumulative_revenue_spend(gold_rows(spark, tables_dir))


def daily_calendar_roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-filled daily series over every calendar day with sales or spend."""
    sales = daily.daily_sales(staging_rows(spark, tables_dir))
    marketing = daily.daily_marketing(tables.read_campaign_results(spark, tables_dir))
    return rollups.daily_calendar_roas(sales, marketing)


def weekday_roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, spend and ROAS by ISO weekday."""
    return rollups.weekday_roas(gold_rows(spark, tables_dir))


def daily_cost_per_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per conversion next to cost per order, per gold date."""
    return rollups.daily_cost_per_conversion(gold_rows(spark, tables_dir))


def revenue_spend_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of daily revenue with spend, clicks and conversions."""
    return rollups.revenue_spend_correlation(gold_rows(spark, tables_dir))


def top_days_by_roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten gold dates with the highest ROAS."""
    return rollups.top_days_by_roas(gold_rows(spark, tables_dir))


# DuckDB SQL stating what each report above returns; tests compare the two.

CAMPAIGN_DAILY_TOTALS_SQL = """
SELECT campaign_id, CAST(strptime(trim(date), '%Y-%m-%d') AS DATE) AS date,
       count(*) AS rows, sum(ad_spend) AS total_spend,
       CAST(sum(clicks) AS BIGINT) AS total_clicks, CAST(sum(conversions) AS BIGINT) AS total_conversions
FROM campaign_results GROUP BY 1, 2
"""

CAMPAIGN_EFFICIENCY_SQL = """
SELECT campaign_id, min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS active_days,
       sum(ad_spend) AS total_spend, CAST(sum(clicks) AS BIGINT) AS total_clicks,
       CAST(sum(conversions) AS BIGINT) AS total_conversions,
       CASE WHEN sum(clicks) = 0 THEN NULL ELSE sum(ad_spend) / sum(clicks) END AS cost_per_click,
       CASE WHEN sum(clicks) = 0 THEN NULL ELSE sum(conversions) / sum(clicks) END AS conversion_rate,
       CASE WHEN sum(conversions) = 0 THEN NULL ELSE sum(ad_spend) / sum(conversions) END AS cost_per_conversion
FROM (SELECT *, CAST(strptime(trim(date), '%Y-%m-%d') AS DATE) AS d FROM campaign_results) c
GROUP BY campaign_id
"""

TOP_CAMPAIGNS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, campaign_id) AS INTEGER) AS rank,
       campaign_id, total_spend, total_conversions
FROM ({CAMPAIGN_EFFICIENCY_SQL}) e WHERE total_spend IS NOT NULL
ORDER BY total_spend DESC, campaign_id LIMIT 20
"""

CAMPAIGN_SPEND_SHARE_SQL = f"""
SELECT date, campaign_id, total_spend, day_spend,
       CASE WHEN day_spend = 0 THEN NULL ELSE total_spend / day_spend END AS share,
       CAST(day_rank AS INTEGER) AS day_rank
FROM (SELECT date, campaign_id, total_spend,
             sum(total_spend) OVER (PARTITION BY date) AS day_spend,
             rank() OVER (PARTITION BY date ORDER BY total_spend DESC) AS day_rank
      FROM ({CAMPAIGN_DAILY_TOTALS_SQL}) t
      WHERE date IS NOT NULL AND total_spend IS NOT NULL) x
"""

CAMPAIGN_ATTRIBUTED_ROAS_SQL = f"""
SELECT s.campaign_id, count(*) AS days, sum(s.total_spend) AS total_spend,
       sum(s.share * g.total_revenue) AS attributed_revenue,
       CASE WHEN sum(s.total_spend) = 0 THEN NULL ELSE sum(s.share * g.total_revenue) / sum(s.total_spend) END AS ROAS
FROM ({CAMPAIGN_SPEND_SHARE_SQL}) s JOIN ({GOLD_DAILY_SQL}) g ON s.date = g.date
GROUP BY s.campaign_id
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT customer_email, count(*) AS orders, sum(amount) AS revenue, sum(amount) / count(*) AS avg_order,
       min(transaction_date) AS first_order, max(transaction_date) AS last_order
FROM ({STAGING_ORDERS_SQL}) s GROUP BY customer_email
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_email) AS INTEGER) AS rank,
       customer_email, orders, revenue
FROM ({CUSTOMER_ORDER_SUMMARY_SQL}) c ORDER BY revenue DESC, customer_email LIMIT 100
"""

CUSTOMER_MONTHLY_COHORTS_SQL = f"""
WITH s AS (SELECT customer_email, amount, date_trunc('month', transaction_date)::DATE AS m
           FROM ({STAGING_ORDERS_SQL}) x WHERE transaction_date IS NOT NULL),
     c AS (SELECT customer_email, min(m) AS cohort_month FROM s GROUP BY 1),
     sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(s.m) - year(c.cohort_month)) * 12 + month(s.m) - month(c.cohort_month) AS INTEGER) AS months_since,
       sz.cohort_size, count(DISTINCT s.customer_email) AS active_customers, sum(s.amount) AS revenue
FROM s JOIN c USING (customer_email) JOIN sz USING (cohort_month)
GROUP BY 1, 2, 3
"""

NEW_CUSTOMER_ACQUISITION_SQL = f"""
WITH s AS (SELECT customer_email, transaction_date AS date, sum(amount) AS revenue
           FROM ({STAGING_ORDERS_SQL}) x WHERE transaction_date IS NOT NULL GROUP BY 1, 2),
     f AS (SELECT customer_email, min(date) AS first_date FROM s GROUP BY 1),
     d AS (SELECT s.date, count(*) FILTER (WHERE s.date = f.first_date) AS new_customers,
                  count(*) FILTER (WHERE s.date <> f.first_date) AS returning_customers,
                  coalesce(sum(s.revenue) FILTER (WHERE s.date = f.first_date), 0.0) AS new_revenue,
                  coalesce(sum(s.revenue) FILTER (WHERE s.date <> f.first_date), 0.0) AS returning_revenue
           FROM s JOIN f USING (customer_email) GROUP BY 1)
SELECT d.date, d.new_customers, d.returning_customers, d.new_revenue, d.returning_revenue, m.total_spend,
       CASE WHEN d.new_customers = 0 THEN NULL ELSE m.total_spend / d.new_customers END AS cost_per_new_customer
FROM d JOIN ({DAILY_MARKETING_SQL}) m ON d.date = m.date
"""

EMAIL_DOMAIN_REVENUE_SQL = f"""
SELECT trim(split_part(customer_email, '@', -1)) AS domain, count(*) AS orders,
       count(DISTINCT customer_email) AS customers, sum(amount) AS revenue
FROM ({STAGING_ORDERS_SQL}) s GROUP BY 1
"""

DISTINCT_CUSTOMERS_DAILY_SQL = f"""
SELECT transaction_date AS date, count(DISTINCT customer_email) AS customers, count(*) AS orders
FROM ({STAGING_ORDERS_SQL}) s GROUP BY 1
"""

WEEKLY_ROAS_SQL = f"""
SELECT date_trunc('week', date)::DATE AS week_start, count(*) AS days,
       sum(total_revenue) AS total_revenue, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       sum(total_spend) AS total_spend, CAST(sum(total_clicks) AS BIGINT) AS total_clicks,
       CAST(sum(total_conversions) AS BIGINT) AS total_conversions,
       CASE WHEN sum(total_spend) = 0 THEN NULL ELSE sum(total_revenue) / sum(total_spend) END AS ROAS,
       CASE WHEN sum(total_orders) = 0 THEN NULL ELSE sum(total_spend) / sum(total_orders) END AS CPA
FROM ({GOLD_DAILY_SQL}) g GROUP BY 1
"""

MONTHLY_ROAS_ROLLUP_SQL = f"""
SELECT CASE grouping(year(date), month(date)) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS days,
       sum(total_revenue) AS total_revenue, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       sum(total_spend) AS total_spend,
       CASE WHEN sum(total_spend) = 0 THEN NULL ELSE sum(total_revenue) / sum(total_spend) END AS ROAS,
       CASE WHEN sum(total_orders) = 0 THEN NULL ELSE sum(total_spend) / sum(total_orders) END AS CPA
FROM ({GOLD_DAILY_SQL}) g GROUP BY ROLLUP (year(date), month(date))
"""

ROAS_ROLLING_7D_SQL = f"""
SELECT date, days_7d, revenue_7d, orders_7d, spend_7d,
       CASE WHEN spend_7d = 0 THEN NULL ELSE revenue_7d / spend_7d END AS roas_7d
FROM (SELECT date,
             count(*) OVER w AS days_7d, sum(total_revenue) OVER w AS revenue_7d,
             CAST(sum(total_orders) OVER w AS BIGINT) AS orders_7d, sum(total_spend) OVER w AS spend_7d
      FROM ({GOLD_DAILY_SQL}) g
      WINDOW w AS (ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)) x
"""

CUMULATIVE_REVENUE_SPEND_SQL = f"""
SELECT date, ytd_revenue, ytd_orders, ytd_spend,
       CASE WHEN ytd_spend = 0 THEN NULL ELSE ytd_revenue / ytd_spend END AS ytd_roas
FROM (SELECT date,
             sum(total_revenue) OVER w AS ytd_revenue, CAST(sum(total_orders) OVER w AS BIGINT) AS ytd_orders,
             coalesce(sum(total_spend) OVER w, 0.0) AS ytd_spend
      FROM ({GOLD_DAILY_SQL}) g
      WINDOW w AS (PARTITION BY year(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) x
"""

DAILY_CALENDAR_ROAS_SQL = f"""
WITH s AS ({DAILY_SALES_SQL}), m AS ({DAILY_MARKETING_SQL}),
     b AS (SELECT min(date) AS lo, max(date) AS hi FROM (SELECT date FROM s UNION ALL SELECT date FROM m) u),
     cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE lo IS NOT NULL),
     x AS (
       SELECT cal.date, s.date IS NOT NULL AS has_sales, m.date IS NOT NULL AS has_marketing,
              CASE WHEN s.date IS NULL THEN 0.0 ELSE s.total_revenue END AS total_revenue,
              CASE WHEN s.date IS NULL THEN 0 ELSE s.total_orders END AS total_orders,
              CASE WHEN m.date IS NULL THEN 0.0 ELSE m.total_spend END AS total_spend,
              CASE WHEN m.date IS NULL THEN 0 ELSE m.total_clicks END AS total_clicks,
              CASE WHEN m.date IS NULL THEN 0 ELSE m.total_conversions END AS total_conversions
       FROM cal LEFT JOIN s ON cal.date = s.date LEFT JOIN m ON cal.date = m.date)
SELECT *, CASE WHEN total_spend = 0 THEN NULL ELSE total_revenue / total_spend END AS ROAS,
          CASE WHEN total_orders = 0 THEN NULL ELSE total_spend / total_orders END AS CPA
FROM x
"""

WEEKDAY_ROAS_SQL = f"""
SELECT CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS days, sum(total_revenue) AS total_revenue,
       sum(total_spend) AS total_spend,
       CASE WHEN sum(total_spend) = 0 THEN NULL ELSE sum(total_revenue) / sum(total_spend) END AS ROAS,
       sum(total_revenue) / count(*) AS avg_daily_revenue
FROM ({GOLD_DAILY_SQL}) g GROUP BY 1
"""

DAILY_COST_PER_CONVERSION_SQL = f"""
SELECT date, total_orders, total_conversions,
       CASE WHEN total_conversions = 0 THEN NULL ELSE total_spend / total_conversions END AS cost_per_conversion,
       CPA, total_conversions - total_orders AS conversion_gap
FROM ({GOLD_DAILY_SQL}) g
"""

REVENUE_SPEND_CORRELATION_SQL = f"""
SELECT count(*) AS days,
       CASE WHEN count(total_spend) >= 2 AND var_pop(total_revenue) FILTER (WHERE total_spend IS NOT NULL) > 0
                 AND var_pop(total_spend) > 0 THEN corr(total_revenue, total_spend) END AS r_spend,
       CASE WHEN count(total_clicks) >= 2 AND var_pop(total_revenue) FILTER (WHERE total_clicks IS NOT NULL) > 0
                 AND var_pop(total_clicks) > 0 THEN corr(total_revenue, total_clicks) END AS r_clicks,
       CASE WHEN count(total_conversions) >= 2 AND var_pop(total_revenue) FILTER (WHERE total_conversions IS NOT NULL) > 0
                 AND var_pop(total_conversions) > 0 THEN corr(total_revenue, total_conversions) END AS r_conversions
FROM ({GOLD_DAILY_SQL}) g
"""

TOP_DAYS_BY_ROAS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ROAS DESC, date DESC) AS INTEGER) AS rank, date, ROAS, total_revenue, total_spend
FROM ({GOLD_DAILY_SQL}) g WHERE ROAS IS NOT NULL ORDER BY ROAS DESC, date DESC LIMIT 10
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH customers AS (SELECT customer_email, last_order, orders, round(revenue, 2) AS revenue FROM ({CUSTOMER_ORDER_SUMMARY_SQL}) s)
SELECT customer_email,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM customers
"""

CAMPAIGN_CLICK_ROAS_SQL = f"""
WITH viewed AS (
  SELECT order_id, visitor_id, visited_at,
         row_number() OVER (PARTITION BY order_id ORDER BY visited_at, visitor_id) AS n
  FROM site_visits WHERE order_id IS NOT NULL
), clicked AS (
  SELECT v.order_id, c.campaign_id,
         row_number() OVER (PARTITION BY v.order_id ORDER BY c.visited_at DESC, c.campaign_id) AS n
  FROM viewed v JOIN site_visits c
    ON v.n = 1 AND c.visitor_id = v.visitor_id AND c.campaign_id IS NOT NULL
   AND c.visited_at BETWEEN v.visited_at - INTERVAL 720 HOUR AND v.visited_at
), credited AS (
  SELECT c.campaign_id, count(*) AS orders, sum(s.amount) AS revenue
  FROM ({STAGING_ORDERS_SQL}) s LEFT JOIN (SELECT * FROM clicked WHERE n = 1) c ON c.order_id = s.order_id
  GROUP BY c.campaign_id
), spent AS (SELECT campaign_id AS spender, sum(ad_spend) AS total_spend FROM campaign_results GROUP BY 1)
SELECT coalesce(campaign_id, spender) AS campaign_id, coalesce(orders, 0) AS orders, coalesce(revenue, 0.0) AS revenue, total_spend,
       CASE WHEN total_spend <> 0 THEN coalesce(revenue, 0.0) / total_spend END AS ROAS
FROM credited FULL JOIN spent ON campaign_id = spender
"""

CAMPAIGN_FLIGHT_LIFT_SQL = f"""
WITH days AS (
  SELECT DISTINCT campaign_id, CAST(strptime(trim(date), '%Y-%m-%d') AS DATE) AS day FROM campaign_results WHERE date IS NOT NULL
), opened AS (
  SELECT *, CASE WHEN day - lag(day) OVER w <= 7 THEN 0 ELSE 1 END AS opens FROM days WINDOW w AS (PARTITION BY campaign_id ORDER BY day)
), numbered AS (SELECT *, sum(opens) OVER (PARTITION BY campaign_id ORDER BY day) AS flight FROM opened),
flights AS (
  SELECT campaign_id, min(day) AS flight_start, max(day) AS flight_end FROM numbered GROUP BY campaign_id, flight
), sales AS MATERIALIZED (SELECT date, total_revenue FROM ({DAILY_SALES_SQL}) WHERE date IS NOT NULL),
known AS (SELECT min(date) AS opened, max(date) AS closed FROM sales)
SELECT campaign_id, flight_start, flight_end,
       CASE WHEN flight_start - 14 >= opened AND flight_start - 1 <= closed THEN
         (SELECT coalesce(sum(total_revenue), 0) FROM sales WHERE date BETWEEN flight_start - 14 AND flight_start - 1) / 14 END AS revenue_before,
       CASE WHEN flight_start >= opened AND flight_end <= closed THEN
         (SELECT coalesce(sum(total_revenue), 0) FROM sales WHERE date BETWEEN flight_start AND flight_end) / (flight_end - flight_start + 1) END AS revenue_during,
       CASE WHEN flight_end + 1 >= opened AND flight_end + 14 <= closed THEN
         (SELECT coalesce(sum(total_revenue), 0) FROM sales WHERE date BETWEEN flight_end + 1 AND flight_end + 14) / 14 END AS revenue_after
FROM flights, known
"""
