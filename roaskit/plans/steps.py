"""Single steps of the staging and gold jobs, each run alone over the raw tables.

Every rule of the pipeline (a filter, a projection, a grouping, a scalar
function) can be run and checked in isolation here, on the full tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roaskit import schemas
from roaskit.functions import draws
from roaskit.functions.checks import has_at_sign, is_valid_order, positive_amount
from roaskit.functions.dates import parse_ymd
from roaskit.functions.ordering import latest_first_order
from roaskit.functions.ratios import safe_divide as safe_divide_col
from roaskit.operators import daily, dedup, synthetic
from roaskit.operators.combine import single_row
from roaskit.operators.numbering import number_rows
from roaskit.plans import loads
from roaskit.plans.core import DAILY_MARKETING_SQL, DAILY_SALES_SQL, LATEST_ORDER_ROWS_SQL, STAGING_ORDERS_SQL, staging_rows
from roaskit.sources import csv_files, landing, tables
from roaskit.sources.zones import Zones

SEED = 20240601
#: Stands for the last date where a table has none and no row will bear it.
NO_DATE = "1970-01-01"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_transactions(spark, tables_dir)


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).select(*schemas.ORDER_COLUMNS)


def require_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders, failing the job if any order_id is null."""
    return csv_files.require_not_null(_raw(spark, tables_dir), ["order_id"])


def truncate_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the raw orders table with the four declared columns of the raw rows."""
    return loads.load_table(_orders(spark, tables_dir), loads.RAW_ORDERS)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw orders table, then read it back by its zone-qualified name."""
    zones = Zones(spark)
    loads.load_table(_orders(spark, tables_dir), loads.RAW_ORDERS, zones)
    return zones.read(*loads.RAW_ORDERS)


def replace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a gold table (daily sales) from a query result."""
    return Zones(spark).replace(daily.daily_sales(staging_rows(spark, tables_dir)), "gold", "daily_sales")


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the staging orders as CSV with a header and read the files back with their schema."""
    folder = loads.export_folder(spark, "staging_csv")
    csv_files.export_csv(staging_rows(spark, tables_dir), folder)
    return csv_files.read_export(spark, folder, schemas.STAGING_ORDERS)


def project_star_extend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw columns plus the latest-first row number of each order.

    Rows tied on the ranking columns are numbered latest-landed first, then by
    source file, so that the numbering is repeatable.
    """
    order = latest_first_order() + [F.col("landed_at").desc(), F.col("source_file").asc()]
    return number_rows(_raw(spark, tables_dir), "order_id", order, "row_num")


def project_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw order row normalized and renamed as staging columns (no ranking or filtering)."""
    return _orders(spark, tables_dir).select(
        "order_id", F.lower("customer_email").alias("customer_email"), F.col("amount").cast("double").alias("amount"),
        parse_ymd("transaction_date").alias("transaction_date"))


def filter_positive_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order rows whose amount is above 0 (null and NaN fail)."""
    return _orders(spark, tables_dir).where(positive_amount())


def filter_email_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order rows whose email contains '@'."""
    return _orders(spark, tables_dir).where(has_at_sign())


def filter_conjunction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest raw row per order kept only when every staging rule holds (values as stored)."""
    return dedup.dedup_latest(_raw(spark, tables_dir)).where(is_valid_order())


def inner_join_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales joined to daily marketing on equal non-null dates."""
    sales = daily.daily_sales(staging_rows(spark, tables_dir))
    return sales.join(daily.daily_marketing(tables.read_campaign_results(spark, tables_dir)), "date", "inner")


def group_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows per transaction date (null is a group)."""
    return staging_rows(spark, tables_dir).groupBy(F.col("transaction_date").alias("date")).agg(F.count(F.lit(1)).alias("rows"))


def group_by_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign rows per parsed report date."""
    campaigns = tables.read_campaign_results(spark, tables_dir)
    return campaigns.groupBy(parse_ymd("date", "campaign date").alias("date")).agg(F.count(F.lit(1)).alias("rows"))


def sum_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging revenue and campaign spend totals over the whole tables."""
    revenue = staging_rows(spark, tables_dir).agg(F.sum("amount").alias("total_revenue"))
    spend = tables.read_campaign_results(spark, tables_dir).agg(F.sum("ad_spend").alias("total_spend"))
    return single_row(revenue, spend)


def sum_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and conversions per campaign over all raw rows."""
    return tables.read_campaign_results(spark, tables_dir).groupBy("campaign_id").agg(
        F.sum("clicks").alias("total_clicks"), F.sum("conversions").alias("total_conversions"))


def count_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null order ids per staging date."""
    return staging_rows(spark, tables_dir).groupBy(F.col("transaction_date").alias("date")).agg(F.count("order_id").alias("total_orders"))


def count_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order ids per raw source file, exactly."""
    return _raw(spark, tables_dir).groupBy("source_file").agg(F.count_distinct("order_id").alias("orders"))


def sort_date_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily marketing totals, newest date first."""
    return daily.daily_marketing(tables.read_campaign_results(spark, tables_dir)).orderBy(F.col("date").desc())


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order rows with the accepted landed order rows appended, keeping every copy."""
    landed, _ = landing.load_orders(tables.read_landing_lines(spark, tables_dir))
    return _orders(spark, tables_dir).unionByName(landed.select(*schemas.ORDER_COLUMNS))


def lower_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw emails lower-cased, not trimmed."""
    return _orders(spark, tables_dir).select("order_id", F.lower("customer_email").alias("customer_email"))


def cast_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw amounts cast to double."""
    return _orders(spark, tables_dir).select("order_id", F.col("amount").cast("double").alias("amount"))


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw date text parsed strictly to dates."""
    return _orders(spark, tables_dir).select("order_id", "transaction_date", parse_ymd("transaction_date").alias("parsed_date"))


def safe_divide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign row: spend per click and conversions per click, null for a null or zero divisor."""
    return tables.read_campaign_results(spark, tables_dir).select(
        "campaign_id", "date", safe_divide_col("ad_spend", "clicks").alias("cost_per_click"),
        safe_divide_col("conversions", "clicks").alias("conversion_rate"))


def format_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw date text rewritten in the canonical zero-padded form."""
    return _orders(spark, tables_dir).select(
        "order_id", "transaction_date", F.date_format(parse_ymd("transaction_date"), "yyyy-MM-dd").alias("canonical_date"))


def date_minus_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staging date with the start of its trailing 30-day window."""
    s = staging_rows(spark, tables_dir)
    return s.select("order_id", "transaction_date", F.date_sub("transaction_date", 30).alias("window_start"))


def round_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted landed order amounts rounded to cents."""
    landed, _ = landing.load_orders(tables.read_landing_lines(spark, tables_dir))
    return landed.select("source_file", "line_no", "amount", F.round("amount", 2).alias("amount_cents"))


def scale_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign spend scaled by 1.5 and truncated toward zero to a whole number."""
    c = tables.read_campaign_results(spark, tables_dir)
    scaled = F.when(~F.isnan("ad_spend"), F.col("ad_spend") * 1.5)
    return c.select("campaign_id", "ad_spend", scaled.try_cast("bigint").alias("scaled"))


def format_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign ids rebuilt from their prefix and number."""
    c = tables.read_campaign_results(spark, tables_dir).select("campaign_id").distinct()
    number = F.regexp_extract("campaign_id", r"^CAMP-([0-9]+)$", 1).try_cast("bigint")
    return c.select("campaign_id", F.concat(F.lit("CAMP-"), number.cast("string")).alias("formatted"))


def conditional_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw emails kept when they contain '@', otherwise null."""
    return _orders(spark, tables_dir).select("order_id", F.when(has_at_sign(), F.col("customer_email")).alias("customer_email"))


def _with_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.with_row_identity(_raw(spark, tables_dir))


def uniform_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded uniform draw in [0, 1) per raw row, independent of partitioning."""
    df = _with_identity(spark, tables_dir)
    return df.select("order_id", draws.uniform(SEED, "draw", F.col("_row_hash"), F.col("_row_copy")).alias("u"))


def synthetic_uuid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A UUID-shaped id hashed from each raw order id."""
    return _orders(spark, tables_dir).select("order_id", draws.hex_id(SEED, "order", F.col("order_id")).alias("synthetic_id"))


def synthetic_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A well-formed made-up address per raw order id."""
    user = draws.uniform_int(SEED, "user", 0, 10**9, F.col("order_id")).cast("string")
    return _orders(spark, tables_dir).select("order_id", F.concat(F.lit("user"), user, F.lit("@example.com")).alias("email"))


def generate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many clean mock orders as there are raw order rows, ending at the latest parsed order date."""
    raw = _orders(spark, tables_dir)
    stats = raw.agg(F.count(F.lit(1)).alias("n"), F.max(parse_ymd("transaction_date")).alias("end")).first()
    return synthetic.generate_transactions(spark, int(stats["n"]), end_date=str(stats["end"] or NO_DATE), seed=SEED)


def generate_marketing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mock campaign rows: as many per day as the raw rows' busiest day, over their span of days; none without dated rows."""
    c = tables.read_campaign_results(spark, tables_dir).select(parse_ymd("date", "campaign date").alias("d"))
    per_day = c.where(F.col("d").isNotNull()).groupBy("d").count()
    stats = per_day.agg(F.min("d").alias("lo"), F.max("d").alias("hi"), F.max("count").alias("k")).first()
    if stats["hi"] is None:
        return synthetic.generate_marketing(spark, 0, end_date=NO_DATE, seed=SEED)
    days = (stats["hi"] - stats["lo"]).days + 1
    return synthetic.generate_marketing(spark, days, int(stats["k"]), end_date=str(stats["hi"]), seed=SEED)


# DuckDB SQL stating what each step above returns; tests compare the two.

_PARSE = "CAST(strptime(trim({c}), '%Y-%m-%d') AS DATE)"
_ORDERS = "SELECT order_id, customer_email, amount, transaction_date FROM transactions"

REQUIRE_NOT_NULL_SQL = "SELECT * FROM transactions"
TRUNCATE_LOAD_SQL = _ORDERS
TABLE_SCAN_SQL = _ORDERS
PROJECT_STAR_EXTEND_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY transaction_date DESC NULLS LAST,
       amount DESC NULLS LAST, customer_email ASC NULLS LAST, landed_at DESC, source_file ASC) AS INTEGER) AS row_num
FROM transactions
"""
PROJECT_ALIAS_SQL = f"""
SELECT order_id, lower(customer_email) AS customer_email, amount, {_PARSE.format(c='transaction_date')} AS transaction_date
FROM transactions
"""
FILTER_POSITIVE_AMOUNT_SQL = f"{_ORDERS} WHERE amount > 0 AND NOT isnan(amount)"
FILTER_EMAIL_LIKE_SQL = f"{_ORDERS} WHERE customer_email LIKE '%@%'"
SUM_LONG_SQL = """
SELECT campaign_id, CAST(sum(clicks) AS BIGINT) AS total_clicks, CAST(sum(conversions) AS BIGINT) AS total_conversions
FROM campaign_results GROUP BY campaign_id
"""
COUNT_DISTINCT_SQL = "SELECT source_file, count(DISTINCT order_id) AS orders FROM transactions GROUP BY source_file"
LOWER_EMAIL_SQL = "SELECT order_id, lower(customer_email) AS customer_email FROM transactions"
CAST_DOUBLE_SQL = "SELECT order_id, CAST(amount AS DOUBLE) AS amount FROM transactions"
PARSE_DATE_SQL = f"SELECT order_id, transaction_date, {_PARSE.format(c='transaction_date')} AS parsed_date FROM transactions"
SAFE_DIVIDE_SQL = """
SELECT campaign_id, date,
       CASE WHEN clicks = 0 THEN NULL ELSE ad_spend / clicks END AS cost_per_click,
       CASE WHEN clicks = 0 THEN NULL ELSE conversions / clicks END AS conversion_rate
FROM campaign_results
"""
FORMAT_DATE_SQL = f"""
SELECT order_id, transaction_date, strftime({_PARSE.format(c='transaction_date')}, '%Y-%m-%d') AS canonical_date
FROM transactions
"""
SCALE_TRUNCATE_SQL = "SELECT campaign_id, ad_spend, CAST(trunc(ad_spend * 1.5) AS BIGINT) AS scaled FROM campaign_results"
FORMAT_ID_SQL = """
SELECT campaign_id, 'CAMP-' || CAST(TRY_CAST(regexp_extract(campaign_id, '^CAMP-([0-9]+)$', 1) AS BIGINT) AS VARCHAR) AS formatted
FROM (SELECT DISTINCT campaign_id FROM campaign_results) c
"""
CONDITIONAL_VALUE_SQL = """
SELECT order_id, CASE WHEN customer_email LIKE '%@%' THEN customer_email END AS customer_email FROM transactions
"""
SYNTHETIC_UUID_SQL = f"""
SELECT order_id, concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), '4' || substr(h, 14, 3), 'a' || substr(h, 18, 3),
       substr(h, 21, 12)) AS synthetic_id
FROM (SELECT order_id, md5(concat_ws(':', '{SEED}', 'order', order_id)) AS h FROM transactions) t
"""
REPLACE_TABLE_SQL = DAILY_SALES_SQL
EXPORT_CSV_SQL = STAGING_ORDERS_SQL
FILTER_CONJUNCTION_SQL = f"SELECT * FROM ({LATEST_ORDER_ROWS_SQL}) l WHERE amount > 0 AND NOT isnan(amount) AND customer_email LIKE '%@%'"
INNER_JOIN_ON_DATE_SQL = f"SELECT s.*, m.total_spend, m.total_clicks, m.total_conversions FROM ({DAILY_SALES_SQL}) s JOIN ({DAILY_MARKETING_SQL}) m ON s.date = m.date"
GROUP_BY_COLUMN_SQL = f"SELECT transaction_date AS date, count(*) AS rows FROM ({STAGING_ORDERS_SQL}) s GROUP BY 1"
GROUP_BY_EXPRESSION_SQL = "SELECT CAST(strptime(trim(date), '%Y-%m-%d') AS DATE) AS date, count(*) AS rows FROM campaign_results GROUP BY 1"
SUM_DOUBLE_SQL = f"SELECT (SELECT sum(amount) FROM ({STAGING_ORDERS_SQL}) s) AS total_revenue, (SELECT sum(ad_spend) FROM campaign_results) AS total_spend"
COUNT_NON_NULL_SQL = f"SELECT transaction_date AS date, count(order_id) AS total_orders FROM ({STAGING_ORDERS_SQL}) s GROUP BY 1"
SORT_DATE_DESC_SQL = f"SELECT * FROM ({DAILY_MARKETING_SQL}) m ORDER BY date DESC"
DATE_MINUS_DAYS_SQL = f"SELECT order_id, transaction_date, CAST(transaction_date - INTERVAL 30 DAY AS DATE) AS window_start FROM ({STAGING_ORDERS_SQL}) s"
