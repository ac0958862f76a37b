"""Declared schemas of the raw, staging and gold tables."""

from pyspark.sql import types as T

# Raw orders as one landed CSV line: order_id, customer_email, amount, transaction_date.
RAW_ORDER_FIELDS = T.StructType([
    T.StructField("order_id", T.StringType(), False),
    T.StructField("customer_email", T.StringType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("transaction_date", T.StringType(), True),
])

# Raw campaign results as one landed CSV line.
RAW_MARKETING_FIELDS = T.StructType([
    T.StructField("campaign_id", T.StringType(), False),
    T.StructField("ad_spend", T.DoubleType(), True),
    T.StructField("clicks", T.LongType(), True),
    T.StructField("conversions", T.LongType(), True),
    T.StructField("date", T.StringType(), True),
])

# Landing metadata carried by the typed raw tables.
TRANSACTIONS = T.StructType(RAW_ORDER_FIELDS.fields + [
    T.StructField("source_file", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
])
CAMPAIGN_RESULTS = T.StructType(RAW_MARKETING_FIELDS.fields + [
    T.StructField("source_file", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
])

# Page views of the shop.
SITE_VISITS = T.StructType([
    T.StructField("visitor_id", T.LongType(), False),
    T.StructField("visited_at", T.TimestampType(), False),
    T.StructField("channel", T.StringType(), True),
    T.StructField("campaign_id", T.StringType(), True),
    T.StructField("order_id", T.StringType(), True),
])

# Landed CSV files as text lines.
LANDING_LINES = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

STAGING_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType(), True),
    T.StructField("customer_email", T.StringType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("transaction_date", T.DateType(), True),
])

GOLD_DAILY = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("total_revenue", T.DoubleType(), True),
    T.StructField("total_orders", T.LongType(), True),
    T.StructField("total_spend", T.DoubleType(), True),
    T.StructField("total_clicks", T.LongType(), True),
    T.StructField("total_conversions", T.LongType(), True),
    T.StructField("ROAS", T.DoubleType(), True),
    T.StructField("CPA", T.DoubleType(), True),
])

ORDER_COLUMNS = [f.name for f in RAW_ORDER_FIELDS.fields]
MARKETING_COLUMNS = [f.name for f in RAW_MARKETING_FIELDS.fields]
GOLD_COLUMNS = [f.name for f in GOLD_DAILY.fields]
