"""Keep the gold daily table current while order and campaign rows stream in.

Orders: the latest row of each order is kept as the staging stream keeps it. The
latest rows of a micro-batch enter the totals of their dates, and of each order that
was there before the older row leaves its own, so a revision that invalidates an order
removes its revenue and count from its old date. Campaign rows are additive: each micro-batch is totalled per date with
counts of non-null values, so an all-null total stays null.

Each side keeps a snapshot of its per-date totals: a micro-batch adds its
changes to the previous snapshot and writes the result once under its batch id.
Gold is the join of the newest snapshots of both sides; each micro-batch also
writes the gold rows of the dates it touched, with null totals for dates that
have no gold row now.

Sales are totalled by date text and parsed when they are read. A malformed date
only fails readers while an order with it stands, and never stops the stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roaskit import schemas
from roaskit.functions.checks import is_valid_order
from roaskit.functions.dates import parse_ymd, try_parse_ymd
from roaskit.functions.ordering import latest_rank_key
from roaskit.functions.ratios import safe_divide
from roaskit.operators.history import signed_totals, standing_sales
from roaskit.session import persisted
from roaskit.streaming.batches import newest_snapshot, per_trigger_options, write_once
from roaskit.streaming.staging import latest_orders, raw_orders, record_latest

SALES_TOTALS = T.StructType([
    T.StructField("date_text", T.StringType()),
    T.StructField("revenue", T.DecimalType(38, 10)),
    T.StructField("endless", T.LongType()),
    T.StructField("orders", T.LongType()),
])
SPEND_DELTA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("spend", T.DoubleType()),
    T.StructField("spend_n", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("clicks_n", T.LongType()),
    T.StructField("conversions", T.LongType()),
    T.StructField("conversions_n", T.LongType()),
])


def start_sales_deltas(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep daily sales current from raw order rows landing in ``source_dir``.

    Each micro-batch adds its changes to the previous per-date snapshot and writes
    the new snapshot once under its batch id.
    """
    root, orders = os.path.join(out_dir, "sales_totals"), os.path.join(out_dir, "orders")
    measures = SALES_TOTALS.fieldNames()[1:]

    def sink(batch: DataFrame, batch_id: int) -> None:
        """Add this batch's changes to the previous snapshot and write it once."""
        session = batch.sparkSession
        with persisted(sales_changes(record_latest(batch, orders, batch_id), orders, batch_id)) as deltas:
            totals = newest_snapshot(session, root, SALES_TOTALS, before=batch_id).unionByName(deltas).groupBy(
                "date_text").agg(*[F.sum(c).alias(c) for c in measures])
            write_once(totals, root, batch_id)
            _write_touched_gold(session, out_dir, deltas.select(try_parse_ymd("date_text").alias("date")), "sales", batch_id)

    writer = raw_orders(spark, source_dir, files_per_batch).writeStream
    writer = writer.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def sales_changes(arrived: DataFrame, orders_dir: str, batch_id: int) -> DataFrame:
    """date_text, revenue, endless, orders: what a micro-batch with these latest rows changes.

    All of its rows are added where they are. Only orders that earlier batches hold are
    joined and sorted: the older of their two rows is taken out again.
    """
    values = [c for c in schemas.ORDER_COLUMNS if c != "order_id"]
    rows = arrived.select(*values, F.lit(1).cast("long").alias("sign"))
    if batch_id > 0:
        known = latest_orders(arrived.sparkSession, orders_dir, batch_id - 1, among=arrived.select("order_id", F.struct(*values).alias("landed")))
        stored, landed = (F.struct(latest_rank_key(*(f"{row}{c}" for c in ("transaction_date", "amount", "customer_email"))).alias("rank"),
                                   *(F.col(f"{row}{c}") for c in values)) for row in ("", "landed."))
        older = known.select(F.least(stored, landed).alias("older")).select(*(f"older.{c}" for c in values), F.lit(-1).cast("long").alias("sign"))
        rows = rows.unionByName(older)
    return rows.where(is_valid_order()).groupBy(F.col("transaction_date").alias("date_text")).agg(*signed_totals())


def start_spend_deltas(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep daily marketing totals current from raw campaign rows landing in ``source_dir``.

    Spend, clicks and conversions are carried with counts of non-null values,
    so a day whose values are all null keeps a null total.
    """
    raw = spark.readStream.schema(schemas.CAMPAIGN_RESULTS).options(**per_trigger_options(files_per_batch)).parquet(source_dir)
    root = os.path.join(out_dir, "spend_totals")
    measures = SPEND_DELTA.fieldNames()[1:]

    def sink(batch: DataFrame, batch_id: int) -> None:
        """Add this batch's daily totals to the previous snapshot and write it once."""
        session = batch.sparkSession
        per_day = batch.groupBy(parse_ymd("date", "campaign date").alias("date")).agg(
            F.coalesce(F.sum("ad_spend"), F.lit(0.0)).alias("spend"), F.count("ad_spend").alias("spend_n"),
            F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"), F.count("clicks").alias("clicks_n"),
            F.coalesce(F.sum("conversions"), F.lit(0)).alias("conversions"), F.count("conversions").alias("conversions_n"),
        )
        with persisted(per_day):
            totals = newest_snapshot(session, root, SPEND_DELTA, before=batch_id).unionByName(per_day).groupBy(
                "date").agg(*[F.sum(c).alias(c) for c in measures])
            write_once(totals, root, batch_id)
            _write_touched_gold(session, out_dir, per_day.select("date"), "marketing", batch_id)

    writer = raw.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_sales(spark: SparkSession, out_dir: str, strict: bool = True) -> DataFrame:
    """Current daily sales: the newest snapshot, dates with at least one valid order.

    Standing orders with malformed date text fail the read, or are left out if not ``strict``.
    """
    totals = newest_snapshot(spark, os.path.join(out_dir, "sales_totals"), SALES_TOTALS)
    return standing_sales(totals if strict else totals.where(try_parse_ymd("date_text").isNotNull()))


def daily_marketing(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily marketing totals from the newest snapshot."""
    totals = newest_snapshot(spark, os.path.join(out_dir, "spend_totals"), SPEND_DELTA)
    return totals.select(
        "date",
        F.when(F.col("spend_n") > 0, F.col("spend")).alias("total_spend"),
        F.when(F.col("clicks_n") > 0, F.col("clicks")).alias("total_clicks"),
        F.when(F.col("conversions_n") > 0, F.col("conversions")).alias("total_conversions"),
    )


def gold(spark: SparkSession, out_dir: str, strict: bool = True) -> DataFrame:
    """The gold daily table from the newest snapshots of both sides."""
    joined = daily_sales(spark, out_dir, strict).join(daily_marketing(spark, out_dir), "date", "inner")
    return joined.select(
        "date", "total_revenue", "total_orders", "total_spend", "total_clicks", "total_conversions",
        safe_divide("total_revenue", "total_spend").alias("ROAS"),
        safe_divide("total_spend", "total_orders").alias("CPA"),
    )


def _write_touched_gold(spark: SparkSession, out_dir: str, touched: DataFrame, side: str, batch_id: int) -> None:
    """Write, once per batch, the current gold rows of the dates a micro-batch touched.

    A date without a gold row now is written with null totals, so that its earlier row can be removed.
    """
    dates = touched.where(F.col("date").isNotNull()).distinct()
    rows = dates.join(gold(spark, out_dir, strict=False), "date", "left")
    write_once(rows.select(*schemas.GOLD_COLUMNS), os.path.join(out_dir, f"gold_updates_{side}"), batch_id)
