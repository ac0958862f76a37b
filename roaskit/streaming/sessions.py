"""Visits to the shop, from page views as they stream in.

Rows within the same half hour always belong to one visit of their browser, so each
micro-batch is reduced to one row per browser, half hour and order. Those rows can
be added up in any order, however late a page view arrives; a late one can join two
visits. Reading the visits puts the half hours of a browser in a row, at most 48 a
day even for a shared terminal, and starts a visit after each longer gap.

Copies of a row are dropped by the stream's state, which is spread over all columns
and therefore over all tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roaskit import schemas
from roaskit.streaming.batches import per_trigger_options, read_batches, write_once

GAP_SECONDS = 1800
_CLICK = T.StructType([T.StructField("visited_at", T.TimestampType()), T.StructField("campaign_id", T.StringType())])
PARTS = T.StructType([
    T.StructField("visitor_id", T.LongType()), T.StructField("slot", T.LongType()), T.StructField("order_id", T.StringType()),
    T.StructField("first", T.TimestampType()), T.StructField("last", T.TimestampType()), T.StructField("views", T.LongType()),
    T.StructField("click", _CLICK)])


def visit_parts(views: DataFrame) -> DataFrame:
    """Distinct page views reduced to one row per visitor, half hour (``slot``) and order."""
    slot = F.floor(F.unix_micros("visited_at") / (GAP_SECONDS * 1_000_000)).alias("slot")
    click = F.when(F.col("campaign_id").isNotNull(), F.struct("visited_at", "campaign_id"))
    return views.groupBy("visitor_id", slot, "order_id").agg(
        F.min("visited_at").alias("first"), F.max("visited_at").alias("last"), F.count(F.lit(1)).alias("views"), F.min(click).alias("click"))


def start_visit_sessions(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start reducing the page views that land in ``source_dir``; ``visits`` reads the result so far."""
    views = spark.readStream.schema(schemas.SITE_VISITS).options(**per_trigger_options(files_per_batch)).parquet(source_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch once under its batch id."""
        write_once(visit_parts(batch), out_dir, batch_id)

    writer = views.dropDuplicates().writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def visits_of(parts: DataFrame) -> DataFrame:
    """visitor_id, visit_start, visit_end, page_views, campaign_id and orders of each visit, from ``visit_parts``."""
    slots = parts.groupBy("visitor_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("views").alias("views"), F.min("click").alias("click"))
    in_time = Window.partitionBy("visitor_id").orderBy("slot")
    gap: Column = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    starts = slots.withColumn("start", F.when(F.coalesce(gap > GAP_SECONDS * 1_000_000, F.lit(True)), F.col("first")))
    placed = starts.withColumn("visit_start", F.last("start", ignorenulls=True).over(in_time))
    visits = placed.groupBy("visitor_id", "visit_start").agg(
        F.max("last").alias("visit_end"), F.sum("views").alias("page_views"), F.min("click")["campaign_id"].alias("campaign_id"))
    ordered = parts.where(F.col("order_id").isNotNull()).join(placed.select("visitor_id", "slot", "visit_start"), ["visitor_id", "slot"])
    orders = ordered.select("visitor_id", "visit_start", "order_id").distinct().groupBy("visitor_id", "visit_start").agg(F.count("*").alias("orders"))
    return visits.join(orders, ["visitor_id", "visit_start"], "left").withColumn("orders", F.coalesce("orders", F.lit(0)).cast("bigint"))


def visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """The visits that the page views processed so far make up."""
    return visits_of(read_batches(spark, out_dir, PARTS))
