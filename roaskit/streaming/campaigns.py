"""Continuous per-campaign daily totals from raw campaign rows.

A streaming aggregation per campaign and parsed report date, with no
watermark: late rows are never dropped. Each micro-batch emits the groups it
changed with their full current totals; the result is the newest emitted
row per group.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roaskit import schemas
from roaskit.operators.campaigns import campaign_daily_totals
from roaskit.streaming.batches import per_trigger_options, read_batches, write_once

TOTALS = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("total_spend", T.DoubleType()),
    T.StructField("total_clicks", T.LongType()),
    T.StructField("total_conversions", T.LongType()),
])


def start_campaign_daily_totals(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                                files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start maintaining per-campaign daily totals from raw campaign rows landing in ``source_dir``."""
    raw = spark.readStream.schema(schemas.CAMPAIGN_RESULTS).options(**per_trigger_options(files_per_batch)).parquet(source_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch once under its batch id."""
        write_once(batch, os.path.join(out_dir, "totals"), batch_id)

    writer = campaign_daily_totals(raw).writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest emitted totals per campaign and date."""
    updates = read_batches(spark, os.path.join(out_dir, "totals"), TOTALS)
    keep = [c for c in TOTALS.fieldNames() if c not in ("campaign_id", "date")]
    newest = updates.groupBy("campaign_id", "date").agg(F.max_by(F.struct(*keep), "batch_id").alias("r"))
    return newest.select("campaign_id", "date", *[F.col(f"r.{c}").alias(c) for c in keep])
