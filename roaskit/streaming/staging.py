"""Continuous staging orders from raw order rows arriving in landing order.

Each micro-batch writes the latest of its own rows for every order in it. Taking the
latest row is associative, so the latest of these rows is the one the batch dedup
keeps, however late rows land and in whatever batches they arrive; the staging orders
are those that pass validation. No order is kept in a state store: the written rows
are the state, and the checkpoint holds the progress. Each micro-batch also writes what
it inserts, updates and deletes in staging.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roaskit import schemas
from roaskit.functions.checks import is_valid_order
from roaskit.functions.dates import parse_ymd, try_parse_ymd
from roaskit.operators.cleaning import normalize_orders, staging_changes, staging_values
from roaskit.operators.dedup import dedup_latest, order_changes
from roaskit.streaming.batches import batch_of, newest_path, newest_snapshot, per_trigger_options, read_batches, write_once

COMPACT_EVERY = 20
CHANGES = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("change", T.StringType()), T.StructField("customer_email", T.StringType()),
    T.StructField("amount", T.DoubleType()), T.StructField("transaction_date", T.StringType())])


def start_latest_orders(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True,
                        compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start maintaining the latest raw row per order from raw rows landing in ``source_dir``.

    Every ``compact_every`` batches the current latest rows are written as a
    compacted snapshot, so reads merge one snapshot and the few batches after it.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch and its staging changes once under its batch id."""
        arrived = record_latest(batch, out_dir, batch_id, compact_every)
        changes = order_changes(latest_orders(batch.sparkSession, out_dir, batch_id - 1, among=arrived.select("order_id")), arrived)
        write_once(staging_changes(changes, _written_values), os.path.join(out_dir, "staging_changes"), batch_id)

    writer = raw_orders(spark, source_dir, files_per_batch).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _written_values(row: str) -> list[Column]:
    """The staging values with the date as text, since a malformed date must not stop the stream: it may be corrected yet."""
    date = F.col(f"{row}transaction_date")
    return [*staging_values(row)[:2], F.coalesce(try_parse_ymd(date).cast("string"), date).alias("transaction_date")]


def written_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every staging insert, update and delete so far: order_id, change, the new values and batch_id.

    A malformed date fails the read.
    """
    changes = read_batches(spark, os.path.join(out_dir, "staging_changes"), CHANGES)
    return changes.withColumn("transaction_date", parse_ymd("transaction_date", "transaction_date"))


def raw_orders(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the raw order rows landing in ``source_dir``."""
    return spark.readStream.schema(schemas.TRANSACTIONS).options(**per_trigger_options(files_per_batch)).parquet(source_dir)


def record_latest(batch: DataFrame, out_dir: str, batch_id: int, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Write the latest rows of a micro-batch once, and a compacted snapshot when it is due; return the rows as written."""
    spark = batch.sparkSession
    write_once(dedup_latest(batch), os.path.join(out_dir, "latest"), batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(spark, out_dir, batch_id)
    return newest_snapshot(spark, os.path.join(out_dir, "latest"), schemas.RAW_ORDER_FIELDS, before=batch_id + 1)


def compact(spark: SparkSession, out_dir: str, upto_batch: int) -> None:
    """Write the latest rows as of ``upto_batch`` as a snapshot (once per batch id)."""
    write_once(latest_orders(spark, out_dir, upto_batch), os.path.join(out_dir, "compacted"), upto_batch)


def latest_orders(spark: SparkSession, out_dir: str, upto_batch: int | None = None, among: DataFrame | None = None) -> DataFrame:
    """The latest raw row per order as of ``upto_batch`` (default: now).

    Reads the newest compacted snapshot plus the batches written after it. With
    ``among`` (one row per order_id) only those orders are kept, before anything is
    sorted, and its other columns are added.
    """
    before = None if upto_batch is None else upto_batch + 1
    snapshot = newest_path(spark, os.path.join(out_dir, "compacted"), before)
    covered = batch_of(snapshot) if snapshot else -1
    updates = read_batches(spark, os.path.join(out_dir, "latest"), schemas.RAW_ORDER_FIELDS, after=covered)
    if upto_batch is not None:
        updates = updates.where(F.col("batch_id") <= upto_batch)
    updates = updates.select(*schemas.ORDER_COLUMNS)
    if snapshot:
        updates = updates.unionByName(spark.read.schema(schemas.RAW_ORDER_FIELDS).parquet(snapshot))
    if among is not None:
        updates = updates.join(among.hint("shuffle_hash"), "order_id")
    return dedup_latest(updates, columns=updates.columns)


def staging_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Staging orders from the current latest rows: validated and normalized."""
    return normalize_orders(latest_orders(spark, out_dir).where(is_valid_order()))
