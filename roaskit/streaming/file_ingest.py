"""Continuous ingest of landed CSV files.

The source is a folder where each landed CSV file arrives as one Parquet file
of its text lines (file_path, line_no, line); the file source takes new files
in arrival order. Each micro-batch holds whole files, so the all-or-nothing
rule of the batch loader applies per batch unchanged: accepted rows are
appended to the feed's raw zone table and rejected files (all their lines) to the
quarantine folder, each written once per batch id. Each batch also writes the
list of all landed files seen so far, and leaves out files on the list of the
batch before: a landed file counts once, under whatever name it arrives again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roaskit import schemas
from roaskit.plans.loads import RAW_CAMPAIGNS, RAW_ORDERS
from roaskit.session import persisted
from roaskit.sources import landing
from roaskit.sources.tables import folder_key
from roaskit.sources.zones import Zones
from roaskit.streaming.batches import newest_path, newest_snapshot, per_trigger_options, read_batches, write_once

SEEN_FILES = T.StructType([T.StructField("file_path", T.StringType())])


def _feed_schema(feed: landing.Feed) -> T.StructType:
    """Loaded rows of a feed: its typed fields, then source_file and line_no."""
    fields = schemas.RAW_ORDER_FIELDS if feed is landing.ORDERS else schemas.RAW_MARKETING_FIELDS
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in fields.fields] + [
        T.StructField("source_file", T.StringType(), True), T.StructField("line_no", T.LongType(), True)])


def feed_filter(feed: landing.Feed) -> Column:
    """Lines of the feed's files only."""
    return F.col("file_path").startswith(feed.prefix)


def start_file_ingest(spark: SparkSession, source_dir: str, feed: landing.Feed, out_dir: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True,
                      raw_table: tuple[str, str] | None = None) -> StreamingQuery:
    """Start ingesting landed files of one feed from ``source_dir`` into its raw table.

    ``raw_table`` (zone, table) is the table that the batch loads of the feed fill, unless given.
    ``available_now`` processes every file present and stops (a scheduled
    run); otherwise the query keeps running and picks up files as they land.
    """
    lines = (
        spark.readStream.schema(schemas.LANDING_LINES)
        .options(**per_trigger_options(files_per_batch))
        .parquet(source_dir)
        .where(feed_filter(feed))
    )

    table = raw_table or (RAW_ORDERS if feed is landing.ORDERS else RAW_CAMPAIGNS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch once under its batch id and append its rows to the raw table."""
        rows_dir = os.path.join(out_dir, "rows")
        seen = newest_snapshot(batch.sparkSession, os.path.join(out_dir, "files"), SEEN_FILES, before=batch_id)
        with persisted(batch.join(seen, "file_path", "left_anti").select(*batch.columns)) as new:
            rows, rejected = landing.load_feed(new, feed)
            write_once(rows, rows_dir, batch_id)
            Zones(batch.sparkSession).append(newest_path(batch.sparkSession, rows_dir, before=batch_id + 1), *table,
                                             f"{folder_key(out_dir)}_{batch_id:012d}", _feed_schema(feed))
            rejected_lines = new.join(rejected.select("file_path"), "file_path", "left_semi")
            write_once(rejected_lines, os.path.join(out_dir, "quarantine"), batch_id)
            write_once(seen.unionByName(new.select("file_path").distinct()), os.path.join(out_dir, "files"), batch_id)

    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark: SparkSession, out_dir: str, feed: landing.Feed) -> DataFrame:
    """Every row this stream has loaded so far, with the feed's columns, source_file and line_no."""
    schema = _feed_schema(feed)
    return read_batches(spark, os.path.join(out_dir, "rows"), schema).select(*schema.fieldNames())


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines of every rejected file, with the batch that rejected it."""
    return read_batches(spark, os.path.join(out_dir, "quarantine"), schemas.LANDING_LINES)
