"""Readers of the typed raw tables stored as Parquet in one folder.

Each table is ``<folder>/<name>.parquet``. Reads use the declared columns so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roaskit.operators.numbering import number_rows


def table_path(tables_dir: str, name: str) -> str:
    """Path of a raw table inside the tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table of the tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def folder_key(tables_dir: str) -> str:
    """A short name for a tables folder, which tells apart what is kept for each."""
    return hashlib.sha256(tables_dir.encode()).hexdigest()[:12]


def table_files(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """path, length and modificationTime of each file of a raw table."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(tables_dir, name))
    return files.select("path", "length", "modificationTime")


def files_id(spark: SparkSession, tables_dir: str, name: str) -> str:
    """An id of the state of a raw table's files: their paths, sizes and modification times, not their contents."""
    row = table_files(spark, tables_dir, name).agg(*(F.sum(F.xxhash64(F.lit(seed), "path", "length", "modificationTime").cast("decimal(38,0)")) for seed in (1, 2))).first()
    return hashlib.sha256(f"{row[0]}|{row[1]}".encode()).hexdigest()[:24]


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders: order_id, customer_email, amount, transaction_date, source_file, landed_at."""
    return read_table(spark, tables_dir, "transactions")


def read_campaign_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw campaign results: campaign_id, ad_spend, clicks, conversions, date, source_file, landed_at."""
    return read_table(spark, tables_dir, "campaign_results")


def read_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV files as text lines: file_path, line_no, line."""
    return read_table(spark, tables_dir, "landing_lines")


def read_site_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views of the shop: visitor_id, visited_at, channel, campaign_id, order_id."""
    return read_table(spark, tables_dir, "site_visits")


def with_row_identity(rows: DataFrame) -> DataFrame:
    """Add ``_row_hash`` and ``_row_copy``: a hash of the row's values and its
    number among equal rows. Together they tell all rows apart, exact copies
    included, whatever files and partitions the rows lie in. A row with very many
    copies is numbered over many tasks."""
    hashed = rows.withColumn("_row_hash", F.xxhash64(*rows.columns))
    order = [F.col(c).asc() for c in rows.columns]
    return number_rows(hashed, "_row_hash", order, "_row_copy").select(*hashed.columns, "_row_copy")
