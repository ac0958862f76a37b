"""Jobs that load landed CSV files and refresh the zones from them.

Landed files arrive as text lines in ``landing_lines`` (file_path, line_no,
line). A file is loaded whole or rejected whole; rejected files are reported
with their first malformed line.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roaskit import schemas
from roaskit.operators import cleaning, daily
from roaskit.plans.core import gold_rows
from roaskit.session import persisted, warehouse_dir
from roaskit.sources import csv_files, landing, tables
from roaskit.sources.zones import Zones

RAW_ORDERS = ("raw", "transactions")
RAW_CAMPAIGNS = ("raw", "marketing_performance")
REJECTED_ORDER_FILES = ("raw", "rejected_transaction_files")
REJECTED_MARKETING_FILES = ("raw", "rejected_marketing_files")
FILE_REPORT = ("raw", "landing_file_report")
STAGING = ("staging", "cleaned_transactions")
GOLD = ("gold", "marketing_roi_dashboard")


def load_transactions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed order files, replacing the raw orders table; report rejected files."""
    zones = Zones(spark)
    with persisted(tables.read_landing_lines(spark, tables_dir)) as lines:
        rows, rejected = landing.load_orders(lines)
        zones.replace(rejected, *REJECTED_ORDER_FILES)
        return zones.replace(rows, *RAW_ORDERS)


def load_marketing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed campaign files, replacing the raw campaign table; report rejected files."""
    zones = Zones(spark)
    with persisted(tables.read_landing_lines(spark, tables_dir)) as lines:
        rows, rejected = landing.load_marketing(lines)
        zones.replace(rejected, *REJECTED_MARKETING_FILES)
        return zones.replace(rows, *RAW_CAMPAIGNS)


def landing_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the all-or-nothing verdict of every landed file."""
    report = landing.validate_files(tables.read_landing_lines(spark, tables_dir))
    return Zones(spark).replace(report, *FILE_REPORT)


def malformed_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed line of the landed files with its fault, so that rejected files can be repaired."""
    return landing.malformed_lines(tables.read_landing_lines(spark, tables_dir))


def refresh_all_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily full refresh from the landed files alone.

    Both raw tables are written before staging starts; staging is written
    before gold. Each table is replaced on its own, so a failed step leaves
    the previous version of its table readable and a rerun gives the same
    tables.
    """
    zones = Zones(spark)
    with persisted(tables.read_landing_lines(spark, tables_dir)) as lines:
        order_rows, order_rejects = landing.load_orders(lines)
        campaign_rows, campaign_rejects = landing.load_marketing(lines)
        zones.replace(order_rejects, *REJECTED_ORDER_FILES)
        zones.replace(campaign_rejects, *REJECTED_MARKETING_FILES)
        raw_orders = zones.replace(order_rows, *RAW_ORDERS)
        raw_campaigns = zones.replace(campaign_rows, *RAW_CAMPAIGNS)
    staging = zones.replace(cleaning.clean_transactions(raw_orders), *STAGING)
    return zones.replace(daily.gold_daily(staging, raw_campaigns), *GOLD)


def load_table(df: DataFrame, zone_table: tuple[str, str], zones: Zones | None = None) -> DataFrame:
    """Replace a raw table with the rows of landed files.

    Writing the whole table reads every column, so a malformed record or a
    null required key fails the load, and the previous version stays current.
    """
    return (zones or Zones(df.sparkSession)).replace(df, *zone_table)


def refresh_from_csv(spark: SparkSession, transactions_path: str, marketing_path: str) -> DataFrame:
    """Daily full refresh from landed CSV files on storage: raw, staging, then gold."""
    zones = Zones(spark)
    raw_orders = load_table(csv_files.read_transactions_csv(spark, transactions_path), RAW_ORDERS, zones)
    raw_campaigns = load_table(csv_files.read_marketing_csv(spark, marketing_path), RAW_CAMPAIGNS, zones)
    staging = zones.replace(cleaning.clean_transactions(raw_orders), *STAGING)
    return zones.replace(daily.gold_daily(staging, raw_campaigns), *GOLD)


def export_folder(spark: SparkSession, name: str) -> str:
    """The shared folder an export is written to, under the warehouse."""
    return os.path.join(warehouse_dir(spark), "exports", name)


def export_gold(spark: SparkSession, gold: DataFrame, folder: str) -> DataFrame:
    """Write gold rows as CSV with a header into ``folder`` and read the export back."""
    csv_files.export_csv(gold.select(*schemas.GOLD_COLUMNS), folder)
    return csv_files.read_export(spark, folder, schemas.GOLD_DAILY)


def export_gold_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the gold table as CSV and return the rows read back from the files."""
    return export_gold(spark, gold_rows(spark, tables_dir), export_folder(spark, "gold_daily_csv"))


def load_id(lines: DataFrame, prefix: str) -> str:
    """A stable id of the landed files of one feed: same paths and same lines, same id.

    The id is an order-independent sum of per-line hashes, computed as one
    aggregate; only the resulting numbers reach the driver.
    """
    row = lines.where(F.col("file_path").startswith(prefix)).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("file_path", "line_no", "line").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("file_path", "line_no", "line").cast("decimal(38,0)")).alias("h2"),
    ).first()
    return hashlib.sha256(f"{prefix}|{row['n']}|{row['h1']}|{row['h2']}".encode()).hexdigest()[:24]
