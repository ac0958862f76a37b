"""Incremental jobs: landed files merged into existing raw, staging and gold.

Finding the latest row of every order is the costly step, and taking the latest
row is associative: a merge only needs each order's previous latest row and the
new rows. The latest rows of the raw orders are therefore stored once for each
state of the raw table, and every delivery reads them instead of the raw rows. When
files are added to the raw table, only those are ranked, against the stored rows.
A file applied twice adds copies, which never change the latest row, so reruns
and restarts give the same tables.

Campaign rows are appended as a load whose id is derived from the landed lines;
a rerun finds the load committed and adds nothing. The table ``campaign_results_<folder>``
of the raw zone shows the raw rows and that load together.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roaskit import schemas
from roaskit.functions.checks import is_valid_order
from roaskit.operators import cleaning, daily, dedup
from roaskit.operators.dedup import order_changes
from roaskit.operators.history import replaced_sales, signed_totals, standing_sales
from roaskit.plans.loads import GOLD, STAGING, load_id
from roaskit.session import persisted
from roaskit.sources import landing, tables
from roaskit.sources.zones import Zones

LATEST_ORDERS = ("staging", "latest_order_rows")
LATEST_FILES = ("staging", "latest_order_files")
LATEST_SALES = ("staging", "latest_order_totals")
CHANGE_LOG = ("staging", "cleaned_transactions_changes")
MARKETING_COLUMNS = schemas.MARKETING_COLUMNS


def latest_orders(spark: SparkSession, tables_dir: str, zones: Zones | None = None, state: str | None = None) -> DataFrame:
    """The latest raw row of every order, computed once for each ``state`` of the raw table's files.

    If files were only added since an earlier state, its latest rows are taken on and
    no older raw row is read again.
    """
    zones = zones or Zones(spark)
    state = state or tables.files_id(spark, tables_dir, "transactions")
    stored = zones.committed_loads(*LATEST_ORDERS)
    if state not in stored:
        files = tables.table_files(spark, tables_dir, "transactions")
        earlier, added = _files_since(files, zones)
        if earlier in stored:
            rows = spark.read.schema(schemas.RAW_ORDER_FIELDS).parquet(stored[earlier], *added)
        else:
            rows = tables.read_transactions(spark, tables_dir)
        stored[state] = zones.write_load(dedup.dedup_latest(rows), *LATEST_ORDERS, state)
        zones.write_load(files, *LATEST_FILES, state)
    return spark.read.schema(schemas.RAW_ORDER_FIELDS).parquet(stored[state])


def _files_since(files: DataFrame, zones: Zones) -> tuple[str | None, list[str]]:
    """(state, paths added since) for the fullest stored state whose files are all still there as they were."""
    lists = zones.committed_loads(*LATEST_FILES)
    if not lists:
        return None, []
    known = zones.spark.read.schema(files.schema).parquet(*lists.values()).withColumn(
        "state", F.regexp_extract("_metadata.file_path", "load_id=([0-9a-f]+)", 1))
    same = known.join(files.withColumn("there", F.lit(1)), files.columns, "left")
    whole = same.groupBy("state").agg(F.count("*").alias("files"), F.count("there").alias("there")).where("files = there")
    found = whole.orderBy(F.desc("files"), "state").first()
    if found is None:
        return None, []
    added = files.join(known.where(F.col("state") == found["state"]), files.columns, "left_anti")
    return found["state"], [r["path"] for r in added.select("path").collect()]


def sales_totals(latest: DataFrame, changes: DataFrame, zones: Zones, state: str) -> DataFrame:
    """date_text, revenue, endless, orders after a delivery.

    The totals of the stored latest rows are computed once for each ``state`` of the raw orders.
    """
    stored = latest.where(is_valid_order()).select(
        F.col("transaction_date").alias("date_text"), "amount", F.lit(1).cast("long").alias("sign"),
    ).groupBy("date_text").agg(*signed_totals())
    before = zones.spark.read.schema(stored.schema).parquet(zones.write_load(stored, *LATEST_SALES, state))
    return before.unionByName(replaced_sales(changes, "before", "after")).groupBy("date_text").agg(
        *(F.sum(c).alias(c) for c in ("revenue", "endless", "orders")))


@contextmanager
def _delivery(spark: SparkSession, tables_dir: str, zones: Zones, state: str | None = None) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """(landed lines, latest rows, order changes) of the landed files, kept while the block runs."""
    latest = latest_orders(spark, tables_dir, zones, state)
    with persisted(tables.read_landing_lines(spark, tables_dir)) as lines:
        with persisted(order_changes(latest, landing.load_orders(lines)[0])) as changes:
            yield lines, latest, changes


def merge_incoming_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the landed order files into staging; write and return the merged staging."""
    zones = Zones(spark)
    latest = latest_orders(spark, tables_dir, zones)
    with persisted(tables.read_landing_lines(spark, tables_dir)) as lines:
        orders = order_changes(latest, landing.load_orders(lines)[0], unchanged=True).select("after.*")
        return zones.replace(cleaning.normalize_orders(orders.where(is_valid_order())), *STAGING)


def staging_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the staging inserts, updates and deletes the merge makes."""
    zones = Zones(spark)
    with _delivery(spark, tables_dir, zones) as (_, _, changes):
        return zones.replace(cleaning.staging_changes(changes), *CHANGE_LOG)


def appended_campaigns(spark: SparkSession, tables_dir: str, zones: Zones | None = None,
                       lines: DataFrame | None = None) -> DataFrame:
    """Raw campaign rows with the accepted landed rows appended (origin 'raw' or 'landing')."""
    zones = zones or Zones(spark)
    lines = lines if lines is not None else tables.read_landing_lines(spark, tables_dir)
    loaded, _ = landing.load_marketing(lines)
    table = f"campaign_results_{tables.folder_key(tables_dir)}"
    # only the load of the files as they are now counts: a grown or corrected delivery is a load of its own
    load = zones.write_load(loaded.select(*MARKETING_COLUMNS), "raw", table, load_id(lines, landing.MARKETING.prefix))
    columns = ", ".join(MARKETING_COLUMNS)
    folders = {"raw": tables.table_path(tables_dir, "campaign_results"), "landing": load}
    return zones.show(" UNION ALL ".join(f"SELECT {columns}, '{origin}' AS origin FROM parquet.`{f}`" for origin, f in folders.items()), "raw", table)


def append_incoming_marketing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append accepted landed campaign rows to the raw campaign rows, keeping every copy."""
    with persisted(tables.read_landing_lines(spark, tables_dir)) as lines:
        return appended_campaigns(spark, tables_dir, lines=lines)


def incremental_gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after the landed files arrive, from stored daily totals and what the delivery changes in them.

    The stored latest rows are only searched for the orders that the delivery revises.
    """
    zones = Zones(spark)
    state = tables.files_id(spark, tables_dir, "transactions")
    with _delivery(spark, tables_dir, zones, state) as (lines, latest, changes):
        campaigns = appended_campaigns(spark, tables_dir, zones, lines)
        sales = standing_sales(sales_totals(latest, changes, zones, state))
        return zones.replace(daily.marketing_roi(sales, daily.daily_marketing(campaigns)), *GOLD)
