"""Raw, staging and gold tables published together, one landing day at a time.

Staging is a snapshot of all orders and the orders changed since. A delivery writes only
the changed ones, and the deliveries that wait to be published search the snapshot for
their orders together, once. A delivery changes the daily totals by what it takes from
and adds to each date, in exact decimals, so gold needs no other orders either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roaskit import schemas
from roaskit.functions.checks import is_valid_order
from roaskit.functions.ordering import latest_rank_key
from roaskit.operators import cleaning, daily, dedup
from roaskit.operators.history import TOTALS, replaced_sales, standing_sales
from roaskit.session import persisted
from roaskit.sources import landing, tables
from roaskit.sources.published import Folder, Publication
from roaskit.sources.zones import Zones

#: A new snapshot is written when more than one order in so many has changed since the last one.
SNAPSHOT_SHARE = 4
CHANGES = "changes"

_RAW = "struct<customer_email: string, amount: double, transaction_date: string>"
_STAGED = "struct<customer_email: string, amount: double, transaction_date: date>"
#: ``replaced`` is what the snapshot has as ``staged`` for a changed order.
STAGING = f"order_id string, latest {_RAW}, staged {_STAGED}, replaced {_STAGED}"
SPEND = "date date, total_spend double, total_clicks bigint, total_conversions bigint"
VERSION = ("version int, landing_date date, raw_order_rows bigint, raw_campaign_rows bigint, staging_orders bigint, gold_days bigint, "
           "gold_revenue double, gold_spend double")


def staging_orders(publication: Publication, folders: list[Folder] | None = None) -> DataFrame:
    """The staging orders of a published version (default: the newest)."""
    rows = _staging_rows(publication, publication.find() or [] if folders is None else folders)
    return rows.where(F.col("staged").isNotNull()).select("order_id", "staged.*")


def gold(publication: Publication, folders: list[Folder] | None = None) -> DataFrame:
    """The gold table of a published version (default: the newest)."""
    return publication.read("gold", schemas.GOLD_DAILY, folders)


def _write(publication: Publication, table: str, rows: DataFrame, part: str) -> Folder:
    folder = publication.new_folder(table)
    rows.write.parquet(folder)
    return Folder(table, part, folder, publication.spark.read.schema(rows.schema).parquet(folder).count())


def _staging_parts(folders: list[Folder]) -> tuple[list[Folder], list[Folder]]:
    """The folders of a version's snapshot and of the orders changed since."""
    staging = [f for f in folders if f.table_name == "staging"]
    return [f for f in staging if f.part != CHANGES], [f for f in staging if f.part == CHANGES]


def _staging_rows(publication: Publication, folders: list[Folder]) -> DataFrame:
    snapshot, changes = (publication.read("staging", STAGING, part) for part in _staging_parts(folders))
    return snapshot.join(changes.select("order_id"), "order_id", "left_anti").unionByName(changes)


def _write_staging(publication: Publication, rows: DataFrame, part: str) -> Folder:
    """Write order_id, latest and replaced with the staging values; the row count is that of the orders this part adds to staging."""
    staged = F.when(is_valid_order("latest.amount", "latest.customer_email"), F.struct(*cleaning.staging_values("latest.")))
    folder = publication.new_folder("staging")
    rows.select("order_id", "latest", staged.alias("staged"), F.col("replaced").cast(_STAGED).alias("replaced")).write.parquet(folder)
    written = publication.spark.read.schema(STAGING).parquet(folder)
    return Folder("staging", part, folder, written.agg(F.count("staged") - F.count("replaced")).first()[0])


def _raw_values(row: str = "") -> Column:
    return F.struct(*(F.col(f"{row}{c}") for c in schemas.ORDER_COLUMNS if c != "order_id"))


def _ranked(row: str = "") -> Column:
    """A raw row behind its rank, so that the latest of several is their maximum."""
    return F.struct(latest_rank_key(f"{row}transaction_date", f"{row}amount", f"{row}customer_email").alias("rank"), _raw_values(row).alias("row"))


def landed_orders(publication: Publication, earlier: list[Folder], landed: DataFrame) -> DataFrame:
    """One row for each order that changed since the snapshot or that deliveries not published yet name.

    ``landed`` has the deliveries' raw rows, each with the ``number`` of its version. The columns
    are order_id, ``replaced`` (its staging values in the snapshot), ``changed`` (whether an
    earlier delivery named it), ``before`` (its latest row so far) and ``landed`` (its latest row of each delivery).
    """
    new = landed.groupBy("order_id", "number").agg(F.max(_ranked()).alias("latest")).groupBy("order_id").agg(
        F.collect_list(F.struct("number", "latest")).alias("landed"))
    snapshot, changes = (publication.read("staging", STAGING, part) for part in _staging_parts(earlier))
    # the snapshot is streamed past the few new orders, not sorted
    found = snapshot.select("order_id", "latest", F.col("staged").alias("replaced")).join(new.hint("shuffle_hash"), "order_id", "right")
    both = found.alias("found").join(changes.alias("known"), "order_id", "full")
    known = F.col("known.latest").isNotNull()
    return both.select(
        "order_id", F.when(known, F.col("known.replaced")).otherwise(F.col("found.replaced")).alias("replaced"), known.alias("changed"),
        F.coalesce("known.latest", "found.latest").alias("latest"), "landed",
    ).withColumn("before", F.when(F.col("latest").isNotNull(), _ranked("latest."))).drop("latest")


def _latest_as_of(number: int) -> Column:
    """The latest raw row of an order of ``landed_orders`` in a version."""
    landed = F.transform(F.filter("landed", lambda row: row["number"] <= number), lambda row: row["latest"])
    return F.greatest("before", F.array_max(landed))["row"]


def _write_changes(publication: Publication, earlier: list[Folder], orders: DataFrame, number: int, last: bool) -> list[Folder]:
    """Write the orders changed since the snapshot as of a version; after the ``last`` delivery also a new snapshot if they are many."""
    named = F.coalesce(F.exists("landed", lambda row: row["number"] <= number), F.lit(False))
    rows = orders.where(F.col("changed") | named).select("order_id", _latest_as_of(number).alias("latest"), "replaced")
    staging = [*_staging_parts(earlier)[0], _write_staging(publication, rows, CHANGES)]
    snapshot, changes = (publication.read("staging", STAGING, part).count() for part in _staging_parts(staging))
    if last and changes * SNAPSHOT_SHARE > snapshot:
        return _write_snapshot(publication, _staging_rows(publication, staging).select("order_id", "latest"))
    return staging


def _write_snapshot(publication: Publication, latest: DataFrame) -> list[Folder]:
    """Write all orders as a snapshot, with no changes since."""
    rows = latest.withColumn("replaced", F.lit(None))
    return [_write_staging(publication, rows, "snapshot"), _write_staging(publication, publication.spark.createDataFrame([], STAGING), CHANGES)]


def next_version(publication: Publication, key: str, earlier: list[Folder], orders: DataFrame, campaigns: DataFrame,
                 staging: list[Folder], changes: DataFrame) -> list[Folder]:
    """Publish the version after ``earlier`` (no folders: the first one), with these raw rows added.

    ``changes`` has the latest raw row of the changed orders ``before`` and ``after``.
    """
    number = str(sum(f.table_name == "raw_orders" for f in earlier))
    raw_orders = _write(publication, "raw_orders", orders, number)
    raw_campaigns = _write(publication, "raw_campaigns", campaigns, number)
    sales = publication.read("sales", TOTALS, earlier).unionByName(replaced_sales(changes, "before", "after"))
    sales = _write(publication, "sales", sales.groupBy("date_text").agg(
        F.sum("revenue").cast("decimal(38,10)").alias("revenue"), F.sum("endless").alias("endless"), F.sum("orders").alias("orders")), "all")
    spend = _write(publication, "spend", daily.daily_marketing(publication.read("raw_campaigns", schemas.RAW_MARKETING_FIELDS, [raw_campaigns])), number)
    kept = [f for f in earlier if f.table_name in ("raw_orders", "raw_campaigns", "spend")]
    folders = [*kept, raw_orders, raw_campaigns, *staging, sales, spend]
    marketing = daily.daily_marketing_from_campaigns(publication.read("spend", SPEND, folders))
    rows = daily.marketing_roi(standing_sales(publication.read("sales", TOTALS, folders)), marketing)
    return publication.publish(key, [*folders, _write(publication, "gold", rows, "all")])


def _first_version(publication: Publication, key: str, orders: DataFrame, campaigns: DataFrame) -> list[Folder]:
    staging = _write_snapshot(publication, dedup.dedup_latest(orders).select("order_id", _raw_values().alias("latest")))
    changes = publication.read("staging", STAGING, staging).select(F.lit(None).cast(_RAW).alias("before"), F.col("latest").alias("after"))
    return next_version(publication, key, [], orders, campaigns, staging, changes)


def _summary(publication: Publication, number: int, landed: date | None, folders: list[Folder]) -> tuple:
    rows = {name: sum(f.rows for f in folders if f.table_name == name) for name in ("raw_orders", "raw_campaigns", "staging", "gold")}
    return number, landed, *rows.values(), *gold(publication, folders).agg(F.sum("total_revenue"), F.sum("total_spend")).first()


def _landing_days(lines: DataFrame) -> list[tuple[date, str]]:
    """(landing date, id of its files' content), in date order."""
    content = F.xxhash64("file_path", "line_no", "line").cast("decimal(38,0)")
    days = lines.groupBy(landing.landing_date_of(F.col("file_path")).alias("day")).agg(F.count("*"), F.sum(content))
    return [(day, f"{lines}|{total}") for day, lines, total in days.orderBy(F.col("day").asc_nulls_last()).collect()]


def _versions(publication: Publication, tables_dir: str) -> Iterator[tuple[int, date | None, list[Folder]]]:
    """(number, landing date, folders) of the version of the raw tables and of one more for each landing day.

    A version is known by the content that led to it. A rerun finds the versions
    that are published already and goes on from there, so no file is added twice.
    """
    spark = publication.spark
    key = hashlib.sha256("".join(tables.files_id(spark, tables_dir, t) for t in ("transactions", "campaign_results")).encode()).hexdigest()[:24]
    folders = publication.find(key) or _first_version(
        publication, key, tables.read_transactions(spark, tables_dir).select(*schemas.ORDER_COLUMNS),
        tables.read_campaign_results(spark, tables_dir).select(*schemas.MARKETING_COLUMNS))
    yield 0, None, folders
    with persisted(tables.read_landing_lines(spark, tables_dir)) as lines, ExitStack() as kept:
        days = _landing_days(lines)
        dated = F.array(*(F.lit(day) for day, _ in days if day)).cast("array<date>")

        def number_of(path: str) -> Column:
            """The version that a file belongs to; files without a date come last."""
            return F.coalesce(F.array_position(dated, landing.landing_date_of(F.col(path))), F.lit(len(days))).cast("int")

        waiting = None
        for number, (day, content) in enumerate(days, 1):
            key = hashlib.sha256(f"{key}|{day}|{content}".encode()).hexdigest()[:24]
            published = publication.find(key)
            if not published:
                if waiting is None:
                    rows = landing.load_orders(lines.where(number_of("file_path") >= number))[0]
                    waiting = kept.enter_context(persisted(landed_orders(
                        publication, folders, rows.select(*schemas.ORDER_COLUMNS, number_of("source_file").alias("number")))))
                landed = lines.where(number_of("file_path") == number)
                staging = _write_changes(publication, folders, waiting, number, number == len(days))
                changes = waiting.select(_latest_as_of(number - 1).alias("before"), _latest_as_of(number).alias("after")).where(
                    ~F.col("before").eqNullSafe(F.col("after")))
                published = next_version(
                    publication, key, folders, landing.load_orders(landed)[0].select(*schemas.ORDER_COLUMNS),
                    landing.load_marketing(landed)[0].select(*schemas.MARKETING_COLUMNS), staging, changes)
            folders = published
            yield number, day, folders


def shop_publication(zones: Zones, tables_dir: str) -> Publication:
    """The published versions of the zones that belong to a folder of raw tables."""
    return Publication(zones, f"zones_{tables.folder_key(tables_dir)}")


def publish_zone_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a version of all zones for the raw tables and one more for each landing day; return a summary of each."""
    publication = shop_publication(Zones(spark), tables_dir)
    return spark.createDataFrame([_summary(publication, *version) for version in _versions(publication, tables_dir)], VERSION)


def staging_difference(publication: Publication, before: list[Folder], after: list[Folder]) -> DataFrame:
    """order_id, change and new values of the staging rows in which two published versions differ.

    Versions with the same snapshot differ only in orders changed since, so no others are read.
    """
    shared = {f.folder for f in before} & {f.folder for f in after}
    if any(f.folder in shared for f in _staging_parts(before)[0]):
        old, new = (publication.read("staging", STAGING, [f for f in _staging_parts(folders)[1] if f.folder not in shared])
                    for folders in (before, after))
    else:
        old, new = (_staging_rows(publication, folders).withColumn("replaced", F.lit(None).cast(_STAGED)) for folders in (before, after))
    both = old.alias("earlier").join(new.alias("later"), "order_id", "full")

    def staged(side: str, other: str) -> Column:
        """An order that only the other version has changed is as the snapshot has it."""
        return F.when(F.col(f"{side}.latest").isNotNull(), F.col(f"{side}.staged")).otherwise(F.col(f"{other}.replaced"))

    return cleaning.changed_rows(both.select("order_id", staged("earlier", "later").alias("old"), staged("later", "earlier").alias("new")))


def staging_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging orders that each landing day's published version inserted, updated or deleted."""
    publication = shop_publication(Zones(spark), tables_dir)
    versions = list(_versions(publication, tables_dir))
    none = staging_difference(publication, versions[0][2], versions[0][2])
    steps = [(0, None, none), *((number, day, staging_difference(publication, before, after))
                                for (_, _, before), (number, day, after) in zip(versions, versions[1:]))]
    return reduce(DataFrame.unionByName, (
        rows.select(F.lit(number).alias("version"), F.lit(day).cast("date").alias("landing_date"), "*") for number, day, rows in steps))
