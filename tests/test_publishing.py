"""Published zone versions: complete or not there, and only touched parts rewritten. Added rows are made up."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roaskit import schemas
from roaskit.plans import core, incremental, publishing
from roaskit.sources import tables
from roaskit.sources.published import Publication
from roaskit.sources.zones import Zones
from tests.frames import assert_same_rows, rows_of_spark

ORDER_FILE = "landing/transactions/dt=2026-07-01/a.csv"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_of_tables(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    versions = publishing.publish_zone_versions(spark, tables_dir).collect()
    assert [v.version for v in versions] == list(range(len(versions))) and versions[0].landing_date is None
    assert versions == publishing.publish_zone_versions(spark, tables_dir).collect()
    first, last = versions[0], versions[-1]
    assert first.staging_orders == core.staging_rows(spark, tables_dir).count()
    assert first.gold_revenue == pytest.approx(core.gold_rows(spark, tables_dir).agg(F.sum("total_revenue")).first()[0])
    publication = Publication(Zones(spark), f"zones_{tables.folder_key(tables_dir)}")
    assert_same_rows(rows_of_spark(publishing.staging_orders(publication)), rows_of_spark(incremental.merge_incoming_orders(spark, tables_dir)))
    assert_same_rows(rows_of_spark(publishing.gold(publication)), rows_of_spark(incremental.incremental_gold_refresh(spark, tables_dir)))
    assert last.gold_days == publishing.gold(publication).count()
    changes = Counter((r.version, r.change) for r in publishing.staging_version_changes(spark, tables_dir).collect())
    for earlier, later in zip(versions, versions[1:]):
        assert later.staging_orders - earlier.staging_orders == changes[later.version, "insert"] - changes[later.version, "delete"]


@pytest.fixture
def shop(spark, tmp_path):
    """A shop of 200 orders on one day, one of them of an enormous amount, and one campaign row."""
    folder = str(tmp_path)
    orders = [(f"o{i}", "a@x", 1e12 if i == 0 else 10.37, "2026-06-01") for i in range(200)]
    landed = F.timestamp_seconds(F.lit(0))
    for name, rows, schema in (("transactions", orders, schemas.RAW_ORDER_FIELDS),
                               ("campaign_results", [("C", 4.0, 1, 1, "2026-06-01")], schemas.RAW_MARKETING_FIELDS)):
        spark.createDataFrame(rows, schema).withColumns({"source_file": F.lit("f"), "landed_at": landed}).write.parquet(tables.table_path(folder, name))
    _land(spark, folder, {})
    return folder


def _land(spark, folder, files):
    lines = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(["id,email,amount,date", *text])]
    spark.createDataFrame(lines, schemas.LANDING_LINES).write.mode("overwrite").parquet(tables.table_path(folder, "landing_lines"))


def test_a_delivery_rewrites_only_its_parts_and_totals_are_taken_back_exactly(spark, shop):
    publishing.publish_zone_versions(spark, shop)
    publication = Publication(Zones(spark), f"zones_{tables.folder_key(shop)}")
    before = {f.part: f.folder for f in publication.find() if f.table_name == "staging"}
    _land(spark, shop, {ORDER_FILE: ["o0,a@x,10.37,2026-06-01".replace("2026-06-01", "2026-06-02"), "o0,a@x,10.37,2026-06-03"]})
    rows = publishing.publish_zone_versions(spark, shop).collect()
    after = {f.part: f.folder for f in publication.find() if f.table_name == "staging"}
    assert before.keys() == after.keys() and sum(before[p] != after[p] for p in before) == 1
    assert [(r.raw_order_rows, r.staging_orders) for r in rows] == [(200, 200), (202, 200)]
    difference = publishing.staging_version_changes(spark, shop)
    assert [(r.version, str(r.landing_date), r.order_id, r.change, r.amount) for r in difference.collect()] == [(1, "2026-07-01", "o0", "update", 10.37)]
    # one part in both versions
    assert len({os.path.dirname(f) for f in difference.inputFiles()}) == 2
    assert rows[1].gold_revenue == pytest.approx(199 * 10.37, abs=1e-9)


def test_a_stop_between_two_tables_leaves_the_earlier_version(spark, shop, monkeypatch):
    publishing.publish_zone_versions(spark, shop)
    publication = Publication(Zones(spark), f"zones_{tables.folder_key(shop)}")
    before = publication.find()
    _land(spark, shop, {ORDER_FILE: ["new,b@x,5,2026-06-01"]})
    with monkeypatch.context() as stopped:
        stopped.setattr(publishing.daily, "marketing_roi", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publishing.publish_zone_versions(spark, shop)
    assert publication.find() == before
    assert [r.staging_orders for r in publishing.publish_zone_versions(spark, shop).collect()] == [200, 201]
    assert publishing.staging_orders(publication).count() == 201


def _staging_folders(publication):
    return {f.folder for f in publication.find() if f.table_name == "staging"}


def test_version_changes_read_only_changed_orders(spark, shop):
    _land(spark, shop, {ORDER_FILE: ["o7,a@x,3,2026-06-02", "new,b@x,5,2026-06-01"], ORDER_FILE.replace("07-01", "07-02"): ["new,b@x,-1,2026-06-03"]})
    difference = publishing.staging_version_changes(spark, shop)
    assert sorted((r.version, r.order_id, r.change) for r in difference.collect()) == [(1, "new", "insert"), (1, "o7", "update"), (2, "new", "delete")]
    # two changed orders in each of the two later versions
    assert spark.read.parquet(*difference.inputFiles()).count() == 4


def test_a_delivery_writes_only_its_orders_until_many_have_changed(spark, shop):
    publishing.publish_zone_versions(spark, shop)
    publication = Publication(Zones(spark), f"zones_{tables.folder_key(shop)}")
    before = _staging_folders(publication)
    files = {ORDER_FILE: ["o7,a@x,3,2026-06-02"]}
    for day, (rows, written, staged) in enumerate([([], 1, 200), ([f"n{i},b@x,5,2026-06-01" for i in range(60)], 260, 260), (["n0,b@x,-1,2026-06-05"], 1, 259)], 1):
        files |= {ORDER_FILE.replace("07-01", f"07-0{day}"): rows} if rows else {}
        _land(spark, shop, files)
        assert publishing.publish_zone_versions(spark, shop).collect()[-1].staging_orders == staged == publishing.staging_orders(publication).count()
        after = _staging_folders(publication)
        assert spark.read.parquet(*after - before).count() == written
        before = after
    changes = Counter((r.version, r.change) for r in publishing.staging_version_changes(spark, shop).collect())
    assert changes == {(1, "update"): 1, (2, "insert"): 60, (3, "delete"): 1}
