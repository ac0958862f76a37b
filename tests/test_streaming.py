"""Streams over deliveries that later ones correct or repeat. All rows are made up."""

from datetime import UTC, date, datetime

import pytest

from roaskit import schemas
from roaskit.sources import landing
from roaskit.sources.zones import Zones
from roaskit.streaming import file_ingest, gold, staging

LANDED = datetime(2026, 7, 1, tzinfo=UTC)


def _deliver(spark, folder, rows, schema, start):
    """Append rows to a source folder and run its stream until it has read them."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    start().awaitTermination()


@pytest.fixture
def deliver(spark, tmp_path):
    """Deliver (order_id, amount, date text) rows and return the gold dates with their revenue."""
    out = str(tmp_path / "out")
    spend = [("c1", 2.0, 1, 1, day, "f", LANDED) for day in ("2026-02-27", "2026-03-01")]
    _deliver(spark, str(tmp_path / "spend"), spend, schemas.CAMPAIGN_RESULTS,
             lambda: gold.start_spend_deltas(spark, str(tmp_path / "spend"), out, str(tmp_path / "spend-state")))

    def orders(*rows):
        _deliver(spark, str(tmp_path / "orders"), [(i, "a@b.c", amount, day, "f", LANDED) for i, amount, day in rows],
                 schemas.TRANSACTIONS,
                 lambda: gold.start_sales_deltas(spark, str(tmp_path / "orders"), out, str(tmp_path / "orders-state")))

    orders.gold = lambda: {r.date: r.total_revenue for r in gold.gold(spark, out).collect()}
    orders.updates = str(tmp_path / "out" / "gold_updates_sales")
    return orders


def test_a_malformed_date_stands_only_until_it_is_corrected(deliver):
    deliver(("o1", 5.0, "2026-02-27"), ("o2", 7.0, "2026-02-30"))
    with pytest.raises(Exception, match="unparseable"):
        deliver.gold()
    deliver(("o2", 8.0, "2026-03-01"))
    assert deliver.gold() == {date(2026, 2, 27): 5.0, date(2026, 3, 1): 8.0}


def test_a_date_that_loses_its_orders_is_written_as_removed(spark, deliver):
    deliver(("o1", float("inf"), "2026-02-27"), ("o2", 1.0, "2026-02-27"))
    deliver(("o1", 3.0, "2026-03-01"), ("o2", -1.0, "2026-03-01"))
    assert deliver.gold() == {date(2026, 3, 1): 3.0}
    rows = spark.read.parquet(deliver.updates).where("batch_id = (SELECT max(batch_id) FROM {t})".format(t=f"parquet.`{deliver.updates}`"))
    assert {r.date: r.total_orders for r in rows.collect()} == {date(2026, 2, 27): None, date(2026, 3, 1): 1}


def test_a_landed_file_counts_once_under_any_name(spark, tmp_path):
    source, out, state = (str(tmp_path / n) for n in ("in", "out", "state"))
    lines = {"a": ["id,email,amount,date", "o1,a@b.c,1,2026-07-01"], "b": ["id,email,amount,date", "broken"]}
    rows = [(f"{landing.ORDERS.prefix}dt=2026-07-01/{name}.csv", i + 1, line) for name, file in lines.items() for i, line in enumerate(file)]
    zones, table = Zones(spark), ("raw", "streamed_orders")
    zones.replace(spark.createDataFrame([("o0", "a@b.c", 1.0, "2026-06-30")], schemas.RAW_ORDER_FIELDS), *table)
    for _ in range(2):
        _deliver(spark, source, rows, schemas.LANDING_LINES,
                 lambda: file_ingest.start_file_ingest(spark, source, landing.ORDERS, out, state, raw_table=table))
    assert sorted(r.order_id for r in zones.read(*table).collect()) == ["o0", "o1"]
    assert file_ingest.ingested_rows(spark, out, landing.ORDERS).count() == 1
    assert file_ingest.quarantined_lines(spark, out).count() == 2


def test_malformed_lines_name_their_first_fault(spark):
    orders, campaigns = "landing/transactions/dt=2026-07-01/a.csv", "landing/marketing/dt=2026-07-01/b.csv"
    rows = [(orders, 1, "any,header"), (orders, 2, ""), (orders, 3, 'o1,"a@b.c'), (orders, 4, "o1,a@b.c,1"), (orders, 5, ",a@b.c,x,d"),
            (orders, 6, "o1,a@b.c,x,d"), (orders, 7, "o1,a@b.c,1,d"), (campaigns, 2, "c1,1,2.5,3,d"), (campaigns, 3, "c1,1,2,3,d")]
    got = landing.malformed_lines(spark.createDataFrame(rows, schemas.LANDING_LINES)).collect()
    assert {(r.file_path, r.line_no): r.reason for r in got} == {
        (orders, 3): "open_quote", (orders, 4): "field_count", (orders, 5): "null_key", (orders, 6): "bad_number", (campaigns, 2): "bad_number"}


def test_each_batch_writes_its_staging_changes(spark, tmp_path):
    source, out, state = (str(tmp_path / n) for n in ("in", "out", "state"))
    batches = [
        [("o1", "A@b.c", 1.0, "2026-1-05"), ("o2", "a@b.c", 2.0, "2026-01-05"), ("o3", "none", 3.0, "2026-01-05")],
        # an older revision, one that only spells the date otherwise, an invalid one and a valid one
        [("o1", "a@b.c", 9.0, "2025-12-31"), ("o2", "a@b.c", -2.0, "2026-01-06"), ("o3", "a@b.c", 3.0, "2026-01-06")],
        [("o1", "a@b.c", 1.0, "2026-1-5"), ("o3", "a@b.c", 4.0, "2026-01-07")],
    ]
    for rows in batches:
        _deliver(spark, source, [(*r, "f", LANDED) for r in rows], schemas.TRANSACTIONS,
                 lambda: staging.start_latest_orders(spark, source, out, state, compact_every=2))
    changes = sorted((r.batch_id, r.order_id, r.change, r.amount) for r in staging.written_changes(spark, out).collect())
    assert changes == [(0, "o1", "insert", 1.0), (0, "o2", "insert", 2.0), (1, "o2", "delete", None), (1, "o3", "insert", 3.0), (2, "o3", "update", 4.0)]
    assert {(r.order_id, r.amount) for r in staging.staging_orders(spark, out).collect()} == {("o1", 1.0), ("o3", 4.0)}
    # the written rows are the state: no order is kept a second time with the progress
    assert not (tmp_path / "state" / "state").exists()


def test_the_sales_stream_keeps_no_orders_with_its_progress(deliver, tmp_path):
    deliver(("o1", 5.0, "2026-03-01"), ("o2", 1.0, "2026-03-01"))
    deliver(("o1", 9.0, "2026-02-27"), ("o2", 2.0, "2026-03-01"))
    assert deliver.gold() == {date(2026, 3, 1): 7.0}
    assert (tmp_path / "orders-state" / "commits").exists() and not (tmp_path / "orders-state" / "state").exists()


def test_sales_changes_join_only_orders_that_were_there_before(spark, tmp_path):
    batches = [
        [("o1", 5.0, "2026-03-01"), ("o2", 1.0, "2026-03-01"), ("o3", 2.0, "2026-03-01")],
        [("o3", 4.0, "2026-03-02")],
        # a newer row, an older one, an invalid one, a new order and an order of two earlier batches
        [("o1", 6.0, "2026-03-02"), ("o2", 9.0, "2026-02-27"), ("o3", -1.0, "2026-03-03"), ("o4", 7.0, "2026-03-03")],
    ]
    found = []
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame([(i, "a@b.c", amount, day) for i, amount, day in rows], schemas.RAW_ORDER_FIELDS)
        changes = gold.sales_changes(staging.record_latest(batch, str(tmp_path), number), str(tmp_path), number)
        found.append({r.date_text: (float(r.revenue), r.orders) for r in changes.collect() if r.revenue or r.orders})
        plan = changes._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("Join") == (number > 0)
    assert found == [{"2026-03-01": (8.0, 3)}, {"2026-03-01": (-2.0, -1), "2026-03-02": (4.0, 1)},
                     {"2026-03-01": (-5.0, -1), "2026-03-02": (2.0, 0), "2026-03-03": (7.0, 1)}]
