"""Merging landed files into staging and gold, against a full recomputation."""

import os
from collections import Counter

import duckdb
import pandas as pd
import pytest

from roaskit.operators.history import replaced_sales, standing_sales
from roaskit.plans import core, incremental
from roaskit.sources import tables
from roaskit.sources.zones import Zones
from tests import landing_rules as ref
from tests.frames import assert_matches_sql, assert_same_rows, duck, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(tables_dir):
    c = duck(tables_dir)
    lines = duckdb.sql(f"select file_path, line_no, line from '{tables_dir}/landing_lines.parquet'").fetchall()
    orders = pd.DataFrame([r[:4] for r in ref.loaded(lines, "transactions")],
                          columns=["order_id", "customer_email", "amount", "transaction_date"])
    camps = pd.DataFrame([r[:5] for r in ref.loaded(lines, "marketing")],
                         columns=["campaign_id", "ad_spend", "clicks", "conversions", "date"])
    c.register("landed_orders", orders)
    c.register("landed_campaigns", camps)
    return c


MERGED_RAW = "(SELECT order_id, customer_email, amount, transaction_date FROM transactions UNION ALL SELECT * FROM landed_orders)"
ALL_CAMPAIGNS = "(SELECT campaign_id, ad_spend, clicks, conversions, date FROM campaign_results UNION ALL SELECT campaign_id, ad_spend, CAST(clicks AS BIGINT), CAST(conversions AS BIGINT), date FROM landed_campaigns)"


def test_merge_equals_cleaning_the_union(spark, tables_dir, con):
    sql = core.STAGING_ORDERS_SQL.replace("FROM transactions", f"FROM {MERGED_RAW} t")
    assert_matches_sql(incremental.merge_incoming_orders(spark, tables_dir), con, sql)


def test_merge_rerun_changes_nothing(spark, tables_dir):
    first = rows_of_spark(incremental.merge_incoming_orders(spark, tables_dir))
    assert_same_rows(rows_of_spark(incremental.merge_incoming_orders(spark, tables_dir)), first)


def test_change_log(spark, tables_dir, con):
    after_sql = core.STAGING_ORDERS_SQL.replace("FROM transactions", f"FROM {MERGED_RAW} t")
    sql = f"""
    SELECT coalesce(a.order_id, b.order_id) AS order_id,
           CASE WHEN b.order_id IS NULL THEN 'insert' WHEN a.order_id IS NULL THEN 'delete' ELSE 'update' END AS change,
           a.customer_email, a.amount, a.transaction_date
    FROM ({core.STAGING_ORDERS_SQL}) b FULL OUTER JOIN ({after_sql}) a ON a.order_id = b.order_id
    WHERE a.order_id IS NULL OR b.order_id IS NULL
       OR a.customer_email IS DISTINCT FROM b.customer_email OR a.amount IS DISTINCT FROM b.amount
       OR a.transaction_date IS DISTINCT FROM b.transaction_date
    """
    assert_matches_sql(incremental.staging_change_log(spark, tables_dir), con, sql)


def test_append_keeps_every_row_and_is_idempotent(spark, tables_dir, con):
    first = incremental.append_incoming_marketing(spark, tables_dir)
    n = con.sql("select (select count(*) from campaign_results) + (select count(*) from landed_campaigns)").fetchall()[0][0]
    assert first.count() == n
    assert incremental.append_incoming_marketing(spark, tables_dir).count() == n
    assert Zones(spark).read("raw", f"campaign_results_{tables.folder_key(tables_dir)}").count() == n


def test_incremental_gold_equals_full_recomputation(spark, tables_dir, con):
    sql = (core.GOLD_DAILY_SQL.replace("FROM transactions", f"FROM {MERGED_RAW} t")
           .replace("FROM campaign_results", f"FROM {ALL_CAMPAIGNS} c"))
    assert_matches_sql(incremental.incremental_gold_refresh(spark, tables_dir), con, sql)


def test_full_refresh_from_landed_files_alone(spark, tables_dir, con):
    from roaskit.plans import loads

    sql = (core.GOLD_DAILY_SQL.replace("FROM transactions", "FROM landed_orders")
           .replace("FROM campaign_results", "FROM (SELECT campaign_id, ad_spend, CAST(clicks AS BIGINT) AS clicks, "
                    "CAST(conversions AS BIGINT) AS conversions, date FROM landed_campaigns) c"))
    assert_matches_sql(loads.refresh_all_zones(spark, tables_dir), con, sql)


def test_deliveries_read_the_stored_latest_rows(spark, data_root, tmp_path, monkeypatch):
    """The latest rows are stored once. After files are added, only those and the stored rows are ranked."""
    from pyspark.sql import functions as F

    raw = tables.read_transactions(spark, os.path.join(data_root, "sf0.001"))
    path = tables.table_path(str(tmp_path), "transactions")
    raw.write.parquet(path)
    zones = Zones(spark)
    first = incremental.latest_orders(spark, str(tmp_path), zones)
    assert first.inputFiles() == incremental.latest_orders(spark, str(tmp_path), zones).inputFiles()
    # a made-up order lands
    old_files = set(spark.read.parquet(path).inputFiles())
    raw.limit(1).withColumn("order_id", F.lit("made-up")).write.mode("append").parquet(path)
    read, ranked = [], incremental.dedup.dedup_latest
    with monkeypatch.context() as watched:
        watched.setattr(incremental.dedup, "dedup_latest", lambda rows: read.extend(rows.inputFiles()) or ranked(rows))
        assert incremental.latest_orders(spark, str(tmp_path), zones).count() == first.count() + 1
    assert len(set(read) - set(first.inputFiles())) == 1 and not old_files & set(read)
    # a rewritten table is ranked anew
    raw.limit(5).write.mode("overwrite").parquet(path)
    assert incremental.latest_orders(spark, str(tmp_path), zones).count() == raw.limit(5).select("order_id").distinct().count()


def test_refreshed_gold_is_scored_by_the_earlier_model(spark, tables_dir):
    from roaskit.plans import modeling

    b = {r.term: r.coefficient for r in modeling.roas_model_fit(spark, tables_dir).collect()}
    scores = {r.date: r.predicted_ROAS for r in modeling.score_refreshed_gold(spark, tables_dir).collect()}
    gold = incremental.incremental_gold_refresh(spark, tables_dir).collect()
    assert len(scores) == len(gold)
    for r in gold:
        if None in (r.total_spend, r.total_clicks, r.total_conversions):
            assert scores[r.date] is None
        else:
            assert scores[r.date] == pytest.approx(
                b["intercept"] + b["total_spend"] * r.total_spend + b["total_clicks"] * r.total_clicks
                + b["total_conversions"] * r.total_conversions, nan_ok=True)


def test_replaced_orders_move_between_dates(spark):
    """An endless amount and a malformed date count only while their order stands; an emptied date drops out."""
    row = "struct<customer_email:string,amount:double,transaction_date:string>"
    orders = spark.createDataFrame([
        (None, ("a@x", 5.0, "2026-01-01")),
        (None, ("b@x", float("inf"), "2026-01-01")),
        (None, ("c@x", 2.0, "2026-02-30")),
        (("b@x", float("inf"), "2026-01-01"), ("b@x", 3.0, "2026-1-01")),
        (("c@x", 2.0, "2026-02-30"), ("no address", 2.0, "2026-02-28")),
    ], f"before {row}, after {row}")
    rows = standing_sales(replaced_sales(orders, "before", "after")).collect()
    assert [(str(r.date), r.total_revenue, r.total_orders) for r in rows] == [("2026-01-01", 8.0, 2)]


def test_reload_diff_counts_copies(spark, tables_dir):
    from roaskit.plans import audits

    def counts(rows):
        # adding 0.0 turns a negative zero into zero, which is the same amount
        return Counter(tuple(str(v + 0.0 if isinstance(v, float) else v) for v in r[:4]) for r in rows)

    lines = duckdb.sql(f"select file_path, line_no, line from '{tables_dir}/landing_lines.parquet'").fetchall()
    before = counts(duckdb.sql(f"select order_id, customer_email, amount, transaction_date from '{tables_dir}/transactions.parquet'").fetchall())
    after = counts(ref.loaded(lines, "transactions"))
    found = {tuple(map(str, r[:4])): tuple(r[4:]) for r in audits.raw_reload_diff(spark, tables_dir).collect()}
    assert found == {r: (before[r], after[r]) for r in before | after if before[r] != after[r]}


def test_refit_equals_a_fit_from_scratch(spark, tables_dir):
    from roaskit.operators import model
    from roaskit.plans import modeling

    rows = {r.term: r for r in modeling.roas_model_refit(spark, tables_dir).collect()}
    before = {r.term: r.coefficient for r in modeling.roas_model_fit(spark, tables_dir).collect()}
    after, _ = model.fit(incremental.incremental_gold_refresh(spark, tables_dir))
    assert {t: r.coefficient_before for t, r in rows.items()} == pytest.approx(before)
    assert {t: r.coefficient_after for t, r in rows.items()} == pytest.approx(dict(after.terms()))
    assert {r.rows_after for r in rows.values()} == {after.training_rows}


@pytest.fixture
def stored_and_landed(spark):
    """Latest order rows and a delivery, both made up."""
    from roaskit import schemas

    stored = [("o1", "a@x", 1.0, "2026-01-02"), ("o2", "a@x", 2.0, "2026-01-02"), ("o3", "a@x", 3.0, "2026-01-02")]
    landed = [("o1", "a@x", 9.0, "2026-01-01"), ("o2", "a@x", 8.0, "2026-01-03"), ("o2", "a@x", 7.0, "2026-01-03"), ("o4", "a@x", 4.0, "2026-01-01")]
    return tuple(spark.createDataFrame(rows, schemas.RAW_ORDER_FIELDS) for rows in (stored, landed))


def _joins(df):
    return [word for word in df._jdf.queryExecution().sparkPlan().toString().split() if word.endswith("Join")]


def test_order_changes_stream_the_stored_rows_once(stored_and_landed):
    changes = incremental.order_changes(*stored_and_landed)
    assert {r.order_id: (r.before and r.before.amount, r.after.amount) for r in changes.collect()} == {"o1": (1.0, 1.0), "o2": (2.0, 8.0), "o4": (None, 4.0)}
    assert _joins(changes) == ["ShuffledHashJoin"]


def test_a_merge_passes_the_stored_rows_once(stored_and_landed):
    merged = incremental.order_changes(*stored_and_landed, unchanged=True)
    assert {r.order_id: r.after.amount for r in merged.collect()} == {"o1": 1.0, "o2": 8.0, "o3": 3.0, "o4": 4.0}
    assert _joins(merged) == ["ShuffledHashJoin"]
