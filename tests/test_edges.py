"""Edge and failure cases of ranking, validation, date parsing and zone writes."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roaskit.functions.ordering import latest_rank_key
from roaskit.operators import cleaning, daily, dedup
from roaskit.sources.zones import Zones

SCHEMA = "order_id string, customer_email string, amount double, transaction_date string"
CAMP = "campaign_id string, ad_spend double, clicks bigint, conversions bigint, date string"


def staging(spark, rows):
    return sorted(tuple(r) for r in cleaning.clean_transactions(spark.createDataFrame(rows, SCHEMA)).collect())


def test_latest_compares_date_text(spark):
    rows = [("X", "x@a.b", 1.0, "2026-1-5"), ("X", "x@a.b", 2.0, "2026-01-20")]
    assert staging(spark, rows) == [("X", "x@a.b", 1.0, dt.date(2026, 1, 5))]


def test_leading_space_sorts_below_digits(spark):
    rows = [("X", "x@a.b", 1.0, " 2026-01-20"), ("X", "x@a.b", 2.0, "2026-01-05")]
    assert staging(spark, rows) == [("X", "x@a.b", 2.0, dt.date(2026, 1, 5))]


def test_ties_by_amount_then_email(spark):
    rows = [("X", "b@a.b", 10.0, "2026-01-05"), ("X", "c@a.b", 20.0, "2026-01-05"), ("X", "a@a.b", 20.0, "2026-01-05")]
    assert staging(spark, rows) == [("X", "a@a.b", 20.0, dt.date(2026, 1, 5))]


def test_nan_ranks_first_and_is_dropped(spark):
    rows = [("X", "x@a.b", float("nan"), "2026-01-05"), ("X", "x@a.b", 20.0, "2026-01-05")]
    assert staging(spark, rows) == []


def test_null_email_ranks_last(spark):
    rows = [("X", None, 5.0, "2026-01-05"), ("X", "z@a.b", 5.0, "2026-01-05")]
    assert staging(spark, rows) == [("X", "z@a.b", 5.0, dt.date(2026, 1, 5))]


def test_rank_struct_agrees_with_window(spark):
    rows = [
        ("X", None, 5.0, "2026-01-05"), ("X", "z@a.b", 5.0, "2026-01-05"), ("X", "y@a.b", 5.0, "2026-01-05"),
        ("Y", "y@a.b", None, "2026-01-05"), ("Y", "y@a.b", float("nan"), "2026-01-05"), ("Y", "y@a.b", 3.0, "2026-01-05"),
        ("Z", "ab", 1.0, None), ("Z", "abc", 1.0, None), ("Z", "a", 1.0, "2025-12-31"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    by_window = {r.order_id: (r.customer_email, r.amount, r.transaction_date) for r in dedup.dedup_latest(df).collect()}
    agg = df.groupBy("order_id").agg(F.max(F.struct(latest_rank_key().alias("k"), "customer_email", "amount", "transaction_date")).alias("m"))
    by_agg = {r.order_id: (r.m.customer_email, r.m.amount, r.m.transaction_date) for r in agg.collect()}
    norm = lambda d: {k: tuple("nan" if isinstance(x, float) and x != x else x for x in v) for k, v in d.items()}
    assert norm(by_window) == norm(by_agg)


def test_unpadded_and_spaced_dates_parse(spark):
    rows = [("X", "x@a.b", 1.0, " 2026-3-7 ")]
    assert staging(spark, rows) == [("X", "x@a.b", 1.0, dt.date(2026, 3, 7))]


def test_bad_date_on_surviving_row_fails(spark):
    with pytest.raises(PySparkException):
        staging(spark, [("X", "x@a.b", 1.0, "2026-02-30")])


def test_bad_date_on_dropped_row_is_not_parsed(spark):
    rows = [("X", "no-at", 1.0, "garbage"), ("Y", "y@a.b", 1.0, "2026-02-28")]
    assert staging(spark, rows) == [("Y", "y@a.b", 1.0, dt.date(2026, 2, 28))]


def test_bad_campaign_date_fails(spark):
    df = spark.createDataFrame([("C", 1.0, 1, 1, "2026-13-01")], CAMP)
    with pytest.raises(PySparkException):
        daily.daily_marketing(df).collect()


def test_campaign_date_spellings_form_one_group(spark):
    df = spark.createDataFrame([("C", 1.0, 1, 1, "2026-1-5"), ("C", 2.0, 2, None, "2026-01-05"), ("C", None, None, None, None)], CAMP)
    got = sorted(daily.daily_marketing(df).collect(), key=lambda r: (r.date is None, r.date))
    assert [tuple(r) for r in got] == [(dt.date(2026, 1, 5), 3.0, 3, 1), (None, None, None, None)]


def test_failed_replace_keeps_previous_table(spark):
    zones = Zones(spark, prefix="edgecase")
    zones.replace(spark.createDataFrame([(1,)], "x int"), "staging", "t")
    bad = spark.createDataFrame([("boom",)], "s string").select(F.raise_error(F.col("s")).cast("int").alias("x"))
    with pytest.raises(PySparkException):
        zones.replace(bad, "staging", "t")
    assert [r.x for r in zones.read("staging", "t").collect()] == [1]
    zones.replace(spark.createDataFrame([(2,)], "x int"), "staging", "t")
    assert [r.x for r in zones.read("staging", "t").collect()] == [2]


def test_exact_scale_sums_do_not_depend_on_partitioning(spark, data_root):
    import os

    d = os.path.join(data_root, "sf0.1")
    raw = spark.read.parquet(os.path.join(d, "transactions.parquet"))
    campaigns = spark.read.parquet(os.path.join(d, "campaign_results.parquet"))
    staging = cleaning.clean_transactions(raw)
    one = daily.gold_daily(staging.coalesce(1), campaigns.coalesce(1), exact_scale=2)
    many = daily.gold_daily(staging.repartition(37), campaigns.repartition(23), exact_scale=2)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    plain = {r.date: r.total_revenue for r in daily.gold_daily(staging, campaigns).collect()}
    exact = {r.date: r.total_revenue for r in one.collect()}
    assert all(abs(plain[k] - exact[k]) <= 1e-9 * abs(exact[k]) for k in exact)
    distinct = daily.gold_daily(staging, campaigns, distinct_orders=True)
    assert sorted(r.total_orders for r in distinct.collect()) == sorted(r.total_orders for r in one.collect())
