"""Approximate reports against exact counts."""

import os

import pytest
from pyspark.sql import functions as F

from roaskit.plans import audits, core, reports


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_heavy_hitters(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/transactions.parquet")
    n = raw.count()
    exact = {r.customer_email: r["count"] for r in raw.where("customer_email IS NOT NULL").groupBy("customer_email").count().collect()}
    got = {r.customer_email: r.est_rows for r in audits.heavy_hitter_emails_approx(spark, tables_dir).collect()}
    for email, c in exact.items():
        if c >= 0.01 * n:
            assert email in got
        if c < 0.005 * n:
            assert email not in got
    for email, est in got.items():
        assert abs(est - exact[email]) <= 0.001 * n


def test_distinct_customers_within_tolerance(spark, tables_dir):
    exact = {r.date: (r.customers, r.orders) for r in reports.distinct_customers_daily(spark, tables_dir).collect()}
    approx = {r.date: (r.approx_customers, r.orders) for r in reports.distinct_customers_daily_approx(spark, tables_dir).collect()}
    assert exact.keys() == approx.keys()
    close = 0
    for d, (c, o) in exact.items():
        a, o2 = approx[d]
        assert o2 == o
        assert abs(a - c) <= max(0.15 * c, 2)
        close += abs(a - c) <= 0.05 * c
    assert close >= 0.95 * len(exact)


def test_quantile_ranks(spark, tables_dir):
    staging = core.staging_rows(spark, tables_dir).where("transaction_date IS NOT NULL")
    months = staging.select(F.trunc("transaction_date", "month").alias("m"), "amount").toPandas()
    got = audits.order_amount_quantiles_approx(spark, tables_dir).toPandas()
    for m, grp in months.groupby("m"):
        vals = sorted(grp.amount)
        n = len(vals)
        rows = got[got.month_start == m]
        assert len(rows) == 5 and set(rows.orders) == {n}
        for p, amount in zip(rows.p, rows.amount):
            ranks = [i + 1 for i, v in enumerate(vals) if v == amount]
            tol = max(0.01 * n, 1)
            assert any(abs(r - p * n) <= tol for r in ranks), (m, p, amount)
