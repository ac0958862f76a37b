"""Seeded draws: repeatable, independent of partitioning, at the stated rates."""

import os

import pytest
from pyspark.sql import functions as F

from roaskit.operators import synthetic
from roaskit.plans import synthetic as jobs


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.1")


def test_defect_rates(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/transactions.parquet")
    out = jobs.inject_order_defects(spark, tables_dir)
    n = raw.count()
    assert out.count() == n
    malformed = out.where(F.col("customer_email") == synthetic.MALFORMED_EMAIL).count() / n
    assert abs(malformed - 0.05) < 0.01
    nulls_added = (out.where(F.col("customer_email").isNull()).count() - raw.where(F.col("customer_email").isNull()).count()) / n
    assert abs(nulls_added - 0.05) < 0.01


def test_duplicates_and_sample(spark, tables_dir):
    n = spark.read.parquet(f"{tables_dir}/transactions.parquet").count()
    dup = jobs.inject_duplicate_rows(spark, tables_dir)
    assert abs((dup.count() - n) / n - 0.05) < 0.005
    s = jobs.sample_orders(spark, tables_dir).count()
    assert abs(s - 0.05 * n) <= 3 * (n * 0.05 * 0.95) ** 0.5


def test_sample_independent_of_partitioning(spark, tables_dir):
    a = jobs.sample_orders(spark, tables_dir)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        b = jobs.sample_orders(spark, tables_dir)
        assert b.rdd.getNumPartitions() > 1
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_generators_are_repeatable(spark):
    a = synthetic.generate_transactions(spark, 500, end_date="2026-06-30", seed=7, partitions=1)
    b = synthetic.generate_transactions(spark, 500, end_date="2026-06-30", seed=7, partitions=5)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(F.min("amount"), F.max("amount"), F.countDistinct("order_id"), F.min("transaction_date")).first()
    assert 10 <= stats[0] and stats[1] <= 500 and stats[2] == 500 and stats[3] >= "2026-05-31"
    m = synthetic.generate_marketing(spark, 30, end_date="2026-06-30", seed=7)
    assert m.count() == 30 and m.where("clicks < ad_spend * 0.5 - 1 OR conversions > clicks * 0.1").count() == 0
