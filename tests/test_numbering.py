"""Row numbering across tasks for hot keys agrees with the plain window."""

import os

from pyspark.sql import functions as F

from roaskit.operators import cleaning, dedup
from roaskit.operators.numbering import HOT_ROWS_CONF
from roaskit.sources import tables


def test_hot_keys_numbered_like_window(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "transactions.parquet"))
    plain = dedup.rank_rows(raw, hot_rows=10**9)
    split = dedup.rank_rows(raw, hot_rows=2)
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_one_key_with_a_third_of_rows(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "transactions.parquet"))
    # A made-up order id given to about a third of the rows.
    hot = raw.withColumn("order_id", F.when(F.xxhash64("order_id", "landed_at") % 3 == 0, F.lit("HOT")).otherwise(F.col("order_id")))
    split = dedup.rank_rows(hot, hot_rows=500)
    plain = dedup.rank_rows(hot, hot_rows=10**9)
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0
    n = hot.where("order_id = 'HOT'").count()
    stats = split.where("order_id = 'HOT'").agg(F.min("row_num"), F.max("row_num"), F.count_distinct("row_num")).first()
    assert tuple(stats) == (1, n, n)


def test_quarantine_with_hot_keys(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "transactions.parquet"))
    a = cleaning.quarantine_orders(raw, hot_rows=2)
    b = cleaning.quarantine_orders(raw)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_key_found_from_a_sample(spark, data_root):
    from roaskit.functions.ordering import latest_first_order
    from roaskit.operators.numbering import hot_keys, number_rows

    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "transactions.parquet")).select(
        "order_id", "customer_email", "amount", "transaction_date")
    # A made-up order id given to about a third of the rows.
    hot = raw.withColumn("order_id", F.when(F.xxhash64("order_id", "amount") % 3 == 0, F.lit("HOT")).otherwise(F.col("order_id")))
    found = {r.order_id: r._n for r in hot_keys(hot, "order_id", 500, sample_rows=1000).collect()}
    assert found == {"HOT": hot.where("order_id = 'HOT'").count()}
    split = number_rows(hot, "order_id", latest_first_order(), hot_rows=500, sample_rows=1000)
    plain = number_rows(hot, "order_id", latest_first_order(), hot_rows=10**9)
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_copies_of_one_row_are_numbered_in_many_tasks(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id) AS a", "'x' AS b")
    spark.conf.set(HOT_ROWS_CONF, "200")
    try:
        found = tables.with_row_identity(rows).withColumn("task", F.spark_partition_id())
        assert found.columns == ["a", "b", "_row_hash", "_row_copy", "task"]
        copies = found.where("a = -1").collect()
        assert sorted(r["_row_copy"] for r in copies) == list(range(1, 1001))
        assert len({r["task"] for r in copies}) > 1
        assert found.where("a >= 0 AND _row_copy = 1").count() == 2000
    finally:
        spark.conf.unset(HOT_ROWS_CONF)
