"""Samples of an exact size, over made-up rows and the raw orders."""

import os
from collections import Counter

import pytest

from roaskit.operators import sampling
from roaskit.plans import synthetic


@pytest.fixture(scope="module")
def copies(spark):
    """300 rows of which some are copies, one of them very often."""
    rows = [(None if i % 50 == 0 else f"r{i % 60 if i < 200 else 7}", float("nan") if i == 3 else i % 3 * 1.0) for i in range(300)]
    return spark.createDataFrame(rows, "name string, value double")


def _counts(df) -> Counter:
    return Counter(map(str, df.collect()))


def test_size_and_rows(copies, monkeypatch):
    everything = _counts(copies)
    for copies_a_task in (1_000_000, 10):
        monkeypatch.setattr(sampling, "COPIES_A_TASK", copies_a_task)
        for fraction, size in ((0.0, 0), (0.105, 32), (1.0, 300)):
            sample = _counts(sampling.exact_sample(copies, fraction, seed=5))
            assert sample.total() == size and sample <= everything
    assert sampling.exact_sample(copies.limit(0), 0.5, seed=1).count() == 0


def test_every_row_is_as_likely(spark):
    """Over many seeds each of ten equal and ten single rows is drawn about half of the time."""
    rows = spark.createDataFrame([("same" if i < 10 else str(i),) for i in range(20)], "name string")
    found = Counter(r.name for seed in range(12) for r in sampling.exact_sample(rows, 0.5, seed).collect())
    assert found.total() == 120 and 30 < found["same"] < 90
    assert all(0 < found[str(i)] < 12 for i in range(10, 20))


def test_smallest_draws_with_equal_draws(spark):
    draws = spark.createDataFrame([(d,) for d in [5, 5, 5, 1 << 40, (1 << 40) + 1, 1 << 62]], "draw long")
    assert [sampling.smallest_draws(draws, k) for k in (1, 3, 5, 6)] == [(5, 1), (5, 3), ((1 << 40) + 1, 1), (1 << 62, 1)]


def test_order_sample_does_not_depend_on_files(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(tables_dir, "transactions.parquet"))
    raw.repartition(5).write.parquet(str(tmp_path / "transactions.parquet"))
    first = _counts(synthetic.sample_orders_exact(spark, tables_dir))
    assert first.total() == round(0.05 * raw.count()) and first <= _counts(raw)
    assert first == _counts(synthetic.sample_orders_exact(spark, str(tmp_path)))
    assert first != _counts(synthetic.sample_orders_exact(spark, tables_dir, seed=1))
