"""Whitening against numpy over all distinct vectors, and its exact sums against whole-number arithmetic."""

import os
from fractions import Fraction

import numpy as np
import pytest

from roaskit.llm import jobs, whitening


def _whole(vector) -> tuple[int, ...]:
    return tuple(int(np.floor(64 * float(c))) + 1_000_000 for c in vector)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embeddings_of_tables(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    vectors = {r["vec_id"]: _whole(r["embedding"]) for r in jobs.read_table(spark, tables_dir, "embeddings").collect()
               if r["embedding"] is not None and all(c is not None and np.isfinite(c) for c in r["embedding"])}
    distinct = sorted(set(vectors.values()))
    n = len(distinct)
    sums = [sum(x[k] for x in distinct) for k in range(len(distinct[0]))]
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(x, sums)] for x in distinct])
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    rows = jobs.whitened_embeddings(spark, tables_dir).collect()
    assert len(rows) == 16 * len(vectors)
    white = {k: np.array([r["whitened"] for r in rows if r["component"] == k]) for k in range(1, 17)}
    ids = [r["vec_id"] for r in rows if r["component"] == 1]
    plain = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(vectors[i], sums)] for i in ids])
    for k in range(1, 17):
        expected = plain @ directions[:, -k] / np.sqrt(variances[-k])
        sign = np.sign(expected @ white[k])
        np.testing.assert_allclose(white[k], sign * expected, atol=1e-6)
    for r in rows:
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(variances[-r["component"]] / variances.sum(), rel=1e-9)
        assert r["deviation"] == sum((n * c - s) ** 2 for c, s in zip(vectors[r["vec_id"]], sums))


def test_polarisation_is_exact_for_large_numbers():
    draw = np.random.default_rng(4)
    for largest in (300, 1 << 45):
        values = draw.integers(-largest, largest, size=(40, 5))
        left = [int(s) for s in values.astype(object).sum(axis=0)]
        found = whitening.covariance(40, left, [int(s) for s in whitening.pair_squares(values)])
        exact = [[Fraction(sum(int(x[a]) * int(x[b]) for x in values), 40) - Fraction(left[a] * left[b], 1600)
                  for b in range(5)] for a in range(5)]
        assert found.tolist() == [[float(e) for e in row] for row in exact]


def test_odd_vectors(spark):
    """Made-up vectors: unusable ones, another length, repeats and very large entries."""
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 1.0]), (3, [0.0, 5.0]), (None, [3.0, 1.0]), (4, None), (5, []),
            (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [1.0, float("inf")]), (9, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS x", "2 AS component")
    found = whitening.whitened_vectors(table).collect()
    assert sorted(r["vec_id"] or 0 for r in found) == [0, 0, 1, 1, 1, 1, 2, 2, 3, 3]
    assert {r["n"] for r in found} == {3} and len({r["identity_error"] for r in found}) == 1
    assert whitening.whitened_vectors(table.limit(0)).count() == 0
    assert whitening.whitened_vectors(table.where("vec_id = 1")).count() == 0
    huge = whitening.whitened_vectors(spark.createDataFrame([(1, [1e30, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 0.0])], "vec_id long, embedding array<double>"))
    assert huge.where("deviation IS NULL").count() and huge.where("isnan(whitened)").count() == 0
