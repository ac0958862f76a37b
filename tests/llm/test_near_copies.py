"""Near copies of texts and vectors against direct comparison of all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from roaskit.llm.components import connected_components
from roaskit.llm.simhash import fingerprint_links, keep_one_per_group, near_copies
from roaskit.llm.vector_links import QuantisedTile, link_vectors
from tests.llm import plain


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 200), (300, 300)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {k: 100 for k in range(100, 130)} | {200: 200, 201: 200}


def _clustered_prints(n: int) -> list[int]:
    draw = random.Random(5)
    prints = {0, (1 << 64) - 1}
    while len(prints) < n:
        base = draw.getrandbits(64)
        for _ in range(draw.choice([1, 1, 2, 30])):
            prints.add(base)
            base ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
    return sorted(prints)


def test_links_are_complete_with_and_without_divided_groups(spark):
    prints = _clustered_prints(600)
    wanted = plain.components(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    for group_rows in (1 << 16, 3):
        roots = {r["node"]: r["root"] for r in connected_components(fingerprint_links(table, 3, group_rows)).collect()}
        classes = {}
        for p, w in zip(signed, wanted, strict=True):
            classes.setdefault(w, set()).add(roots.get(p, p))
        assert all(len(c) == 1 for c in classes.values())
        assert len({c for s in classes.values() for c in s}) == len(classes)


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(8, 16))
    vectors = [(centres[i % 8] + draw.normal(size=16) * draw.choice([0.05, 0.3])).tolist() for i in range(150)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, [float("nan")] * 16, None, [None] * 16, [1.0, 2.0], [2.0, 4.0], []]
    rows = [(i, v, None if i % 29 == 0 else i % 2) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("n_links", F.lit("x"))
    exact = [r["embedding"] for r in table.orderBy("vec_id").collect()]

    def linked(i, j):
        a, b = exact[i], exact[j]
        return (rows[i][2] is not None and rows[i][2] == rows[j][2] and plain.usable(a) and plain.usable(b)
                and len(a) == len(b) and plain.cosine(a, b) >= 0.93)

    roots = plain.components(len(rows), linked)
    wanted = {i: (sum(linked(i, j) for j in range(len(rows)) if j != i), roots[i]) for i in range(len(rows))}
    for tile_rows in (4096, 20):
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_vectors(table, 0.93, tile_rows).collect()}
        assert got == wanted
    assert link_vectors(table.limit(0)).count() == 0


def test_only_possible_pairs_are_computed_in_full(monkeypatch):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(300, 64))
    vectors[:20] = vectors[20:40] + draw.normal(size=(20, 64)) * 0.1
    tile, computed = QuantisedTile(vectors), []
    full = QuantisedTile.cosines
    monkeypatch.setattr(QuantisedTile, "cosines", lambda *args: computed.append(len(args[2])) or full(*args))
    everything = slice(0, 300)
    a, b = tile.links(tile, everything, everything, 0.93)
    cosines = np.triu(tile.unit @ tile.unit.T, 1)
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(cosines >= 0.93))))
    assert len(a) <= sum(computed) <= (cosines >= 0.9).sum()
