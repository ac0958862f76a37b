"""The dataset manifest against a plain reading of its rules."""

import hashlib
import os
import zlib

import pytest

from roaskit.llm import jobs, manifest


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, added: int = 0) -> str:
    values = [row["doc_id"], row["source"], row["lang"], None if row["n_chars"] is None else row["n_chars"] + added, row["text"]]
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _way(nodes: list[str], i: int) -> list[tuple[str, str]]:
    """(digests to the left, digests to the right) of the way from node i to the root, per level."""
    way = []
    while len(nodes) > 1:
        run = nodes[i - i % 2:i - i % 2 + 2]
        way.append(("".join(run[:i % 2]), "".join(run[i % 2 + 1:])))
        nodes, i = [_hash(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)], i // 2
    return way


def _expected(rows) -> list[tuple]:
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: sorted((r for r in rows if r["lang"] == x), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r))) for x in langs}
    leaves = {x: [_leaf(r) for r in trees[x]] for x in langs}
    subroots = [_root(leaves[x]) for x in langs]
    root = _root(subroots)
    found = []
    for k, x in enumerate(langs):
        for i, row in enumerate(trees[x]):
            way = _way(leaves[x], i) + _way(subroots, k)
            tampered = row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0
            folded = _leaf(row, 1) if tampered else leaves[x][i]
            for left, right in way:
                folded = _hash(left, folded, right)
            found.append((row["doc_id"], leaves[x][i], subroots[k], root, _hash(*(s for pair in way for s in pair)), folded, folded == root))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_manifest_of_tables(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    rows = jobs.read_table(spark, tables_dir, "documents").collect()
    assert sorted(map(tuple, jobs.document_manifest(spark, tables_dir).collect())) == sorted(_expected(rows))


def test_trees_of_several_levels_of_blocks(spark):
    leaves = [(i, "ab"[i % 5 == 0], _hash(str(i)), None) for i in range(150)]
    table = spark.createDataFrame(leaves, "doc_id long, lang string, leaf string, claimed string")
    low, high = (sorted(map(tuple, manifest.prove(table, height).collect())) for height in (2, 12))
    assert low == high and len({r[4] for r in low}) == 1


def test_a_changed_child_is_folded_from_the_state_before_it():
    children = [b"a" * 64, b"b" * 64, b"c" * 64]
    parent = manifest.Parent(children)
    for slot in range(3):
        changed = [*children[:slot], b"x" * 64, *children[slot + 1:]]
        assert parent.fold(slot, b"x" * 64) == manifest.Parent(changed).digest
