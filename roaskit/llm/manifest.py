"""A dataset's manifest: a tree of SHA-256 digests with a proof for every row.

Rows are the leaves of one tree per group, and the groups' roots the leaves of a
last tree. A node's digest is the hash of its children's digests in a row. Every
parent keeps a copy of its hash state from before each child, so that a changed
child is folded in by going on from there: only the replacement and the siblings to
its right are hashed.

Trees are built in blocks of a few thousand nodes, each by one task, level of
blocks by level of blocks. The parents above a block are then handed down to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roaskit.llm.places import with_earlier_tasks
from roaskit.session import checkpoint_dir

#: Consecutive nodes with a common parent.
RUN = 2
_STEPS = "array<struct<slot: int, children: array<string>>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values as text: each its length in bytes, a colon and the value, or ``-`` for null."""
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
               for v in (value.cast("string") for value in values)]
    return F.sha2(F.concat(*written), 256)


class Parent:
    """A node's children, and the state of its hash before each of them."""

    __slots__ = ("children", "states", "digest")

    def __init__(self, children: list[bytes]):
        self.children, self.states = children, []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """The node's digest with another child in ``slot``."""
        state = self.states[slot].copy()
        state.update(replacement)
        for sibling in self.children[slot + 1:]:
            state.update(sibling)
        return state.hexdigest().encode()


def levels_to_build(nodes: int, height: int) -> int:
    """Levels above ``nodes`` nodes of a tree until one node remains, ``height`` at most."""
    levels = 0
    while nodes > 1 and levels < height:
        nodes, levels = -(-nodes // RUN), levels + 1
    return levels


def build(digests: list[bytes], levels: int) -> list[list[Parent]]:
    """The parents above a block's nodes, level by level."""
    built = []
    for _ in range(levels):
        built.append([Parent(digests[i:i + RUN]) for i in range(0, len(digests), RUN)])
        digests = [p.digest for p in built[-1]]
    return built


def steps_up(built: list[list[Parent]], node: int) -> Iterator[tuple[int, Parent]]:
    """(slot, parent) from a node of a block up to the block's top."""
    for level in built:
        yield node % RUN, level[node // RUN]
        node //= RUN


def _block(nodes: pa.Table) -> tuple[pa.Table, list[bytes], list[list[Parent]]]:
    nodes = nodes.sort_by("position")
    digests = [d.encode() for d in nodes["digest"].to_pylist()]
    return nodes, digests, build(digests, levels_to_build(nodes["size"][0].as_py(), nodes["height"][0].as_py()))


def _top(nodes: pa.Table) -> pa.Table:
    """The node that a block comes to."""
    nodes, digests, built = _block(nodes)
    top = built[-1][0].digest if built else digests[0]
    shrink = RUN ** nodes["height"][0].as_py()
    return pa.table({"tree": [nodes["tree"][0].as_py()], "position": [nodes["position"][0].as_py() // shrink],
                     "size": [-(-nodes["size"][0].as_py() // shrink)], "digest": [top.decode()]})


def _hand_down(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """All parents above each node of a block, with the roots over it."""
    nodes, _, built = _block(nodes)
    top = above.to_pylist()[0]
    steps = [[{"slot": slot, "children": [c.decode() for c in parent.children]} for slot, parent in steps_up(built, i)] + top["steps"]
             for i in range(len(nodes))]
    kind = pa.list_(pa.struct([("slot", pa.int32()), ("children", pa.list_(pa.string()))]))
    return pa.table({"tree": nodes["tree"], "position": nodes["position"], "steps": pa.array(steps, kind), "digest": nodes["digest"],
                     "subroot": pa.array([top["subroot"]] * len(nodes), pa.string()), "root": [top["root"]] * len(nodes)})


def _prove(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """The siblings on each leaf's way to the root, and the root that its claimed digest leads to."""
    leaves, digests, built = _block(leaves)
    top = above.to_pylist()[0]
    upper = [(s["slot"], Parent([c.encode() for c in s["children"]])) for s in top["steps"]]
    shared = [c.decode() for slot, parent in upper for i, c in enumerate(parent.children) if i != slot]
    reached: dict[bytes, str] = {}
    siblings, folded = [], []
    for i, (digest, claimed) in enumerate(zip(digests, leaves["claimed"].to_pylist(), strict=True)):
        node, beside = claimed.encode() if claimed else digest, []
        for slot, parent in steps_up(built, i):
            node = parent.fold(slot, node)
            beside += [c.decode() for k, c in enumerate(parent.children) if k != slot]
        if node not in reached:
            root = node
            for slot, parent in upper:
                root = parent.fold(slot, root)
            reached[node] = root.decode()
        siblings.append(beside + shared)
        folded.append(reached[node])
    return pa.table({
        "doc_id": leaves["doc_id"], "position": leaves["position"], "leaf": leaves["digest"],
        "subroot": [top["subroot"]] * len(leaves), "root": [top["root"]] * len(leaves),
        "siblings": pa.array(siblings, pa.list_(pa.string())), "folded_root": folded})


def _blocks(nodes: DataFrame, height: int, *columns: str):
    block = F.floor(F.col("position") / RUN ** height).alias("block")
    return nodes.select("tree", block, "position", "size", F.lit(height).alias("height"), "digest", *columns).groupBy("tree", "block")


def _levels(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The given nodes, the tops of their blocks, the tops of those, and so on until each tree has one node."""
    levels = [nodes]
    while len(levels) == 1 or (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(_blocks(levels[-1], height).applyInArrow(_top, "tree long, position long, size long, digest string").checkpoint())
    return levels


def _handed_down(levels: list[DataFrame], height: int, above: DataFrame) -> DataFrame:
    """``above`` holds the steps over each tree's top node; give the nodes of all ``levels`` theirs, top level first."""
    for nodes in levels:
        above = _blocks(nodes, height).cogroup(_by_block(above)).applyInArrow(
            _hand_down, f"tree long, position long, steps {_STEPS}, digest string, subroot string, root string")
    return above


def _by_block(above: DataFrame):
    return above.withColumnRenamed("position", "block").groupBy("tree", "block")


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``: 0, 1, ... along the whole table in the given order, nulls first."""
    tied = rows.withColumn("tie", F.monotonically_increasing_id())
    placed = tied.repartitionByRange(*order, "tie").sortWithinPartitions(*order, "tie").withColumn("place", F.monotonically_increasing_id())
    in_task = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    placed = placed.select(*rows.columns, F.shiftright("place", 33).cast("int").alias("task"), in_task.alias("place")).checkpoint()
    return with_earlier_tasks(placed, F.lit(1), "earlier").select(*rows.columns, (F.col("earlier") + F.col("place")).alias("place"))


def prove(leaves: DataFrame, height: int = 12) -> DataFrame:
    """(doc_id, position, leaf, subroot, root, siblings, folded_root) for each row of ``leaves``.

    ``leaves`` has doc_id, lang, leaf (a digest) and claimed. Each ``lang``, null
    included, has a tree over its leaves in the order of doc_id (nulls first, repeated
    ids by digest); its root is the ``subroot``. The subroots in the order of lang
    (null first) lead to ``root`` in the same way. ``siblings`` lists the digests
    beside the way from the leaf to the root, from the bottom up. ``folded_root``
    is the root that ``claimed`` (the leaf itself where null) and the siblings lead to.
    One task builds ``height`` levels of a tree. An empty table gives no rows.
    """
    checkpoint_dir(leaves.sparkSession)
    rows = leaves.select("doc_id", "lang", F.col("leaf").alias("digest"), "claimed").checkpoint()
    numbered = _numbered(rows, "lang", "doc_id", "digest")
    groups = _numbered(numbered.groupBy("lang").agg(F.min("place").alias("start"), F.count("*").alias("size")), "lang")
    count = groups.count()
    of_group = groups.select(F.col("lang").alias("of_lang"), "start", "size", F.col("place").alias("tree"))
    nodes = numbered.join(of_group, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        "tree", (F.col("place") - F.col("start")).alias("position"), "size", "digest", "doc_id", "claimed")

    in_groups = _levels(nodes, height)
    over_groups = _levels(in_groups[-1].select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(count).cast("long").alias("size"), "digest"), height)
    root = over_groups[-1].select("tree", "position", F.array().cast(_STEPS).alias("steps"), "digest",
                                  F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    subroots = _handed_down(over_groups[-2::-1], height, root).select(
        F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "steps", "digest", F.col("digest").alias("subroot"), "root")
    above = _handed_down(in_groups[-2:0:-1], height, subroots)
    return _blocks(nodes, height, "doc_id", "claimed").cogroup(_by_block(above)).applyInArrow(
        _prove, "doc_id long, position long, leaf string, subroot string, root string, siblings array<string>, folded_root string")
