"""Near copies among embeddings: all pairs of one label with a high cosine.

Vectors are compared tile against tile. The products are first taken between
8-bit roundings of the vectors. The length of each vector's rounding error bounds
how far such a product can be off, so only pairs that may reach the threshold are
computed again in double precision. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roaskit.llm.components import connected_components, lowest_reachable
from roaskit.session import checkpoint_dir

BLOCK = 1024
#: Pairs computed in full precision at a time.
PAIRS = 1 << 16


class QuantisedTile:
    """Unit vectors with their 8-bit roundings and the length of each rounding error."""

    def __init__(self, vectors: np.ndarray):
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        step = np.abs(self.unit).max(axis=1, keepdims=True) / 127
        self.levels = np.rint(self.unit / step).astype(np.int8)
        rounded = self.levels * step
        self.step = step[:, 0]
        self.length = np.linalg.norm(rounded, axis=1)
        self.error = np.linalg.norm(self.unit - rounded, axis=1)

    def links(self, other: QuantisedTile, rows: slice, columns: slice, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions (in the two slices) of the pairs with a cosine of at least ``least``; of equal slices, each pair once."""
        # sums of 8-bit products stay exact in single precision up to about a thousand dimensions
        kind = np.float32 if self.levels.shape[1] <= 1000 else np.float64
        product = self.levels[rows].astype(kind) @ other.levels[columns].astype(kind).T
        cosine = product * self.step[rows, None] * other.step[columns]
        bound = self.length[rows, None] * other.error[columns] + self.error[rows, None] + 1e-6
        maybe = cosine + bound >= least
        if other is self and rows == columns:
            maybe = np.triu(maybe, 1)
        a, b = np.nonzero(maybe)
        exact = self.cosines(other, a + rows.start, b + columns.start)
        return a[exact >= least], b[exact >= least]

    def cosines(self, other: QuantisedTile, mine: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Cosines in double precision of the listed pairs only."""
        exact = np.empty(len(mine))
        for i in range(0, len(mine), PAIRS):
            part = slice(i, i + PAIRS)
            exact[part] = np.einsum("ij,ij->i", self.unit[mine[part]], other.unit[others[part]])
        return exact


def _link_tiles(least: float):
    """Compare the two sides of a tile pair; rows (node, links, root) for every linked vector."""

    def run(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by("side")
        side, node = pair["side"].to_numpy(), pair["node"].to_numpy()
        copies = pair["copies"].to_numpy()
        flat = pair["vector"].combine_chunks()
        tile = QuantisedTile(flat.flatten().to_numpy().astype(np.float64).reshape(len(node), -1))
        n = len(node)
        split = int(np.searchsorted(side, 2)) if side[0] else 0
        if side[0] == 2:
            n = 0
        links, root = np.zeros(n, dtype=np.int64), np.arange(n)
        for i in range(0, split or n, BLOCK):
            rows = slice(i, min(i + BLOCK, split or n))
            for j in range(split or i, n, BLOCK):
                columns = slice(j, min(j + BLOCK, n))
                a, b = tile.links(tile, rows, columns, least)
                a, b = a + i, b + j
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                if len(a):
                    near = lowest_reachable(n, a, b)
                    root = lowest_reachable(n, np.concatenate([np.arange(n)] * 2), np.concatenate([root, near]))
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found], "root": node[root[found]]})

    return run


def link_vectors(vectors: DataFrame, least: float = 0.93, tile_rows: int = 4096) -> DataFrame:
    """(vec_id, n_links, component_id) for each row of ``vectors`` (vec_id, embedding, label).

    Vectors are linked if their labels are equal and their cosine is at least
    ``least``. n_links counts the other rows a row is linked to and component_id
    is the smallest vec_id reachable. Null or zero vectors, those with null, NaN
    or infinite components and rows without a label link to nothing; vectors of
    different lengths are never compared. Repeated rows count as rows of their own.
    """
    checkpoint_dir(vectors.sparkSession)
    usable = F.expr("""
        label IS NOT NULL AND size(embedding) > 0
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))
        AND exists(embedding, x -> x <> 0)""")
    key = ["label", "high", "low"]
    rows = vectors.select(
        "vec_id", "label", "embedding",
        F.when(usable, F.xxhash64("embedding")).alias("high"),
        F.when(usable, F.xxhash64(F.lit(1), "embedding")).alias("low"))
    nodes = (
        rows.where(F.col("high").isNotNull()).groupBy(*key)
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("embedding").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()
    )
    group = ["label", "length"]
    sized = nodes.withColumn("length", F.size("vector"))
    tiles = sized.groupBy(*group).agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    paired = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.struct(
        F.least("tile", other).alias("one"), F.greatest("tile", other).alias("two"),
        F.when(F.col("tile") == other, 0).when(F.col("tile") < other, 1).otherwise(2).alias("side")))
    found = (
        sized.join(tiles, group).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
        .select(*group, "node", "copies", "vector", F.inline(paired))
        .groupBy(*group, "one", "two").applyInArrow(_link_tiles(least), "node long, links long, root long").checkpoint()
    )
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = (
        nodes.select(*key, "node", "copies", "first_id").join(links, "node", "left").join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = rooted.join(smallest, "root").select(
        *key, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return rows.drop("embedding").join(known, key, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
