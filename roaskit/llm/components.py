"""Connected components of links: inside a task with numpy, across the cluster with DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roaskit.session import checkpoint_dir


def lowest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 linked by pairs (a, b): the lowest node reachable from each."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a bigint, b bigint): root is the lowest node reachable.

    Nodes are re-linked to the lowest neighbour seen from either side until every
    node points at its root, which takes a number of steps logarithmic in the
    longest chain. Each step is a few joins and aggregates over the links, saved
    to the shared checkpoint folder; no node's links meet in one task. An empty
    table or links of a node to itself alone give no rows.
    """
    checkpoint_dir(links.sparkSession)
    pairs = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct().checkpoint()
    )
    before = _state(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outward = (
            both.join(lowest, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        pairs = (
            outward.join(lowest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b")))
            .distinct().checkpoint()
        )
        after = _state(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _state(pairs: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a step changed anything."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
