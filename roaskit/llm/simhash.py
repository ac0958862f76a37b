"""SimHash fingerprints and the groups of near copies they show.

Two fingerprints within ``max_distance`` differing bits are linked. They must
agree on at least one of ``max_distance + 1`` equal blocks of bits, so only
fingerprints sharing a block are compared: tile against tile, by exclusive-or
and bit counts, skipping tiles whose population counts differ by more than the
distance. No link is lost. Texts with equal fingerprints count once in the
comparison, and a block value shared by very many is dealt over many tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roaskit.llm.components import connected_components, lowest_reachable
from roaskit.session import checkpoint_dir

BITS = 64
SEED = 42
TILE = 1024


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 without words.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    with fewer words than a shingle is hashed as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The SimHash of each whole text as a bigint; null and empty texts have 0."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], type=pa.int64())

    return fingerprints(text)


def near_roots(prints: np.ndarray, sides: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint, the position of the first one reachable over links of ``max_distance`` bits.

    Tiles are ordered by population count. ``sides`` 0 compares a row with all
    others; 1 and 2 mark two sets of which only mixed pairs count.
    """
    count = np.bitwise_count(prints)
    order = np.argsort(count, kind="stable")
    found, held = [(order[:0], order[:0])], 0
    for i in range(0, len(order), TILE):
        left = order[i:i + TILE]
        for j in range(i, len(order), TILE):
            right = order[j:j + TILE]
            if int(count[right[0]]) - int(count[left[-1]]) > max_distance:
                break
            near = np.bitwise_count(prints[left][:, None] ^ prints[right]) <= max_distance
            near &= (sides[left][:, None] != sides[right]) | (sides[right] == 0)
            a, b = np.nonzero(np.triu(near, 1) if i == j else near)
            if len(a):
                rows = np.concatenate([left, right])
                found.append((rows, rows[lowest_reachable(len(rows), a, b + len(left) * (i != j))]))
                held += len(rows)
            if held > 1 << 22:
                found, held = [_merged(len(order), found)], 0
    return _merged(len(order), found)[1]


def _merged(n: int, found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return np.arange(n), lowest_reachable(n, a, b)


def _compare(max_distance: int):
    """A task's work: rows sorted by group arrive in batches; each complete group is compared."""

    def links(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        prints, sides = (np.concatenate(x) for x in zip(*held, strict=True))
        if len(prints) > 1:
            root = near_roots(prints, sides, max_distance)
            moved = np.flatnonzero(root != np.arange(len(root)))
            if len(moved):
                yield pa.record_batch({"a": prints[moved].view(np.int64), "b": prints[root[moved]].view(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch[k].to_numpy() for k in ("block", "value", "tiles")])
            prints, sides = batch["print"].to_numpy().view(np.uint64), batch["side"].to_numpy()
            ends = [0, *(1 + np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))).tolist(), batch.num_rows]
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                key = tuple(keys[:, a].tolist())
                if key != last and held:
                    yield from links(held)
                    held = []
                held.append((prints[a:b], sides[a:b]))
                last = key
        if held:
            yield from links(held)

    return run


def fingerprint_links(prints: DataFrame, max_distance: int = 3, group_rows: int = 1 << 16) -> DataFrame:
    """Links (a, b) joining all fingerprints within ``max_distance`` bits, from distinct ``print`` values.

    The links span each group of near fingerprints; not every pair is listed.
    Block values held by more than ``group_rows`` fingerprints are cut into tiles
    by population count and hash, and tile pairs are compared in separate tasks.
    """
    cuts = [BITS * k // (max_distance + 1) for k in range(max_distance + 2)]
    blocks = [
        F.struct(F.lit(k).cast("long").alias("block"),
                 F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << high - low) - 1 if high - low < BITS else -1)).alias("value"))
        for k, (low, high) in enumerate(itertools.pairwise(cuts))
    ]
    rows = prints.select("print", F.bit_count("print").alias("ones"), F.inline(F.array(*blocks)))
    key = ["block", "value"]
    large = (
        rows.groupBy(*key, "ones").count().groupBy(*key)
        .agg(F.sum("count").alias("n"),
             F.collect_list(F.struct("ones", F.ceil(F.col("count") / group_rows).alias("parts"))).alias("tiles"))
        .where(F.col("n") > group_rows).select(*key, "tiles")
    )
    own = F.struct(F.col("ones").alias("ones"), F.expr(
        "pmod(xxhash64(print), filter(tiles, t -> t.ones = ones)[0].parts)").alias("part"))
    others = F.expr(f"""
        flatten(transform(filter(tiles, t -> abs(t.ones - ones) <= {max_distance}),
                          t -> transform(sequence(0L, t.parts - 1), p -> struct(t.ones AS ones, p AS part))))""")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("tiles"), F.lit(0).alias("side")))
    paired = F.transform("others", lambda other: F.struct(
        F.xxhash64(F.least("own", other), F.greatest("own", other)).alias("tiles"),
        F.when(other == F.col("own"), 0).when(F.col("own") < other, 1).otherwise(2).alias("side")))
    dealt = (
        rows.join(large, key, "left")
        .withColumn("own", F.when(F.col("tiles").isNotNull(), own))
        .withColumn("others", F.when(F.col("tiles").isNotNull(), others))
        .select("print", *key, F.inline(F.when(F.col("tiles").isNull(), whole).otherwise(paired)))
    )
    return (
        dealt.repartition(*key, "tiles").sortWithinPartitions(*key, "tiles")
        .mapInArrow(_compare(max_distance), "a long, b long")
    )


def near_copies(documents: DataFrame, max_distance: int = 3, shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, print, root, component_id) for each row of ``documents`` (doc_id, text).

    Rows with the same root are near copies of each other: their texts are
    connected by links of at most ``max_distance`` differing bits. component_id
    is the smallest doc_id among them, null only if all their ids are null.
    Repeated rows are kept and other columns ignored; an empty table gives none.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                            fingerprint_column(F.col("text"), shingle).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(prints.select("print"), max_distance))
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(smallest, "root").select("print", "root", "component_id"), "print").select(
        "doc_id", "text_hash", "print", "root", "component_id")


def keep_one_per_group(documents: DataFrame, max_distance: int = 3, shingle: int = 3) -> DataFrame:
    """The rows of ``documents`` with one row left of each group of near copies, all columns as they were.

    The row with the group's smallest doc_id stays (null ids come last); of rows
    repeating that id, one.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    chosen = near_copies(documents, max_distance, shingle).groupBy("root").agg(first).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    kept = documents.alias("d").join(chosen.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.kept_id"))
                                     & (F.xxhash64("d.text") == F.col("k.kept_hash")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])
