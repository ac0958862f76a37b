"""Documents packed into training sequences next to similar ones.

A document's tokens are hashed into a vector, which a fixed random projection
brings down to a few dimensions. The Hilbert curve through those dimensions puts
documents in a row so that neighbours on it are neighbours in space too. Sorted
by their place on the curve, the documents' tokens form one long stream, and every
sequence is the next stretch of it: only the last one can be short.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roaskit.llm.bytepair import encoder
from roaskit.llm.places import with_earlier_tasks
from roaskit.session import scratch_path

#: Length of the hashed vectors, and the dimensions and bits a dimension of the curve.
BUCKETS, DIMENSIONS, BITS = 1024, 4, 16
#: Documents sampled for each task to place the cuts between tasks, and the tokens a task sorts if there are very many.
SAMPLES_A_TASK, TOKENS_A_TASK = 100, 1 << 24
#: Documents encoded at a time.
ROWS = 256


def hashed_vectors(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A unit vector for each document, from how often tokens of each hash bucket occur in it; 0 without tokens."""
    bucket = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(54)
    row = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.bincount(row * BUCKETS + bucket.astype(np.int64), minlength=len(lengths) * BUCKETS).reshape(-1, BUCKETS)
    vectors = np.log1p(counts)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def projected(vectors: np.ndarray) -> np.ndarray:
    """The vectors in a few dimensions, as whole numbers of ``BITS`` bits."""
    directions = np.random.default_rng(11).normal(size=(BUCKETS, DIMENSIONS))
    # coordinates of unit vectors are about standard normal
    return np.clip((vectors @ directions + 4) / 8 * 2 ** BITS, 0, 2 ** BITS - 1).astype(np.uint64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each point (a row of whole numbers of ``bits`` bits) along the Hilbert curve.

    From the highest bit down, each dimension's bit tells which half of the current
    cube a point lies in; the lower bits are mirrored or swapped as the curve turns in
    that half. The Gray code of the bits is then undone.
    """
    x = points.T.astype(np.uint64).copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for k in range(len(x)):
            upper = (x[k] >> np.uint64(bit)) & one == 1
            swapped = np.where(upper, 0, (x[0] ^ x[k]) & low).astype(np.uint64)
            x[0] ^= np.where(upper, low, swapped).astype(np.uint64)
            x[k] ^= swapped
    key = np.zeros(x.shape[1], dtype=np.uint64)
    parity = np.zeros(x.shape[1], dtype=np.uint64)
    for bit in range(bits - 1, -1, -1):
        for k in range(len(x)):
            parity ^= (x[k] >> np.uint64(bit)) & one
            key = (key << one) | parity
    return key


def _encoded(documents: DataFrame, path: str, end: int) -> DataFrame:
    """doc_id, ids (each 4 bytes, little-endian), tokens, and (curve, tie), by which the documents are sorted."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                ids = [np.append(bpe.encode(t or ""), np.uint32(end)) for t in rows["text"].to_pylist()]
                lengths = np.array([len(i) for i in ids])
                keys = hilbert_keys(projected(hashed_vectors(np.concatenate(ids), lengths)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "ids": pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                    "tokens": lengths.astype(np.int64), "curve": (keys ^ np.uint64(1 << 63)).view(np.int64), "tie": rows["tie"]})

    tie = F.xxhash64("doc_id", F.monotonically_increasing_id()).alias("tie")
    return documents.select("doc_id", "text", tie).mapInArrow(encode, "doc_id long, ids binary, tokens long, curve long, tie long")


@F.arrow_udf(LongType())
def _place(rows: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Where each document starts in the stream, from (task, earlier, tokens) of a task's sorted documents."""
    current, place = None, 0
    for batch in rows:
        places = []
        for task, earlier, tokens in zip(*(column.to_pylist() for column in batch), strict=True):
            if task != current:
                current, place = task, earlier
            places.append(place)
            place += tokens
        yield pa.array(places, pa.int64())


def _cut(length: int) -> Column:
    """The pieces of a document (ids, tokens) that starts at ``place``: one for each sequence it lies in."""
    place, end = F.col("place"), F.col("place") + F.col("tokens")

    def piece(sequence: Column) -> Column:
        first = F.greatest(place, sequence * length)
        size = F.least(end, (sequence + 1) * length) - first
        return F.struct(
            (first - place).alias("start"), size.alias("length"),
            F.substring("ids", (4 * (first - place) + 1).cast("int"), (4 * size).cast("int")).alias("ids"),
            sequence.alias("sequence_id"), (first - sequence * length).alias("offset"))

    return F.transform(F.sequence(F.floor(place / length), F.floor((end - 1) / length)), piece)


def pack(documents: DataFrame, path: str, length: int = 1024, end: int = 0) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset) for each piece of the ``documents`` (doc_id, text).

    Documents are encoded with the vocabulary file at ``path``, each followed by the
    id ``end``; a null or empty text has only that. Sequences are full but for the
    last. ``start`` is the piece's place in its document, ``offset`` that in its
    sequence, and ``ids`` holds 4 bytes a token, little-endian. Repeated rows are
    packed each on their own, and copies of one text over many tasks.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "packing")
    _encoded(documents, path, end).write.option("compression", "zstd").parquet(folder)
    encoded = spark.read.parquet(folder)
    count, total = encoded.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TOKENS_A_TASK)
    sampled = sorted(tuple(r) for r in encoded.select("curve", "tie", "tokens").sample(
        min(1.0, SAMPLES_A_TASK * tasks / max(count, 1)), seed=1).collect())
    until = np.cumsum([tokens for _, _, tokens in sampled], dtype=np.int64)
    cuts = [sampled[i][:2] for i in np.searchsorted(until, until[-1] * np.arange(1, tasks) // tasks)] if sampled else []

    @F.arrow_udf("int")
    def task_of(curve: pa.Array, tie: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, key) for key in zip(curve.to_pylist(), tie.to_pylist(), strict=True)], pa.int32())

    placed = with_earlier_tasks(encoded.withColumn("task", task_of("curve", "tie")), F.col("tokens"), "earlier")
    in_order = placed.repartitionById(tasks, F.col("task")).sortWithinPartitions("task", "curve", "tie")
    pieces = in_order.withColumn("place", _place("task", "earlier", "tokens")).select("doc_id", "tokens", F.inline(_cut(length)))
    return pieces.select("doc_id", "start", "length", "ids", F.col("tokens").alias("doc_tokens"), "sequence_id", "offset")


def sequences(pieces: DataFrame, length: int = 1024, padding: int = 0) -> DataFrame:
    """(sequence_id, tokens, ids) of whole sequences from the pieces of ``pack``.

    A sequence of fewer than ``length`` tokens is padded to it, unless its length is
    a power of two.
    """
    filled = F.sum("length").alias("tokens")
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    ids = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    pad = F.lit(padding.to_bytes(4, "little") * length)
    is_power = F.bit_count("tokens") == 1
    missing = F.when(is_power, 0).otherwise(length - F.col("tokens")).cast("int")
    return pieces.groupBy("sequence_id").agg(filled, parts).select(
        "sequence_id", "tokens", F.concat(ids, F.substring(pad, F.lit(1), 4 * missing)).alias("ids"))
