"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roaskit.llm.bytepair import BytePairEncoder, encoder


def byte_batches(pieces: Iterable[tuple[int, str]], limit: int) -> Iterator[list[tuple[int, str]]]:
    """Group (row, piece) pairs into batches of about ``limit`` bytes of UTF-8 each."""
    batch, size = [], 0
    for row, piece in pieces:
        length = len(piece.encode())
        if batch and size + length > limit:
            yield batch
            batch, size = [], 0
        batch.append((row, piece))
        size += length
    if batch:
        yield batch


def batch_lengths(bpe: BytePairEncoder, texts: list[str | None], limit: int = 1 << 20) -> np.ndarray:
    """Tokens per text. Long texts are cut at safe points, and their pieces counted batch by batch."""
    counts = np.zeros(len(texts), dtype=np.int64)
    pieces = ((row, piece) for row, text in enumerate(texts) if text for piece in bpe.pieces(text))
    for batch in byte_batches(pieces, limit):
        rows, parts = zip(*batch, strict=True)
        np.add.at(counts, list(rows), bpe.count_batch(list(parts)))
    return counts


def token_count(text: Column, path: str) -> Column:
    """Number of tokens (long) of each whole text under the vocabulary file at ``path``.

    A null or empty text has 0. Special strings in a text count as their special token.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(path)
        for texts in batches:
            yield pa.array(batch_lengths(bpe, texts.to_pylist()))

    return count(text)
