"""Byte-level BPE encoding and decoding of whole texts, exact at any length.

The vocabulary comes from a ``tokenizers`` JSON file. Texts are encoded by
``tiktoken`` with the same vocabulary, which gives the same ids several times
faster. Long texts are cut where a space or line break follows a non-space
character: no token ever spans such a point. A long text without such points is encoded by
tree concatenation: its words are halved, the halves are encoded in parallel,
and around each join a growing window is encoded again until its first and last
token agree with the tokens already there. BPE encodings are decided by
neighbouring pairs of tokens, so this agreement makes the joined result exact.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE, with possessive repeats.
SPLIT_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Takes any text as one word.
WHOLE_PATTERN = r"(?s:.+)"
SAFE_CUT = re.compile(r"(?<=\S)[ \t\n\r]")


def cut_at_spaces(text: str, size: int) -> Iterator[str]:
    """Cut ``text`` into pieces of about ``size`` characters between a non-space and a space or line break.

    A piece is longer than ``size`` only if it has no such point.
    """
    start = 0
    while len(text) - start > size:
        end = text.rfind(" ", start + 1, start + size)
        while end > start and text[end - 1].isspace():
            end = text.rfind(" ", start + 1, end)
        if end <= start:
            found = SAFE_CUT.search(text, start + size)
            end = found.start() if found else len(text)
        yield text[start:end]
        start = end
    if start < len(text):
        yield text[start:]


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class BytePairEncoder:
    """Encodes and decodes with one vocabulary file.

    ``piece`` is the length in characters at which long texts are cut and
    ``leaf`` the length of the parts that long words are halved into.
    """

    def __init__(self, path: str, piece: int = 1 << 16, leaf: int = 1 << 12, threads: int = 4):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, split = spec["model"]["vocab"], spec["pre_tokenizer"] or {}
        merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if (split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"]
                or merged != sorted(merged)):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.piece, self.leaf, self.threads = piece, leaf, threads
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(" " in text for text in self.special):
            raise ValueError(f"{path} has special tokens with spaces")
        byte = _byte_of_character()
        self._path = path
        self._ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in self.special}
        self._bytes = [b""] * (1 + max(*self._ranks.values(), *self.special.values(), 0))
        for token, i in self._ranks.items():
            self._bytes[i] = token
        for token, i in self.special.items():
            self._bytes[i] = token.encode()

    @cached_property
    def _text(self) -> tiktoken.Encoding:
        """Encodes texts."""
        return tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=self._ranks, special_tokens=self.special)

    @cached_property
    def _word(self) -> tiktoken.Encoding:
        """Encodes anything as one word."""
        return tiktoken.Encoding("word", pat_str=WHOLE_PATTERN, mergeable_ranks=self._ranks, special_tokens={})

    @cached_property
    def _words(self):
        """Finds the words of a text."""
        return Tokenizer.from_file(self._path).pre_tokenizer

    def pieces(self, text: str) -> Iterator[str]:
        """Pieces of a text whose encodings, one after the other, are the text's encoding."""
        return cut_at_spaces(text, self.piece)

    def encode_piece(self, piece: str) -> np.ndarray:
        """Token ids of one piece."""
        if len(piece) <= 2 * self.piece:
            return self._text.encode_to_numpy(piece, allowed_special="all")
        return np.array(self._encode_unsplit(piece), dtype=np.uint32)

    def count_batch(self, pieces: list[str]) -> np.ndarray:
        """Number of tokens of each piece.

        The pieces are encoded in one go, with a special token after each, which
        nothing merges across. The pieces may hold that token themselves.
        """
        mark = next((t for t in self.special if t[0] not in t[1:]), None)
        if mark is None:
            raise ValueError("counting in batches needs a special token to put between texts")
        unsplit = {i: self.encode_piece(p).size for i, p in enumerate(pieces) if len(p) > 2 * self.piece}
        short = ["" if i in unsplit else p for i, p in enumerate(pieces)]
        ids = self._text.encode_to_numpy("".join(p + mark for p in short), allowed_special="all")
        marks = np.flatnonzero(ids == self.special[mark])[np.cumsum([1 + p.count(mark) for p in short]) - 1]
        counts = np.diff(marks, prepend=-1) - 1
        for i, count in unsplit.items():
            counts[i] = count
        return counts

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special strings in it become their special tokens."""
        parts = [self.encode_piece(p) for p in self.pieces(text)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.empty(0, np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included."""
        token = self._bytes
        return b"".join([token[i] for i in ids.tolist()]).decode("utf-8", "replace")

    def _encode_unsplit(self, piece: str) -> list[int]:
        ids: list[int] = []
        specials = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        for part in re.split(f"({specials})", piece) if specials else [piece]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            for _, (start, end) in self._words.pre_tokenize_str(part):
                if end - start <= self.leaf:
                    ids += self._word.encode_ordinary(part[start:end])
                    continue
                leaves = [part[i:min(i + self.leaf, end)] for i in range(start, end, self.leaf)]
                ids += self._concatenate(self._word.encode_ordinary_batch(leaves, num_threads=self.threads))
        return ids

    def _concatenate(self, parts: list[list[int]]) -> list[int]:
        """Join the encodings of a word's parts pairwise, level by level."""
        while len(parts) > 1:
            parts = [self._join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        width = 8
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            while a > 0 and self._inside_character(left[a]):
                a -= 1
            while b < len(right) and self._inside_character(right[b]):
                b += 1
            window = b"".join(self._bytes[i] for i in left[a:] + right[:b]).decode()
            again = self._word.encode_ordinary(window)
            if (a == 0 or again[0] == left[a]) and (b == len(right) or again[-1] == right[b - 1]):
                return left[:a] + again + right[b:]
            width *= 2

    def _inside_character(self, token: int) -> bool:
        """Whether a token starts with a continuation byte of UTF-8."""
        return self._bytes[token][0] & 0xC0 == 0x80


@lru_cache(maxsize=4)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, built once per Python process."""
    return BytePairEncoder(path)


def _parts(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The rows of all batches, a few at a time, so that only their tokens are held at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def encode_column(text: Column, path: str) -> Column:
    """Token ids (array<int>) of each whole text; a null text has none, like an empty one.

    ``path`` names the vocabulary file on every worker.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(path)
        for texts in _parts(batches):
            ids = [bpe.encode(t or "") for t in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int64)
            if ends[-1] < 1 << 31:
                yield pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                               pa.array(np.concatenate(ids).astype(np.int32)))
            else:
                yield pa.array(ids, type=pa.list_(pa.int32()))

    return encode(text)


def decode_column(ids: Column, path: str) -> Column:
    """The text of each array of token ids, special tokens included; null ids give a null text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(path)
        for rows in _parts(batches):
            values = rows.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()])
            texts = [bpe.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.array(texts, type=pa.string(), mask=rows.is_null().to_numpy(zero_copy_only=False))

    return decode(ids)
