"""Document quality from a generalised additive model with pairwise interactions.

Each text is described by a few numbers. Shallow trees, boosted in turn over the
features, add up to one lookup table per feature; the pairs of features that
explain most of what is left get tables of their own. A score is the sum of the
table entries a document falls into, so scoring is a few vectorised additions
and every table can be read on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words", "word_bytes", "distinct_words", "repeated_triples", "repeated_lines", "words_a_line",
    "upper", "digits", "stops", "exclamations", "bars", "symbols", "beyond_ascii", "odd_ends",
)
_BYTES = np.zeros((256, 8))
for _column, _members in enumerate((
    range(0x41, 0x5B), range(0x30, 0x3A), b".,;:?", b"!", b"|", b"#*$%&<>@^~=+\\_{}[]", range(0x80, 0x100),
    (b for b in range(256) if b not in b" \t\n\r\x0b\x0c"),
)):
    _BYTES[list(_members), _column] = 1


def describe(text: str | None) -> np.ndarray:
    """The features of a whole text; zeros without words."""
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    if not n:
        return np.zeros(len(FEATURES), dtype=np.float32)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) @ _BYTES
    solid = counts[-1]
    triples = len(set(zip(words, words[1:], words[2:], strict=False)))
    odd = sum(map(_odd_end.__contains__, [w[-1] for w in words]))
    return np.array([
        np.log1p(n), min(solid / n, 100), len(set(words)) / n, 1 - triples / max(n - 2, 1) if n > 2 else 0,
        1 - len(set(lines)) / len(lines), min(n / len(lines), 1000), *(counts[:7] / solid), odd / n,
    ], dtype=np.float32)


#: Word ends that running prose rarely has.
_odd_end = frozenset(b"#*$%&<>@^~=+|\\_{}[/")


def feature_column(text: Column) -> Column:
    """The features of each whole text (array<float>)."""

    @F.arrow_udf("array<float>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([describe(t) for t in texts.to_pylist()], type=pa.list_(pa.float32()))

    return features(text)


@dataclass
class AdditiveModel:
    """Bin edges and score tables: one per feature, then one per pair of features."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    base: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = binned(features, self.edges)
        total = np.full(len(features), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(edges)], axis=1)


def _stump(gradient: np.ndarray, hessian: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree of up to four leaves over ordered bins, and its gain."""

    def split(low: int, high: int) -> tuple[float, int]:
        g, h = gradient[low:high].cumsum(), hessian[low:high].cumsum()
        gain = (g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1))[:-1]
        return (float(gain.max()), low + 1 + int(gain.argmax())) if len(gain) else (0.0, high)

    gain, middle = split(0, len(gradient))
    ends = sorted({0, middle, len(gradient), *(split(*part)[1] for part in ((0, middle), (middle, len(gradient))) if part[0] < part[1])})
    leaf = np.zeros(len(gradient))
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        leaf[a:b] = gradient[a:b].sum() / (hessian[a:b].sum() + 1)
    return gain, leaf


def _quadrants(gradient: np.ndarray, hessian: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts each of two features once, over a table of bins, and its gain."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, hessian))
    corners = [[x[:-1, :-1], x[:-1, -1:] - x[:-1, :-1], x[-1:, :-1] - x[:-1, :-1],
                x[-1, -1] - x[:-1, -1:] - x[-1:, :-1] + x[:-1, :-1]] for x in (g, h)]
    gain = sum(a ** 2 / (b + 1) for a, b in zip(*corners, strict=True))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    value = [float(a[i, j] / (b[i, j] + 1)) for a, b in zip(*corners, strict=True)]
    table = np.empty_like(gradient)
    table[:i, :j], table[:i, j:], table[i:, :j], table[i:, j:] = value
    return float(gain.max() - g[-1, -1] ** 2 / (h[-1, -1] + 1)), table


def fit(features: np.ndarray, labels: np.ndarray, bins: int = 32, pairs: int = 6, rounds: int = 150,
        rate: float = 0.1) -> AdditiveModel:
    """Boost the feature tables round by round, then the tables of the strongest pairs.

    With no rows or one class only, every document scores that class's rate.
    """
    labels = np.asarray(labels, dtype=float)
    wide = features.shape[1]
    edges = [np.unique(np.quantile(features[:, k], np.linspace(0, 1, bins + 1)[1:-1])) if len(labels) else np.empty(0)
             for k in range(wide)]
    rate_of_ones = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges], [], [],
                          float(np.log(rate_of_ones / (1 - rate_of_ones))))
    if not len(labels) or labels.min() == labels.max():
        return model
    at = binned(features, edges)
    total = np.full(len(labels), model.base)

    def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - p, minlength=size), np.bincount(cells, p * (1 - p), minlength=size)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            leaf = rate * _stump(*slopes(at[:, k], len(table)))[1]
            table += leaf
            total += leaf[at[:, k]]

    def grid(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = len(model.tables[a]), len(model.tables[b])
        return at[:, a] * shape[1] + at[:, b], shape

    def quadrants(a: int, b: int) -> tuple[float, np.ndarray]:
        cells, shape = grid(a, b)
        return _quadrants(*(x.reshape(shape) for x in slopes(cells, shape[0] * shape[1])))

    gains = {(a, b): quadrants(a, b)[0] for a in range(wide) for b in range(a + 1, wide)}
    model.pairs = sorted(gains, key=lambda p: (-gains[p], p))[:pairs]
    model.pair_tables = [np.zeros(grid(*p)[1]) for p in model.pairs]
    for _ in range(rounds // 3):
        for (a, b), table in zip(model.pairs, model.pair_tables, strict=True):
            leaf = rate * quadrants(a, b)[1]
            table += leaf
            total += leaf[at[:, a], at[:, b]]
    return model


def fit_on(sample: DataFrame) -> AdditiveModel:
    """Fit on a bounded table of (text, label); the texts are described on the workers."""
    rows = sample.select(feature_column(F.col("text")).alias("features"), "label").toPandas()
    features = np.stack(rows["features"]) if len(rows) else np.empty((0, len(FEATURES)), dtype=np.float32)
    return fit(features, rows["label"].to_numpy())


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Probability (double) that each whole text is of good quality; null and empty texts score as wordless ones."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [describe(t) for t in texts.to_pylist()]
            yield pa.array(model.score(np.stack(rows)) if rows else [], type=pa.float64())

    return score(text)
