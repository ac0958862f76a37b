"""Toxicity of documents and of the sentences in them, learnt from document labels alone.

Multiple-instance learning: a document is toxic if any of its sentences is. Each
sentence with known words or stems gets a probability from them; noisy-or combines
them into the document's, 1 - (1 - leak) * product(1 - p). The leak stands once in
each document for what no sentence explains. Ordinary sentences, those without known
words or with a very low probability, add nothing, however many there are. Fitting the document probabilities to the labels teaches the
sentence scores, which then locate the offending sentences.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: Words of one instance; a longer sentence counts as several.
LONGEST = 60
#: Sentences less likely toxic than this count as ordinary.
LEAST = 0.1
#: Lengths of the word beginnings that stand for its stem.
STEMS = range(3, 9)


def features(word: str) -> list[str]:
    """The beginnings of a word, from short to long, and the word itself, marked by a space."""
    return [*(word[:k] for k in STEMS if k <= len(word)), word + " "]


def sentences(text: str | None) -> Iterator[tuple[int, int, set[str]]]:
    """(start, end, distinct lower-case words) of each sentence with a word, covering the whole text."""
    start = 0
    text = text or ""
    for end in [*(m.end() for m in SENTENCE_END.finditer(text)), len(text)]:
        words = WORD.findall(text[start:end].lower())
        if len(words) <= LONGEST:
            if words:
                yield start, end, set(words)
        else:
            spans = [m.span() for m in WORD.finditer(text, start, end)]
            for i in range(0, len(spans), LONGEST):
                part = spans[i:i + LONGEST]
                yield part[0][0], part[-1][1], {text[a:b].lower() for a, b in part}
        start = end


@dataclass
class ToxicityModel:
    """Log-odds of a sentence: ``bias`` plus the weights of the known features of its distinct words.

    A sentence of a probability below LEAST has none. ``leak`` is the log-odds of a
    document with words of which no sentence is toxic.
    """

    weights: dict[str, float]
    bias: float
    leak: float

    def __post_init__(self):
        self._weigh = None

    def __getstate__(self):
        return self.__dict__ | {"_weigh": None}

    def _logits(self, text: str | None) -> tuple[list[tuple[int, int]], np.ndarray]:
        if self._weigh is None:
            self._weigh = lru_cache(1 << 17)(lambda word: sum(self.weights.get(f, 0.0) for f in features(word)))
        found = [((a, b), sum(map(self._weigh, words))) for a, b, words in sentences(text)]
        logits = np.array([x for _, x in found]) + self.bias
        return [x for x, _ in found], np.where(logits >= np.log(LEAST / (1 - LEAST)), logits, -np.inf)

    def sentence_scores(self, text: str | None) -> list[tuple[int, int, float]]:
        """(start, end, probability) of each sentence."""
        spans, logits = self._logits(text)
        return [(*span, float(p)) for span, p in zip(spans, 1 / (1 + np.exp(-logits)), strict=True)]

    def score(self, text: str | None) -> float:
        """Probability that the document is toxic; 0 without words."""
        logits = self._logits(text)[1]
        return float(-np.expm1(-np.logaddexp(0, np.append(logits, self.leak)).sum())) if len(logits) else 0.0


def fit(texts: list[str], labels: np.ndarray, most_features: int = 300, steps: int = 400,
        shrink: float = 1e-2) -> ToxicityModel:
    """Fit sentence weights and the leak so that noisy-or over the sentences gives the documents' labels.

    Only the ``most_features`` features most over-represented in toxic documents
    take part, and each step moves their weights ``shrink`` towards 0. With one
    class missing, every sentence is taken to be of the other.
    """
    labels = np.asarray(labels, dtype=float)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel({}, -20.0, 20.0 if len(labels) and labels[0] else -20.0)
    bags = [[s for _, _, s in sentences(t)] for t in texts]
    seen = [Counter(w for bag, y in zip(bags, labels, strict=True) if y == k for w in {f for w in set().union(*bag) for f in features(w)})
            for k in (0, 1)]
    totals = [np.sum(labels == k) for k in (0, 1)]

    def evidence(word: str) -> float:
        rates = [(seen[k][word] + 0.5) / (totals[k] + 1) for k in (0, 1)]
        spread = sum(1 / (seen[k][word] + 0.5) for k in (0, 1))
        return np.log(rates[1] / rates[0]) / np.sqrt(spread)

    # a beginning found in no other documents than a longer one says nothing more
    vague = {short for words in bags for word in set().union(*words) for short, long in itertools.pairwise(features(word))
             if all(n[short] == n[long] for n in seen)}
    known = sorted((w for w in seen[1].keys() - vague if seen[0][w] + seen[1][w] >= 3),
                   key=lambda w: (-evidence(w), w))[:most_features]
    column = {w: i for i, w in enumerate(known)}
    of_sentence, of_word, of_document = [], [], []
    for document, bag in enumerate(bags):
        for sentence in bag:
            hits = [column[f] for w in sentence for f in features(w) if f in column]
            if hits:
                of_word += hits
                of_sentence += [len(of_document)] * len(hits)
                of_document.append(document)
    of_sentence, of_word, of_document = (np.array(x, dtype=np.int64) for x in (of_sentence, of_word, of_document))
    weights, bias, leak = np.zeros(len(known)), -4.0, -4.0
    moments = np.zeros((2, len(known) + 2))
    for step in range(1, steps + 1):
        logits = bias + np.bincount(of_sentence, weights[of_word], minlength=len(of_document))
        p = 1 / (1 + np.exp(-logits))
        clean = np.exp(-np.bincount(of_document, np.logaddexp(0, logits), minlength=len(labels)) - np.logaddexp(0, leak))
        pull = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) / len(labels)
        by_sentence = p * pull[of_document]
        gradient = np.append(np.bincount(of_word, by_sentence[of_sentence], minlength=len(known)),
                             (by_sentence.sum(), pull.sum() / (1 + np.exp(-leak))))
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient ** 2 - moments[1])
        move = 0.1 * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights -= move[:-2]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - shrink, 0)
        bias, leak = bias - move[-2], leak - move[-1]
    return ToxicityModel({w: float(weights[i]) for w, i in column.items() if weights[i]}, float(bias), float(leak))


def fit_on(sample: DataFrame) -> ToxicityModel:
    """Fit on a bounded table of (text, label); see ``training_rows.labelled_sample``."""
    rows = sample.toPandas()
    return fit(rows["text"].tolist(), rows["label"].to_numpy())


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability (double) that each whole text is toxic; 0 for null, empty and wordless texts."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(t) for t in texts.to_pylist()], type=pa.float64())

    return score(text)


def offending_sentences(text: Column, model: ToxicityModel, threshold: float = 0.5) -> Column:
    """The sentences whose own probability reaches ``threshold``: array of (start, end, score), in characters."""

    @F.arrow_udf("array<struct<start: int, end: int, score: double>>")
    def locate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for texts in batches:
            yield pa.array([
                [{"start": a, "end": b, "score": p} for a, b, p in model.sentence_scores(t) if p >= threshold]
                for t in texts.to_pylist()], type=kind)

    return locate(text)
