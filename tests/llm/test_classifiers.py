"""Classifiers on made-up texts: held-out accuracy, odd texts and one-sided labels."""

import random

import numpy as np
from pyspark.sql import functions as F

from roaskit.llm import quality, toxicity

WORDS = [a + b for a in ("ban", "tor", "mi", "sel", "kur", "do") for b in ("ta", "lin", "rek", "os", "um")]


def _prose(draw, insult=None):
    sentences = [[draw.choice(WORDS) for _ in range(9)] for _ in range(8)]
    if insult:
        draw.choice(sentences)[3] = insult
    return " ".join(" ".join(s).capitalize() + "." for s in sentences)


def test_toxic_sentences_are_learnt_from_document_labels(spark):
    draw = random.Random(1)
    labels = [i % 4 == 0 for i in range(600)]
    texts = [_prose(draw, draw.choice(["dolt", "dolts", "oafish"]) if y else None) for y in labels]
    model = toxicity.fit(texts[:400], np.array(labels[:400]))
    assert [model.score(t) >= 0.7 for t in texts[400:]] == labels[400:]
    clean = [t for t, y in zip(texts, labels) if not y]
    assert all(model.score(" ".join((clean * 20)[:n])) < 0.3 for n in (125, 6250))
    assert model.score(" ".join(clean * 10) + " You dolt.") >= 0.7
    for t in texts[400:420]:
        # noisy-or over the sentences and the leak, step by step
        others = 1 / (1 + np.exp(-model.leak))
        for _, _, p in model.sentence_scores(t):
            others += (1 - others) * p
        assert abs(model.score(t) - others) < 1e-9
    text = "Banta lin rek. You are a dolt. Torum dos."
    table = spark.createDataFrame([(text,), (None,), ("",), ("12 !!",)], "text string")
    rows = table.select(toxicity.toxicity_score(F.col("text"), model).alias("score"),
                        toxicity.offending_sentences(F.col("text"), model).alias("found")).collect()
    assert [text[f["start"]:f["end"]].strip() for f in rows[0]["found"]] == ["You are a dolt."]
    assert [r["score"] for r in rows[1:]] == [0, 0, 0]


def test_quality_tables_separate_junk():
    draw = random.Random(2)
    good = [_prose(draw) for _ in range(200)]
    junk = [" ".join(w + draw.choice(["%%%", "$$", "!!"]) for w in _prose(draw).split()) for _ in range(100)]
    junk += [" ".join([draw.choice(WORDS)] * 60) for _ in range(100)]
    features = np.stack([quality.describe(t) for t in good + junk])
    labels = np.array([1] * 200 + [0] * 200)
    held_out = np.arange(400) % 3 == 0
    model = quality.fit(features[~held_out], labels[~held_out])
    assert ((model.score(features[held_out]) >= 0.5) == labels[held_out]).mean() > 0.97
    assert model.pairs and 0 <= model.score(np.stack([quality.describe(None), quality.describe("")])).min() <= 1


def test_one_sided_or_missing_labels():
    features = np.stack([quality.describe("a b c")] * 3)
    assert (quality.fit(features, np.ones(3)).score(features) > 0.5).all()
    assert quality.fit(features[:0], np.array([])).score(features).shape == (3,)
    assert toxicity.fit([], np.array([])).score("a b") < 0.01
    assert toxicity.fit(["a b"], np.array([1])).score("a b") > 0.99
