"""Quality scores on texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tagsmith.llm import quality

SCHEMA = "doc_id long, text string, label int, score string"


def made_up(n: int, seed: int):
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choice("aeioubdklmnst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(20, 80))]
        label = int(rng.random() < 0.7)
        if not label:
            words = rng.choice([[w.upper() + "!!" for w in words], [words[0]] * 40, [w + " |" for w in words]])
        rows.append((i, " ".join(words).capitalize() + ".", label, "x"))
    return rows


def test_unseen_texts_are_told_apart(spark):
    model = quality.fit_quality(spark.createDataFrame(made_up(600, 1) + [(9, "none", None, "")], SCHEMA))
    unseen = spark.createDataFrame(made_up(300, 2) + [(1_000, None, 1, ""), (1_001, "", 1, ""), (1_002, "word " * 200_000, 0, ""), (None, "x", 1, "")], SCHEMA)
    got = model.score(unseen)
    assert got.columns == ["doc_id", "score"] and got.count() == 304
    scores = {r.doc_id: r.score for r in got.collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1_000] == scores[1_001] and scores[1_002] < 0.5
    right = [(scores[i] >= 0.5) == bool(label) for i, _, label, _ in made_up(300, 2)]
    assert sum(right) > 0.97 * len(right)


def test_labels_of_one_kind_and_none(spark):
    docs = spark.createDataFrame([(1, "a b", 1, ""), (2, None, 1, "")], SCHEMA)
    assert quality.fit_quality(docs).score(docs).where(F.col("score") > 0.5).count() == 2
    assert quality.fit_quality(docs.limit(0)).score(docs).where(F.abs(F.col("score") - 0.5) < 1e-9).count() == 2
    assert quality.fit_quality(docs).score(docs.limit(0)).count() == 0


def test_coordinate_descent_reaches_the_optimum():
    """No multiplier can be improved alone: rows beyond the margin have none, rows within have the full cost."""
    rng = np.random.default_rng(4)
    rows = [np.unique(rng.integers(0, 30, 8)) for _ in range(60)]
    scale, signs = rng.normal(size=30), np.sign(rng.normal(size=60))
    weights = quality.descend(rows, signs, scale, rounds=3_000)
    x = np.zeros((60, 30))
    for i, row in enumerate(rows):
        x[i, row] = scale[row] / np.sqrt((scale[row] ** 2).sum())

    def loss(w):
        return 0.5 * w @ w + np.maximum(0, 1 - signs * (x @ w)).sum()

    assert all(loss(weights) <= loss(weights + step * rng.normal(size=30)) + 1e-6 for step in (1e-3, 1e-2, 0.1, 1) for _ in range(200))


def test_sample_of_labels_is_bounded(spark):
    docs = spark.range(4_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    assert 300 < quality.labelled_sample(docs, labels, max_rows=400).count() < 500
    assert quality.labelled_sample(docs, labels).count() == 4_000
