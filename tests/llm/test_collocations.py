"""Phrase counts and collocations against a plain count; all texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagsmith.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def plain_collocations(rows, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {long[i:j] for long, a in frequent.items() for i in range(len(long)) for j in range(i + 2, len(long) + 1)
                  if j - i < len(long) and a >= frequent[long[i:j]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                score, k = min((1000 * a * totals[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    common = ["New York City hall", "the end of the", "à la carte", "a a a", "x\x00y z"]

    def text():
        return "".join((rng.choice(common) if rng.random() < 0.3 else rng.choice("abcdefgÉ") * rng.randrange(1, 3))
                       + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r", " "]) for _ in range(rng.randrange(60)))

    rows = [(text(), rng.choice(["en", "en", "en", "de", None, "und"])) for _ in range(400)]
    return rows + [(None, "en"), ("", "fr"), (" \n.", None), ("a " * 30_000, "en"), ("w" * 70_000, "en"), *[rows[0]] * 20]


@pytest.mark.parametrize("held", [6_000_000, 3_000])
def test_collocations_match_a_plain_count(spark, rows, held, monkeypatch):
    monkeypatch.setattr(collocations, "HELD_BYTES", held)
    docs = spark.createDataFrame([(i, t, lang, "x", 1) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    got = {tuple(r) for r in collocations.find_collocations(docs, least=10, best=50).collect()}
    assert got == plain_collocations(rows, 10, 50)


def test_a_crowded_bitmap_changes_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(i, t, lang, "x", 1) for i, (t, lang) in enumerate(rows)], SCHEMA)
    monkeypatch.setattr(collocations, "MAP_BITS", 7)
    assert {tuple(r) for r in collocations.find_collocations(docs, least=10, best=50).collect()} == plain_collocations(rows, 10, 50)


def test_rare_phrases_of_frequent_pairs_are_not_counted(spark):
    texts = ["one two"] * 20 + ["two three"] * 20 + ["one two three four"] * 5 + ["four five six"] * 20
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    shards = docs.select("lang", "text").coalesce(1).mapInArrow(collocations._cut_shards, collocations._SHARDS)
    marked = collocations._mark_frequent(shards, 20)
    counted = {r["phrase"]: r["n"] for r in shards.mapInArrow(collocations._count_phrases(marked), collocations._PHRASES).collect()}
    assert counted == {"one": 25, "two": 45, "three": 25, "four": 25, "five": 20, "six": 20, "one two": 25, "two three": 25,
                       "four five": 20, "five six": 20, "four five six": 20}


def test_no_documents_and_no_frequent_phrase(spark):
    assert collocations.find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.find_collocations(spark.createDataFrame([(1, "one two", "en", "", 1)], SCHEMA)).count() == 0


def test_index_counts_phrases():
    ids = np.array([0, *np.random.default_rng(2).integers(0, 4, 500), 0])
    want = [Counter(tuple(ids[i:i + n].tolist()) for i in range(len(ids) - n + 1)) for n in range(2, 6)]
    for phrases, count in zip(collocations.WordIndex(ids, 4).phrases(5), want):
        assert {tuple(p): c for p, c in zip(phrases[0].tolist(), phrases[1].tolist())} == {p: c for p, c in count.items() if 0 not in p}
