"""Selection strategies against brute-force ordering."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tagsmith.operators import selection
from tagsmith.operators.selection import (
    number_rows,
    percent_count,
    score_order,
    score_quantiles,
    select_per_tag,
    select_percent_approx,
    take_first,
)


@pytest.fixture(scope="module")
def scores(spark):
    rnd = random.Random(7)
    # Weights from a small set, so many ties fall at every cut-off; one huge tie group.
    rows = [(f"{i:06d}", float(rnd.choice([1.0, 1.5, 2.0, 2.25, 3.0, 7.5, 10.0]))) for i in range(3000)]
    rows += [(f"x{i:05d}", 5.0) for i in range(1200)]
    return spark.createDataFrame(rows, "account_id string, weight double").repartition(7)


def _brute(rows, n, ascending=False):
    ordered = sorted(rows, key=lambda r: ((r[1] if ascending else -r[1]), r[0]))
    return [(a, w, i + 1) for i, (a, w) in enumerate(ordered[:n])]


def test_number_rows_matches_a_sort(spark, scores):
    got = sorted((r["account_id"], r["weight"], r["position"])
                 for r in number_rows(scores, score_order(), num_partitions=5).collect())
    assert got == sorted(_brute([(r[0], r[1]) for r in scores.collect()], 10**9))


@pytest.mark.parametrize("n,ascending", [(1, False), (250, False), (4199, True), (5000, False)])
def test_take_first_both_strategies(spark, scores, monkeypatch, n, ascending):
    want = _brute([(r[0], r[1]) for r in scores.collect()], n, ascending)
    local = take_first(scores, n, ascending).collect()
    monkeypatch.setattr(selection, "LOCAL_TOPK_MAX", 0)
    distributed = take_first(scores, n, ascending).collect()
    for got in (local, distributed):
        assert sorted((r["account_id"], r["weight"], r["position"]) for r in got) == sorted(want)


def test_select_per_tag_applies_each_selector(spark, scores):
    tagged = scores.select(F.lit(1).alias("tag_id"), "*").unionByName(
        scores.select(F.lit(2).alias("tag_id"), "*")).unionByName(
        scores.where(F.col("weight") > 2).select(F.lit(3).alias("tag_id"), "*"))
    sels = spark.createDataFrame([(1, "top", 17), (2, "min", 1300), (3, "percent", 41)],
                                 "tag_id int, kind string, arg long")
    got = select_per_tag(tagged, sels, num_partitions=6).collect()
    rows = [(r[0], r[1]) for r in scores.collect()]
    want = {1: _brute(rows, 17), 2: _brute(rows, 1300, ascending=True)}
    above = [r for r in rows if r[1] > 2]
    want[3] = _brute(above, percent_count(len(above), 41))
    for tag in (1, 2, 3):
        mine = sorted((r["account_id"], r["weight"], r["position"]) for r in got if r["tag_id"] == tag)
        assert mine == sorted(want[tag])


@pytest.mark.parametrize("percent", [1, 5, 30, 70, 100])
def test_percent_approx_within_margin(spark, scores, percent):
    rows = [(r[0], r[1]) for r in scores.collect()]
    total = len(rows)
    n = percent_count(total, percent)
    margin = math.ceil(0.01 * total)
    rank = {a: i + 1 for i, (a, _, _) in enumerate(_brute(rows, total))}
    got = select_percent_approx(scores, percent).collect()
    returned = {r["account_id"] for r in got}
    assert all(rank[a] <= n + margin for a in returned)
    assert all(a in returned for a, r in rank.items() if r <= n - margin)
    weights = dict(rows)
    assert all(weights[r["account_id"]] == r["weight"] for r in got)


def test_quantiles_within_margin(spark, scores):
    weights = sorted(r[1] for r in scores.collect())
    total = len(weights)
    got = {round(r["q"], 1): r["weight"] for r in score_quantiles(scores, [i / 10 for i in range(1, 11)]).collect()}
    assert got[1.0] == max(weights)
    for q, w in got.items():
        smaller = sum(1 for x in weights if x < w)
        at_most = sum(1 for x in weights if x <= w)
        assert w in weights
        assert smaller <= q * total + 0.01 * total
        assert at_most >= q * total - 0.01 * total


def test_approximations_on_real_scores(spark, sf_mid):
    from tagsmith.plans import tagging

    exact = tagging.select_percent(spark, sf_mid).collect()
    scores = {r["account_id"]: r["weight"] for r in tagging.tag_scores_all(spark, sf_mid).collect()}
    total, n = len(scores), len(exact)
    margin = math.ceil(0.01 * total)
    ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))
    rank = {a: i + 1 for i, (a, _) in enumerate(ranked)}
    approx = tagging.select_percent_approx(spark, sf_mid).collect()
    got = {r["account_id"] for r in approx}
    assert all(rank[a] <= n + margin for a in got)
    assert all(a in got for a, r in rank.items() if r <= n - margin)
    assert all(scores[r["account_id"]] == r["weight"] for r in approx)
    deciles = {round(r["q"], 1): r["weight"] for r in tagging.score_quantiles_approx(spark, sf_mid).collect()}
    weights = sorted(scores.values())
    assert sorted(deciles) == [round(i / 10, 1) for i in range(1, 11)]
    for q, w in deciles.items():
        assert sum(1 for x in weights if x < w) <= q * total + 0.01 * total
        assert sum(1 for x in weights if x <= w) >= q * total - 0.01 * total


def test_number_rows_with_adaptive_partitions(spark, scores):
    got = sorted((r["account_id"], r["weight"], r["position"]) for r in number_rows(scores, score_order()).collect())
    assert got == sorted(_brute([(r[0], r[1]) for r in scores.collect()], 10**9))


def test_percentages_sort_only_what_can_be_selected(spark, monkeypatch):
    """Weights without order (null, infinite, not a number) and of both signs keep their places, too."""
    rnd, sizes = random.Random(5), []
    odd = [(f"o{i}", w) for i, w in enumerate([None, math.inf, -math.inf, math.nan, 0.0, -2.5, 1e300])]
    rows = odd + [(f"{i:05d}", rnd.choice([-1, 1]) * rnd.random() * 10 ** rnd.randrange(6)) for i in range(4000)]
    scores = spark.createDataFrame([(t, *r) for t in (1, 2) for r in rows], "tag_id int, account_id string, weight double")
    sels = spark.createDataFrame([(1, "percent", 5), (2, "min", 1500)], "tag_id int, kind string, arg long")

    def counted(df, *args, **options):
        sizes.append(df.count())
        return number_rows(df, *args, **options)

    monkeypatch.setattr(selection, "number_rows", counted)
    got = {(r["tag_id"], r["position"]): r["account_id"] for r in select_per_tag(scores, sels).collect()}
    key = {1: -F.col("weight"), 2: F.col("weight")}
    for tag, n in ((1, percent_count(len(rows), 5)), (2, 1500)):
        want = scores.where(F.col("tag_id") == tag).orderBy(key[tag].asc(), "account_id").limit(n).collect()
        assert [got[tag, i + 1] for i in range(n)] == [r["account_id"] for r in want]
    assert len(got) <= sizes[0] < len(got) * 1.1
