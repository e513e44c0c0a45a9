"""Cheapest edits against all possible ones; all turns are made up for these tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from tagsmith.llm import conversation_repair as repair

WELL_FORMED = re.compile(r"(s?(ua)+)?\Z")


def try_all(rows: str) -> tuple[int, str]:
    """The least (cost, edits) among all edits with up to three turns inserted at a place."""
    inserted = [("I" * n, 2 * n, "".join(s)) for n in range(4) for s in itertools.product("ua", repeat=n)]
    best = (10 ** 9, "")

    def go(at: int, cost: int, edits: str, roles: str) -> None:
        nonlocal best
        if cost > best[0]:
            return
        for more, price, new in inserted:
            if 2 * at == len(rows):
                if WELL_FORMED.match(roles + new):
                    best = min(best, (cost + price, edits + more))
                continue
            role, fault = rows[2 * at:2 * at + 2]
            ways = [("D", 3, "")]
            if fault != "x":
                ways += [("K", fault == "t", role), ("R", 2 + (fault == "t"), "u"), ("R", 2 + (fault == "t"), "a")]
            for edit, own, kept in ways:
                go(at + 1, cost + price + own, edits + more + edit, roles + new + kept)

    go(0, 0, "", "")
    return best


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(1)
    for _ in range(400):
        rows = "".join(rng.choice("suua-a") + rng.choice("..x.t") for _ in range(rng.randrange(5)))
        assert repair.cheapest_edits(rows) == try_all(rows), rows


@pytest.fixture(scope="module")
def turns(spark):
    rng = random.Random(3)
    texts = ["Hi.", "no end", None, "", " \n", "x! ", *(f"w{i}." for i in range(200))]
    rows = [(c, rng.choice([None, *range(600)]), rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts), "x")
            for c, n in ((1, 700), (2, 5), (3, 1), (4, 40)) for _ in range(n)]
    rows += [(5, 0, "user", "Hello.", ""), (5, 1, "assistant", "word " * 100_000 + ".", ""), (6, None, None, None, "")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string").repartition(5)


def repaired(rows):
    edits, summary = repair.repair_conversations(rows)
    found = {}
    for r in edits.orderBy("conv_id", "piece", "step").collect():
        found.setdefault(r.conv_id, []).append(r)
    return found, {r.conv_id: r for r in summary.collect()}


def test_long_conversations_are_repaired_like_short_ones(turns, monkeypatch):
    """Pieces change neither costs nor edits, and the results are well-formed."""
    monkeypatch.setattr(repair, "PIECE_ROWS", 1_000)
    whole, totals = repaired(turns)
    monkeypatch.setattr(repair, "PIECE_ROWS", 7)
    edits, summary = repaired(turns)
    assert summary == totals and set(summary) == {1, 2, 3, 4, 5, 6}
    for conversation, rows in edits.items():
        assert [(r.edit, r.role, r.text, r.fault) for r in rows] == [(r.edit, r.role, r.text, r.fault) for r in whole[conversation]]
        assert WELL_FORMED.match("".join(r.role[0] for r in rows if r.edit != "D"))
        assert all(r.edit == "D" for r in rows if r.fault in ("blank", "duplicate"))
    assert [r.edit for r in edits[5]] == ["K", "K"] and [r.edit for r in edits[6]] == ["D"]
    assert (summary[6].gaps, summary[6].blank, summary[6].cost) == (0, 1, 3)


def test_faults_and_gaps(spark):
    rows = [(1, 0, "user", "Same."), (1, 3, "user", "Same."), (1, 3, "assistant", "no end"), (1, None, "system", "First.")]
    edits, summary = repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r.edit, r.role, r.fault) for r in edits[1]] == [
        ("K", "system", None), ("K", "user", None), ("K", "assistant", "truncated"), ("D", "user", "duplicate")]
    assert summary[1].asDict() == {"conv_id": 1, "gaps": 2, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 0, "cost": 4}


def test_no_rows(turns):
    edits, summary = repair.repair_conversations(turns.limit(0))
    assert edits.count() == summary.count() == 0
