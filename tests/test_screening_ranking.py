"""Formula screens and rank bands on small hand-made tables."""

from __future__ import annotations

import pytest

from tagsmith.plans import ranking, screening

from tables import write_tables


@pytest.fixture(scope="module")
def screen_dir(spark):
    holdings = [("a1", "10", "2"), ("a2", "4", "2"), ("a3", "1", "2"), ("a4", "5", "0"), ("a5", "x", "1"),
                ("a6", "9", "1"), ("a7", "10", "1"), ("a8", " 3 ", "1"), ("a9", "NaN", "1"), ("b1", "1,000", "1")]
    quotes = [("a1", "3"), ("a2", "4"), ("a3", "1"), ("a4", "5"), ("a5", "5"), ("a6", "9"), ("a7", "1"),
              ("a7", "2"), ("a8", "10"), ("a9", "1"), ("b1", "1")]
    assets = [("a1", "5"), ("a2", "4"), ("a3", "1"), ("a4", "5"), ("a5", "50"), ("a7", "0"), ("a8", "1e1"),
              ("a9", "1"), ("b1", "1")]
    rule = "holdings.account_id、quotes.account_id、asset_balances.account_id;" \
           "(holdings.share*quotes.hq+asset_balances.assets)/holdings.rate;>=;10"
    rules = [{"rule_id": 1, "rule": rule},
             {"rule_id": 2, "rule": "holdings.account_id、quotes.account_id;-holdings.share*quotes.hq%7;<;0"},
             {"rule_id": 3, "rule": "holdings.account_id、quotes.account_id;holdings.shares*quotes.hq;>;1"},
             {"rule_id": 4, "rule": "holdings.account_id;holdings.share;>=;"},
             {"rule_id": 5, "rule": "holdings.account_id;holdings.share + quotes.hq;>;1"},
             {"rule_id": 6, "rule": "holdings.account_id;holdings.share; drop table x;>;1"},
             {"rule_id": 7, "rule": "holdings.account_id;sum(holdings.share);>;1"},
             {"rule_id": 8, "rule": "holdings.account_id;holdings.share;=>;1"}]
    return write_tables(spark, {
        "holdings": [{"account_id": a, "share": s, "rate": r} for a, s, r in holdings],
        "quotes": [{"account_id": a, "hq": h} for a, h in quotes],
        "asset_balances": [{"account_id": a, "assets": v} for a, v in assets],
        "screen_rules": rules})


def test_formula_screen_fixture(spark, screen_dir):
    got = sorted((r["account_id"], r["end"]) for r in screening.formula_screen(spark, screen_dir, 1).collect())
    assert got == [("a1", 17.5), ("a2", 10.0), ("a7", 10.0), ("a7", 20.0), ("a8", 40.0)]


def test_unary_minus_and_modulo(spark, screen_dir):
    got = sorted((r["account_id"], r["end"]) for r in screening.formula_screen(spark, screen_dir, 2).collect())
    assert ("a1", -2.0) in got and all(e < 0 for _, e in got)


@pytest.mark.parametrize("rule_id", [3, 4, 5, 6, 7, 8])
def test_invalid_screens_fail_the_run(spark, screen_dir, rule_id):
    with pytest.raises(ValueError):
        screening.formula_screen(spark, screen_dir, rule_id)


def test_screen_all_rules_skips_invalid(spark, screen_dir):
    got = screening.screen_all_rules(spark, screen_dir)
    assert {r["rule_id"] for r in got.collect()} == {1, 2}
    checked = {r["rule_id"]: r["valid"] for r in screening.screen_rule_check(spark, screen_dir).collect()}
    assert [k for k, v in sorted(checked.items()) if v] == [1, 2]


def test_operand_check(spark, screen_dir):
    got = sorted((r["table_name"], r["column_name"], r["account_id"], r["raw"])
                 for r in screening.formula_operand_check(spark, screen_dir).collect())
    assert ("holdings", "share", "a5", "x") in got and ("holdings", "share", "b1", "1,000") in got
    assert ("holdings", "share", "a9", "NaN") in got
    assert not any(a == "a8" for _, _, a, _ in got)


@pytest.fixture(scope="module")
def marks_dir(spark):
    rows = [(1, 1, 90), (1, 1, 80), (1, 2, 170), (1, 3, 100), (1, 4, 50), (2, 1, 60), (None, 1, 5),
            (2, 2, None)]
    return write_tables(spark, {"score_sheet": [
        {"student_no": i, "grade": g, "clas": c, "math": m, "exam_dt": "20240101"} for i, (g, c, m) in enumerate(rows)]})


def test_rank_bands_as_stored(spark, marks_dir):
    got = {(r["grade"], r["clas"]): r["flag"] for r in ranking.rank_bands(spark, marks_dir).collect()}
    assert set(got.values()) == {"C"} and len(got) == 7


def test_rank_bands_within_grade(spark, marks_dir):
    got = {(r["grade"], r["clas"]): (r["total"], r["rank"], r["flag"])
           for r in ranking.rank_bands_within_grade(spark, marks_dir, a_up_to=3, b_up_to=10).collect()}
    assert got[(1, 1)] == (170, 1, "A") and got[(1, 2)] == (170, 1, "A")
    assert got[(1, 3)] == (100, 3, "A") and got[(1, 4)] == (50, 4, "B")
    assert got[(2, 1)] == (60, 1, "A") and got[(2, 2)] == (None, 2, "A")
    assert got[(None, 1)] == (5, 1, "A")


def test_text_table_appends_on_rerun(spark, marks_dir):
    ranking.rank_bands(spark, marks_dir, table="bands_rerun")
    first = spark.table("bands_rerun").count()
    ranking.rank_bands(spark, marks_dir, table="bands_rerun")
    assert spark.table("bands_rerun").count() == 2 * first


@pytest.mark.parametrize("formula", ["holdings.share ** 2", "holdings.share // 2", "+holdings.share",
                                     "holdings.share < 2", "abs(holdings.share)", "holdings.share if 1 else 2",
                                     "0x10 * holdings.share", "holdings"])
def test_formula_grammar_rejects_other_expressions(formula):
    from tagsmith.operators.screening import parse_screen_rule

    rule, reason = parse_screen_rule(1, f"holdings.account_id;{formula};>;1", {"holdings": ["account_id", "share"]})
    assert rule is None and reason


def test_formula_screen_leaves_session_settings(spark, screen_dir):
    before = spark.conf.get("spark.sql.ansi.enabled")
    screening.formula_screen(spark, screen_dir, 1).collect()
    assert spark.conf.get("spark.sql.ansi.enabled") == before
