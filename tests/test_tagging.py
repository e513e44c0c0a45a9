"""Scoring, rule validation and selection on small hand-made tables."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagsmith.operators.rules import rule_check
from tagsmith.operators.selection import percent_count
from tagsmith.plans import tagging

from tables import FIXTURE_RULE, fixture_activity, rule, write_tables


@pytest.fixture(scope="module")
def fixture_dir(spark):
    rules = [rule(1, FIXTURE_RULE, "top,3", "20220513", "20220613"),
             rule(2, FIXTURE_RULE, "percent,30", "20220513", "20220613"),
             rule(3, FIXTURE_RULE, "max,1", "20220513", "20220613"),
             rule(4, FIXTURE_RULE, "min,1", "20220513", "20220613"),
             rule(5, FIXTURE_RULE, "parcent,30", "20220513", "20220613"),
             rule(7, "browse_log,bro,1,0.7,0", "top,10", "20220513", "20220613"),
             rule(8, "browse_log,bro,1,0.7;shop_log,shop,1.5,0.8,1", "top,10", "20220513", "20220613"),
             rule(9, FIXTURE_RULE, "top,10", "2022051", "20220613"),
             rule(10, FIXTURE_RULE, "avg,10", "20220513", "20220613"),
             rule(11, " browse_log , bro , 1 , 0.7 , 1 ;", " top, 2", " 20220513", "20220613 "),
             rule(12, "cart_log,c,1,0.7,1", "top,1", "20220513", "20220613"),
             rule(13, FIXTURE_RULE, "top,3", "20220613", "20220513"),
             rule(14, "", "top,1", "20220513", "20220613"),
             rule(15, None, "top,1", "20220513", "20220613"),
             rule(16, FIXTURE_RULE, "percent,101", "20220513", "20220613"),
             rule(17, "browse_log,bro,NaN,0.7,1", "top,1", "20220513", "20220613")]
    return write_tables(spark, {"tag_rules": rules, **fixture_activity()})


def _scores(df):
    return {r["account_id"]: round(r["weight"], 6) for r in df.collect()}


EVENTS = {"a1": 6.86, "a2": 6.7, "a3": 3.0, "a4": 3.0}
DAYS = {"a1": 5.16, "a2": 6.7, "a3": 3.0, "a4": 3.0}
EVENTS_PURE = {"a1": 3.36, "a2": 3.7, "a3": 3.0, "a4": 3.0}
DAYS_PURE = {"a1": 2.66, "a2": 3.7, "a3": 3.0, "a4": 3.0}


@pytest.mark.parametrize("distinct_days,add_base,expected", [
    (False, True, EVENTS), (True, True, DAYS), (False, False, EVENTS_PURE), (True, False, DAYS_PURE)])
def test_scores_follow_the_decay_rule(spark, fixture_dir, distinct_days, add_base, expected):
    scores, _ = tagging.tag_scores(spark, fixture_dir, 1, distinct_days=distinct_days, add_base=add_base)
    assert _scores(scores) == expected


@pytest.mark.parametrize("tag_id,accounts", [(1, ["a1", "a2", "a3"]), (2, ["a1", "a2"]), (3, ["a1"]),
                                             (4, ["a3"]), (5, ["a1", "a2"])])
def test_selectors(spark, fixture_dir, tag_id, accounts):
    got = tagging.tag_accounts(spark, fixture_dir, tag_id).orderBy("position").collect()
    assert [r["account_id"] for r in got] == accounts
    assert [r["position"] for r in got] == list(range(1, len(accounts) + 1))


def test_padded_rule_runs_and_reversed_window_scores_nothing(spark, fixture_dir):
    assert [r["account_id"] for r in tagging.tag_accounts(spark, fixture_dir, 11).collect()] == ["a1", "a2"]
    assert tagging.tag_accounts(spark, fixture_dir, 13).count() == 0


@pytest.mark.parametrize("tag_id", [7, 8, 9, 10, 12, 14, 15, 16, 17, 999])
def test_invalid_or_missing_rules_fail_the_run(spark, fixture_dir, tag_id):
    with pytest.raises(ValueError):
        tagging.tag_accounts(spark, fixture_dir, tag_id)


def test_rule_check_marks_each_rule(spark, fixture_dir):
    got = {r["tag_id"]: (r["valid"], r["reason"]) for r in tagging.rule_check(spark, fixture_dir).collect()}
    invalid = {t for t, (v, _) in got.items() if not v}
    assert invalid == {7, 8, 9, 10, 12, 14, 15, 16, 17}
    assert all(reason for t, (v, reason) in got.items() if not v)
    assert all(reason is None for t, (v, reason) in got.items() if v)


def test_rule_terms_are_typed_and_trimmed(spark, fixture_dir):
    terms = tagging.rule_terms(spark, fixture_dir).where(F.col("tag_id") == 11).collect()
    assert len(terms) == 1
    t = terms[0]
    assert (t["table_name"], t["label"], t["weight"], t["ratio"], t["period"], t["kind"], t["arg"]) == \
        ("browse_log", "bro", 1.0, 0.7, 1, "top", 2)
    parcent = tagging.rule_terms(spark, fixture_dir).where(F.col("tag_id") == 5).select("kind").distinct().collect()
    assert [r["kind"] for r in parcent] == ["percent"]


def test_rule_check_on_stored_rules(spark, sf_small):
    invalid = {r["tag_id"] for r in rule_check(tagging.read_table(spark, sf_small, "tag_rules")).collect()
               if not r["valid"]}
    assert invalid == {1007, 1008, 1009, 1010, 1012, 1015}


def test_percent_count_is_exact():
    assert percent_count(100, 7) == 7
    assert percent_count(2259, 5) == 113
    assert percent_count(4, 30) == 2
    assert percent_count(0, 5) == 0


def _loop_weight(age, weight, ratio, period):
    """A plain loop over the decay steps, as a check of the closed form."""
    total = 0.0
    if age > 1:
        part = weight
        for _ in range(1, age, period):
            part *= ratio
        total += part
    return total + weight


@settings(max_examples=30, deadline=None)
@given(age=st.integers(-3, 399), period=st.integers(1, 31), ratio=st.sampled_from([0.6, 0.7, 0.85, 0.95]))
def test_closed_form_matches_loop(spark, age, period, ratio):
    from tagsmith.functions.decay import decay_weight
    got = spark.range(1).select(decay_weight(F.lit(age), F.lit(2.0), F.lit(ratio), F.lit(period))).first()[0]
    assert math.isclose(got, _loop_weight(age, 2.0, ratio, period), rel_tol=1e-12)


def test_daily_history_last_day_equals_full_window(spark, sf_small):
    history = tagging.tag_daily_history(spark, sf_small)
    last = history.where(F.col("as_of") == F.lit("2024-06-30").cast("date")).select(
        "account_id", "weight", "position")
    assert sorted(last.collect()) == sorted(tagging.tag_all_accounts(spark, sf_small).collect())


def test_tag_all_rules_matches_single_tag_runs_and_reruns(spark, sf_small, scratch):
    out = f"{scratch}/tag_all_rules"
    first = tagging.tag_all_rules(spark, sf_small, out_dir=out)
    for tag in (1001, 1002, 1004, 1006):
        one = tagging.tag_accounts(spark, sf_small, tag).select("account_id", "weight", "position")
        mine = first.where(F.col("tag_id") == tag).select("account_id", "weight", "position")
        assert sorted(one.collect()) == sorted(mine.collect())
    before = sorted(first.collect())
    again = tagging.tag_all_rules(spark, sf_small, out_dir=out)
    assert before == sorted(again.collect())
    from tagsmith.sinks.files import read_latest

    rejected = read_latest(spark, f"{out}/rejected").collect()
    assert {r["tag_id"] for r in rejected} == {1007, 1008, 1009, 1010, 1012, 1015}


@pytest.mark.parametrize("tag_id", [2, 4])
def test_daily_history_with_percent_and_min_selectors(spark, fixture_dir, tag_id):
    history = tagging.tag_daily_history(spark, fixture_dir, tag_id)
    last = history.where(F.col("as_of") == F.lit("2022-06-13").cast("date")).select("account_id", "weight", "position")
    assert sorted(last.collect()) == sorted(tagging.tag_accounts(spark, fixture_dir, tag_id).collect())
    days = {r["as_of"] for r in history.select("as_of").distinct().collect()}
    assert len(days) <= 32


def test_membership_of_a_tag_that_now_selects_nobody_is_replaced(spark, scratch):
    from tagsmith.sinks.files import read_latest

    out = f"{scratch}/membership_replace"
    active = write_tables(spark, {"tag_rules": [rule(1, FIXTURE_RULE, "top,3", "20220513", "20220613")],
                                  **fixture_activity()})
    quiet = write_tables(spark, {"tag_rules": [rule(1, FIXTURE_RULE, "top,3", "20230513", "20230613")],
                                 **fixture_activity()})
    assert tagging.tag_all_rules(spark, active, out_dir=out).count() == 3
    assert tagging.tag_all_rules(spark, quiet, out_dir=out).count() == 0
    schema = "account_id string, weight double, position int, tag_id int"
    assert read_latest(spark, f"{out}/membership", schema).count() == 0
