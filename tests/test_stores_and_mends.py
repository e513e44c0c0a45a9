"""Publishing any table, tag pairs, day types, strict JSON, very large scores and streams over folder tables."""

from __future__ import annotations

import itertools
import json
import re

import pytest
from pyspark.sql import functions as F

from tables import fixture_activity, rule, write_tables
from tagsmith.functions.json import number_text_field, parse_object
from tagsmith.operators import scoring
from tagsmith.operators.activity import log_in_window
from tagsmith.plans import ingest, screening, stores, tagging
from tagsmith.streaming.ingest import stream_activity_ingest


def test_only_a_whole_object_parses(spark):
    # Deliberately damaged documents, made up for this test.
    texts = ['{"a":1}', ' {"a":1e11} ', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1},5', '[1]', '{"a":1,"a":2}', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    v = parse_object(F.col("t"))
    got = {r.i: r.a for r in rows.where(v.isNotNull()).select("i", number_text_field(v, "a").alias("a")).collect()}
    assert got == {0: "1", 1: "100000000000"}


def test_one_growing_rule_leaves_the_others(spark):
    base = write_tables(spark, {**fixture_activity(), "tag_rules": [
        rule(1, "browse_log,bro,1,0.7,1", "top,10", "20220513", "20220613"),
        rule(2, "browse_log,bro,1,20,1", "top,10", "20210101", "20220613")]})
    tags = {r.tag_id for r in tagging.tag_all_rules(spark, base).collect()}
    assert tags == {1, 2}


def test_weights_in_several_broadcasts_give_the_same_scores(spark, sf_small, monkeypatch):
    jobs = (tagging.tag_daily_history, tagging.tag_score_drift, tagging.tag_cohort)
    want = [sorted(job(spark, sf_small).collect(), key=str) for job in jobs]
    monkeypatch.setattr(scoring, "MAX_BROADCAST_ROWS", 40)
    monkeypatch.setattr(tagging, "term_day_count", lambda terms, history=False: 100)
    assert [sorted(job(spark, sf_small).collect(), key=str) for job in jobs] == want


def test_scoring_parses_no_days(spark, sf_small):
    plan = tagging.tag_scores_all(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan and "RLIKE" not in plan


def test_screens_over_the_same_keys_share_a_join(spark, sf_small):
    plan = screening.screen_all_rules(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 5  # of seven rules over four sets of tables


def test_streams_read_tables_stored_as_folders(spark, sf_small, scratch):
    base = f"{scratch}/folders"
    for table in ("browse_log", "shop_log", "pay_log"):
        spark.read.parquet(f"{sf_small}/{table}.parquet").repartition(3).write.parquet(f"{base}/{table}.parquet")
    streamed, batch = stream_activity_ingest(spark, base), ingest.activity_ingest(spark, sf_small)
    assert streamed.count() == batch.count() > 0


@pytest.mark.parametrize("kind", ["string", "int", "date", "timestamp", "timestamp_ntz"])
def test_day_types_give_the_same_window(spark, kind):
    from datetime import date

    days = spark.createDataFrame([("a", "20240601"), ("b", "20240630"), ("c", "20240531"), ("d", "20240701"), ("e", None)],
                                 "who string, on string")
    parsed = F.to_date("on", "yyyyMMdd")
    typed = F.col("on").cast(kind) if kind in ("string", "int") else parsed.cast(kind)
    got = log_in_window(days.withColumn("on", typed), "x", date(2024, 6, 1), date(2024, 6, 30), "who", "on")
    assert {r.account_id for r in got.collect()} == {"a", "b"}


def test_unknown_log_fails(spark, sf_small):
    with pytest.raises(ValueError, match="unknown"):
        tagging.tag_any_logs(spark, sf_small, terms=[tagging.Term("no_log", 1.0, 1.0, 1)])


def test_tag_overlap_counts_shared_members(spark, sf_small):
    members = {}
    for r in tagging.tag_all_rules(spark, sf_small).collect():
        members.setdefault(r.tag_id, set()).add(r.account_id)
    want = {(a, b, len(members[a] & members[b]), len(members[a]), len(members[b]))
            for a, b in itertools.combinations(sorted(members), 2) if members[a] & members[b]}
    assert {tuple(r) for r in tagging.tag_overlap(spark, sf_small).collect()} == want


def test_publishing_keeps_one_whole_row_and_what_was_held(spark, scratch):
    base = f"{scratch}/publish"
    spark.createDataFrame([(1, "a", None), (1, "b", 2), (2, None, 3)], "k int, x string, y int").write.parquet(f"{base}/t.parquet")
    exports = [stores.Export("t", "k", "cells", "c"), stores.Export("t", "k", "documents", "d")]
    held = {"d": spark.createDataFrame([("9", '{"k":9}'), ("1", '{"k":0}')], "doc_id string, source string")}
    got = {tuple(r) for r in stores.publish_tables(spark, base, exports, held).collect()}
    assert got == {("c", "1", "k", "1"), ("c", "1", "x", "b"), ("c", "1", "y", "2"), ("c", "2", "k", "2"), ("c", "2", "x", ""),
                   ("c", "2", "y", "3"), ("d", "1", "k", "1"), ("d", "1", "x", "b"), ("d", "1", "y", "2"), ("d", "2", "k", "2"),
                   ("d", "2", "y", "3"), ("d", "9", "k", "9")}


def test_tags_are_written_into_documents(spark, sf_small):
    members = {}
    for r in tagging.tag_all_rules(spark, sf_small).collect():
        members.setdefault(r.account_id, set()).add(r.tag_id)
    before = {r.doc_id: r.source for r in spark.read.parquet(f"{sf_small}/profile_docs.parquet").collect()}
    after = {r.doc_id: r for r in stores.doc_tag_update(spark, sf_small).collect()}
    assert after.keys() == before.keys() | members.keys()
    for doc_id, row in after.items():
        tags = sorted(members.get(doc_id, ()))
        try:
            want = json.loads(before.get(doc_id, json.dumps({"account_id": doc_id})))
        except ValueError:
            assert row.source == before[doc_id] and row.tag_ids is None
            continue
        want.pop("tag_ids", None)
        assert json.loads(row.source) == want | ({"tag_ids": tags} if tags else {})
        assert row.tag_ids == (tags or None)


def test_documents_are_parsed_after_they_moved(spark, sf_small, monkeypatch):
    """The join with tags moves the texts alone, without their parsed form."""
    plans, write = [], stores.write_snapshot
    monkeypatch.setattr(stores, "write_snapshot", lambda df, path: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(df, path))
    stores.doc_tag_update(spark, sf_small)
    assert -1 < plans[0].index("parseJson") < plans[0].index("Join FullOuter")


def test_overlap_moves_members_by_account_or_tag_only(spark, sf_small):
    plan = tagging.tag_overlap(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(tag_id#\d+, account_id", plan)
