"""Stored activity counts: loads in any division and order, files delivered again, and scores from counts."""

from __future__ import annotations

import random
import shutil

import pytest

from tagsmith.operators.rules import rule_terms
from tagsmith.plans import tagging
from tagsmith.sources.tables import ACTIVITY_TABLES, TABLE_SCHEMAS, read_table
from tagsmith.streaming.scores import stream_tag_scores


@pytest.fixture()
def landing(spark, sf_small, tmp_path):
    """A folder per log, and each log cut into six files to deliver."""
    staged = {}
    for name in ACTIVITY_TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
        read_table(spark, sf_small, name).repartition(6).write.parquet(f"{tmp_path}/staged/{name}")
        staged[name] = sorted((tmp_path / "staged" / name).glob("*.parquet"))
    return tmp_path, staged


def test_fast_growing_rules_end_no_run(spark, sf_small, tmp_path):
    """A rule whose weights grow twentyfold each day gives rows everywhere."""
    for name in (*ACTIVITY_TABLES, "account_profiles"):
        shutil.copy(f"{sf_small}/{name}.parquet", tmp_path)
    rules = spark.createDataFrame([(1001, "fast", "browse_log,x,1,20,1;pay_log,x,2,20,1", "top,50", "20240601", "20240630", None)], TABLE_SCHEMAS["tag_rules"])
    rules.toPandas().to_parquet(tmp_path / "tag_rules.parquet")
    for job in (tagging.tag_score_drift, tagging.tag_all_rules, tagging.tag_daily_history, stream_tag_scores):
        weights = [r["weight"] for r in job(spark, str(tmp_path)).collect()]
        assert max(w for w in weights if w is not None) > 1e25


def test_only_counts_are_shuffled_for_scores(spark, sf_small):
    """Each count meets many terms or days; sums per account follow without moving those rows."""
    plan = tagging.tag_daily_history(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(account_id" in plan and "hashpartitioning(as_of#" not in plan
