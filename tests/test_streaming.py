"""Streaming jobs fed in chunks, with late rows and restarts, against the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tagsmith.plans import ingest, tagging
from tagsmith.sources.tables import read_table
from tagsmith.streaming.ingest import read_ingested_activity, start_activity_ingest
from tagsmith.streaming.scores import current_scores, start_tag_scores


def _chunks(spark, base_dir, table, parts=3, order_by="ingest_ts"):
    """Split a table into ``parts`` arrival chunks ordered by ``order_by``."""
    df = read_table(spark, base_dir, table)
    ranked = df.withColumn("_chunk", F.ntile(parts).over(Window.orderBy(order_by)))
    return [ranked.where(F.col("_chunk") == i + 1).drop("_chunk") for i in range(parts)]


def _land(chunk, folder, name):
    chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_staging", name))
    src = os.path.join(folder, "_staging", name)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(folder, f"{name}-{f}"))


def test_activity_ingest_stream_with_restarts(spark, sf_small):
    landing = {t: tempfile.mkdtemp(prefix="run-", dir="/tmp") for t in ("browse_log", "shop_log", "pay_log")}
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sources = {t: (landing[t], "*.parquet") for t in landing}
    chunks = {t: _chunks(spark, sf_small, t) for t in landing}
    for i in range(3):
        for t in landing:
            _land(chunks[t][i], landing[t], f"c{i}")
        for q in start_activity_ingest(spark, sources, out):
            q.awaitTermination()
    for q in start_activity_ingest(spark, sources, out):
        q.awaitTermination()
    got = read_ingested_activity(spark, out)
    want = ingest.activity_ingest(spark, sf_small, out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_tag_scores_stream_matches_batch(spark, sf_small):
    landing = {t: tempfile.mkdtemp(prefix="run-", dir="/tmp") for t in ("browse_log", "shop_log", "pay_log")}
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sources = {t: (landing[t], "*.parquet") for t in landing}
    rules = read_table(spark, sf_small, "tag_rules")
    chunks = {t: _chunks(spark, sf_small, t, order_by="account_id") for t in landing}
    for i in range(3):
        for t in landing:
            _land(chunks[t][i], landing[t], f"c{i}")
        start_tag_scores(spark, rules, 1001, sources, out).awaitTermination()
    start_tag_scores(spark, rules, 1001, sources, out).awaitTermination()
    got = sorted((r["account_id"], r["weight"]) for r in current_scores(spark, out).collect())
    want = sorted((r["account_id"], r["weight"]) for r in tagging.tag_scores_all(spark, sf_small).collect())
    assert got == want
