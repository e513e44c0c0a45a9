"""Running tag scores maintained from activity streams.

The rule's per-(term, day) weights are a static table joined to the streams;
a streaming aggregation keeps each account's running total in the state
store (part of the checkpoint).  Each micro-batch writes the totals it
changed to ``updates/batch_id=N/attempt=...``; a batch replayed after a
failure writes identical totals under a new attempt, and nothing is
overwritten.  The current scores are the latest total of every account.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.operators.activity import activity_in_window
from tagsmith.operators.rules import TERM_COLUMNS, TERM_SCHEMA, terms_of_tag
from tagsmith.operators.scoring import EXACT_SUM_TYPE, exact_total, term_day_count, term_day_weights
from tagsmith.operators.sizing import broadcast_if_small
from tagsmith.session import stable_run_dir
from tagsmith.sources.tables import read_table
from tagsmith.streaming.sources import STATE_VERSION, default_sources, stream_tables

UPDATES_SCHEMA = f"account_id string, total {EXACT_SUM_TYPE}, rough double, batch_id long, attempt string"


def _write_updates(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes the same totals again under a new attempt;
        # copies of one batch are identical, so readers may take either.
        (batch.select("account_id", "total", "rough").write.mode("errorifexists")
         .parquet(f"{out}/updates/batch_id={batch_id}/attempt={uuid.uuid4().hex}"))
    return write


def start_tag_scores(spark: SparkSession, rules: DataFrame, tag_id: int,
                     sources: Mapping[str, tuple[str, str | None]], out: str, available_now: bool = True,
                     processing_time: str = "1 minute"):
    """Start the running-score stream of one tag; returns the query."""
    rows = terms_of_tag(rules, tag_id)
    begin, end = min(r["begin_day"] for r in rows), max(r["end_day"] for r in rows)
    names = sorted({r["table_name"] for r in rows})
    streams = stream_tables(spark, {n: sources[n] for n in names})
    activity = None
    for n in names:
        part = activity_in_window(streams[n], n, begin, end)
        activity = part if activity is None else activity.unionByName(part)
    terms = spark.createDataFrame([tuple(r[c] for c in TERM_COLUMNS) for r in rows], TERM_SCHEMA)
    weights = broadcast_if_small(term_day_weights(terms), known_rows=term_day_count(rows))
    totals = (activity.join(weights, ["table_name", "day"])
              .groupBy("account_id").agg(exact_total(F.col("contrib")).alias("total"), F.sum("contrib").alias("rough")))
    writer = (totals.writeStream.outputMode("update").foreachBatch(_write_updates(out))
              .option("checkpointLocation", f"{out}/_checkpoints/scores"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_scores(spark: SparkSession, out: str) -> DataFrame:
    """Latest running total of every account, rounded to 6 decimals: (account_id, weight).

    Totals too large to be exact are taken in doubles.
    """
    updates = spark.read.schema(UPDATES_SCHEMA).parquet(f"{out}/updates")
    latest = updates.groupBy("account_id").agg(F.max_by(F.struct("total", "rough"), "batch_id").alias("last"))
    weight = F.coalesce(F.round("last.total", 6).cast("double"), F.round("last.rough", 6))
    return latest.select("account_id", weight.alias("weight"))


def stream_tag_scores(spark: SparkSession, base_dir: str, tag_id: int = 1001, out_dir: str | None = None,
                      sources: Mapping[str, tuple[str, str | None]] | None = None) -> DataFrame:
    """Bring the tag's running scores up to date with the streams and return them."""
    out = out_dir or stable_run_dir(spark, "stream_tag_scores", base_dir, str(tag_id), STATE_VERSION)
    rules = read_table(spark, base_dir, "tag_rules")
    srcs = sources or default_sources(base_dir, ["browse_log", "shop_log", "pay_log"])
    start_tag_scores(spark, rules, tag_id, srcs, out).awaitTermination()
    return current_scores(spark, out)

