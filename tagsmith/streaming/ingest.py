"""Continuous ingest of activity logs.

Each log is a file stream; rows with a usable day go to the clean activity
table partitioned by (behaviour, day), the others to a quarantine table.  Both
sinks are Parquet file sinks, which commit each micro-batch exactly once
through their metadata log, and progress lives in the checkpoint, so a
restart neither loses nor repeats rows.  Nothing is aggregated, so there is
no watermark: a row arriving weeks late simply lands in its own day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tagsmith.plans.ingest import CLEAN_COLUMNS, CLEAN_SCHEMA, clean_and_quarantine
from tagsmith.session import stable_run_dir
from tagsmith.sources.tables import ACTIVITY_TABLES
from tagsmith.streaming.sources import STATE_VERSION, default_sources, stream_tables


def start_activity_ingest(spark: SparkSession, sources: Mapping[str, tuple[str, str | None]], out: str,
                          available_now: bool = True, processing_time: str = "1 minute") -> list:
    """Start the clean and quarantine streams; returns the two running queries."""
    clean, bad = clean_and_quarantine(stream_tables(spark, sources))
    queries = []
    for name, frame, parts in (("activity", clean, ["behaviour", "day"]), ("quarantine", bad, ["source_log"])):
        writer = (frame.writeStream.format("parquet").outputMode("append").partitionBy(*parts)
                  .option("path", f"{out}/{name}").option("checkpointLocation", f"{out}/_checkpoints/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        queries.append(writer.start())
    return queries


def read_ingested_activity(spark: SparkSession, out: str) -> DataFrame:
    """The clean activity committed so far."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{out}/activity").select(*CLEAN_COLUMNS)


def stream_activity_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           sources: Mapping[str, tuple[str, str | None]] | None = None) -> DataFrame:
    """Ingest whatever the log streams hold now and return the clean activity table.

    Re-running over the same sources resumes from the checkpoint: files
    already ingested are not read again.  Without ``out_dir`` the checkpoint
    folder is keyed by the inputs and the version of the stream's state.
    """
    out = out_dir or stable_run_dir(spark, "stream_activity_ingest", base_dir, STATE_VERSION)
    srcs = sources or default_sources(base_dir, list(ACTIVITY_TABLES))
    for q in start_activity_ingest(spark, srcs, out):
        q.awaitTermination()
    return read_ingested_activity(spark, out)
