"""Batch ingest of the raw activity logs into one clean activity table.

Clean rows (a real ``yyyyMMdd`` day) go to a table partitioned by behaviour
and day; rows with an unusable day go, whole and labelled with their log, to
a quarantine table.  Each load replaces both tables, so a rerun over the same
input leaves them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.operators.activity import split_by_day_quality
from tagsmith.session import stable_run_dir
from tagsmith.sinks.files import write_version
from tagsmith.sources.tables import ACTIVITY_TABLES, read_table

CLEAN_COLUMNS = ["behaviour", "account_id", "day", "ingest_ts"]
CLEAN_SCHEMA = "behaviour string, account_id string, day date, ingest_ts timestamp_ntz"


def clean_and_quarantine(logs: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Clean activity (behaviour, account_id, day, ingest_ts) and quarantine (source_log, raw row as JSON)."""
    clean_frames, bad_frames = [], []
    for table, df in logs.items():
        clean, bad = split_by_day_quality(df, "behaviour", ACTIVITY_TABLES[table])
        clean_frames.append(clean.select(*CLEAN_COLUMNS))
        bad_frames.append(bad.select(F.lit(table).alias("source_log"), F.col("account_id"), F.col("dt"),
                                     F.col("ingest_ts"),
                                     F.to_json(F.struct(*[c for c in df.columns])).alias("raw")))
    clean_all, bad_all = clean_frames[0], bad_frames[0]
    for c in clean_frames[1:]:
        clean_all = clean_all.unionByName(c)
    for b in bad_frames[1:]:
        bad_all = bad_all.unionByName(b)
    return clean_all, bad_all


def activity_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the three logs; return the clean activity table read back.

    Tables: ``ingested_activity`` (clean, partitioned by behaviour and day) and
    ``ingested_quarantine`` (by source log), catalog views of the newest version
    below ``<out>``.  Each load adds a version of both, so a rerun over the same
    input leaves the tables unchanged and nothing is deleted.
    Partitioned writes are clustered with the ``rebalance`` hint, so small
    days share files and a busy day is split over several writers.
    """
    out = out_dir or stable_run_dir(spark, "activity_ingest", base_dir)
    logs = {t: read_table(spark, base_dir, t) for t in ACTIVITY_TABLES}
    clean, bad = clean_and_quarantine(logs)
    written = write_version(clean, f"{out}/activity", ("behaviour", "day"), "ingested_activity")
    write_version(bad, f"{out}/quarantine", ("source_log",), "ingested_quarantine")
    return written.select(F.col("behaviour").cast("string"), "account_id", F.col("day").cast("date"), "ingest_ts")


ACTIVITY_INGEST_SQL = """
SELECT behaviour, account_id, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day, ingest_ts FROM (
  SELECT 'browse' AS behaviour, account_id, dt, ingest_ts FROM browse_log
  UNION ALL SELECT 'shop', account_id, dt, ingest_ts FROM shop_log
  UNION ALL SELECT 'pay', account_id, dt, ingest_ts FROM pay_log
) WHERE regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
"""
