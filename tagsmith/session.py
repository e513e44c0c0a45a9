"""Session-level helpers: where jobs keep their outputs and intermediate results.

Jobs that write (sinks, checkpoints, streaming state) put their files under a
*work root* taken from the session, so that on a cluster everything lands in
shared storage:

1. ``spark.checkpoint.dir`` when the session names one;
2. otherwise the SQL warehouse directory (``spark.sql.warehouse.dir``).

Nothing here ever deletes a path.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "tagsmith_work"


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their outputs.

    On a cluster, a warehouse on the driver's own disk is refused: executors
    would each write to their own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/" + WORK_SUBDIR
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return warehouse.rstrip("/") + "/" + WORK_SUBDIR


def shuffle_partitions(spark: SparkSession, default: int = 200) -> int:
    """The session's shuffle partition count, or ``default`` when it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", str(default))
    return int(value) if str(value).isdigit() else default


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the work root and continue from the written copy.

    This cuts the lineage at a point worth keeping (aggregated scores, a
    numbered sort): later passes and a lost executor read the files instead
    of recomputing from the sources, and only the columns they need.
    """
    path = new_run_dir(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, never cleared."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def new_load_name() -> str:
    """A name for one load of a table that grows; names sort by time."""
    return f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def stable_run_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder that is the same for the same job and inputs.

    Streaming jobs keep their checkpoint here, so a restart over the same
    inputs resumes instead of starting again.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/{job}/{digest}"


def cluster_settings(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20,
                     max_shuffle_partitions: int = 100_000) -> dict[str, str]:
    """Spark settings for running the jobs over ``input_bytes`` of source data on ``total_cores`` cores.

    Scan splits and shuffle partitions target ``partition_bytes`` each, so a
    task's input fits in executor memory and sorts or aggregations spill
    rarely; the shuffle partition count is an upper bound that adaptive
    execution coalesces for the (much smaller) aggregated data, and it splits
    skewed join partitions.  Apply with ``SparkSession.builder.config(...)``.
    """
    splits = -(-input_bytes // partition_bytes)
    shuffle = min(max(2 * total_cores, splits), max_shuffle_partitions)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
    }
