"""Size checks before a broadcast.

A side is broadcast only when its row count has been measured and found
within a bound; otherwise the join is left to the planner (and to adaptive
execution, which may still broadcast it when runtime statistics allow).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a small lookup table (rule terms by day, offsets, value
# distributions) that are safe to copy to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, known_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``known_rows`` is a row count the caller already has (for example from
    rule metadata on the driver); without it the rows are counted, stopping
    at ``max_rows + 1``.
    """
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
