"""A quick look at a table: up to n rows and its schema."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int = 10, show: bool = False) -> DataFrame:
    """Up to ``n`` rows of ``df`` (any rows; Spark reads only the partitions it needs).

    With ``show`` the schema and the rows are also printed.
    """
    head = df.limit(n)
    if show:
        df.printSchema()
        head.show(n, truncate=False)
    return head
