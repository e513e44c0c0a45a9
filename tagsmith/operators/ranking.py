"""Group totals, ranks within partitions, and labels by rank band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_sum(df: DataFrame, keys: Sequence[str], measure: str, alias: str = "total") -> DataFrame:
    """Sum ``measure`` per ``keys`` (nulls ignored; null keys form their own group)."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(alias))


def rank_within(df: DataFrame, partition_by: Sequence[str], order_col: str, alias: str = "rank") -> DataFrame:
    """Rank with gaps by ``order_col`` descending (nulls last) inside each partition."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn(alias, F.rank().over(w))


def band(bands: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label of the first matching condition, else ``default``."""
    expr = None
    for cond, label in bands:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def stored_banding(rank: Column) -> list[tuple[Column, str]]:
    """The stored banding rule, as written: A when rank >= 3, B when rank >= 10 and rank < 3."""
    return [(rank >= 3, "A"), ((rank >= 10) & (rank < 3), "B")]


def top_banding(rank: Column, a_up_to: int = 3, b_up_to: int = 10) -> list[tuple[Column, str]]:
    """A for the best ``a_up_to`` ranks, B up to ``b_up_to``."""
    return [(rank <= a_up_to, "A"), (rank <= b_up_to, "B")]
