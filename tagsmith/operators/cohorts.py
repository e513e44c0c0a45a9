"""Cohorts: sets of account ids defined by a predicate on profiles or documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def city_age_predicate(city: str, low: int, high: int, low_inclusive: bool = False,
                       high_inclusive: bool = True) -> Column:
    """``city`` equal (untrimmed, case-exact) and ``age`` within the bounds; nulls fail."""
    age = F.col("age")
    lower = age >= low if low_inclusive else age > low
    upper = age <= high if high_inclusive else age < high
    return (F.col("city") == F.lit(city)) & lower & upper


def cohort_rows(df: DataFrame, predicate: Column, id_col: str = "account_id") -> DataFrame:
    """Non-null, non-empty ids of rows matching ``predicate``, as ``account_id``, repeats kept."""
    ident = F.col(id_col)
    return df.where(predicate & ident.isNotNull() & (ident != "")).select(ident.alias("account_id"))


def cohort_ids(df: DataFrame, predicate: Column, id_col: str = "account_id") -> DataFrame:
    """Distinct non-null, non-empty ids of rows matching ``predicate``, as ``account_id``.

    Any row (any version of a profile) qualifies its id.
    """
    return cohort_rows(df, predicate, id_col).distinct()


def cohort_difference(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Accounts in exactly one of two cohorts, with ``side`` naming the cohort holding it.

    One shuffle: both id sets (repeats allowed) are tagged, unioned and
    grouped by account, with the side flags combined map-side.
    """
    tagged = (left.select("account_id", F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select("account_id", F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    sides = tagged.groupBy("account_id").agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    return sides.where(F.col("_l") != F.col("_r")).select(
        "account_id", F.when(F.col("_l") == 1, F.lit(left_name)).otherwise(F.lit(right_name)).alias("side"))
