"""Audiences: accounts chosen by their stored tags and a cohort, delivered to another store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.plans.profiles import cohort_filter
from tagsmith.plans.tagging import tag_all_rules
from tagsmith.session import stable_run_dir
from tagsmith.sinks.files import deliver


def build_audience(members: DataFrame, include: Sequence[int], exclude: Sequence[int], cohort: DataFrame) -> DataFrame:
    """(account_id, tag_ids) of the accounts in ``cohort`` with an included tag and no excluded one.

    ``members`` has tag_id and account_id; ``tag_ids`` lists all tags of an account, ascending.
    """
    # The cohort first, so that only its accounts' tags are gathered.
    tags = members.join(cohort.select("account_id"), "account_id", "left_semi").groupBy("account_id").agg(F.sort_array(F.collect_set("tag_id")).alias("tag_ids"))

    def has(wanted: Sequence[int]):
        return F.arrays_overlap("tag_ids", F.array(*map(F.lit, wanted)).cast("array<int>"))

    return tags.where(has(include) & ~has(exclude))


def audience_delivery(spark: SparkSession, base_dir: str, include: Sequence[int] = (1002, 1005, 1006),
                      exclude: Sequence[int] = (1003,), fmt: str = "parquet", target: str | None = None,
                      options: Mapping[str, str] | None = None, table: str = "tag_membership") -> DataFrame:
    """Store the membership of all tags as ``table``, build an audience from it and deliver it to ``target``.

    Returns the audience, (account_id, tag_ids), read back from the target, which
    holds nothing else.  ``fmt`` and ``options`` are those of any data source
    (see ``sinks.deliver``).  The cohort is that of ``cohort_filter``.
    """
    tag_all_rules(spark, base_dir, table=table)
    audience = build_audience(spark.table(table), include, exclude, cohort_filter(spark, base_dir))
    return deliver(audience, fmt, target or stable_run_dir(spark, "audience_delivery", base_dir, fmt), options)
