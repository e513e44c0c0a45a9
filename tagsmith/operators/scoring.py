"""Time-decayed activity scores.

Scoring is a broadcast join, not a per-row computation: the decayed weight of
an activity depends only on its term and its day, so every (term, day) of a
rule's window is weighted once, in a small table derived from the rules
(``term_day_weights``).  Activity rows are joined to it on (table, day) and
summed per account.  The plan is scan → filter → broadcast hash join →
partial aggregate → one shuffle → final aggregate; partial aggregation makes
a hot account cost one row per task before the shuffle.

When each active day counts once (``distinct_days``), (table, account, day)
is deduplicated first, which also shrinks the data before the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagsmith.functions.dates import DAY_FORMAT, days_between
from tagsmith.functions.decay import decay_weight
from tagsmith.operators.activity import active_days
from tagsmith.operators.sizing import MAX_BROADCAST_ROWS, broadcast_if_small
from tagsmith.session import shuffle_partitions

# Contributions are summed as exact decimals, so a total (and its rounding to
# 6 places) does not depend on the order rows meet in: the same for any
# partitioning, batch or stream.
EXACT_SUM_TYPE = "decimal(38,18)"


# The product of these two types is the exact type.
EXACT_WEIGHT_TYPE, EVENTS_TYPE = "decimal(28,18)", "decimal(9,0)"


def exact_total(contrib: Column, events: Column | None = None, exact_contrib: Column | None = None) -> Column:
    """Sum of doubles, each taken ``events`` times, as an exact decimal; null if it does not fit one or nothing is summed.

    ``exact_contrib`` is ``contrib`` as ``EXACT_WEIGHT_TYPE``, where it is known.
    """
    if events is None:
        exact = contrib.try_cast(EXACT_SUM_TYPE)
    else:
        exact = (contrib.try_cast(EXACT_WEIGHT_TYPE) if exact_contrib is None else exact_contrib) * events.try_cast(EVENTS_TYPE)
    return F.when(F.bool_and(exact.isNotNull() | contrib.isNull()), F.try_sum(exact))


def score_sum(contrib: Column, events: Column | None = None, exact_contrib: Column | None = None) -> Column:
    """``exact_total`` rounded to 6 decimals, as a double.

    Sums too large for the exact type (a rule whose ratio grows fast) are taken
    in doubles, so such a rule does not end the run.
    """
    rough = F.sum(contrib if events is None else contrib * events)
    return F.coalesce(F.round(exact_total(contrib, events, exact_contrib), 6).cast("double"), F.round(rough, 6))


def _days(start, stop):
    """Array of the days from ``start`` to ``stop``; empty when start is after stop."""
    days = F.sequence(start, stop, F.expr("INTERVAL 1 DAY"))
    return F.when(start <= stop, days).otherwise(F.array().cast("array<date>"))


def term_day_weights(terms: DataFrame, add_base: bool = True, history: bool = False) -> DataFrame:
    """Weight of one activity of each term on each day of its window.

    ``terms`` has the columns of ``rule_terms``.  Output columns: tag_id,
    position, table_name, [as_of], day, contrib.  With ``history`` the window
    is recomputed as of every day D of it: window ``[begin, D]``, end D.
    A reversed window yields no rows.  Size: terms x window days (x window
    days again for history), all derived from the rules table.
    """
    base = terms.select("tag_id", "position", "table_name", "weight", "ratio", "period", "begin_day", "end_day")
    if history:
        base = base.select("*", F.explode(_days(F.col("begin_day"), F.col("end_day"))).alias("as_of"))
        base = base.select("*", F.explode(_days(F.col("begin_day"), F.col("as_of"))).alias("day"))
        end = F.col("as_of")
        keys = ["tag_id", "position", "table_name", "as_of", "day"]
    else:
        base = base.select("*", F.explode(_days(F.col("begin_day"), F.col("end_day"))).alias("day"))
        end = F.col("end_day")
        keys = ["tag_id", "position", "table_name", "day"]
    age = days_between(end, F.col("day"))
    contrib = decay_weight(age, F.col("weight"), F.col("ratio"), F.col("period").cast("long"), add_base)
    return base.select(*keys, contrib.alias("contrib"))


def term_day_count(terms: list[dict], history: bool = False) -> int:
    """Rows ``term_day_weights`` yields for terms already on the driver (as ``terms_of_tag`` returns)."""
    total = 0
    for t in terms:
        days = max((t["end_day"] - t["begin_day"]).days + 1, 0)
        total += days * (days + 1) // 2 if history else days
    return total


def weighted_activity(activity: DataFrame, term_days: DataFrame, distinct_days: bool = False,
                      term_day_rows: int | None = None) -> DataFrame:
    """Join activity (table_name, account_id, day) to the per-day term weights.

    Activity may be counted: with a column ``events``, a row stands for as many.
    Counted rows are dealt by account before each meets all terms of its day, so
    that few rows move and sums per account need no further shuffle; and the
    weights get a column ``exact``, so that none is converted again for each row.

    ``day`` is a date or ``yyyyMMdd`` text; only real days have a weight, so
    text needs no parsing.  The weights are always broadcast, in pieces of
    about ``MAX_BROADCAST_ROWS`` at most: a longer table (``term_day_rows``
    when known, else counted) costs more passes over the activity, but neither
    larger copies nor a shuffle on days.
    """
    counts = [c for c in activity.columns if c == "events"]
    acts = active_days(activity) if distinct_days else activity.select("table_name", "account_id", "day", *counts)
    if counts and not distinct_days:
        acts = acts.repartition(shuffle_partitions(acts.sparkSession), "account_id")
        term_days = term_days.withColumn("exact", F.col("contrib").try_cast(EXACT_WEIGHT_TYPE))
    if isinstance(acts.schema["day"].dataType, StringType):
        term_days = term_days.withColumn("day", F.date_format("day", DAY_FORMAT))
    rows = term_days.count() if term_day_rows is None else term_day_rows
    pieces = max(1, -(-rows // MAX_BROADCAST_ROWS))
    piece = F.pmod(F.xxhash64(*[c for c in term_days.columns if c not in ("contrib", "exact")]), F.lit(pieces))
    weights = [term_days.where(piece == i) for i in range(pieces)] if pieces > 1 else [term_days]
    return reduce(DataFrame.unionByName, [acts.join(F.broadcast(w), ["table_name", "day"]) for w in weights])


def sum_scores(weighted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum contributions per ``keys`` + account_id, rounded to 6 decimals, as ``weight``."""
    known = [F.col(c) if c in weighted.columns else None for c in ("events", "exact")]
    return weighted.groupBy(*keys, "account_id").agg(score_sum(F.col("contrib"), *known).alias("weight"))


def score_accounts(activity: DataFrame, term_days: DataFrame, keys: Sequence[str] = ("tag_id",),
                   distinct_days: bool = False, term_day_rows: int | None = None) -> DataFrame:
    """Total score per ``keys`` and account; accounts with nothing counted get no row."""
    return sum_scores(weighted_activity(activity, term_days, distinct_days, term_day_rows), keys)


def restrict_to_cohort(activity: DataFrame, cohort: DataFrame) -> DataFrame:
    """Activity of the accounts in ``cohort`` (distinct ``account_id`` rows).

    Applied before days are deduplicated and scores summed, so that only the
    cohort's activity is shuffled.  The cohort is broadcast once its size is
    checked.
    """
    return activity.join(broadcast_if_small(cohort.select("account_id")), "account_id", "left_semi")
