"""Selecting accounts by score: top N, bottom N, a percentage, per tag.

Order is always weight (descending, or ascending for ``min``) then
``account_id`` ascending as text, and ``position`` numbers the kept rows
from 1.

Two strategies, chosen by the size of the selection:

- small n, ``orderBy().limit(n)``: Spark keeps the best n of each partition
  and merges them in one task (TakeOrderedAndProject), never sorting the whole
  table.  That merge holds up to n rows per partition, so this path is used
  only while n x partitions stays within ``MERGE_ROWS_MAX``;
- otherwise ``number_rows``: a range-partitioned sort whose partitions are
  numbered with exact offsets, so no single task holds the selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.operators.sizing import broadcast_if_small
from tagsmith.session import materialize, shuffle_partitions

# Largest selection merged in a single task.
LOCAL_TOPK_MAX = 100_000
# Most rows the single merging task of a top-k may receive (n per partition).
MERGE_ROWS_MAX = 20_000_000

_ROW_BITS = 33  # monotonically_increasing_id: partition index above bit 33, row index below
_ROW_MASK = (1 << _ROW_BITS) - 1


def score_order(ascending: bool = False) -> list[Column]:
    weight = F.col("weight").asc() if ascending else F.col("weight").desc()
    return [weight, F.col("account_id").asc()]


def percent_count(total: int, percent: int) -> int:
    """ceil(total * percent / 100) in exact integer arithmetic."""
    return -((-total * percent) // 100)


def number_rows(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None,
                name: str = "position") -> DataFrame:
    """Add the exact 1-based position of every row in ``order``.

    The rows are range-partitioned (into ``num_partitions``, or as many as
    adaptive execution finds right, merging neighbouring ranges so order is
    kept) and sorted, tagged with
    ``monotonically_increasing_id`` (partition index in the high bits, row
    index in the low bits), and written so that the per-partition counts
    and the tags come from the same materialisation.  Offsets are a running
    sum over one row per partition, broadcast back.  ``order`` must be a total
    order (end with a unique key) for positions to be repeatable.
    """
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    tagged = materialize(ranged.sortWithinPartitions(*order).withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright("_rid", _ROW_BITS)
    counts = tagged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count.
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), part == F.col("_pid"))
            .withColumn(name, F.col("_off") + F.col("_rid").bitwiseAND(F.lit(_ROW_MASK)) + 1)
            .drop("_rid", "_pid", "_off"))


def local_topk_limit(spark) -> int:
    """Largest n merged in one task, given the session's shuffle partition count."""
    parts = shuffle_partitions(spark)
    return min(LOCAL_TOPK_MAX, max(1, MERGE_ROWS_MAX // max(parts, 1)))


def take_first(scores: DataFrame, n: int, ascending: bool = False) -> DataFrame:
    """The first ``n`` accounts in score order, with ``position`` from 1."""
    order = score_order(ascending)
    if n <= local_topk_limit(scores.sparkSession):
        top = scores.orderBy(*order).limit(n)
        # The window runs over the at most n rows of the limit.
        return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return number_rows(scores, order).where(F.col("position") <= n).withColumn(
        "position", F.col("position").cast("int"))


def select_by_selector(scores: DataFrame, kind: str, arg: int) -> DataFrame:
    """Apply a stored selector to (account_id, weight) scores.

    ``top``/``max``: the ``arg`` highest; ``min``: the ``arg`` lowest (ascending);
    ``percent``/``parcent``: the ceil(S * arg / 100) highest of S scored accounts.
    """
    kind = kind.lower()
    if kind in ("top", "max"):
        return take_first(scores, arg)
    if kind == "min":
        return take_first(scores, arg, ascending=True)
    if kind in ("percent", "parcent"):
        saved = materialize(scores)
        return take_first(saved, percent_count(saved.count(), arg))
    raise ValueError(f"unknown selector kind {kind!r}")


def select_per_tag(scores: DataFrame, selectors: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Apply each tag's own selector to its scores.

    ``scores``: tag_id, account_id, weight.  ``selectors``: tag_id, kind, arg
    (one row per tag; ``kind`` already normalised, ``parcent`` as
    ``percent``).  Tags keeping a fixed N of at most ``GROUP_LIMIT_MAX`` (and
    within the single-task merge bound) use a per-tag row number whose limit
    Spark applies inside each task before the shuffle; percentage and larger
    selections go through one distributed numbered sort
    (``select_per_tag_sorted``).
    """
    # One row per tag: the selectors are control data.
    rows = selectors.select("tag_id", "kind", "arg").collect()
    # The task finishing a tag receives up to N rows from every partition.
    most = min(GROUP_LIMIT_MAX, local_topk_limit(scores.sparkSession))
    small = [r for r in rows if r["kind"] in ("top", "max", "min") and r["arg"] <= most]
    large = [r for r in rows if r not in small]
    parts = []
    if small:
        limit = max(r["arg"] for r in small)
        sel = broadcast_if_small(selectors.where(F.col("tag_id").isin([r["tag_id"] for r in small])),
                                 known_rows=len(small))
        keyed = scores.join(sel, "tag_id").withColumn(
            "_key", F.when(F.col("kind") == "min", F.col("weight")).otherwise(-F.col("weight")))
        w = Window.partitionBy("tag_id").orderBy(F.col("_key").asc(), F.col("account_id").asc())
        ranked = keyed.withColumn("position", F.row_number().over(w)).where(F.col("position") <= limit)
        parts.append(ranked.where(F.col("position") <= F.col("arg"))
                     .select("tag_id", "account_id", "weight", F.col("position").cast("int")))
    if large:
        sel = selectors.where(F.col("tag_id").isin([r["tag_id"] for r in large]))
        keep = broadcast_if_small(sel.select("tag_id"), known_rows=len(large))
        parts.append(select_per_tag_sorted(scores.join(keep, "tag_id"), sel, num_partitions, len(large)))
    if not parts:
        return scores.select("tag_id", "account_id", "weight", F.lit(0).alias("position")).limit(0)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


# Largest fixed N selected with a per-task group limit (Spark's window group-limit threshold).
GROUP_LIMIT_MAX = 1000


def _step(key: Column) -> Column:
    """The narrow step, about a thousandth of its size, that a sort key falls in: never lower for a greater key."""
    size = F.floor(F.signum(key) * F.log1p(F.abs(key)) * 1000)
    return F.when(key.isNull(), F.lit(-(1 << 63))).when(F.isnan(key), F.lit((1 << 63) - 1)).otherwise(size)


def select_per_tag_sorted(scores: DataFrame, selectors: DataFrame, num_partitions: int | None = None,
                          tags: int | None = None) -> DataFrame:
    """Apply each tag's own selector to its scores, all tags in one distributed sort.

    Rows are ordered by (tag, signed weight, account) — the weight negated
    except for ``min`` — and numbered with ``number_rows``; a tag's position
    is its global position minus the tag's first one.  Only rows that can be
    selected are sorted: scores are first counted in narrow steps, and those
    beyond the step in which a tag reaches its limit are left out.  Every lookup
    table here has one row per tag (``tags`` rows when the caller knows the
    count) and is broadcast only within the broadcast bound.
    """
    def small(df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, known_rows=tags)

    sel = small(selectors.select("tag_id", "kind", "arg"))
    signed = scores.join(sel, "tag_id").withColumn(
        "_key", F.when(F.col("kind") == "min", F.col("weight")).otherwise(-F.col("weight")))
    steps = signed.groupBy("tag_id", "kind", "arg", _step(F.col("_key")).alias("_step")).agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("tag_id")
    before = whole.orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    sized = steps.select("*", F.sum("_n").over(whole).alias("_scored"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    limit = F.when(F.col("kind") == "percent", F.expr("(_scored * arg + 99) div 100")).otherwise(F.col("arg"))
    limits = materialize(sized.withColumn("_limit", limit).where("_before < _limit")
                         .groupBy("tag_id").agg(F.max("_limit").alias("_limit"), F.max("_step").alias("_last")))
    near = signed.join(small(limits), "tag_id").where(_step(F.col("_key")) <= F.col("_last")).select(
        "tag_id", "account_id", "weight", "_key", "_limit")
    numbered = number_rows(near, [F.col("tag_id").asc(), F.col("_key").asc(), F.col("account_id").asc()],
                           num_partitions, name="_gpos")
    first = numbered.groupBy("tag_id").agg(F.min("_gpos").alias("_first"))
    return (numbered.join(small(first), "tag_id")
            .withColumn("position", (F.col("_gpos") - F.col("_first") + 1).cast("int"))
            .where(F.col("position") <= F.col("_limit"))
            .select("tag_id", "account_id", "weight", "position"))


def score_quantiles(scores: DataFrame, probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``weight``: one row per probability, (q, weight).

    ``percentile_approx`` keeps a mergeable sketch per partition, so this is
    one aggregation with no shuffle of the scores.  Rank error is at most
    S / accuracy; every value returned is a weight some account has, and
    q = 1.0 gives the largest.
    """
    probs = [float(p) for p in probabilities]
    agg = scores.agg(F.percentile_approx("weight", F.array(*[F.lit(p) for p in probs]), accuracy).alias("w"))
    return agg.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("w").alias("weight"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.weight").alias("weight"))


def select_percent_approx(scores: DataFrame, percent: int, accuracy: int = 10_000) -> DataFrame:
    """Roughly the top ``percent`` of scored accounts, without sorting them all.

    1. one aggregation gives S and an approximate cut-off weight t;
    2. one more counts accounts above t (A) and tied at t (E);
    3. the result is every account above t, plus the first N - A tied
       accounts by id when the cut-off falls inside the tie (an exact
       ``take_first`` over the tie only).
    The rank error is that of the sketch, S / accuracy.  Weights are exact.
    """
    saved = materialize(scores)
    head = saved.agg(F.count(F.lit(1)).alias("s"),
                     F.percentile_approx("weight", F.lit(1.0 - percent / 100.0), accuracy).alias("t")).first()
    total, cut = head["s"], head["t"]
    if not total:
        return saved.select("account_id", "weight").limit(0)
    n = percent_count(total, percent)
    counts = saved.agg(F.sum((F.col("weight") > cut).cast("long")).alias("a"),
                       F.sum((F.col("weight") == cut).cast("long")).alias("e")).first()
    above, tied = counts["a"] or 0, counts["e"] or 0
    need = n - above
    if need <= 0:
        return saved.where(F.col("weight") > cut).select("account_id", "weight")
    if need >= tied:
        return saved.where(F.col("weight") >= cut).select("account_id", "weight")
    ties = take_first(saved.where(F.col("weight") == cut), need).select("account_id", "weight")
    return saved.where(F.col("weight") > cut).select("account_id", "weight").unionByName(ties)
