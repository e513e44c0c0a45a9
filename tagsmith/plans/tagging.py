"""Account tagging jobs: score accounts under stored rules and select them.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the tables as
``<name>.parquet``, plus keyword parameters.  A rule is read from
``tag_rules`` by tag id; its terms name the activity logs to read, its window
limits the days that count, and its selector picks the accounts.

The scoring plan (see ``tagsmith.operators.scoring``): the window reaches the
Parquet scan as a text range on ``dt``; activity joins a broadcast table of
per-(term, day) weights; partial aggregation per account runs before the one
shuffle; a cohort cuts the activity before that; selection is a
per-partition top-k, or a distributed numbered sort for large selections.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.operators.activity import active_days as distinct_active_days
from tagsmith.operators.activity import activity_in_window, activity_union, log_in_window
from tagsmith.operators.cohorts import city_age_predicate, cohort_ids
from tagsmith.operators.documents import scan_profile_documents
from tagsmith.operators.rules import rule_check as check_rules
from tagsmith.operators.rules import rule_terms as expand_rules
from tagsmith.operators.rules import TERM_COLUMNS, TERM_SCHEMA, terms_of_tag
from tagsmith.operators.scoring import (
    restrict_to_cohort,
    score_accounts,
    score_sum,
    sum_scores,
    term_day_count,
    term_day_weights,
    weighted_activity,
)
from tagsmith.operators.selection import (
    score_quantiles,
    select_by_selector,
    select_per_tag,
)
from tagsmith.operators.selection import select_percent_approx as approx_percent
from tagsmith.plans.counts import counted_activity
from tagsmith.plans.documents import typed_documents
from tagsmith.session import materialize, stable_run_dir
from tagsmith.sinks.files import write_version
from tagsmith.sources.tables import TableSet, read_table

# Cohort used by the cohort tagging jobs: city, and age bounds.
COHORT_CITY = "云溪"
COHORT_AGE_LOW, COHORT_AGE_HIGH = 30, 60


class TagInputs:
    """The rule of one tag and the activity it reads, as lazy DataFrames."""

    def __init__(self, spark: SparkSession, base_dir: str | None, tag_id: int, rules: DataFrame | None = None):
        self.tables = TableSet(spark, base_dir, {"tag_rules": rules} if rules is not None else None)
        rules = self.tables["tag_rules"]
        self.terms_rows = terms_of_tag(rules, tag_id)
        # The validated terms themselves, so scoring uses exactly what was checked.
        self.terms = spark.createDataFrame([tuple(r[c] for c in TERM_COLUMNS) for r in self.terms_rows],
                                           TERM_SCHEMA)
        self.kind = self.terms_rows[0]["kind"]
        self.arg = self.terms_rows[0]["arg"]
        self.begin: _dt.date = min(r["begin_day"] for r in self.terms_rows)
        self.end: _dt.date = max(r["end_day"] for r in self.terms_rows)
        self.logs = {n: self.tables[n] for n in sorted({r["table_name"] for r in self.terms_rows})}
        # Days stay text here: they are matched with the days that have a weight.
        self.activity = activity_union(self.logs, self.begin, self.end, parsed=False)


def _table_cohort(tables: TableSet) -> DataFrame:
    return cohort_ids(tables["account_profiles"],
                      city_age_predicate(COHORT_CITY, COHORT_AGE_LOW, COHORT_AGE_HIGH, low_inclusive=False))


def _document_cohort(tables: TableSet) -> DataFrame:
    typed, _ = scan_profile_documents(typed_documents(tables.spark, tables))
    return cohort_ids(typed, city_age_predicate(COHORT_CITY, COHORT_AGE_LOW, COHORT_AGE_HIGH, low_inclusive=True))


def tag_scores(spark: SparkSession, base_dir: str | None, tag_id: int = 1001, distinct_days: bool = False,
               add_base: bool = True, cohort: str | None = None,
               rules: DataFrame | None = None) -> tuple[DataFrame, TagInputs]:
    """(account_id, weight) of every account scoring under the tag's rule.

    ``cohort``: None, ``"table"`` (profile cohort) or ``"document"`` (document-index cohort).
    ``rules``: the rules table from elsewhere (a catalog table, a JDBC read);
    by default ``tag_rules`` of ``base_dir``.  With ``base_dir=None`` every
    table is read from the session catalog by name.
    """
    inputs = TagInputs(spark, base_dir, tag_id, rules)
    activity = inputs.activity
    if cohort == "table":
        activity = restrict_to_cohort(activity, _table_cohort(inputs.tables))
    elif cohort == "document":
        activity = restrict_to_cohort(activity, _document_cohort(inputs.tables))
    scores = score_accounts(activity, term_day_weights(inputs.terms, add_base), keys=(),
                            distinct_days=distinct_days, term_day_rows=term_day_count(inputs.terms_rows))
    return scores, inputs


def tag_accounts(spark: SparkSession, base_dir: str | None, tag_id: int = 1001, distinct_days: bool = False,
                 add_base: bool = True, cohort: str | None = None, rules: DataFrame | None = None) -> DataFrame:
    """Score under the tag's rule and apply its selector: (account_id, weight, position)."""
    scores, inputs = tag_scores(spark, base_dir, tag_id, distinct_days, add_base, cohort, rules)
    return select_by_selector(scores, inputs.kind, inputs.arg).select("account_id", "weight", "position")


def tag_all_accounts(spark: SparkSession, base_dir: str, tag_id: int = 1001) -> DataFrame:
    """Tag from all accounts, every event counting."""
    return tag_accounts(spark, base_dir, tag_id)


def tag_cohort(spark: SparkSession, base_dir: str, tag_id: int = 1001) -> DataFrame:
    """Tag within the profile cohort, each active day counting once per term."""
    return tag_accounts(spark, base_dir, tag_id, distinct_days=True, cohort="table")


def tag_cohort_pure_decay(spark: SparkSession, base_dir: str, tag_id: int = 1001) -> DataFrame:
    """As ``tag_cohort``, each day contributing only its decayed weight (no added base)."""
    return tag_accounts(spark, base_dir, tag_id, distinct_days=True, add_base=False, cohort="table")


def tag_doc_cohort(spark: SparkSession, base_dir: str, tag_id: int = 1001) -> DataFrame:
    """Tag within the cohort read from the profile document index, active days counting once."""
    return tag_accounts(spark, base_dir, tag_id, distinct_days=True, cohort="document")


def select_percent(spark: SparkSession, base_dir: str, tag_id: int = 1002) -> DataFrame:
    """The stored percentage of highest scorers (exact count ceil(S * P / 100))."""
    return tag_accounts(spark, base_dir, tag_id)


def select_max(spark: SparkSession, base_dir: str, tag_id: int = 1003) -> DataFrame:
    """The N highest scorers under a ``max,N`` selector."""
    return tag_accounts(spark, base_dir, tag_id)


def select_min(spark: SparkSession, base_dir: str, tag_id: int = 1004) -> DataFrame:
    """The N lowest scorers among accounts with counted activity (``min,N``)."""
    return tag_accounts(spark, base_dir, tag_id)


def tag_scores_all(spark: SparkSession, base_dir: str, tag_id: int = 1001) -> DataFrame:
    """Total score of every active account before selection: (account_id, weight)."""
    scores, _ = tag_scores(spark, base_dir, tag_id)
    return scores


def decay_score(spark: SparkSession, base_dir: str, tag_id: int = 1001) -> DataFrame:
    """Per-term scores: (position, table_name, account_id, weight)."""
    inputs = TagInputs(spark, base_dir, tag_id)
    weighted = weighted_activity(inputs.activity, term_day_weights(inputs.terms),
                                 term_day_rows=term_day_count(inputs.terms_rows))
    return sum_scores(weighted, ("position", "table_name")).select(
        F.col("position").cast("int"), "table_name", "account_id", "weight")


def active_days(spark: SparkSession, base_dir: str, tag_id: int = 1001) -> DataFrame:
    """Distinct (table_name, account_id, day) of the rule's logs within its window."""
    inputs = TagInputs(spark, base_dir, tag_id)
    return distinct_active_days(activity_union(inputs.logs, inputs.begin, inputs.end))


def activity_window(spark: SparkSession, base_dir: str, begin: str = "20240601",
                    end: str = "20240630", table: str = "browse_log") -> DataFrame:
    """Rows of one log in ``[begin, end]`` with the day parsed: (account_id, day, ingest_ts)."""
    b, e = (_dt.datetime.strptime(x, "%Y%m%d").date() for x in (begin, end))
    rows = activity_in_window(read_table(spark, base_dir, table), table, b, e, extra=("ingest_ts",))
    return rows.select("account_id", "day", "ingest_ts")


def recent_activity(spark: SparkSession, base_dir: str, begin: str = "20240601", end: str = "20240630",
                    table: str = "browse_log") -> DataFrame:
    """Rows of one log in ``[begin, end]``, newest day first (then newest arrival first).

    A global sort: Spark range-partitions by day, so the order is produced
    by all tasks together.
    """
    b, e = (_dt.datetime.strptime(x, "%Y%m%d").date() for x in (begin, end))
    log = read_table(spark, base_dir, table)
    extra = [c for c in log.columns if c not in ("account_id",)]
    rows = activity_in_window(log, table, b, e, extra=extra).drop("table_name")
    return rows.orderBy(F.col("day").desc(), F.col("ingest_ts").desc(), F.col("account_id").asc())


def rule_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored rule with whether it can run and why not: (tag_id, valid, reason)."""
    return check_rules(read_table(spark, base_dir, "tag_rules"))


def rule_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid rule expanded to one typed row per term."""
    return expand_rules(read_table(spark, base_dir, "tag_rules"))


def select_percent_approx(spark: SparkSession, base_dir: str, tag_id: int = 1002,
                          accuracy: int = 10_000) -> DataFrame:
    """Roughly the stored top percentage, from a quantile sketch instead of a full sort."""
    scores, inputs = tag_scores(spark, base_dir, tag_id)
    if inputs.kind != "percent":
        raise ValueError(f"tag {tag_id} has selector {inputs.kind}, not percent")
    return approx_percent(scores, inputs.arg, accuracy)


def score_quantiles_approx(spark: SparkSession, base_dir: str, tag_id: int = 1001,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of the tag's scores: (q, weight) for q = 0.1 ... 1.0."""
    scores, _ = tag_scores(spark, base_dir, tag_id)
    return score_quantiles(scores, [i / 10 for i in range(1, 11)], accuracy)


def _daily_history(spark: SparkSession, base_dir: str, tag_id: int) -> tuple[DataFrame, TagInputs]:
    """Daily history of one tag and the tag's inputs."""
    inputs = TagInputs(spark, base_dir, tag_id)
    activity = counted_activity(spark, inputs.tables, inputs.logs, inputs.begin, inputs.end)
    weighted = weighted_activity(activity, term_day_weights(inputs.terms, history=True),
                                 term_day_rows=term_day_count(inputs.terms_rows, history=True))
    scores = sum_scores(weighted, ("as_of",)).withColumnRenamed("as_of", "tag_id")
    # One selector row per as_of day (the window's length).
    days = scores.sparkSession.createDataFrame(
        [(d, inputs.kind, inputs.arg) for d in _window_days(inputs.begin, inputs.end)],
        "tag_id date, kind string, arg long")
    ranked = select_per_tag(scores, days).withColumnRenamed("tag_id", "as_of")
    return ranked.select("as_of", "account_id", "weight", F.col("position").cast("int")), inputs


def tag_daily_history(spark: SparkSession, base_dir: str, tag_id: int = 1001) -> DataFrame:
    """The tag recomputed as of every day D of its window (window [begin, D], end D).

    One pass: the per-day weight table gains an ``as_of`` column (window days
    squared, per term), activity joins it once, and each day's selection is
    ``select_per_tag`` with the day as the tag: for a fixed N up to the
    group-limit threshold Spark applies the limit inside each task before the
    shuffle; larger selections use the distributed numbered sort.
    """
    history, _ = _daily_history(spark, base_dir, tag_id)
    return history


def tag_daily_changes(spark: SparkSession, base_dir: str, tag_id: int = 1001) -> DataFrame:
    """Accounts entering and leaving the tag's selection from one day of its window to the next.

    From ``tag_daily_history``: for each day D after the first, ``entered``
    for accounts selected on D but not on D - 1, ``left`` for the reverse.
    One full outer join of the history with itself shifted by a day, on
    (day, account).  Columns: as_of, account_id, change, weight (the weight on
    D, or on D - 1 for accounts that left).
    """
    ranked, inputs = _daily_history(spark, base_dir, tag_id)
    # Window days x selection size rows: small, and read twice by the self-join.
    history = materialize(ranked.select("as_of", "account_id", "weight"))
    first_day, last_day = inputs.begin, inputs.end
    today = history.select("as_of", "account_id", F.col("weight").alias("_now"))
    before = history.select(F.date_add("as_of", 1).alias("as_of"), "account_id", F.col("weight").alias("_prev"))
    pairs = today.join(before, ["as_of", "account_id"], "full_outer").where(
        (F.col("as_of") > F.lit(first_day)) & (F.col("as_of") <= F.lit(last_day)))
    return pairs.where(F.col("_now").isNull() | F.col("_prev").isNull()).select(
        "as_of", "account_id",
        F.when(F.col("_prev").isNull(), F.lit("entered")).otherwise(F.lit("left")).alias("change"),
        F.coalesce("_now", "_prev").alias("weight"))


def tag_score_drift(spark: SparkSession, base_dir: str, tag_id: int = 1001) -> DataFrame:
    """Each account's score in the rule's window against the window of the same length just before it.

    Both windows' per-(term, day) weights go into one table (the days do not
    overlap, so an activity matches at most one window per term), the logs
    are read once over both windows, and one aggregation sums each window
    with exact decimals.  Every event counts, base weight added.  Columns:
    account_id, weight (null when inactive in the window), previous_weight
    (likewise), change (weight minus previous weight, missing as 0), all
    rounded to 6 places.
    """
    inputs = TagInputs(spark, base_dir, tag_id)
    length = _dt.timedelta(days=(inputs.end - inputs.begin).days + 1)
    previous_rows = [{**r, "begin_day": r["begin_day"] - length, "end_day": r["end_day"] - length}
                     for r in inputs.terms_rows]
    previous = spark.createDataFrame([tuple(r[c] for c in TERM_COLUMNS) for r in previous_rows], TERM_SCHEMA)
    weights = (term_day_weights(inputs.terms).withColumn("_current", F.lit(True))
               .unionByName(term_day_weights(previous).withColumn("_current", F.lit(False))))
    activity = activity_union(inputs.logs, inputs.begin - length, inputs.end, parsed=False)
    known = term_day_count(inputs.terms_rows) * 2
    weighted = weighted_activity(activity, weights, term_day_rows=known)
    current = score_sum(F.when(F.col("_current"), F.col("contrib")))
    before = score_sum(F.when(~F.col("_current"), F.col("contrib")))
    sums = weighted.groupBy("account_id").agg(current.alias("_w"), before.alias("_p"))
    return sums.select(
        "account_id", F.col("_w").alias("weight"), F.col("_p").alias("previous_weight"),
        F.round(F.coalesce("_w", F.lit(0.0)) - F.coalesce("_p", F.lit(0.0)), 6).alias("change"))


def _window_days(begin: _dt.date, end: _dt.date) -> list[_dt.date]:
    return [begin + _dt.timedelta(days=i) for i in range((end - begin).days + 1)]


def tag_all_rules(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  table: str = "tag_membership") -> DataFrame:
    """Run every valid rule with its own terms, window and selector; store tag membership.

    The current membership can be read by name, as ``table``.

    Invalid rules go, with their reason, to ``<out>/rejected``.  Membership is
    written to ``<out>/membership`` partitioned by tag, as a new version of
    that table (read the current one with ``sinks.read_latest``): every tag's
    earlier rows are replaced, including a tag that now selects nobody, a
    rerun leaves the same current table, and nothing is deleted.  All tags are scored in
    one pass over the stored daily activity counts, which log files that arrived
    since the last run are merged into first; fixed-size selections use an in-task group limit,
    percentages one distributed numbered sort.
    """
    tables = TableSet(spark, base_dir)
    rules = tables["tag_rules"]
    out = out_dir or stable_run_dir(spark, "tag_all_rules", base_dir)
    checked = check_rules(rules)
    write_version(checked.where(~F.col("valid")).select("tag_id", "reason"), f"{out}/rejected")
    terms = expand_rules(rules)
    # One row: the span of all windows, the logs the rules name and the size
    # of the per-(term, day) weight table.
    span = terms.agg(F.min("begin_day").alias("b"), F.max("end_day").alias("e"),
                     F.collect_set("table_name").alias("t"),
                     F.sum(F.greatest(F.datediff("end_day", "begin_day") + 1, F.lit(0))).alias("n")).first()
    schema = "tag_id int, account_id string, weight double, position int"
    if span["b"] is None:
        # No rule can run: the current membership becomes empty.
        return write_version(spark.createDataFrame([], schema), f"{out}/membership", ("tag_id",), table).select(
            "tag_id", "account_id", "weight", "position")
    activity = counted_activity(spark, tables, span["t"], span["b"], span["e"])
    # Scores feed several selection passes; materialise them once instead of
    # re-reading every log per pass.
    scores = materialize(score_accounts(activity, term_day_weights(terms), keys=("tag_id",),
                                        term_day_rows=span["n"]))
    selectors = terms.select("tag_id", "kind", "arg").distinct()
    members = select_per_tag(scores, selectors)
    stored = write_version(members, f"{out}/membership", ("tag_id",), table)
    return stored.select(F.col("tag_id").cast("int"), "account_id", "weight", F.col("position").cast("int"))


def tag_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts shared by each pair of tags in the stored membership: (tag_a, tag_b, shared, members_a, members_b).

    Accounts with the same set of tags are counted together first, so pairs
    are formed once for each set that occurs, not for each account.
    """
    members = tag_all_rules(spark, base_dir).select("tag_id", "account_id")  # an account is in a tag once
    sizes = members.groupBy("tag_id").agg(F.count(F.lit(1)).alias("members"))
    sets = (members.groupBy("account_id").agg(F.sort_array(F.collect_list("tag_id")).alias("tags"))
            .groupBy("tags").agg(F.count(F.lit(1)).alias("accounts")))
    pairs = (sets.select("accounts", "tags", F.explode("tags").alias("tag_a"))
             .select("accounts", "tag_a", F.explode(F.filter("tags", lambda t: t > F.col("tag_a"))).alias("tag_b"))
             .groupBy("tag_a", "tag_b").agg(F.sum("accounts").alias("shared")))
    return (pairs.join(sizes.select(F.col("tag_id").alias("tag_a"), F.col("members").alias("members_a")), "tag_a")
            .join(sizes.select(F.col("tag_id").alias("tag_b"), F.col("members").alias("members_b")), "tag_b")
            .select("tag_a", "tag_b", "shared", "members_a", "members_b"))


@dataclass(frozen=True)
class ActivityLog:
    """An activity table with the names of its account and day columns; days may be text, integers, dates or timestamps."""

    table: str
    account_column: str = "account_id"
    day_column: str = "dt"


@dataclass(frozen=True)
class Term:
    """What one activity of a log counts: its weight, and how it decays every ``period`` days."""

    log: str
    weight: float
    ratio: float
    period: int


TRADING_LOGS = (ActivityLog("trade_log", day_column="trade_day"), ActivityLog("browse_log"), ActivityLog("pay_log"))
TRADING_TERMS = (Term("trade_log", 3.0, 0.8, 5), Term("browse_log", 1.0, 0.75, 2), Term("pay_log", 4.0, 0.9, 3))


def tag_any_logs(spark: SparkSession, base_dir: str, terms: Sequence[Term] = TRADING_TERMS,
                 logs: Sequence[ActivityLog] = TRADING_LOGS, begin: str = "20240601", end: str = "20240630",
                 kind: str = "top", arg: int = 100) -> DataFrame:
    """Select accounts under a rule over any logs: (account_id, weight, position).

    Every row in the window counts, repeated ones too.  Fails if a term names a
    log that is not among ``logs``.
    """
    known = {log.table: log for log in logs}
    unknown = sorted({t.log for t in terms} - known.keys())
    if unknown:
        raise ValueError(f"unknown activity logs: {', '.join(unknown)}")
    first, last = (_dt.datetime.strptime(x, "%Y%m%d").date() for x in (begin, end))
    rows = [(0, i, t.log, t.log, float(t.weight), float(t.ratio), t.period, kind, arg, first, last)
            for i, t in enumerate(terms, 1)]
    activity = None
    for name in sorted({t.log for t in terms}):
        part = log_in_window(read_table(spark, base_dir, name), name, first, last, known[name].account_column,
                             known[name].day_column)
        activity = part if activity is None else activity.unionByName(part)
    scores = score_accounts(activity, term_day_weights(spark.createDataFrame(rows, TERM_SCHEMA)), keys=(),
                            term_day_rows=len(rows) * max(0, (last - first).days + 1))
    return select_by_selector(scores, kind, arg).select("account_id", "weight", F.col("position").cast("int"))


# Expected-result SQL (DuckDB, tables registered as views by name) for rule 1001.
RULE_1001_SCORES_SQL = """
WITH terms(position, table_name, w, r, p) AS (
  VALUES (1, 'browse_log', 1.0, 0.75, 2), (2, 'shop_log', 2.0, 0.85, 1), (3, 'pay_log', 4.0, 0.9, 3)
), acts AS (
  SELECT 'browse_log' AS table_name, account_id, dt FROM browse_log
  UNION ALL SELECT 'shop_log', account_id, dt FROM shop_log
  UNION ALL SELECT 'pay_log', account_id, dt FROM pay_log
), days AS (
  SELECT table_name, account_id, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day
  FROM acts WHERE regexp_full_match(dt, '[0-9]{8}')
), counted AS (
  SELECT * FROM days WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
), weighted AS (
  SELECT position, table_name, account_id, date_diff('day', day, DATE '2024-06-30') AS age, w, r, p
  FROM counted JOIN terms USING (table_name)
), contributions AS (
  SELECT position, table_name, account_id,
         CASE WHEN age > 1 THEN w + w * pow(r, ceil((age - 1) / p)) ELSE w END AS c
  FROM weighted
), scores AS (
  SELECT account_id, round(sum(c), 6) AS weight FROM contributions GROUP BY account_id
)
"""

TAG_SCORES_ALL_SQL = RULE_1001_SCORES_SQL + "SELECT account_id, weight FROM scores"

TAG_ALL_ACCOUNTS_SQL = RULE_1001_SCORES_SQL + """
SELECT account_id, weight, CAST(row_number() OVER (ORDER BY weight DESC, account_id) AS INTEGER) AS position
FROM scores ORDER BY weight DESC, account_id LIMIT 100
"""

SELECT_MAX_SQL = RULE_1001_SCORES_SQL + """
SELECT account_id, weight, CAST(row_number() OVER (ORDER BY weight DESC, account_id) AS INTEGER) AS position
FROM scores ORDER BY weight DESC, account_id LIMIT 50
"""

SELECT_MIN_SQL = RULE_1001_SCORES_SQL + """
SELECT account_id, weight, CAST(row_number() OVER (ORDER BY weight ASC, account_id) AS INTEGER) AS position
FROM scores ORDER BY weight ASC, account_id LIMIT 50
"""

SELECT_PERCENT_SQL = RULE_1001_SCORES_SQL + """
, numbered AS (
  SELECT account_id, weight, CAST(row_number() OVER (ORDER BY weight DESC, account_id) AS INTEGER) AS position
  FROM scores
)
SELECT * FROM numbered WHERE position <= (SELECT (count(*) * 5 + 99) // 100 FROM scores)
"""

DECAY_SCORE_SQL = RULE_1001_SCORES_SQL + """
SELECT CAST(position AS INTEGER) AS position, table_name, account_id, round(sum(c), 6) AS weight
FROM contributions GROUP BY position, table_name, account_id
"""

ACTIVE_DAYS_SQL = RULE_1001_SCORES_SQL + "SELECT DISTINCT table_name, account_id, day FROM counted"

ACTIVITY_WINDOW_SQL = """
SELECT account_id, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day, ingest_ts
FROM browse_log
WHERE regexp_full_match(dt, '[0-9]{8}')
  AND CAST(try_strptime(dt, '%Y%m%d') AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
"""

_COHORT_DAYS_SQL = """
WITH terms(table_name, w, r, p) AS (
  VALUES ('browse_log', 1.0, 0.75, 2), ('shop_log', 2.0, 0.85, 1), ('pay_log', 4.0, 0.9, 3)
), acts AS (
  SELECT 'browse_log' AS table_name, account_id, dt FROM browse_log
  UNION ALL SELECT 'shop_log', account_id, dt FROM shop_log
  UNION ALL SELECT 'pay_log', account_id, dt FROM pay_log
), days AS (
  SELECT DISTINCT table_name, account_id, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day
  FROM acts WHERE regexp_full_match(dt, '[0-9]{8}')
), cohort AS (
  SELECT DISTINCT account_id FROM account_profiles WHERE city = '云溪' AND age > 30 AND age <= 60
), weighted AS (
  SELECT account_id, date_diff('day', day, DATE '2024-06-30') AS age, w, r, p
  FROM days JOIN terms USING (table_name)
  WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
    AND account_id IN (SELECT account_id FROM cohort)
)
"""

TAG_COHORT_SQL = _COHORT_DAYS_SQL + """
, scores AS (
  SELECT account_id, round(sum(CASE WHEN age > 1 THEN w + w * pow(r, ceil((age - 1) / p)) ELSE w END), 6) AS weight
  FROM weighted GROUP BY account_id
)
SELECT account_id, weight, CAST(row_number() OVER (ORDER BY weight DESC, account_id) AS INTEGER) AS position
FROM scores ORDER BY weight DESC, account_id LIMIT 100
"""

TAG_COHORT_PURE_DECAY_SQL = _COHORT_DAYS_SQL + """
, scores AS (
  SELECT account_id, round(sum(w * pow(r, CASE WHEN age > 1 THEN ceil((age - 1) / p) ELSE 0 END)), 6) AS weight
  FROM weighted GROUP BY account_id
)
SELECT account_id, weight, CAST(row_number() OVER (ORDER BY weight DESC, account_id) AS INTEGER) AS position
FROM scores ORDER BY weight DESC, account_id LIMIT 100
"""

TAG_DAILY_HISTORY_SQL = """
WITH terms(table_name, w, r, p) AS (
  VALUES ('browse_log', 1.0, 0.75, 2), ('shop_log', 2.0, 0.85, 1), ('pay_log', 4.0, 0.9, 3)
), acts AS (
  SELECT 'browse_log' AS table_name, account_id, dt FROM browse_log
  UNION ALL SELECT 'shop_log', account_id, dt FROM shop_log
  UNION ALL SELECT 'pay_log', account_id, dt FROM pay_log
), days AS (
  SELECT table_name, account_id, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day
  FROM acts WHERE regexp_full_match(dt, '[0-9]{8}')
), as_of AS (
  SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2024-06-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)
), weighted AS (
  SELECT as_of, account_id, date_diff('day', day, as_of) AS age, w, r, p
  FROM days JOIN terms USING (table_name) JOIN as_of ON day BETWEEN DATE '2024-06-01' AND as_of
), scores AS (
  SELECT as_of, account_id,
         round(sum(CASE WHEN age > 1 THEN w + w * pow(r, ceil((age - 1) / p)) ELSE w END), 6) AS weight
  FROM weighted GROUP BY as_of, account_id
), numbered AS (
  SELECT as_of, account_id, weight,
         CAST(row_number() OVER (PARTITION BY as_of ORDER BY weight DESC, account_id) AS INTEGER) AS position
  FROM scores
)
SELECT * FROM numbered WHERE position <= 100
"""

# Accounts of the document-index cohort: valid JSON objects, city equal, 30 <= age <= 60
# (integer or integer text), account_id as text.
DOCUMENT_COHORT_SQL = """
SELECT DISTINCT account_id FROM (
  SELECT CASE WHEN json_type(source, '$.account_id') <> 'NULL' THEN source->>'$.account_id' END AS account_id,
         CASE WHEN json_type(source, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(source->>'$.age' AS INTEGER)
              WHEN json_type(source, '$.age') = 'VARCHAR' AND regexp_full_match(source->>'$.age', '[+-]?[0-9]+')
              THEN TRY_CAST(source->>'$.age' AS INTEGER) END AS age,
         CASE WHEN json_type(source, '$.city') = 'VARCHAR' THEN source->>'$.city' END AS city
  FROM profile_docs
  WHERE json_valid(source) AND json_type(source) = 'OBJECT'
) d
WHERE city = '云溪' AND age BETWEEN 30 AND 60 AND account_id IS NOT NULL AND account_id <> ''
"""

TAG_DOC_COHORT_SQL = TAG_COHORT_SQL.replace(
    "SELECT DISTINCT account_id FROM account_profiles WHERE city = '云溪' AND age > 30 AND age <= 60",
    DOCUMENT_COHORT_SQL)

TAG_DAILY_CHANGES_SQL = "WITH h AS (" + TAG_DAILY_HISTORY_SQL + """)
SELECT coalesce(t.as_of, CAST(p.as_of + INTERVAL 1 DAY AS DATE)) AS as_of,
       coalesce(t.account_id, p.account_id) AS account_id,
       CASE WHEN p.account_id IS NULL THEN 'entered' ELSE 'left' END AS change,
       coalesce(t.weight, p.weight) AS weight
FROM h t FULL OUTER JOIN h p ON t.as_of = CAST(p.as_of + INTERVAL 1 DAY AS DATE) AND t.account_id = p.account_id
WHERE (t.account_id IS NULL OR p.account_id IS NULL)
  AND coalesce(t.as_of, CAST(p.as_of + INTERVAL 1 DAY AS DATE)) BETWEEN DATE '2024-06-02' AND DATE '2024-06-30'
"""

TAG_SCORE_DRIFT_SQL = """
WITH terms(table_name, w, r, p) AS (
  VALUES ('browse_log', 1.0, 0.75, 2), ('shop_log', 2.0, 0.85, 1), ('pay_log', 4.0, 0.9, 3)
), windows(cur, b, e) AS (
  VALUES (TRUE, DATE '2024-06-01', DATE '2024-06-30'), (FALSE, DATE '2024-05-02', DATE '2024-05-31')
), acts AS (
  SELECT 'browse_log' AS table_name, account_id, dt FROM browse_log
  UNION ALL SELECT 'shop_log', account_id, dt FROM shop_log
  UNION ALL SELECT 'pay_log', account_id, dt FROM pay_log
), days AS (
  SELECT table_name, account_id, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day
  FROM acts WHERE regexp_full_match(dt, '[0-9]{8}')
), weighted AS (
  SELECT cur, account_id, date_diff('day', day, e) AS age, w, r, p
  FROM days JOIN terms USING (table_name) JOIN windows ON day BETWEEN b AND e
), c AS (
  SELECT cur, account_id, CASE WHEN age > 1 THEN w + w * pow(r, ceil((age - 1) / p)) ELSE w END AS v FROM weighted
), s AS (
  SELECT account_id, round(sum(v) FILTER (WHERE cur), 6) AS weight, round(sum(v) FILTER (WHERE NOT cur), 6) AS previous_weight
  FROM c GROUP BY account_id
)
SELECT account_id, weight, previous_weight, coalesce(weight, 0) - coalesce(previous_weight, 0) AS change FROM s
"""

TAG_ANY_LOGS_SQL = """
WITH activity AS (
  SELECT account_id, trade_day AS day, 3.0::DOUBLE AS w, 0.8::DOUBLE AS r, 5 AS p FROM trade_log
  UNION ALL
  SELECT account_id, CASE WHEN regexp_full_match(dt, '[0-9]{8}') THEN try_strptime(dt, '%Y%m%d')::DATE END, 1.0, 0.75, 2 FROM browse_log
  UNION ALL
  SELECT account_id, CASE WHEN regexp_full_match(dt, '[0-9]{8}') THEN try_strptime(dt, '%Y%m%d')::DATE END, 4.0, 0.9, 3 FROM pay_log
), aged AS (
  SELECT *, date_diff('day', day, DATE '2024-06-30') AS age FROM activity
  WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
), scores AS (
  SELECT account_id, round(sum(CASE WHEN age > 1 THEN w + w * pow(r, ceil((age - 1) / p)) ELSE w END), 6) AS weight
  FROM aged GROUP BY account_id
)
SELECT account_id, weight, row_number() OVER (ORDER BY weight DESC, account_id) AS position
FROM scores QUALIFY position <= 100
"""
