"""Tag rules stored as data: validation and expansion into typed terms.

A tag rule row holds

- ``rule``: terms joined by ``;``, each ``table,label,weight,ratio,period``;
- ``result``: a selector ``kind,arg`` (``top``, ``percent``/``parcent``, ``max``
  or ``min``);
- ``begin_time`` and ``end_time``: the inclusive window as ``yyyyMMdd`` text.

Both functions are column expressions over the rules table, so validating or
expanding any number of rules is one Spark job with no driver-side parsing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.functions.dates import parse_day
from tagsmith.functions.numbers import strict_double, strict_int
from tagsmith.functions.text import trim_blank
from tagsmith.sources.tables import ACTIVITY_TABLES

SELECTOR_KINDS = ("top", "percent", "parcent", "max", "min")
PERCENT_KINDS = ("percent", "parcent")


def _nonempty_terms(rule: Column) -> Column:
    """Terms of the rule that are non-empty after trimming, in rule order."""
    return F.filter(F.split(F.coalesce(rule, F.lit("")), ";", -1), lambda t: trim_blank(t) != "")


def _field(parts: Column, i: int) -> Column:
    return trim_blank(F.try_element_at(parts, F.lit(i)))


def _term_problem(term: Column, tables: list[str]) -> Column:
    """Why one term is unusable, or null when it is fine."""
    parts = F.split(term, ",", -1)
    period = strict_int(_field(parts, 5), "int")
    return (
        F.when(F.size(parts) != 5, F.concat(F.lit("term '"), term, F.lit("' does not have five fields")))
        .when(~_field(parts, 1).isin(*tables), F.concat(F.lit("unknown activity table '"), _field(parts, 1), F.lit("'")))
        .when(strict_double(_field(parts, 3)).isNull(), F.concat(F.lit("weight is not a number in '"), term, F.lit("'")))
        .when(strict_double(_field(parts, 4)).isNull(), F.concat(F.lit("ratio is not a number in '"), term, F.lit("'")))
        .when(period.isNull() | (period < 1), F.concat(F.lit("period is not an integer >= 1 in '"), term, F.lit("'")))
    )


def _selector_parts(result: Column) -> tuple[Column, Column, Column]:
    parts = F.split(trim_blank(result), ",", -1)
    kind = F.try_element_at(parts, F.lit(1))
    arg = strict_int(F.try_element_at(parts, F.lit(2)), "bigint")
    return parts, kind, arg


def rule_problem(tables: Iterable[str] = tuple(ACTIVITY_TABLES)) -> Column:
    """Column: the first reason a ``tag_rules`` row cannot run, or null when valid."""
    tables = list(tables)
    terms = _nonempty_terms(F.col("rule"))
    term_problems = F.filter(F.transform(terms, lambda t: _term_problem(t, tables)), lambda p: p.isNotNull())
    parts, kind, arg = _selector_parts(F.col("result"))
    return (
        F.when(F.col("rule").isNull(), F.lit("rule is null"))
        .when(F.size(terms) == 0, F.lit("rule has no terms"))
        .when(F.size(term_problems) > 0, F.try_element_at(term_problems, F.lit(1)))
        .when(F.col("begin_time").isNull() | parse_day(trim_blank(F.col("begin_time"))).isNull(),
              F.lit("begin_time is not a yyyyMMdd date"))
        .when(F.col("end_time").isNull() | parse_day(trim_blank(F.col("end_time"))).isNull(),
              F.lit("end_time is not a yyyyMMdd date"))
        .when(F.col("result").isNull(), F.lit("selector is null"))
        .when(F.size(parts) != 2, F.lit("selector is not kind,arg"))
        .when(~kind.isin(*SELECTOR_KINDS), F.concat(F.lit("unknown selector kind '"), kind, F.lit("'")))
        .when(arg.isNull() | (arg < 1), F.lit("selector argument is not an integer >= 1"))
        .when(kind.isin(*PERCENT_KINDS) & (arg > 100), F.lit("percent selector argument is above 100"))
    )


def rule_check(rules: DataFrame, tables: Iterable[str] = tuple(ACTIVITY_TABLES)) -> DataFrame:
    """One row per rule: ``tag_id``, ``valid`` and the ``reason`` it cannot run (null when valid)."""
    problem = rule_problem(tables)
    return rules.select("tag_id", problem.isNull().alias("valid"), problem.alias("reason"))


def _typed_terms(rule: Column) -> Column:
    """Array of (position, table_name, label, weight, ratio, period), one per non-empty term."""
    def one(term: Column, i: Column) -> Column:
        parts = F.split(term, ",", -1)
        return F.struct(
            (i + 1).cast("int").alias("position"),
            _field(parts, 1).alias("table_name"),
            _field(parts, 2).alias("label"),
            strict_double(_field(parts, 3)).alias("weight"),
            strict_double(_field(parts, 4)).alias("ratio"),
            strict_int(_field(parts, 5), "int").alias("period"),
        )
    return F.transform(_nonempty_terms(rule), one)


def _rule_columns() -> list[Column]:
    """Selector and window of a valid rule: kind (``parcent`` as ``percent``), arg, begin_day, end_day."""
    _, kind, arg = _selector_parts(F.col("result"))
    return [F.when(F.lower(kind) == "parcent", F.lit("percent")).otherwise(F.lower(kind)).alias("kind"),
            arg.alias("arg"),
            parse_day(trim_blank(F.col("begin_time"))).alias("begin_day"),
            parse_day(trim_blank(F.col("end_time"))).alias("end_day")]


TERM_COLUMNS = ["tag_id", "position", "table_name", "label", "weight", "ratio", "period", "kind", "arg",
                "begin_day", "end_day"]
TERM_SCHEMA = ("tag_id int, position int, table_name string, label string, weight double, ratio double, "
               "period int, kind string, arg bigint, begin_day date, end_day date")


def rule_terms(rules: DataFrame, tables: Iterable[str] = tuple(ACTIVITY_TABLES)) -> DataFrame:
    """Expand every valid rule into one typed row per non-empty term.

    Columns: tag_id, position (1-based, rule order), table_name, label,
    weight, ratio, period, kind (``parcent`` written ``percent``), arg,
    begin_day, end_day.
    """
    valid = rules.where(rule_problem(tables).isNull())
    exploded = valid.select("tag_id", F.explode(_typed_terms(F.col("rule"))).alias("t"), *_rule_columns())
    return exploded.select("tag_id", "t.*", "kind", "arg", "begin_day", "end_day").select(*TERM_COLUMNS)


def terms_of_tag(rules: DataFrame, tag_id: int, tables: Iterable[str] = tuple(ACTIVITY_TABLES)) -> list[dict]:
    """The typed terms of one tag, as dicts on the driver; raises when it cannot run.

    A rule is a handful of terms, so bringing one rule's terms to the driver
    is control metadata, not data: it names the tables to read and gives the
    window that Parquet filters on.  Validation and expansion are one job.
    """
    tables = list(tables)
    found = (rules.where(F.col("tag_id") == tag_id)
             .select("tag_id", rule_problem(tables).alias("reason"), _typed_terms(F.col("rule")).alias("terms"),
                     *_rule_columns())
             .collect())
    if not found:
        raise ValueError(f"tag {tag_id} is not in the rules table")
    row = found[0]
    if row["reason"] is not None:
        raise ValueError(f"tag {tag_id} cannot run: {row['reason']}")
    head = {k: row[k] for k in ("tag_id", "kind", "arg", "begin_day", "end_day")}
    return [{**head, **t.asDict()} for t in row["terms"]]
