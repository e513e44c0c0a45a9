"""Formula screening jobs over the position tables (holdings, quotes, asset_balances)."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.operators.screening import (
    ScreenRule,
    formula_screen as run_screen,
    non_numeric_operands,
    parse_screen_rule,
    screen_together,
)
from tagsmith.session import new_run_dir
from tagsmith.sinks.files import write_snapshot
from tagsmith.sources.tables import TableSet, read_table

# The rule parser travels to the tasks, so executors need no copy of this package.
for _module in (__name__, ScreenRule.__module__):
    cloudpickle.register_pickle_by_value(sys.modules[_module])

# Tables a screen rule may name.
SCREEN_TABLES = ("holdings", "quotes", "asset_balances")
# Text columns read as formula operands.
OPERAND_COLUMNS = [("holdings", "share"), ("holdings", "rate"), ("quotes", "hq"), ("asset_balances", "assets")]


def _tables(spark: SparkSession, base_dir: str) -> TableSet:
    return TableSet(spark, base_dir)


def _columns(tables: TableSet) -> dict[str, list[str]]:
    return {t: tables[t].columns for t in SCREEN_TABLES}


def _stored_rules(spark: SparkSession, base_dir: str) -> list:
    """The stored screen rules: a small control table, read to the driver to build plans."""
    return read_table(spark, base_dir, "screen_rules").select("rule_id", "rule").orderBy("rule_id").collect()


def load_screen_rule(spark: SparkSession, base_dir: str, rule_id: int) -> ScreenRule:
    """Read and validate one stored rule; raises when it is missing or cannot run."""
    tables = _tables(spark, base_dir)
    rows = read_table(spark, base_dir, "screen_rules").where(F.col("rule_id") == rule_id).select("rule").collect()
    if not rows:
        raise ValueError(f"screen rule {rule_id} is not in the rules table")
    rule, reason = parse_screen_rule(rule_id, rows[0]["rule"], _columns(tables))
    if rule is None:
        raise ValueError(f"screen rule {rule_id} cannot run: {reason}")
    return rule


def formula_screen(spark: SparkSession, base_dir: str, rule_id: int = 1) -> DataFrame:
    """Keys and formula values (``end``) of joined rows passing stored rule ``rule_id``."""
    rule = load_screen_rule(spark, base_dir, rule_id)
    tables = _tables(spark, base_dir)
    return run_screen({t: tables[t] for t, _ in rule.keys}, rule)


def screen_rule_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """(rule_id, valid, reason) for every stored screen rule, checked where the rules are read."""
    columns = _columns(_tables(spark, base_dir))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reasons = [parse_screen_rule(*rule, columns)[1] for rule in zip(*(batch.column(c).to_pylist() for c in ("rule_id", "rule")))]
            yield pa.RecordBatch.from_arrays([batch.column("rule_id"), pa.array([r is None for r in reasons], pa.bool_()), pa.array(reasons, pa.string())],
                                             names=["rule_id", "valid", "reason"])

    return read_table(spark, base_dir, "screen_rules").select("rule_id", "rule").mapInArrow(check, "rule_id int, valid boolean, reason string")


def screen_all_rules(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every valid stored screen: (rule_id, account_id, end) of passing joined rows.

    Invalid rules are skipped and reported with a reason in ``<out>/rejected``.
    Rules over the same keys share one join of their tables.
    """
    tables = _tables(spark, base_dir)
    write_snapshot(screen_rule_check(spark, base_dir).where(~F.col("valid")).select("rule_id", "reason"),
                   f"{out_dir or new_run_dir(spark, 'screen_all_rules')}/rejected")
    cols = _columns(tables)
    together: dict[frozenset, list[ScreenRule]] = {}
    for r in _stored_rules(spark, base_dir):
        rule, _ = parse_screen_rule(r["rule_id"], r["rule"], cols)
        if rule is not None:
            together.setdefault(frozenset(rule.keys), []).append(rule)
    if not together:
        return spark.createDataFrame([], "rule_id int, account_id string, end double")
    passing = [screen_together({t: tables[t] for t, _ in rules[0].keys}, rules) for rules in together.values()]
    return reduce(DataFrame.unionByName, passing).withColumnRenamed("key", "account_id")


def formula_operand_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operand values that are null or not finite numbers: (table_name, column_name, account_id, raw)."""
    tables = _tables(spark, base_dir)
    return non_numeric_operands({t: tables[t] for t in SCREEN_TABLES}, OPERAND_COLUMNS)


_NUMBER = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), {_NUMBER}) "
            f"AND isfinite(TRY_CAST(trim({col}) AS DOUBLE)) THEN TRY_CAST(trim({col}) AS DOUBLE) END")


FORMULA_SCREEN_SQL = f"""
WITH j AS (
  SELECT h.account_id, {_num('h.share')} AS share, {_num('h.rate')} AS rate,
         {_num('q.hq')} AS hq, {_num('a.assets')} AS assets
  FROM holdings h JOIN quotes q ON h.account_id = q.account_id
  JOIN asset_balances a ON h.account_id = a.account_id
), v AS (
  SELECT account_id, (share * hq + assets * 0.5) / NULLIF(rate, 0) AS "end" FROM j
)
SELECT account_id, "end" FROM v WHERE "end" >= 40
"""

FORMULA_OPERAND_CHECK_SQL = f"""
SELECT 'holdings' AS table_name, 'share' AS column_name, account_id, share AS raw FROM holdings WHERE ({_num('share')}) IS NULL
UNION ALL SELECT 'holdings', 'rate', account_id, rate FROM holdings WHERE ({_num('rate')}) IS NULL
UNION ALL SELECT 'quotes', 'hq', account_id, hq FROM quotes WHERE ({_num('hq')}) IS NULL
UNION ALL SELECT 'asset_balances', 'assets', account_id, assets FROM asset_balances WHERE ({_num('assets')}) IS NULL
"""


# Every valid stored screen, written out by hand: rule id, key tables, formula and test.
_SCREENS = [
    (1, ["h", "q", "a"], "(h_share * q_hq + a_assets * 0.5) / NULLIF(h_rate, 0)", ">= 40"),
    (2, ["h", "q"], "h_share * q_hq", "> 50000"),
    (3, ["a", "h"], "a_assets / NULLIF(h_share, 0)", "< 1"),
    (4, ["h", "q", "a"], "fmod(h_share, 7)", "= 0"),
    (5, ["q", "a"], "a_assets - q_hq * 100", "<= 0"),
    (6, ["h", "a"], "-a_assets", "!= 0"),
    (7, ["h", "q"], "(h_rate + q_hq) * 2", "<> 20"),
]
_SCREEN_TABLES = {"h": ("holdings", ["share", "rate"]), "q": ("quotes", ["hq"]), "a": ("asset_balances", ["assets"])}


def _screen_sql(rule_id: int, keys: list[str], formula: str, test: str) -> str:
    first = keys[0]
    cols = ", ".join(f"{_num(f'{k}.{c}')} AS {k}_{c}" for k in keys for c in _SCREEN_TABLES[k][1])
    joins = " ".join(f"JOIN {_SCREEN_TABLES[k][0]} {k} ON {first}.account_id = {k}.account_id" for k in keys[1:])
    return (f"SELECT {rule_id} AS rule_id, account_id, \"end\" FROM (SELECT account_id, "
            f"({formula}) AS \"end\" FROM (SELECT {first}.account_id, {cols} "
            f"FROM {_SCREEN_TABLES[first][0]} {first} {joins}) j) v WHERE \"end\" {test}")


SCREEN_ALL_RULES_SQL = "\nUNION ALL\n".join(_screen_sql(*r) for r in _SCREENS)
