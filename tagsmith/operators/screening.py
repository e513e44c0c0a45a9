"""Formula screens: join tables on a key, evaluate a stored formula, keep passing rows.

A screen rule is ``keys;formula;comparator;value``:

- ``keys``: ``table.column`` entries joined by ``、`` (U+3001); every table is
  inner-joined to the first table's key, so repeated keys multiply rows;
- ``formula``: ``+ - * / %``, unary minus, parentheses, numbers and
  ``table.column`` operands;
- ``comparator``: one of ``> >= < <= = != <>``; ``value``: a number.

Operands are text columns read strictly as finite decimals (anything else is
null).  The formula is parsed by Python's own expression parser (the grammar
above is a subset of Python's), every node is checked against that grammar,
and the tree becomes a Spark ``Column``: ``/`` and ``%`` are ``try_divide``
and ``try_mod``, so a zero divisor gives null, and a null result fails the
comparison.  No SQL text is built, so nothing in a rule can reach the SQL
parser, and no session setting is changed.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.functions.numbers import DECIMAL_TEXT, strict_double

KEY_SEPARATOR = "、"
OPERAND = re.compile(r"([A-Za-z_][A-Za-z0-9_]*)\.([A-Za-z_][A-Za-z0-9_]*)")
# The whole formula must be a sequence of these tokens.
FORMULA_TOKEN = re.compile(
    r"\s*(?:[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[-+*/%()])")
COMPARATORS: dict[str, Callable[[Column, Column], Column]] = {
    ">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le,
    "=": operator.eq, "!=": operator.ne, "<>": operator.ne,
}
_KEY_ALIAS = "_screen_key"
_ARITHMETIC: dict[type, Callable[[Column, Column], Column]] = {
    ast.Add: operator.add, ast.Sub: operator.sub, ast.Mult: operator.mul,
    ast.Div: F.try_divide, ast.Mod: F.try_mod,
}
_GRAMMAR_ERROR = "formula uses something other than + - * / %, unary minus, parentheses, numbers and table.column"


def formula_tree(formula: str) -> ast.expr:
    """Parse ``formula`` and check every node against the screen grammar; raises ValueError."""
    try:
        tree = ast.parse(formula.strip(), mode="eval").body
    except SyntaxError as exc:
        raise ValueError(f"formula does not parse: {exc.msg}") from None

    def check(node: ast.AST) -> None:
        if isinstance(node, ast.BinOp) and type(node.op) in _ARITHMETIC:
            check(node.left)
            check(node.right)
        elif isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.USub):
            check(node.operand)
        elif isinstance(node, ast.Constant) and type(node.value) in (int, float):
            pass
        elif not (isinstance(node, ast.Attribute) and isinstance(node.value, ast.Name)):
            raise ValueError(_GRAMMAR_ERROR)

    check(tree)
    return tree


def formula_column(tree: ast.expr, operand: Callable[[str, str], Column]) -> Column:
    """The ``Column`` computing a checked formula tree in doubles; ``operand(table, column)`` gives inputs."""
    if isinstance(tree, ast.BinOp):
        return _ARITHMETIC[type(tree.op)](formula_column(tree.left, operand), formula_column(tree.right, operand))
    if isinstance(tree, ast.UnaryOp):
        return -formula_column(tree.operand, operand)
    if isinstance(tree, ast.Constant):
        return F.lit(float(tree.value))
    return operand(tree.value.id, tree.attr)


@dataclass(frozen=True)
class ScreenRule:
    rule_id: int
    keys: tuple[tuple[str, str], ...]
    formula: str
    comparator: str
    value: float

    @property
    def operands(self) -> list[tuple[str, str]]:
        seen: list[tuple[str, str]] = []
        for m in OPERAND.finditer(self.formula):
            if (m.group(1), m.group(2)) not in seen:
                seen.append((m.group(1), m.group(2)))
        return seen


def _tokens_ok(formula: str) -> bool:
    pos = 0
    text = formula.rstrip()
    while pos < len(text):
        m = FORMULA_TOKEN.match(text, pos)
        if not m:
            return False
        pos = m.end()
    return bool(text.strip())


def parse_screen_rule(rule_id: int, text: str | None,
                      columns: Mapping[str, Sequence[str]]) -> tuple[ScreenRule | None, str | None]:
    """Split and validate one rule against the available ``columns`` per table.

    Returns ``(rule, None)`` when it can run, else ``(None, reason)``.
    """
    if text is None:
        return None, "rule is null"
    parts = text.split(";")
    if len(parts) != 4:
        return None, "rule is not keys;formula;comparator;value"
    key_text, formula, comparator, value = (p.strip() for p in parts)
    keys: list[tuple[str, str]] = []
    for entry in key_text.split(KEY_SEPARATOR):
        m = OPERAND.fullmatch(entry.strip())
        if not m:
            return None, f"key '{entry}' is not table.column"
        keys.append((m.group(1), m.group(2)))
    if not keys:
        return None, "rule has no keys"
    if len({t for t, _ in keys}) != len(keys):
        return None, "a table appears twice among the keys"
    for t, c in keys:
        if t not in columns:
            return None, f"unknown table '{t}'"
        if c not in columns[t]:
            return None, f"unknown column '{t}.{c}'"
    if not _tokens_ok(formula):
        return None, _GRAMMAR_ERROR
    key_tables = {t for t, _ in keys}
    rule = ScreenRule(rule_id, tuple(keys), formula, comparator, 0.0)
    if not rule.operands:
        return None, "formula has no operand"
    for t, c in rule.operands:
        if t not in key_tables:
            return None, f"formula table '{t}' is not among the keys"
        if c not in columns[t]:
            return None, f"unknown column '{t}.{c}'"
    if comparator not in COMPARATORS:
        return None, f"unknown comparator '{comparator}'"
    if not re.fullmatch(DECIMAL_TEXT, value):
        return None, f"value '{value}' is not a number"
    try:
        formula_tree(formula)
    except ValueError as exc:
        return None, str(exc)
    return ScreenRule(rule_id, tuple(keys), formula, comparator, float(value)), None


def operand_frame(table: DataFrame, key: str, operands: Sequence[Sequence[str]]) -> DataFrame:
    """Key and operands, as strict doubles, of one table; ``operands`` has the columns that each rule reads.

    Rows that lack an operand for every rule are dropped before the join: any
    null operand makes a formula null, so such rows could never pass.
    """
    columns = dict.fromkeys(c for own in operands for c in own)
    df = table.select(F.col(key).alias(_KEY_ALIAS), *[strict_double(c).alias(c) for c in columns])
    if not all(operands):
        return df
    complete = [reduce(operator.and_, [F.col(c).isNotNull() for c in own]) for own in operands]
    return df.where(reduce(operator.or_, complete))


def screen_together(tables: Mapping[str, DataFrame], rules: Sequence[ScreenRule]) -> DataFrame:
    """(rule_id, key, end) for every joined row that passes a rule.

    ``rules`` name the same keys, so their tables are joined once, and every
    joined row is tried under all of them.
    """
    keys = rules[0].keys
    frames = [operand_frame(tables[t], key, [[c for o, c in rule.operands if o == t] for rule in rules]).alias(t)
              for t, key in keys]
    first, joined = F.col(f"{keys[0][0]}.{_KEY_ALIAS}"), frames[0]
    for (table, _), frame in zip(keys[1:], frames[1:]):
        joined = joined.join(frame, first == F.col(f"{table}.{_KEY_ALIAS}"), "inner")

    def passing(rule: ScreenRule) -> Column:
        value = formula_column(formula_tree(rule.formula), lambda t, c: F.col(f"{t}.{c}")).cast("double")
        return F.when(COMPARATORS[rule.comparator](value, F.lit(rule.value)),
                      F.struct(F.lit(rule.rule_id).alias("rule_id"), value.alias("end")))

    passed = F.filter(F.array(*map(passing, rules)), lambda r: r.isNotNull())
    return joined.select(first.alias("key"), F.explode(passed).alias("passed")).select("passed.rule_id", "key", "passed.end")


def formula_screen(tables: Mapping[str, DataFrame], rule: ScreenRule) -> DataFrame:
    """Key of the first table and formula value ``end`` for every joined row that passes."""
    return screen_together(tables, [rule]).select(F.col("key").alias(rule.keys[0][1]), "end")


def non_numeric_operands(tables: Mapping[str, DataFrame], operands: Sequence[tuple[str, str]],
                         key: str = "account_id") -> DataFrame:
    """Rows whose operand value is null or not a finite number.

    Columns: table_name, column_name, account_id, raw (the value as stored).
    Each table is scanned once; its operand columns are unpivoted.
    """
    by_table: dict[str, list[str]] = {}
    for t, c in operands:
        by_table.setdefault(t, []).append(c)
    out = None
    for table, cols in by_table.items():
        df = tables[table]
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw"))
                                    for c in cols])).alias("_o")
        bad = (df.select(F.col(key).alias("account_id"), cells)
               .select(F.lit(table).alias("table_name"), "_o.column_name", "account_id", "_o.raw")
               .where(strict_double(F.col("raw")).isNull()))
        out = bad if out is None else out.unionByName(bad)
    return out
