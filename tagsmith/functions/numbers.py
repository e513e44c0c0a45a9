"""Strict parsing of numbers stored as text.

A value is a number when, trimmed of white space, it is a finite decimal:
optional sign, digits with an optional fraction (or a bare fraction), and an
optional exponent.  ``NaN``, ``1,000``, ``--``, ``x`` and empty text are not
numbers; neither is anything that overflows to infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagsmith.functions.text import trim_blank

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
INFINITY = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_double(text: Column | str) -> Column:
    """Trimmed decimal text as a double; null when it is not a finite number."""
    t = trim_blank(_col(text).cast("string"))
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_TEXT) & (F.abs(d) < F.lit(INFINITY)), d)


def is_number_text(text: Column | str) -> Column:
    """True when the text is a finite decimal number (see module docstring)."""
    return strict_double(text).isNotNull()


def strict_int(text: Column | str, type_name: str = "int") -> Column:
    """Trimmed integer text as ``type_name``; null when not an integer or out of range."""
    t = trim_blank(_col(text).cast("string"))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_name))


def wide_sum(value: Column) -> Column:
    """Exact sum of 64-bit integers, as a decimal without fraction; upper and lower halves are summed as plain integers."""
    upper, lower = F.sum(F.shiftright(value, 32)), F.sum(value.bitwiseAND(F.lit(0xFFFFFFFF)))
    return upper.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + lower.cast("decimal(20,0)")
