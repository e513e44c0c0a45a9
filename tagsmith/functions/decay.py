"""Stepwise geometric decay of one activity's weight.

For an activity ``age`` days before the window's end, a term with base
``weight``, decay ``ratio`` and ``period`` (days per step) gives:

    steps = ceil((age - 1) / period)  when age > 1, else 0
    with the base added (the stored rule's behaviour):
        weight + weight * ratio ** steps   when age > 1, else weight
    pure decay:
        weight * ratio ** steps

``steps`` is ``floor((age + period - 2) / period)``: both operands are small
integers, so the double quotient never crosses an integer boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decay_steps(age: Column, period: Column) -> Column:
    """ceil((age - 1) / period) for age > 1, else 0."""
    return F.when(age > 1, F.floor((age + period - 2) / period)).otherwise(F.lit(0)).cast("long")


def decay_weight(age: Column, weight: Column, ratio: Column, period: Column, add_base: bool = True) -> Column:
    """Contribution of one activity (see module docstring)."""
    decayed = weight * F.pow(ratio, decay_steps(age, period))
    if add_base:
        return F.when(age > 1, weight + decayed).otherwise(weight)
    return decayed
