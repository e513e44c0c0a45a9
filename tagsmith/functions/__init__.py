"""Column expressions shared by the operators; all are built-in Spark functions."""

from tagsmith.functions.dates import parse_day, day_text_in_range, days_between
from tagsmith.functions.decay import decay_steps, decay_weight
from tagsmith.functions.numbers import strict_double, is_number_text, strict_int

__all__ = [
    "parse_day",
    "day_text_in_range",
    "days_between",
    "decay_steps",
    "decay_weight",
    "strict_double",
    "is_number_text",
    "strict_int",
]
