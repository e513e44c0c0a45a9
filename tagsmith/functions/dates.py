"""Day handling for ``yyyyMMdd`` text columns.

A day counts only when it is exactly eight digits naming a real calendar
date; anything else (null, seven digits, dashes, padding, impossible dates)
parses to null and so falls outside every window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EIGHT_DIGITS = r"^[0-9]{8}$"
DAY_FORMAT = "yyyyMMdd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: Column | str) -> Column:
    """``yyyyMMdd`` text to a date, or null when it is not a real date."""
    t = _col(text)
    return F.when(t.rlike(EIGHT_DIGITS), F.try_to_date(t, DAY_FORMAT))


def day_text_in_range(text: Column | str, begin: str, end: str) -> Column:
    """Cheap text range test that Parquet can evaluate at the scan.

    For eight-digit day text the string order equals the date order, so every
    real day of ``[begin, end]`` passes; strict parsing happens afterwards.
    """
    t = _col(text)
    return (t >= F.lit(begin)) & (t <= F.lit(end))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole calendar days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))
