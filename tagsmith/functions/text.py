"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def trim_blank(text: Column) -> Column:
    """``text`` without leading and trailing white space (not only spaces)."""
    return F.btrim(text, F.lit(WHITE_SPACE))
