"""Activity logs as one long table of (behaviour table, account, day).

Each log keeps its own schema; only ``account_id``, the day text ``dt`` and
the arrival time are needed downstream.  Window filters are written twice on
purpose: once as a text range on ``dt`` (which Parquet evaluates at the scan
and uses to skip row groups) and once on the strictly parsed date (which
decides).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsmith.functions.dates import day_text_in_range, parse_day


def _day_text(d: _dt.date) -> str:
    return d.strftime("%Y%m%d")


def activity_in_window(log: DataFrame, table_name: str, begin: _dt.date, end: _dt.date,
                       extra: Iterable[str] = (), parsed: bool = True) -> DataFrame:
    """Rows of one log whose day is a real date within ``[begin, end]``.

    Columns: table_name, account_id, day, then ``extra`` columns as stored.
    Without ``parsed``, day stays text, and text within the range that is no
    real date stays too: for callers that match it with known days.
    """
    near = log.where(day_text_in_range(F.col("dt"), _day_text(begin), _day_text(end)))
    day = parse_day("dt") if parsed else F.col("dt")
    rows = near.select(F.lit(table_name).alias("table_name"), "account_id", day.alias("day"), *extra)
    return rows.where(F.col("day").between(F.lit(begin), F.lit(end))) if parsed else rows


def log_in_window(log: DataFrame, table_name: str, begin: _dt.date, end: _dt.date, account_column: str = "account_id",
                  day_column: str = "dt") -> DataFrame:
    """As ``activity_in_window``, for a log whose days are text, integers, dates or timestamps.

    Each type is compared in its own terms first, so the scan can skip row
    groups and partitions.
    """
    stored, kind = F.col(day_column), log.schema[day_column].dataType
    if isinstance(kind, T.StringType):
        day, near = parse_day(stored), day_text_in_range(stored, _day_text(begin), _day_text(end))
    elif isinstance(kind, T.IntegralType):
        day, near = parse_day(stored.cast("string")), stored.between(int(_day_text(begin)), int(_day_text(end)))
    elif isinstance(kind, T.DateType):
        day, near = stored, stored.between(F.lit(begin), F.lit(end))
    elif isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        after = F.lit(end + _dt.timedelta(days=1)).cast(kind)
        day, near = F.to_date(stored), (stored >= F.lit(begin).cast(kind)) & (stored < after)
    else:
        raise ValueError(f"{table_name}.{day_column}: days cannot be read from {kind.simpleString()}")
    return (log.where(near).select(F.lit(table_name).alias("table_name"), F.col(account_column).alias("account_id"),
                                   day.alias("day"))
            .where(F.col("day").between(F.lit(begin), F.lit(end))))


def activity_union(logs: Mapping[str, DataFrame], begin: _dt.date, end: _dt.date,
                   extra: Iterable[str] = (), parsed: bool = True) -> DataFrame:
    """``UNION ALL`` of several logs restricted to one window, tagged by table name."""
    frames = [activity_in_window(df, name, begin, end, extra, parsed) for name, df in logs.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def active_days(activity: DataFrame) -> DataFrame:
    """Distinct (table_name, account_id, day): repeated events on a day count once."""
    return activity.select("table_name", "account_id", "day").distinct()


def split_by_day_quality(log: DataFrame, label_col: str, label: str,
                         keep: Iterable[str] = ("account_id", "ingest_ts")) -> tuple[DataFrame, DataFrame]:
    """Split a raw log into rows with a usable day and rows to quarantine.

    Returns ``(clean, quarantine)``: clean rows carry ``label_col``,
    account_id, day and ``keep`` columns; quarantined rows keep every column
    of the log plus ``label_col`` so they can be repaired and replayed.
    """
    keep = [c for c in keep if c != "account_id"]
    day = parse_day("dt")
    clean = log.select(F.lit(label).alias(label_col), "account_id", day.alias("day"), *keep).where(
        F.col("day").isNotNull())
    quarantine = log.where(day.isNull()).select(F.lit(label).alias(label_col), *log.columns)
    return clean, quarantine
