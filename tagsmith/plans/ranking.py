"""Rank-and-band jobs over exam marks: sum per (grade, clas), rank, label, append to a text table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.operators.ranking import band, group_sum, rank_within, stored_banding, top_banding
from tagsmith.session import work_root
from tagsmith.sinks.files import append_to_text_table
from tagsmith.sources.tables import read_table

BANDS_DDL = "grade int, clas int, flag string"
RANKED_BANDS_DDL = "grade int, clas int, total bigint, rank int, flag string"


def _text_table_location(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/text_tables/{name}"


def class_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of math per (grade, clas); -1 counted as stored, nulls ignored."""
    return group_sum(read_table(spark, base_dir, "score_sheet"), ["grade", "clas"], "math", "total")


def rank_bands(spark: SparkSession, base_dir: str, table: str = "rank_band_flags") -> DataFrame:
    """The stored banding job: rank inside each (grade, clas) group and label it.

    As stored, the rank's partition is the whole grouping key, so every rank
    is 1, and the bands (A when rank >= 3, B when rank >= 10 and < 3) give
    every group C.  Rows are appended to the comma-delimited text table
    ``table``; a rerun appends them again.  Returns the rows appended.
    """
    ranked = rank_within(class_totals(spark, base_dir), ["grade", "clas"], "total")
    flags = ranked.select("grade", "clas", band(stored_banding(F.col("rank")), "C").alias("flag"))
    append_to_text_table(spark, flags, table, _text_table_location(spark, table), BANDS_DDL)
    return flags


def rank_bands_within_grade(spark: SparkSession, base_dir: str, table: str = "grade_rank_bands",
                            a_up_to: int = 3, b_up_to: int = 10) -> DataFrame:
    """Rank class totals within each grade (gaps, nulls last) and band them A, B or C.

    The rank's window runs over the aggregated (grade, clas) rows, one
    partition per grade.  Rows are appended to the text table ``table``.
    """
    ranked = rank_within(class_totals(spark, base_dir), ["grade"], "total")
    out = ranked.select("grade", "clas", F.col("total").cast("long").alias("total"),
                        F.col("rank").cast("int").alias("rank"),
                        band(top_banding(F.col("rank"), a_up_to, b_up_to), "C").alias("flag"))
    append_to_text_table(spark, out, table, _text_table_location(spark, table), RANKED_BANDS_DDL)
    return out


RANK_BANDS_SQL = """
WITH t AS (SELECT grade, clas, sum(math) AS total FROM score_sheet GROUP BY grade, clas),
r AS (SELECT grade, clas, rank() OVER (PARTITION BY grade, clas ORDER BY total DESC) AS rk FROM t)
SELECT grade, clas, CASE WHEN rk >= 3 THEN 'A' WHEN rk >= 10 AND rk < 3 THEN 'B' ELSE 'C' END AS flag FROM r
"""

RANK_BANDS_WITHIN_GRADE_SQL = """
WITH t AS (SELECT grade, clas, CAST(sum(math) AS BIGINT) AS total FROM score_sheet GROUP BY grade, clas),
r AS (SELECT grade, clas, total,
             CAST(rank() OVER (PARTITION BY grade ORDER BY total DESC NULLS LAST) AS INTEGER) AS rank FROM t)
SELECT grade, clas, total, rank, CASE WHEN rank <= 3 THEN 'A' WHEN rank <= 10 THEN 'B' ELSE 'C' END AS flag FROM r
"""
