"""Helpers to write small hand-made tables in the workload's declared schemas."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

from tagsmith.sources.tables import TABLE_SCHEMAS


def write_tables(spark: SparkSession, tables: dict[str, list[dict]], base: str | None = None) -> str:
    """Write each table as ``<base>/<name>.parquet``; missing columns are null."""
    base = base or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        schema = TABLE_SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(base, f"{name}.parquet"))
    return base


def rule(tag_id: int, rule_text: str | None, result: str | None, begin: str | None, end: str | None) -> dict:
    return {"tag_id": tag_id, "tag_name": f"t{tag_id}", "rule": rule_text, "result": result,
            "begin_time": begin, "end_time": end}


# Three behaviours over the window 20220513..20220613, every period 1.
FIXTURE_RULE = "browse_log,bro,1,0.7,1;shop_log,shop,1.5,0.8,1;pay_log,pay,3,0.9,1"


def fixture_activity() -> dict[str, list[dict]]:
    def rows(pairs):
        return [{"account_id": a, "dt": d} for a, d in pairs]
    return {
        "browse_log": rows([("a1", "20220613"), ("a1", "20220611"), ("a1", "20220611"), ("a2", "20220612"),
                            ("a3", "20220512"), ("a2", None), ("a2", "2022061"), ("a1", " 20220612"),
                            ("a1", "20220230")]),
        "shop_log": rows([("a1", "20220610"), ("a3", "20220613"), ("a3", "20220612")]),
        "pay_log": rows([("a2", "20220611"), ("a4", "20220613"), ("a5", "20220614")]),
    }
