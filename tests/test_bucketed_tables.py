"""Tables in hash buckets against a dictionary, and the document and cell jobs that use them."""

from __future__ import annotations

import random
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsmith.operators.documents import scan_profile_documents, upsert_documents
from tagsmith.plans import profiles
from tagsmith.plans.documents import typed_documents
from tagsmith.sinks.buckets import BucketedTable
from tagsmith.sources.tables import TableSet, read_table, table_schema

COLUMNS = table_schema(("id", T.StringType()), ("v", T.IntegerType()))


def table(spark, root, **options):
    return BucketedTable(spark, root, ["id"], COLUMNS, buckets=8, **options)


def content(store):
    return sorted((r["id"], r["v"]) for r in store.read().collect())


def written_rows(spark, root):
    return spark.read.parquet(f"{root}/rows/data").count()


def test_writes_match_a_dictionary(spark, scratch):
    """Random loads and snapshots, nulls and empty ones included, each read by a new object."""
    rng, known, root = random.Random(4), {}, f"{scratch}/buckets_random"
    assert content(table(spark, root)) == []
    for step in range(8):
        load = {f"k{rng.randrange(60)}": rng.choice([None, 1, 2, 3]) for _ in range(rng.choice([0, 1, 5, 40]))}
        frame = spark.createDataFrame(list(load.items()), COLUMNS)
        if step % 3 == 2:
            known = load
            table(spark, root).replace(frame)
        else:
            known = known | load
            table(spark, root).upsert(frame)
        assert content(table(spark, root)) == sorted(known.items())


def test_only_changed_buckets_are_written(spark, scratch):
    root = f"{scratch}/buckets_partial"
    rows = spark.range(4_000).select(F.col("id").cast("string"), F.lit(1).alias("v"))
    assert len(table(spark, root).replace(rows)) == 8
    before = written_rows(spark, root)
    assert table(spark, root).replace(rows) == [] and table(spark, root).upsert(rows.where("id < 100")) == []
    assert written_rows(spark, root) == before
    one = table(spark, root).upsert(spark.createDataFrame([("7", 2), ("8", 1)], COLUMNS))
    assert len(one) == 1 and written_rows(spark, root) - before < 4_000 / 8 * 1.3
    assert len(table(spark, root).replace(rows)) == 1


def test_derived_columns_are_kept_for_unchanged_rows(spark, scratch):
    """A derived number tells in which write it was computed."""
    def numbered(write):
        return dict(derived=table_schema(("write", T.IntegerType())), derive=lambda rows: rows.withColumn("write", F.lit(write)))

    root = f"{scratch}/buckets_derived"
    table(spark, root, **numbered(1)).replace(spark.createDataFrame([(str(i), i) for i in range(50)], COLUMNS))
    table(spark, root, **numbered(2)).replace(spark.createDataFrame([(str(i), i if i != 9 else 0) for i in range(51)], COLUMNS))
    table(spark, root, **numbered(3)).upsert(spark.createDataFrame([("3", 3), ("4", 0)], COLUMNS))
    got = {r["id"]: r["write"] for r in table(spark, root, **numbered(4)).read().collect()}
    assert got == {str(i): 1 for i in range(50)} | {"9": 2, "50": 2, "4": 3}


@pytest.fixture()
def base(sf_small, scratch, tmp_path):
    for name in ("profile_docs", "account_profiles"):
        shutil.copyfile(f"{sf_small}/{name}.parquet", tmp_path / f"{name}.parquet")  # without the mode, as tests write these
    return str(tmp_path)


def test_document_cohorts_parse_nothing(spark, base):
    """Filters reach the scan of the typed copy, which follows the export."""
    want = {r["account_id"] for r in profiles.doc_cohort_ids(spark, base).collect()}
    plan = profiles.doc_cohort_ids(spark, base)._jdf.queryExecution().toString()
    assert "parse_json" not in plan and "EqualTo(city" in plan
    docs = read_table(spark, base, "profile_docs")
    changed = docs.union(spark.createDataFrame([("new", '{"account_id": 5, "age": "40", "city": "云溪"}'), ("bad", "{")], docs.schema)).collect()
    (spark.createDataFrame(changed, docs.schema).coalesce(1).toPandas().to_parquet(f"{base}/profile_docs.parquet"))
    assert {r["account_id"] for r in profiles.doc_cohort_ids(spark, base).collect()} == want | {"5"}


def test_fresh_documents_are_parsed_once_each(spark, base):
    """No filter above the scan repeats the parser, with or without a typed copy."""
    typed, _ = scan_profile_documents(read_table(spark, base, "profile_docs"))
    plan = typed.where("city = 'x' AND age > 3 AND account_id IS NOT NULL")._jdf.queryExecution().optimizedPlan().toString()
    assert not any("parse_json" in line and line.lstrip(" :+-").startswith("Filter") for line in plan.splitlines())


def test_merges_equal_a_full_rewrite(spark, base):
    docs = profiles.profile_documents(spark, base)
    want = sorted((r["doc_id"], r["source"]) for r in upsert_documents(read_table(spark, base, "profile_docs"), docs).collect())
    for _ in range(2):
        assert sorted((r["doc_id"], r["source"]) for r in profiles.doc_upsert(spark, base).collect()) == want


def test_documents_are_appended_to_one_index(spark, base, tmp_path):
    out = f"{tmp_path}/out"
    first, second = (profiles.doc_json_append(spark, base, out) for _ in range(2))
    assert first.count() == second.count() > 0
    index = spark.read.parquet(f"{out}/index")
    assert index.count() == 2 * first.count() and index.select("load").distinct().count() == 2


def test_typed_documents_of_a_frame_without_files(spark, scratch):
    docs = spark.createDataFrame([("1", '{"age": 3}'), ("2", "[]")], "doc_id string, source string")
    typed = typed_documents(spark, TableSet(spark, None, {"profile_docs": docs}), f"{scratch}/typed_frame")
    assert {(r["doc_id"], r["valid"], r["age"]) for r in typed.collect()} == {("1", True, 3), ("2", False, None)}
