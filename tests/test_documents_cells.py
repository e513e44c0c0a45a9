"""Documents, cohorts and cells on small hand-made tables."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from tagsmith.operators.documents import scan_profile_documents, split_valid_json, upsert_documents
from tagsmith.plans import profiles

from tables import write_tables


@pytest.fixture(scope="module")
def cohort_dir(spark):
    city, other = "北京", "上海"
    people = [("a1", city, 30), ("a2", city, 31), ("a3", city, 60), ("a4", city, 61), ("a5", other, 40),
              ("a6", city, None), ("a7", city + " ", 40), ("a8", " " + city, 40)]
    prof = [{"account_id": a, "city": c, "age": g} for a, c, g in people]
    # Made-up documents for the test: numbers, integer text, a float age, broken JSON, a JSON array.
    docs = [{"doc_id": f"d{i}", "source": json.dumps({"account_id": 100 + i, "city": c, "age": g},
                                                      ensure_ascii=i % 2 == 0)}
            for i, (_, c, g) in enumerate(people)]
    docs += [{"doc_id": "s1", "source": '{"account_id": 201, "city": "北京", "age": "45"}'},
             {"doc_id": "s2", "source": '{"account_id": 202, "city": "北京", "age": 45.5}'},
             {"doc_id": "s3", "source": '{"account_id": 203, "city": "北京", "age": 45'},
             {"doc_id": "s4", "source": '[{"account_id": 204, "city": "北京", "age": 45}]'},
             {"doc_id": "s5", "source": '{"city": "北京", "age": 45, "sex": 1, "tags": ["a", "b"]}'}]
    return write_tables(spark, {"account_profiles": prof, "profile_docs": docs})


def test_cohort_bounds(spark, cohort_dir, monkeypatch):
    import tagsmith.plans.profiles as p
    monkeypatch.setattr(p, "COHORT_CITY", "北京")
    table = {r["account_id"] for r in p.cohort_filter(spark, cohort_dir).collect()}
    assert table == {"a2", "a3"}
    docs = {r["account_id"] for r in p.doc_cohort_ids(spark, cohort_dir).collect()}
    assert docs == {"100", "101", "102", "201"}


def test_document_scan_types_fields(spark, cohort_dir):
    typed, invalid = scan_profile_documents(spark.read.parquet(f"{cohort_dir}/profile_docs.parquet"))
    got = {r["doc_id"]: r for r in typed.collect()}
    assert {r["doc_id"] for r in invalid.collect()} == {"s3", "s4"}
    assert got["s1"]["age"] == 45 and got["s2"]["age"] is None
    assert got["s5"]["account_id"] is None and got["s5"]["sex"] is None and got["s5"]["tags"] == ["a", "b"]
    assert got["d1"]["city"] == "北京" and got["d6"]["city"] == "北京 "


def test_document_upsert_replaces_whole_documents(spark):
    old = spark.createDataFrame([("1", '{"id":1,"a":"x","b":2}'), ("2", '{"id":2,"c":true}'), ("3", "{bad")],
                                "doc_id string, source string")
    new = spark.createDataFrame([("1", '{"id":1,"a":"y"}'), ("4", '{"id":4}')], "doc_id string, source string")
    once = upsert_documents(old, new)
    got = {r["doc_id"]: r["source"] for r in once.collect()}
    assert json.loads(got["1"]) == {"id": 1, "a": "y"}
    assert got["2"] == '{"id":2,"c":true}' and got["3"] == "{bad" and "4" in got
    twice = {r["doc_id"]: r["source"] for r in upsert_documents(once, new).collect()}
    assert twice == got
    valid, bad = split_valid_json(old)
    assert {r["doc_id"] for r in bad.collect()} == {"3"}


def test_bulk_export_batches(spark, sf_small, scratch):
    out = f"{scratch}/bulk_docs"
    got = profiles.doc_bulk_export(spark, sf_small, batch_size=7, partitions=3, out_dir=out)
    docs = {r["doc_id"]: r["source"] for r in profiles.profile_documents(spark, sf_small).collect()}
    records = {r["doc_id"]: r["record"] for r in got.collect()}
    assert set(records) == set(docs)
    for doc_id, record in records.items():
        action, body = record.split("\n")
        assert json.loads(action) == {"index": {"_id": doc_id}}
        assert json.loads(body) == json.loads(docs[doc_id])
    files = [f for f in os.listdir(f"{out}/bulk") if f.endswith(".txt")]
    for f in files:
        with open(os.path.join(out, "bulk", f), encoding="utf-8") as fh:
            assert len(fh.read().splitlines()) <= 14


def test_doc_upsert_rerun_is_stable(spark, sf_small, scratch):
    first = profiles.doc_upsert(spark, sf_small, out_dir=f"{scratch}/up1")
    new = profiles.profile_documents(spark, sf_small)
    second = upsert_documents(first, new)
    assert sorted(first.collect()) == sorted(second.collect())


def test_map_records_publish_like_rows(spark, sf_small):
    via_maps = {r["doc_id"]: json.loads(r["source"]) for r in profiles.doc_map_upsert(spark, sf_small).collect()
                if r["source"].startswith("{") and r["source"].rstrip().endswith("}")}
    via_rows = {r["doc_id"]: json.loads(r["source"]) for r in profiles.doc_upsert(spark, sf_small).collect()
                if r["source"].startswith("{") and r["source"].rstrip().endswith("}")}
    assert via_maps == via_rows
