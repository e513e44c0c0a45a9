"""Tables read by name, and audiences delivered through file formats and a connector."""

from __future__ import annotations

import json
import os

import pytest
from comparison import rows_of
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

from tagsmith.plans import audience, ingest, profiles, tagging
from tagsmith.sinks import deliver, read_latest, write_version

SCHEMA = "account_id string, tag_ids array<int>"


def json_lines():
    """A small connector; made here, so that it travels to the workers as it is."""

    class JsonLines(DataSource):
        """A small connector: rows as lines of JSON below a folder; each write replaces what the last one left."""

        @classmethod
        def name(cls):
            return "json_lines"

        def schema(self):
            return SCHEMA

        def reader(self, schema):
            path = self.options["path"]

            class Reader(DataSourceReader):
                def read(self, partition):
                    for name in json.load(open(f"{path}/current")):
                        yield from (tuple(json.loads(line)) for line in open(f"{path}/{name}"))

            return Reader()

        def writer(self, schema, overwrite):
            assert overwrite
            path = self.options["path"]

            class Writer(DataSourceWriter):
                def write(self, rows):
                    name = os.urandom(8).hex()
                    with open(f"{path}/{name}", "w") as file:
                        file.writelines(json.dumps([r.account_id, r.tag_ids]) + "\n" for r in rows)
                    message = WriterCommitMessage()
                    message.name = name
                    return message

                def commit(self, messages):
                    json.dump([m.name for m in messages], open(f"{path}/current", "w"))

            return Writer()

    return JsonLines


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv", "json_lines"])
def test_a_target_holds_the_last_delivery(spark, tmp_path, fmt):
    spark.dataSource.register(json_lines())
    first = [("007", [1, 2]), (" padded ", [3]), ('quo"te, comma', [4]), ("", []), ("línea\nbreak", [5])]
    second = [("007", [2]), ("8", [9])]
    for rows in (first, second, second):
        got = deliver(spark.createDataFrame(rows, SCHEMA), fmt, str(tmp_path))
        assert sorted(rows_of(got)) == sorted(rows)


def test_views_show_one_copy_after_reruns(spark, sf_small, tmp_path):
    for _ in range(2):
        stored = ingest.activity_ingest(spark, sf_small, str(tmp_path))
        assert spark.table("ingested_activity").count() == stored.count() > 0
    assert set(spark.table("ingested_activity").dtypes) == set(stored.dtypes)
    assert spark.table("ingested_quarantine").count() == read_latest(spark, f"{tmp_path}/quarantine").count()


def test_a_view_follows_empty_versions(spark, tmp_path):
    rows = spark.createDataFrame([(1, "c1", "x")], "tag_id int, code string, `odd name` string")
    for frame, n in ((rows, 1), (rows.limit(0), 0), (rows.union(rows), 2)):
        write_version(frame, f"{tmp_path}/versions", ("code",), "followed_view")
        view = spark.table("followed_view")
        assert view.count() == n and dict(view.dtypes) == dict(rows.dtypes)
    assert {r["code"] for r in view.collect()} == {"c1"}
    with pytest.raises(ValueError):
        write_version(rows, f"{tmp_path}/versions", (), "no name; at all")


def test_audience_matches_its_definition(spark, sf_mid, tmp_path):
    tags = {}
    for tag, account, *_ in rows_of(tagging.tag_all_rules(spark, sf_mid)):
        tags.setdefault(account, set()).add(tag)
    cohort = {a for a, in rows_of(profiles.cohort_filter(spark, sf_mid))}
    want = {a: sorted(t) for a, t in tags.items() if a in cohort and t & {1002, 1005, 1006} and 1003 not in t}
    assert want
    for fmt in ("parquet", "csv"):
        got = audience.audience_delivery(spark, sf_mid, include=(1006, 1002, 1005), fmt=fmt, target=f"{tmp_path}/{fmt}")
        assert dict(rows_of(got)) == want


def test_only_the_cohorts_tags_are_gathered(spark):
    members = spark.createDataFrame([(i % 3, str(i % 50)) for i in range(300)], "tag_id int, account_id string")
    cohort = spark.createDataFrame([("7",), ("8",)], "account_id string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chosen = audience.build_audience(members, [0, 1], [5], cohort)
        plan = chosen._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Aggregate") < plan.index("Join LeftSemi")
        assert {r["account_id"] for r in chosen.collect()} == {"7", "8"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
