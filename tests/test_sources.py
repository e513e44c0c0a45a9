"""Rules read over JDBC drive a whole tagging run (in-process Derby database)."""

from __future__ import annotations

import uuid

from tagsmith.plans import tagging
from tagsmith.sources.tables import jdbc_scan, read_table


def test_rules_over_jdbc_drive_a_run(spark, sf_small):
    url = f"jdbc:derby:memory:rules{uuid.uuid4().hex[:8]};create=true"
    # Spark binds null strings as CLOB for Derby, which VARCHAR columns reject; the
    # free-text remark is the only column with nulls and tagging never reads it.
    rules = read_table(spark, sf_small, "tag_rules").fillna({"remark": ""})
    (rules.write.format("jdbc").option("url", url).option("dbtable", "TAG_RULES")
     .option("driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver")
     .option("createTableColumnTypes",
             "tag_name VARCHAR(200), rule VARCHAR(2000), result VARCHAR(200), begin_time VARCHAR(40), "
             "end_time VARCHAR(40), remark VARCHAR(200)")
     .save())
    remote = jdbc_scan(spark, url, "SELECT * FROM TAG_RULES",
                       driver="org.apache.derby.iapi.jdbc.AutoloadedDriver")
    remote = remote.toDF(*[c.lower() for c in remote.columns])
    got = tagging.tag_accounts(spark, sf_small, 1001, rules=remote).collect()
    assert sorted(got) == sorted(tagging.tag_all_accounts(spark, sf_small).collect())


def test_snapshots_never_replace_and_versions_keep_history(spark, scratch):
    import pytest

    from tagsmith.sinks.files import read_latest, write_snapshot, write_version

    path = f"{scratch}/snap_once"
    write_snapshot(spark.range(3), path)
    with pytest.raises(Exception):
        write_snapshot(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3
    root = f"{scratch}/versioned"
    write_version(spark.range(2), root)
    write_version(spark.range(7), root)
    assert read_latest(spark, root).count() == 7
    write_version(spark.range(0), root)
    assert read_latest(spark, root, "id long").count() == 0
    assert spark.read.parquet(f"{root}/versions").count() == 3


def test_jobs_read_catalog_tables_when_no_folder_is_given(spark, sf_small):
    for name in ("tag_rules", "browse_log", "shop_log", "pay_log"):
        read_table(spark, sf_small, name).createOrReplaceTempView(name)
    from_catalog = tagging.tag_accounts(spark, None, 1001).collect()
    assert sorted(from_catalog) == sorted(tagging.tag_all_accounts(spark, sf_small).collect())
