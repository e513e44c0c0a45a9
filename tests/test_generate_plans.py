"""Profile generation properties, previews, and the physical plans of the hot jobs."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tagsmith.operators.generate import alias_slots, generate_like
from tagsmith.plans import profiles, tagging
from tagsmith.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_generated_rows_repeat_for_any_partitioning(spark, sf_small):
    source = read_table(spark, sf_small, "account_profiles")
    cols = profiles.GENERATED_ATTRIBUTES
    a = generate_like(spark, source, cols, 5000, seed=3, num_partitions=2)
    b = generate_like(spark, source, cols, 5000, seed=3, num_partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("account_id").distinct().count() == 5000
    c = generate_like(spark, source, cols, 5000, seed=4, num_partitions=2)
    assert sorted(a.collect()) != sorted(c.collect())


def test_slots_hold_each_value_by_its_weight(spark):
    """Each slot has two values at most, and a value's parts over all slots are exactly its count times the slots."""
    rng = random.Random(5)
    counts = [(c, f"v{i}", int(rng.paretovariate(0.7))) for c, n in (("a", 300), ("b", 1), ("c", 40)) for i in range(n)]
    counts += [("even", str(i), 7) for i in range(20)] + [("two", "x", 1), ("two", "y", 10 ** 12)]
    slots = alias_slots(spark.createDataFrame(counts, "column_name string, value string, cnt long").repartition(5)).collect()
    parts, sizes = Counter(), Counter(c for c, _, _ in counts)
    for s in slots:
        assert 0 <= s["own"] <= s["total"] and (s["own"] == s["total"] or s["other"] is not None)
        parts[s["column_name"], s["value"]] += s["own"]
        parts[s["column_name"], s["other"]] += s["total"] - s["own"]
    assert {k: v for k, v in parts.items() if v} == {(c, v): n * sizes[c] for c, v, n in counts}
    assert {(s["column_name"], s["slot"]) for s in slots} == {(c, i) for c, n in sizes.items() for i in range(n)}


def test_generated_shares_follow_source(spark, sf_mid):
    source = read_table(spark, sf_mid, "account_profiles")
    rows = profiles.generate_profiles(spark, sf_mid, n=200_000, seed=11)
    for col in ("sex", "city", "account_type", "age"):
        want = Counter({r[0]: r[1] for r in source.where(F.col(col).isNotNull()).groupBy(col).count().collect()})
        got = Counter({r[0]: r[1] for r in rows.groupBy(col).count().collect()})
        total_w, total_g = sum(want.values()), sum(got.values())
        assert set(got) <= set(want)
        assert all(abs(got[v] / total_g - want[v] / total_w) <= 0.01 for v in want)


def test_preview_rows_come_from_table(spark, sf_small):
    rows = profiles.table_preview(spark, sf_small).collect()
    table = Counter(read_table(spark, sf_small, "account_profiles").collect())
    assert len(rows) == 10
    assert all(Counter(rows)[r] <= table[r] for r in rows)


def test_scoring_plan_is_jvm_side_with_pushdown_and_broadcast(spark, sf_small):
    plan = _plan(tagging.tag_scores_all(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt,20240601), LessThanOrEqual(dt,20240630)" in plan


def test_top_k_does_not_sort_everything(spark, sf_small):
    plan = _plan(tagging.tag_all_accounts(spark, sf_small))
    assert "TakeOrderedAndProject" in plan


def test_history_limits_inside_tasks(spark, sf_small):
    plan = _plan(tagging.tag_daily_history(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_wide_rows_repeat_and_draw_from_sources(spark, sf_small, scratch):
    from tagsmith.operators.generate import generate_wide_lines

    sources = [(read_table(spark, sf_small, t), c) for t, c in profiles.WIDE_FIELDS]
    a = generate_wide_lines(spark, sources, 1, 301, 5, seed=9, num_partitions=2)
    b = generate_wide_lines(spark, sources, 1, 301, 5, seed=9, num_partitions=5)
    assert sorted(a.collect()) == sorted(b.collect())
    allowed = [{str(r[0]) for r in df.select(c).where(F.col(c).isNotNull()).distinct().collect()}
               for df, c in sources]
    for row in a.collect():
        parts = row["line"].split(",")
        assert len(parts) == 5 * 10
        for g in range(5):
            group = parts[g * 10:(g + 1) * 10]
            assert group[0] == str(row["id"])
            assert all(v in ok for v, ok in zip(group[1:], allowed))
    written = profiles.generate_wide(spark, sf_small, end=51, groups=3, out_dir=f"{scratch}/wide")
    assert written.count() == 50


def test_cluster_settings_scale_with_input():
    from tagsmith.session import cluster_settings

    small = cluster_settings(1 << 30, 8)
    big = cluster_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 100_000
    assert big["spark.sql.adaptive.enabled"] == "true"


def test_csv_fields_are_quoted_when_needed(spark):
    import csv
    import io

    from tagsmith.operators.generate import csv_field

    # Made-up values for the test, chosen to need quoting.
    values = ["plain", "a,b", 'say "hi"', "two\nlines", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    line = ",".join(r[0] for r in df.select(csv_field(F.col("v"))).collect())
    assert next(csv.reader(io.StringIO(line))) == values
