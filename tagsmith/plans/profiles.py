"""Profile, cohort and document-index jobs.

Profiles arrive as repeated, versioned loads; the current profile of an
account is its newest load (``profile_snapshot``).  Published documents are
JSON objects of the nine attributes keyed by account id; the document index
is a ``(doc_id, source)`` table, merged by replacing whole documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.operators.cohorts import city_age_predicate, cohort_difference, cohort_ids, cohort_rows
from tagsmith.operators.documents import (
    bulk_index_records,
    maps_to_documents,
    rows_to_maps,
    rows_to_documents,
    scan_profile_documents,
    split_valid_json,
)
from tagsmith.operators.generate import generate_like, generate_wide_lines
from tagsmith.operators.preview import preview
from tagsmith.operators.profiles import profile_snapshot as latest_profiles
from tagsmith.operators.sizing import broadcast_if_small
from tagsmith.plans.documents import merged_documents, typed_documents
from tagsmith.plans.tagging import (
    COHORT_AGE_HIGH,
    COHORT_AGE_LOW,
    COHORT_CITY,
    DOCUMENT_COHORT_SQL,
    TAG_ALL_ACCOUNTS_SQL,
    tag_accounts,
)
from tagsmith.session import materialize, new_load_name, new_run_dir, stable_run_dir
from tagsmith.sinks.files import read_bulk_records, write_bulk_records, write_snapshot
from tagsmith.sources.tables import PROFILE_ATTRIBUTES, TableSet, read_table

# Fields of each group of a wide trade row, with the log each is drawn from.
WIDE_FIELDS = [("browse_log", "market"), ("browse_log", "type"), ("browse_log", "cp"), ("browse_log", "even"),
               ("browse_log", "bro"), ("browse_log", "rate"), ("shop_log", "prod_id"), ("shop_log", "status"),
               ("pay_log", "channel")]

# Attributes drawn independently when generating profiles, in output order.
GENERATED_ATTRIBUTES = ["sex", "age", "city", "occu", "jiguan", "account_type", "province", "nation"]


def profile_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profile of every account: newest ``load_ts``, ties to the greater row."""
    return latest_profiles(read_table(spark, base_dir, "account_profiles"))


def profile_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, source) for every account's current profile; null attributes left out."""
    return rows_to_documents(profile_snapshot(spark, base_dir), "account_id", PROFILE_ATTRIBUTES)


def cohort_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with any profile row in the cohort city and 30 < age <= 60."""
    profiles = read_table(spark, base_dir, "account_profiles")
    return cohort_ids(profiles, city_age_predicate(COHORT_CITY, COHORT_AGE_LOW, COHORT_AGE_HIGH))


def doc_scan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile documents as typed columns; unreadable documents go to ``<out>/quarantine``."""
    typed, invalid = scan_profile_documents(typed_documents(spark, TableSet(spark, base_dir)))
    write_snapshot(invalid, f"{out_dir or new_run_dir(spark, 'doc_scan')}/quarantine")
    return typed


def doc_cohort_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts of the document-index cohort: city equal and 30 <= age <= 60."""
    typed, _ = scan_profile_documents(typed_documents(spark, TableSet(spark, base_dir)))
    return cohort_ids(typed, city_age_predicate(COHORT_CITY, COHORT_AGE_LOW, COHORT_AGE_HIGH, low_inclusive=True))


def cohort_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts in only one of the profile-table and document-index cohorts, with the side holding it."""
    table = cohort_rows(read_table(spark, base_dir, "account_profiles"),
                        city_age_predicate(COHORT_CITY, COHORT_AGE_LOW, COHORT_AGE_HIGH))
    typed, _ = scan_profile_documents(typed_documents(spark, TableSet(spark, base_dir)))
    docs = cohort_rows(typed, city_age_predicate(COHORT_CITY, COHORT_AGE_LOW, COHORT_AGE_HIGH, low_inclusive=True))
    return cohort_difference(table, docs, "table", "document")


def tag_member_mix(spark: SparkSession, base_dir: str, tag_id: int = 1001) -> DataFrame:
    """How a tag's members spread over city, sex and age band, against all profiled accounts.

    Current profiles are unpivoted to (attribute, value) and flagged by
    membership (the selection, broadcast once its size is checked), then one
    aggregation counts members and accounts per value.  Age bands are ten
    years wide (``30-39``); ages below 0 or above 120 fall in no band (null).
    Columns: attribute, value, members, accounts, member_share, account_share
    (shares of the tag's members and of all profiled accounts).
    """
    members = broadcast_if_small(materialize(tag_accounts(spark, base_dir, tag_id).select("account_id", F.lit(1).alias("_m"))))
    snapshot = profile_snapshot(spark, base_dir)
    low = (F.floor(F.col("age") / 10) * 10).cast("int")
    band = F.when(F.col("age").between(0, 120), F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")))
    values = F.explode(F.array(
        F.struct(F.lit("city").alias("attribute"), F.col("city").alias("value")),
        F.struct(F.lit("sex").alias("attribute"), F.col("sex").alias("value")),
        F.struct(F.lit("age_band").alias("attribute"), band.alias("value")))).alias("_a")
    flagged = snapshot.select("account_id", values).join(members, "account_id", "left")
    counts = flagged.groupBy("_a.attribute", "_a.value").agg(
        F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("members"), F.count(F.lit(1)).alias("accounts"))
    totals = F.broadcast(counts.groupBy("attribute").agg(F.sum("members").alias("_tm"),
                                                         F.sum("accounts").alias("_ta")))
    return counts.join(totals, "attribute").select(
        "attribute", "value", "members", "accounts",
        F.when(F.col("_tm") > 0, F.col("members") / F.col("_tm")).alias("member_share"),
        (F.col("accounts") / F.col("_ta")).alias("account_share"))


def publish_profiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish current profiles as documents keyed by account id; returns the index read back.

    The index is written as a ``(doc_id, source)`` table holding one document
    per id; to feed a search engine, hand the same frame to
    ``tagsmith.sinks.write_to_store`` with the connector's id mapping.
    """
    docs = profile_documents(spark, base_dir)
    return write_snapshot(docs, f"{out_dir or new_run_dir(spark, 'publish_profiles')}/index")


def doc_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge current profiles into the exported index, kept at ``<out>/index``; returns the index.

    Only buckets of documents that changed are written, each to a new location.
    """
    out = out_dir or stable_run_dir(spark, "doc_upsert", base_dir)
    return merged_documents(spark, TableSet(spark, base_dir), profile_documents(spark, base_dir), f"{out}/index")


def doc_map_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish current profiles as map-shaped records keyed by their ``account_id`` entry,
    merged into the exported index as ``doc_upsert`` does."""
    records = rows_to_maps(profile_snapshot(spark, base_dir), PROFILE_ATTRIBUTES)
    out = out_dir or stable_run_dir(spark, "doc_map_upsert", base_dir)
    return merged_documents(spark, TableSet(spark, base_dir), maps_to_documents(records, "account_id"), f"{out}/index")


def doc_bulk_export(spark: SparkSession, base_dir: str, batch_size: int = 5000, partitions: int = 8,
                    out_dir: str | None = None) -> DataFrame:
    """Bulk-index records of the profile documents, written by ``partitions`` writers in
    files of at most ``batch_size`` records; returns the records read back."""
    path = f"{out_dir or new_run_dir(spark, 'doc_bulk_export')}/bulk"
    write_bulk_records(bulk_index_records(profile_documents(spark, base_dir)), path, batch_size, partitions)
    return read_bulk_records(spark, path)


def doc_json_append(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append ready-made JSON documents to the index at ``<out>/index`` after validation.

    Each run appends one load: valid documents, byte for byte, to
    ``<out>/index/load=...`` and sources that are not JSON objects to
    ``<out>/quarantine/load=...``.  Returns the load as the index holds it; read
    ``<out>/index`` for all loads.
    """
    out, load = out_dir or stable_run_dir(spark, "doc_json_append", base_dir), new_load_name()
    valid, invalid = split_valid_json(read_table(spark, base_dir, "profile_docs"))
    write_snapshot(invalid, f"{out}/quarantine/load={load}")
    return write_snapshot(valid, f"{out}/index/load={load}")


def table_preview(spark: SparkSession, base_dir: str, table: str = "account_profiles", n: int = 10) -> DataFrame:
    """Up to ``n`` rows of a table, with its own columns and types."""
    return preview(read_table(spark, base_dir, table), n)


def generate_profiles(spark: SparkSession, base_dir: str, n: int = 1_000_000, seed: int = 42,
                      out_dir: str | None = None) -> DataFrame:
    """``n`` synthetic profiles (ids 1..n) drawn from the real profiles' value distributions.

    Every generated row is also published as a document keyed by account_id
    to ``<out>/index``.  The same seed and n give the same rows for any
    partitioning.
    """
    source = read_table(spark, base_dir, "account_profiles")
    out = out_dir or new_run_dir(spark, "generate_profiles")
    rows = write_snapshot(generate_like(spark, source, GENERATED_ATTRIBUTES, n, seed), f"{out}/profiles")
    docs = rows_to_documents(rows, "account_id", ["account_id", *GENERATED_ATTRIBUTES])
    write_snapshot(docs, f"{out}/index")
    return rows


PROFILE_SNAPSHOT_SQL = """
SELECT account_id, age, sex, account_type, city, occu, jiguan, province, nation, load_ts
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY account_id
    ORDER BY load_ts DESC, age DESC NULLS LAST, sex DESC NULLS LAST, account_type DESC NULLS LAST,
             city DESC NULLS LAST, occu DESC NULLS LAST, jiguan DESC NULLS LAST,
             province DESC NULLS LAST, nation DESC NULLS LAST) AS rn
  FROM account_profiles
) WHERE rn = 1
"""

COHORT_FILTER_SQL = """
SELECT DISTINCT account_id FROM account_profiles WHERE city = '云溪' AND age > 30 AND age <= 60
"""


def generate_wide(spark: SparkSession, base_dir: str, start: int = 1, end: int = 10_001, groups: int = 200,
                  seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Very wide repeatable trade rows drawn from the activity logs, exported as headerless CSV.

    Each row is ``groups`` groups of ten fields: the id and nine draws (market,
    type, channel code, event kind, product code and rate from browse_log;
    product id and status from shop_log; channel from pay_log).  Lines go to
    ``<out>/wide`` as text; returns (id, line) read back.
    """
    sources = [(read_table(spark, base_dir, t), c) for t, c in WIDE_FIELDS]
    lines = generate_wide_lines(spark, sources, start, end, groups, seed)
    path = f"{out_dir or new_run_dir(spark, 'generate_wide')}/wide"
    lines.select("line").write.mode("errorifexists").text(path)
    text = spark.read.text(path)
    return text.select(F.split("value", ",", 2).getItem(0).cast("long").alias("id"), F.col("value").alias("line"))

DOC_COHORT_IDS_SQL = DOCUMENT_COHORT_SQL

COHORT_DIFF_SQL = f"""
WITH t AS ({COHORT_FILTER_SQL}), d AS ({DOC_COHORT_IDS_SQL})
SELECT coalesce(t.account_id, d.account_id) AS account_id,
       CASE WHEN t.account_id IS NULL THEN 'document' ELSE 'table' END AS side
FROM t FULL OUTER JOIN d ON t.account_id = d.account_id
WHERE t.account_id IS NULL OR d.account_id IS NULL
"""

DOC_JSON_APPEND_SQL = """
SELECT doc_id, source FROM profile_docs WHERE json_valid(source) AND json_type(source) = 'OBJECT'
"""

TAG_MEMBER_MIX_SQL = "WITH members AS (" + TAG_ALL_ACCOUNTS_SQL + "), snap AS (" + PROFILE_SNAPSHOT_SQL + """),
long AS (
  SELECT account_id, 'city' AS attribute, city AS value FROM snap
  UNION ALL SELECT account_id, 'sex', sex FROM snap
  UNION ALL SELECT account_id, 'age_band',
    CASE WHEN age BETWEEN 0 AND 120 THEN CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) || '-' ||
         CAST(CAST(floor(age / 10) * 10 + 9 AS INTEGER) AS VARCHAR) END FROM snap
), counts AS (
  SELECT attribute, value, CAST(count(m.account_id) AS BIGINT) AS members, CAST(count(*) AS BIGINT) AS accounts
  FROM long LEFT JOIN members m USING (account_id) GROUP BY attribute, value
), totals AS (SELECT attribute, sum(members) AS tm, sum(accounts) AS ta FROM counts GROUP BY attribute)
SELECT attribute, value, members, accounts,
       CASE WHEN tm > 0 THEN members / tm END AS member_share, accounts / ta AS account_share
FROM counts JOIN totals USING (attribute)
"""
