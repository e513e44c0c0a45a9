"""Jobs on the wide-column store and the document index: publishing any table, auditing, and adding tags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.functions.json import INTEGER_VARIANT_TYPES, field_type, parse_object
from tagsmith.operators.cells import cells_to_rows, rows_to_cells, upsert_cells
from tagsmith.operators.documents import rows_to_documents, upsert_documents
from tagsmith.plans.profiles import PROFILE_SNAPSHOT_SQL, profile_snapshot
from tagsmith.plans.tagging import tag_all_rules
from tagsmith.session import new_run_dir
from tagsmith.sinks.files import write_snapshot
from tagsmith.sources.tables import PROFILE_ATTRIBUTES, read_table

CELL_FAMILY = "info"


@dataclass(frozen=True)
class Export:
    """A table to publish by its key column to the ``cells`` store or ``documents`` index called ``target``."""

    table: str
    key: str
    kind: str
    target: str


EXPORTS = (Export("trade_log", "trade_no", "cells", "trades"), Export("tag_rules", "tag_id", "cells", "tags"),
           Export("holdings", "account_id", "documents", "holdings"))


def one_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One whole row for each value of ``key``: the greatest in the other columns, in table order, nulls lowest."""
    others = [c for c in rows.columns if c != key]
    if not others:
        return rows.distinct()
    best = rows.groupBy(key).agg(F.max(F.struct(*others)).alias("_row"))
    return best.select(*[F.col(c) if c == key else F.col(f"_row.{c}").alias(c) for c in rows.columns])


def publish_tables(spark: SparkSession, base_dir: str, exports: Sequence[Export] = EXPORTS,
                   held: Mapping[str, DataFrame] | None = None, out_dir: str | None = None) -> DataFrame:
    """Publish tables to their stores and return what these then hold: (target, row_key, field, value).

    A store keeps what it ``held`` besides the cells or documents replaced now
    (nothing by default), and is written to ``<out>/<target>``.  Null columns
    become empty cells and are left out of documents.  A null or empty key
    fails the run.  ``tagsmith.sinks.write_to_store`` hands the same frames to a
    connector.
    """
    out, held, results = out_dir or new_run_dir(spark, "publish_tables"), held or {}, None
    for export in exports:
        rows = one_row_per_key(read_table(spark, base_dir, export.table), export.key)
        if export.kind == "cells":
            cells = rows_to_cells(rows, export.key, CELL_FAMILY)
            store = upsert_cells(held[export.target], cells) if export.target in held else cells
            stored = write_snapshot(store, f"{out}/{export.target}")
            fields = stored.select("row_key", F.col("qualifier").alias("field"), F.col("value").cast("string").alias("value"))
        elif export.kind == "documents":
            key = F.col(export.key).cast("string")
            checked = F.when(key.isNull() | (key == ""), F.raise_error(F.lit(f"null or empty key in {export.table}.{export.key}")))
            docs = rows_to_documents(rows.withColumn("_key", checked.otherwise(key)), "_key", rows.columns)
            index = upsert_documents(held[export.target], docs) if export.target in held else docs
            stored = write_snapshot(index, f"{out}/{export.target}")
            fields = stored.select(F.col("doc_id").alias("row_key"),
                                   F.explode(F.from_json("source", "map<string,string>")).alias("field", "value"))
        else:
            raise ValueError(f"{export.target}: unknown kind of store {export.kind!r}")
        part = fields.select(F.lit(export.target).alias("target"), "row_key", "field", "value")
        results = part if results is None else results.unionByName(part)
    return results


def _text_field(document: Column, name: str) -> Column:
    """A string or integer of a document as text; other values are null."""
    kind = field_type(document, name)
    readable = kind.isin("STRING", *INTEGER_VARIANT_TYPES) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
    return F.when(readable, F.try_variant_get(document, f"$.{name}", "string"))


def store_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributes that the cell store or the document index holds differently from the current profiles.

    Columns: store (``cells`` or ``docs``), account_id, field, expected, found.
    Null, missing and empty values count as equal, as do integers and their
    text.  Accounts on one side only are compared with nothing.
    """
    def values(fields: Mapping[str, Column]) -> Column:
        return F.array(*[F.when(text != "", text) for text in fields.values()])

    profiles = profile_snapshot(spark, base_dir).select(
        F.col("account_id").alias("_id"), values({c: F.col(c).cast("string") for c in PROFILE_ATTRIBUTES}).alias("expected"))
    cells = cells_to_rows(read_table(spark, base_dir, "cell_snapshot"), "base_info", PROFILE_ATTRIBUTES).select(
        F.col("row_key").alias("_id"), values({c: F.col(c) for c in PROFILE_ATTRIBUTES}).alias("found"))
    parsed = read_table(spark, base_dir, "profile_docs").select(F.col("doc_id").alias("_id"), parse_object(F.col("source")).alias("_v"))
    docs = parsed.select("_id", values({c: _text_field(F.col("_v"), c) for c in PROFILE_ATTRIBUTES}).alias("found"))
    names, results = F.array(*map(F.lit, PROFILE_ATTRIBUTES)), []
    for store, held in (("cells", cells), ("docs", docs)):
        nothing = F.array_repeat(F.lit(None).cast("string"), len(PROFILE_ATTRIBUTES))
        both = profiles.join(held, "_id", "full_outer").select(
            "_id", F.coalesce("expected", nothing).alias("expected"), F.coalesce("found", nothing).alias("found"))
        fields = F.arrays_zip(names.alias("field"), F.col("expected"), F.col("found"))
        differing = F.filter(fields, lambda x: ~x["expected"].eqNullSafe(x["found"]))
        results.append(both.select(F.lit(store).alias("store"), F.col("_id").alias("account_id"), F.inline(differing)))
    return results[0].unionByName(results[1])


def doc_tag_update(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The document index with each account's current tags in field ``tag_ids``: (doc_id, source, tag_ids).

    The tags are those that ``tag_all_rules`` gives.  Accounts without tags lose
    the field; members without a document get one.  Sources that are not one
    JSON object stay as they are and are listed in ``<out>/not_updated``; the
    updated index goes to ``<out>/index``.
    """
    out = out_dir or new_run_dir(spark, "doc_tag_update")
    tags = tag_all_rules(spark, base_dir).groupBy("account_id").agg(F.array_sort(F.collect_set("tag_id")).alias("tags"))
    docs = read_table(spark, base_dir, "profile_docs").select("doc_id", "source", F.lit(True).alias("_stored"))
    # Documents are parsed after they moved, and once each: a generator's output is not computed again where it is used.
    joined = docs.join(tags.withColumnRenamed("account_id", "doc_id"), "doc_id", "full_outer").select(
        "*", F.explode(F.array(parse_object(F.col("source")))).alias("_v"))
    fields = F.try_variant_get("_v", "$", "map<string,variant>")
    others = F.map_filter(fields, lambda name, value: name != "tag_ids")
    tagged = F.when(F.col("tags").isNull(), others).otherwise(
        F.map_concat(others, F.create_map(F.lit("tag_ids"), F.col("tags").cast("variant"))))
    new = F.to_json(F.struct(F.col("doc_id").alias("account_id"), F.col("tags").alias("tag_ids")))
    unreadable = F.col("_stored") & F.col("_v").isNull()
    source = F.when(F.col("_stored").isNull(), new).when(unreadable, F.col("source")).otherwise(F.to_json(tagged))
    index = write_snapshot(joined.select(
        "doc_id", source.alias("source"), F.when(~F.coalesce(unreadable, F.lit(False)), F.col("tags")).alias("tag_ids"),
        F.coalesce(unreadable, F.lit(False)).alias("_unreadable")), f"{out}/index")
    write_snapshot(index.where("_unreadable").select("doc_id"), f"{out}/not_updated")
    return index.drop("_unreadable")


_FIELDS = "('account_id'), ('age'), ('sex'), ('account_type'), ('city'), ('occu'), ('jiguan'), ('province'), ('nation')"

STORE_AUDIT_SQL = f"""
WITH profiles AS ({PROFILE_SNAPSHOT_SQL}),
fields(field) AS (VALUES {_FIELDS}),
expected AS (
  SELECT account_id, field, nullif(to_json(profiles)->>field, '') AS expected FROM profiles, fields
), cells AS (
  SELECT account_id, field, nullif(TRY(decode(value)), '') AS found FROM (
    SELECT row_key AS account_id, qualifier AS field, arg_max(value, cell_ts) AS value
    FROM cell_snapshot WHERE family = 'base_info' GROUP BY row_key, qualifier)
), docs AS (
  SELECT doc_id AS account_id, field,
    CASE WHEN json_valid(source) AND json_type(CASE WHEN json_valid(source) THEN source END) = 'OBJECT'
          AND json_type(CASE WHEN json_valid(source) THEN source END, '$.' || field) IN ('VARCHAR', 'UBIGINT', 'BIGINT')
         THEN nullif((CASE WHEN json_valid(source) THEN source END)->>('$.' || field), '') END AS found
  FROM profile_docs, fields
)
SELECT 'cells' AS store, account_id, field, expected, found FROM expected FULL JOIN cells USING (account_id, field)
WHERE expected IS DISTINCT FROM found AND field IN (SELECT field FROM fields)
UNION ALL
SELECT 'docs', account_id, field, expected, found FROM expected FULL JOIN docs USING (account_id, field)
WHERE expected IS DISTINCT FROM found
"""
