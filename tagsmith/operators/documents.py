"""Keyed JSON documents: building, reading, validating and merging them.

A document index is modelled as a table of ``(doc_id, source)`` with the
document's JSON text in ``source``.  Merges produce a new snapshot (old
documents whose id is not replaced, plus the new documents), which the sinks
write to a new location; a search-engine connector can take the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsmith.functions.json import (
    integer_field,
    number_text_field,
    parse_object,
    string_array_field,
    string_field,
)
from tagsmith.sources.tables import I, S, table_schema


def rows_to_documents(rows: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """One document per row: ``doc_id`` is ``id_col`` as text, ``source`` the JSON of ``fields``.

    Null fields are left out of the document; numeric columns stay JSON numbers.
    """
    return rows.select(F.col(id_col).cast("string").alias("doc_id"),
                       F.to_json(F.struct(*fields)).alias("source"))


def rows_to_maps(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One ``map<string, variant>`` record per row holding its non-null ``fields``.

    Values keep their own types inside the map (numbers stay numbers).
    """
    entries = []
    for f in fields:
        entries += [F.lit(f), F.col(f).cast("variant")]
    return rows.select(F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull()).alias("record"))


def maps_to_documents(records: DataFrame, id_key: str, map_col: str = "record") -> DataFrame:
    """Documents from map-shaped records: ``doc_id`` is the entry ``id_key`` as text, ``source`` the map as JSON.

    Records without that entry have no id and are left out.
    """
    ident = F.try_variant_get(F.try_element_at(F.col(map_col), F.lit(id_key)), "$", "string")
    return (records.select(ident.alias("doc_id"), F.to_json(F.col(map_col)).alias("source"))
            .where(F.col("doc_id").isNotNull()))


def upsert_documents(index: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Replace documents whose id appears in ``new_docs`` (whole), add new ids, keep the rest.

    Old documents are kept byte for byte, invalid JSON included.  Applying the
    same ``new_docs`` twice gives the same snapshot.
    """
    kept = index.join(new_docs.select("doc_id"), "doc_id", "left_anti")
    return kept.select("doc_id", "source").unionByName(new_docs.select("doc_id", "source"))


def split_valid_json(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)``: rows whose ``source`` is / is not a JSON object; columns unchanged."""
    ok = parse_object(F.col("source")).isNotNull()
    return docs.where(ok), docs.where(~ok)


def bulk_index_records(docs: DataFrame) -> DataFrame:
    """Bulk-index records: an ``{"index":{"_id":...}}`` action line, a newline, the document."""
    action = F.to_json(F.struct(F.struct(F.col("doc_id").alias("_id")).alias("index")))
    return docs.select("doc_id", F.concat_ws("\n", action, F.col("source")).alias("record"))


# Typed columns read from profile documents, in output order.
PROFILE_DOC_FIELDS = table_schema(
    ("valid", T.BooleanType()), ("account_id", S), ("age", I), ("sex", S), ("account_type", I), ("city", S), ("occu", S),
    ("province", S), ("updated", S), ("tags", T.ArrayType(S)))
PROFILE_DOC_COLUMNS = ["doc_id", *PROFILE_DOC_FIELDS.names[1:]]


def with_profile_fields(docs: DataFrame) -> DataFrame:
    """``docs`` with ``valid`` (whether ``source`` is a JSON object) and the fields of profile documents as typed columns.

    Each ``source`` is parsed once: the parsed value comes out of a generator,
    so that no later filter repeats the parser.  ``account_id`` is the number as
    decimal text; ``age`` and ``account_type`` accept JSON integers or integer
    text; the string attributes are taken only when they are JSON strings, as written.
    """
    v = F.col("_v")
    fields = [
        number_text_field(v, "account_id").alias("account_id"),
        integer_field(v, "age").alias("age"),
        string_field(v, "sex").alias("sex"),
        integer_field(v, "account_type").alias("account_type"),
        string_field(v, "city").alias("city"),
        string_field(v, "occu").alias("occu"),
        string_field(v, "province").alias("province"),
        string_field(v, "updated").alias("updated"),
        string_array_field(v, "tags").alias("tags"),
    ]
    parsed = docs.select("*", F.explode(F.array(parse_object(F.col("source")))).alias("_v"))
    return parsed.select(*docs.columns, F.explode(F.array(F.struct(v.isNotNull().alias("valid"), *fields))).alias("_f")).select(*docs.columns, "_f.*")


def scan_profile_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read profile documents into typed columns; ``(typed, invalid)``.

    ``docs`` has doc_id and source, and may have the columns of
    ``with_profile_fields`` already.  Documents that are not JSON objects go to
    ``invalid`` with their doc_id.
    """
    fields = docs if "valid" in docs.columns else with_profile_fields(docs.select("doc_id", "source"))
    return fields.where("valid").select(*PROFILE_DOC_COLUMNS), fields.where("NOT valid").select("doc_id", "source")
