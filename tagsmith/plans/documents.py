"""The profile document index as a stored table: typed columns beside each document, and merges that write what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagsmith.operators.documents import PROFILE_DOC_FIELDS, with_profile_fields
from tagsmith.session import stable_run_dir
from tagsmith.sinks.buckets import BucketedTable
from tagsmith.sources.tables import TABLE_SCHEMAS, TableSet, file_signature


def typed_documents(spark: SparkSession, tables: TableSet, root: str | None = None) -> DataFrame:
    """``profile_docs`` with the typed columns of ``with_profile_fields``, kept at ``root`` between runs.

    The copy is brought up to date when the export's files have changed, and then
    only changed documents are parsed.  Filters on typed columns reach the scan.
    """
    docs = tables["profile_docs"].select("doc_id", "source")
    root = root or stable_run_dir(spark, "typed_documents", tables.base_dir or "catalog")
    stored = BucketedTable(spark, root, ["doc_id"], TABLE_SCHEMAS["profile_docs"], PROFILE_DOC_FIELDS, with_profile_fields)
    origin = file_signature(docs)
    if origin is None or origin != stored.origin():
        stored.replace(docs, origin or "")
    return stored.read()


def merged_documents(spark: SparkSession, tables: TableSet, new_docs: DataFrame, root: str) -> DataFrame:
    """The index at ``root`` after ``new_docs`` (doc_id, source) replaced or joined its documents.

    The index starts as the export ``profile_docs`` and starts again when the
    export's files change.  A merge writes only the buckets with changed documents.
    """
    docs = tables["profile_docs"].select("doc_id", "source")
    stored = BucketedTable(spark, root, ["doc_id"], TABLE_SCHEMAS["profile_docs"])
    origin = file_signature(docs)
    if origin is None or origin != stored.origin():
        stored.replace_merged(docs, new_docs, origin or "")
    else:
        stored.upsert(new_docs)
    return stored.read()
