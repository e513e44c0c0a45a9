"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before it kept, and the folder of tables; all but the last
return the columns of the documents.  ``run`` writes every stage's result, so
a lost executor never repeats more than one stage.

Rows with null or empty texts pass all filters and are encoded as empty.
Documents without a ``doc_id`` cannot be named by a filter and stay.  An empty
table stays empty throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.llm.common import read_table, written
from tagsmith.llm.decontamination import find_benchmark_passages
from tagsmith.llm.mixing import mix_sources, word_count
from tagsmith.llm.near_duplicates import group_near_duplicates
from tagsmith.llm.token_files import encode_corpus
from tagsmith.llm.toxicity import THRESHOLD, corpus_model
from tagsmith.operators.sizing import broadcast_if_small


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold.

    Only a hash of each row goes through scoring with its text.
    """
    row = F.xxhash64("doc_id", "text")
    scores = corpus_model(spark, sf_dir).score(docs.select(row.alias("row"), "text"))
    toxic = written(scores.where(F.col("score") >= THRESHOLD).select("row"), "toxic_documents")
    return docs.join(broadcast_if_small(toxic), row == F.col("row"), "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row of each repeated document."""
    groups = written(group_near_duplicates(docs).select("doc_id", "kept"), "near_duplicate_groups")
    copies = broadcast_if_small(groups.where("NOT kept").select("doc_id").distinct())
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.where("doc_id IS NULL").union(
        kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    contaminated = broadcast_if_small(written(found.select("doc_id").distinct(), "contaminated"))
    return docs.join(contaminated, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources draws it: never, once or twice."""
    rows = docs.select(F.struct("*").alias("row"), "source", "doc_id", word_count(F.col("text")).alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("crc"))
    return mix_sources(rows, ["doc_id", "crc"]).select("row", F.explode("draws")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, described by document."""
    return encode_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one says of its files."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
