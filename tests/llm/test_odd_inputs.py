"""Every corpus operator on empty tables, clashing columns and very long texts; all values are made up for these tests."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from pyspark.sql import functions as F

from tagsmith.llm import decontamination, mixing, near_duplicates, personal_data, quotations, sharding, token_counts, topk_search, toxicity
from tagsmith.llm.tokenizing import tokenizer_json

DOCS = "doc_id long, text string, lang string, source string"


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "one two three four five six seven eight nine")], "item_id long, text string")
    vectors = topk_search.scaled_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    histogram = token_counts.length_histogram(token_counts.token_lengths(docs, tokenizer_json()))
    model = toxicity.fit_toxicity(docs.select("text", F.lit(1).alias("label")))
    for result in (topk_search.top_k(vectors, F.col("vec_id") % 100 == 0), personal_data.find_personal_data(docs),
                   token_counts.totals_by_limit(histogram), model.score(docs), decontamination.find_benchmark_passages(docs, some),
                   decontamination.find_benchmark_passages(some.withColumnRenamed("item_id", "doc_id"), items),
                   near_duplicates.group_near_duplicates(docs),
                   quotations.build_conversations(docs.select(F.col("doc_id").alias("message_id"), "text"))):
        assert result.count() == 0


def test_pipeline_over_empty_documents(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_added_columns_replace_those_of_the_same_name(spark):
    names = ("found", "score", "shard", "slot", "target", "draws", "source_size")
    rows = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit("s").alias("source"), F.lit(2).alias("size"),
                                  *(F.lit("old").alias(n) for n in names))
    model = toxicity.fit_toxicity(rows.select("text", F.lit(0).alias("label")))
    for result, added in ((personal_data.find_personal_data(rows), "found"), (model.score(rows), "score"),
                          (sharding.shard_by_ring(rows, ["doc_id"], 3), "shard"), (mixing.mix_sources(rows, ["doc_id"]), "target")):
        assert result.columns.count(added) == 1 and result.where(F.col(added).cast("string") == "old").count() == 0 and result.count() == 50


def test_a_very_long_message_is_linked(spark):
    long = " ".join(f"w{i}" for i in range(60_000))
    rows = spark.createDataFrame([(1, long), (2, f"yes\n> {long}")], "message_id long, text string")
    got = quotations.build_conversations(rows).collect()
    assert [(r[0], r[2], r[3]) for r in got] == [(1, 1, None), (1, 2, 1)]


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def valid(kind: str, found: str) -> bool:
        digits = [int(c) for c in found if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    return [(kind, m.start(), m.end()) for kind, pattern in BASE.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]


def test_personal_data_matches_a_plain_search(spark):
    rng = random.Random(8)
    parts = ["4111 1111 1111 1111", "5500-0000-0000-0004", "+49 (30) 1234-567", "10.0.0.1", "300.1.2.3", "a.b@c.de", "@", ".", " ", "-", "7", "12", "+", "(", "é", "😀", "x", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1_500)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in found.collect():
        got = [(s.kind, s.start, s.end) for s in row.found if s.kind in BASE]
        assert got == plain_spans(texts[row.doc_id]), texts[row.doc_id]
