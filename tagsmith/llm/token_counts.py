"""Token totals for every context limit, from an exact histogram of document lengths.

One pass encodes the documents and counts them by length.  Sums over the
histogram then answer, for any limit, how many tokens remain when longer
documents are cut there, how many documents are cut, and which share of them
fits; the texts are not read again for another limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsmith.llm.common import read_table, release_memory, written
from tagsmith.llm.tokenizing import slices, text_encoder, tokenizer_json

_RANGE = 1024


def token_lengths(docs: DataFrame, definition: str) -> DataFrame:
    """(n_tokens) of every row of ``docs``; a null or empty text has 0."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        for batch in batches:
            for _, part in slices(batch.column("text")):
                yield pa.RecordBatch.from_pydict({"n_tokens": pa.array([len(x) for x in encoder.encode(part)],
                                                                       pa.int64())})
        release_memory()

    return docs.select("text").mapInArrow(lengths, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """(n_tokens, documents): how many rows have each length."""
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """Totals at every length that occurs, taken as the context limit.

    Columns: context_limit; documents of that length; documents_within
    (no longer); documents_cut (longer); tokens_within (of documents no
    longer); tokens_kept (all documents, each cut at the limit); quantile
    (share of documents no longer).  Between two neighbouring limits
    ``tokens_kept`` grows by ``documents_cut`` for each token, so other limits
    follow exactly.  An empty histogram gives no rows.

    Sums are taken within ranges of lengths and carried from range to range,
    so no task sorts the whole histogram.
    """
    part = F.floor(F.col("n_tokens") / _RANGE)
    tokens = F.col("n_tokens") * F.col("documents")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    ranges = (histogram.groupBy(part.alias("part"))
              .agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
              .select("part", F.coalesce(F.sum("d").over(earlier), F.lit(0)).alias("docs_before"),
                      F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("tokens_before"),
                      F.sum("d").over(every).alias("all_docs")))
    upto = Window.partitionBy("part").orderBy("n_tokens")
    sums = (histogram.withColumn("part", part).join(ranges, "part")
            .withColumn("documents_within", F.col("docs_before") + F.sum("documents").over(upto))
            .withColumn("tokens_within", F.col("tokens_before") + F.sum(tokens).over(upto))
            .withColumn("documents_cut", F.col("all_docs") - F.col("documents_within")))
    return sums.select(
        F.col("n_tokens").alias("context_limit"), "documents", "documents_within", "documents_cut", "tokens_within",
        (F.col("tokens_within") + F.col("n_tokens") * F.col("documents_cut")).alias("tokens_kept"),
        (F.col("documents_within") / F.col("all_docs")).alias("quantile"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``totals_by_limit`` of all ``documents``."""
    lengths = token_lengths(read_table(spark, base_dir, "documents"), tokenizer_json())
    return totals_by_limit(written(length_histogram(lengths), "token_lengths"))
