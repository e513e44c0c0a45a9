"""Sources mixed to target weights by a splitting tree over blocks.

Targets: each source gets a share of the mix by its weight, but at most
``MAX_REPEATS`` times its own size; what it cannot fill goes to the others by
weight.  Draws: a source's documents are put in a random order and cut into
blocks; whole passes over the source and a last partial one reach its target.
Output shards: at each node of a binary tree, the blocks are split at random
between the shards on the left and on the right, in exact numbers.  What each
source sends left is a multivariate hypergeometric draw, so every shard holds
nearly the same mix, no block goes twice, and rows need only a local shuffle.

Only Spark functions are used.  Random choices are hashes, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsmith.llm.common import read_table, written

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
OUTPUT_SHARDS = 16
BLOCKS_PER_SHARD = 64
_CELL_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = SHARE) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size, documents; one row per source).

    Adds ``source_no`` (from 1, by code point, null last), ``weight`` and
    ``target``.  Sources are filled in the order in which they reach their
    limits, which gives the same as sharing again until none is above.
    """
    no = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") - 1) % len(WEIGHTS) + 1)
    limit = MAX_REPEATS * F.col("source_size")
    by_need = Window.orderBy(limit / F.col("weight"), "source_no")
    earlier, every = by_need.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    filled = (
        sizes.withColumn("source_no", no).withColumn("weight", weight)
        .withColumn("words", share * F.sum("source_size").over(every)).withColumn("weights", F.sum("weight").over(every))
        .withColumn("level", (F.col("words") - F.coalesce(F.sum(limit).over(earlier), F.lit(0)))
                    / (F.col("weights") - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
        .withColumn("full", limit <= F.col("level") * F.col("weight")))
    # The first source that is not full sets the level of all later ones.
    level = F.min(F.when(~F.col("full"), F.struct(limit / F.col("weight"), "source_no", "level"))).over(every)["level"]
    return filled.select("source", "source_no", "source_size", "documents", "weight",
                         F.when(F.col("full"), limit.cast("double")).otherwise(F.col("weight") * level).alias("target"))


def split_blocks(blocks: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """``blocks`` (source_no, block, pass) with ``output_shard``, by the splitting tree."""
    node = Window.partitionBy("lo")
    out = blocks.withColumn("lo", F.lit(0)).withColumn("hi", F.lit(n_shards))
    for depth in range((n_shards - 1).bit_length()):
        draw = F.xxhash64(F.lit(seed), F.lit(depth), "source_no", "block", "pass")
        half = F.floor((F.col("lo") + F.col("hi") + 1) / 2).cast("int")
        left = F.floor(F.count(F.lit(1)).over(node) * (half - F.col("lo")) / (F.col("hi") - F.col("lo")))
        goes_left = F.row_number().over(node.orderBy(draw, "source_no", "block", "pass")) <= left
        out = (out.withColumn("half", half).withColumn("left", goes_left | (F.col("hi") - F.col("lo") == 1))
               .withColumn("lo", F.when(F.col("left"), F.col("lo")).otherwise(F.col("half")))
               .withColumn("hi", F.when(F.col("left") & (F.col("half") > F.col("lo")), F.col("half")).otherwise(F.col("hi"))))
    return out.select("source_no", "block", "pass", F.col("lo").alias("output_shard"))


def mix_sources(docs: DataFrame, key: list[str], n_shards: int = OUTPUT_SHARDS, seed: int = 0) -> DataFrame:
    """``docs`` (with source and size in words) and what the mix draws of each row.

    Adds source_size, target, and ``draws``: one (output_shard, place) for each
    time that the row is drawn, at most twice; sorting a shard by place is its
    local shuffle.  ``key`` names columns that tell rows apart.  A source's
    words differ from its target by at most half of one document.  Rows
    without words follow the others of their source.  Nulls are a source of
    their own; an empty table stays empty.  Columns that are added replace those
    of the same name.

    A source of any size is ordered in cells of about 2,000 rows, and sums
    are carried from cell to cell.
    """
    docs = docs.drop("source_no", "source_size", "documents", "target", "draws")
    targets = written(source_targets(docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))), "mix_targets")
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    block_words = max(1.0, total / (n_shards * BLOCKS_PER_SHARD))

    order = F.xxhash64(F.lit(seed), *key)
    cell = F.floor((order / F.lit(2.0 ** 64) + 0.5) * F.ceil(F.col("documents") / _CELL_ROWS))
    names = [c for c in docs.columns if c != "source"]
    known = targets.select(F.col("source").alias("__source"), "source_no", "source_size", "documents", "target")
    placed = (docs.join(known, F.col("source").eqNullSafe(F.col("__source")))
              .withColumn("__order", order).withColumn("__cell", cell))
    earlier = Window.partitionBy("source_no").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (placed.groupBy("source_no", "__cell").agg(F.sum("size").alias("words"))
             .select("source_no", "__cell", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("__base")))
    within = Window.partitionBy("source_no", "__cell").orderBy("__order", *key).rowsBetween(Window.unboundedPreceding, -1)
    begins = F.col("__base") + F.coalesce(F.sum("size").over(within), F.lit(0))

    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    partial = F.col("target") - passes * F.col("source_size")
    blocks = (targets.where("source_size > 0")
              .select("source_no", "source_size", "target", F.explode(F.sequence(
                  F.lit(0), F.floor(F.col("source_size") / block_words).cast("int"))).alias("block"))
              .withColumn("passes", (passes + (F.col("block") * block_words < partial).cast("int")).cast("int"))
              .where("passes > 0")
              .select("source_no", "block", F.explode(F.sequence(F.lit(1), "passes")).alias("pass")))
    shards = (split_blocks(blocks, n_shards, seed).groupBy("source_no", "block")
              .agg(F.array_sort(F.collect_list(F.struct("pass", "output_shard"))).alias("__shards"))
              .withColumnRenamed("block", "__block"))

    times = passes + ((F.col("__begins") + F.col("size") / 2 < partial) & (F.col("size") > 0)).cast("int")
    drawn = (placed.join(cells, ["source_no", "__cell"]).withColumn("__begins", begins)
             .withColumn("__times", times.cast("int"))
             .withColumn("__block", F.floor(F.col("__begins") / block_words).cast("int"))
             .join(shards, ["source_no", "__block"], "left"))
    draws = F.transform(F.slice("__shards", F.lit(1), F.col("__times")), lambda s: F.struct(
        s["output_shard"].alias("output_shard"), F.xxhash64(F.col("__order"), s["pass"]).alias("place")))
    none = F.array().cast("array<struct<output_shard:int,place:bigint>>")
    return drawn.select("source", *names, "source_size", "target", F.coalesce(draws, none).alias("draws"))


def rank_draws(mixed: DataFrame, n_shards: int = OUTPUT_SHARDS) -> DataFrame:
    """``mixed`` with ``ranks``: where each of a row's ``draws`` stands in its output shard once that is shuffled, from 0.

    A shard is ordered by place in cells of about 2,000 draws, and counts are
    carried from cell to cell.
    """
    rows = written(mixed.withColumn("__row", F.monotonically_increasing_id()), "mix_draws")
    cells = 1 + rows.count() // (n_shards * _CELL_ROWS)
    drawn = (rows.select("__row", F.posexplode("draws").alias("no", "draw")).select("__row", "no", "draw.*")
             .withColumn("cell", F.floor((F.col("place") / F.lit(2.0 ** 64) + 0.5) * cells)))
    earlier = Window.partitionBy("output_shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = (drawn.groupBy("output_shard", "cell").count()
             .select("output_shard", "cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base")))
    within = F.row_number().over(Window.partitionBy("output_shard", "cell").orderBy("place", "__row", "no"))
    ranks = (drawn.withColumn("within", within).join(bases, ["output_shard", "cell"])
             .groupBy("__row").agg(F.array_sort(F.collect_list(F.struct("no", (F.col("base") + F.col("within") - 1).alias("rank")))).alias("ranks")))
    return (rows.join(ranks, "__row", "left").drop("__row")
            .withColumn("ranks", F.coalesce(F.col("ranks.rank"), F.array().cast("array<bigint>"))))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` mixed by source: doc_id, size, source_size, target, taken, output_shards and ranks.

    ``taken`` counts the words that the mix draws from the document, repeats
    included.  ``ranks`` has the document's position in each output shard.
    """
    docs = written(read_table(spark, base_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("crc")),
        "document_words")
    return rank_draws(mix_sources(docs, ["doc_id", "crc"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"),
        F.transform("draws", lambda d: d["output_shard"]).alias("output_shards"), "ranks")
