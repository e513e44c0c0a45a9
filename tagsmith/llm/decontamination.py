"""Benchmark passages in documents, found in any letter case, even when their numbers or names were changed.

Texts are turned into templates: numbers, names (capitalised words) and units
become typed placeholders, all other words are lower-cased.  Windows of eight
template words are hashed and joined with those of the benchmark, and so are
windows of the words themselves without regard to case.  Windows that match
either way along one alignment make up an occurrence.  It counts when enough of
the item stands there word for word, or when it spans enough of the item and its
slots are consistent: each value of the benchmark stands for one value in the
document, and the other way round.  Items shorter than a window are one window
of their own length.

Only Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.llm.common import read_table, written
from tagsmith.operators.sizing import broadcast_if_small

WINDOW = 8
#: Words that an occurrence must span; shorter items must match as a whole.
LEAST_WORDS = 13
#: Words of a template window that are no placeholders; windows with fewer match by their words alone.
LEAST_LITERAL = 4

# Common units of measure and money.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "mg", "g", "kg",
         "ton", "tons", "pound", "pounds", "ounce", "ounces", "ml", "l", "liter", "liters", "litre", "litres", "gallon",
         "gallons", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month",
         "months", "year", "years", "dollar", "dollars", "cent", "cents", "euro", "euros", "percent", "degrees")


def words_of(text: Column) -> Column:
    """Words and numbers of a text, in order; empty for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[0-9]++(?:[.,][0-9]++)*+|[\p{L}\p{M}]++"), F.lit(0))


def template_of(words: Column) -> Column:
    """Each word as it stands in a template."""
    def slot(word: Column) -> Column:
        low = F.lower(word)
        return (F.when(word < ":", "<number>").when(low.isin(*UNITS), "<unit>").when(word != low, "<name>").otherwise(low))

    return F.transform(words, slot)


def _caseless(word: Column) -> Column:
    """A word without its letter case; ß has no capital of its own and is written SS."""
    return F.replace(F.lower(word), F.lit("ß"), F.lit("ss"))


def _windows(words: Column, size: Column) -> Column:
    """Hashes of all windows of ``size`` words, in order; empty for fewer words."""
    n = F.size(words) - size + 1
    hashes = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.xxhash64(size, F.slice(words, i, size)))
    return F.when(n > 0, hashes).otherwise(F.array().cast("array<bigint>"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Occurrences of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    One row per document and item: doc_id, item_id, matched_words (the longest
    occurrence), item_words and changed_slots (placeholders whose value
    differs in more than case).  Documents without an occurrence have no row.
    Null and empty texts match nothing.  Rows without a doc_id are left out;
    rows that share one count as one document.
    """
    items = written(benchmark.where("item_id IS NOT NULL").dropDuplicates(["item_id", "text"])
                    .select("item_id", words_of(F.col("text")).alias("item")).withColumn("item_template", template_of(F.col("item")))
                    .withColumn("item_plain", F.transform("item", _caseless))
                    .withColumn("size", F.least(F.size("item"), F.lit(WINDOW))).where("size > 0"),
                    "benchmark_templates")
    literal = F.size(F.filter(F.slice("item_template", F.col("at") + 1, F.col("size")), lambda w: ~w.startswith("<")))

    def item_windows(words: str) -> DataFrame:
        return items.select("item_id", "item_template", "size", F.posexplode(_windows(F.col(words), F.col("size"))).alias("at", "window"))

    known = (item_windows("item_template").where(literal >= LEAST_LITERAL).union(item_windows("item_plain")).distinct()
             .select("item_id", "at", "window", "size", F.size("item_template").alias("item_words")))
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())  # at most WINDOW numbers

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    hashed = (texts.select("doc_id", words_of(F.col("text")).alias("words"))
              .select("doc_id", template_of(F.col("words")).alias("template"), F.transform("words", _caseless).alias("plain"))
              .select("doc_id", F.explode(F.array(*(
                  F.arrays_zip(_windows(F.col("template"), F.lit(n)).alias("template"), _windows(F.col("plain"), F.lit(n)).alias("plain"))
                  for n in sizes or [WINDOW]))).alias("hashes")))
    windows = (hashed.select("doc_id", F.posexplode("hashes").alias("place", "both"))
               .select("doc_id", "place", F.explode(F.array("both.template", "both.plain")).alias("window")))
    # Rows of the benchmark side are five numbers, so their count bounds its size.
    matches = windows.join(broadcast_if_small(written(known, "benchmark_windows")), "window")
    runs = written(
        matches.groupBy("doc_id", "item_id", "item_words", "size", (F.col("place") - F.col("at")).alias("shift"))
        .agg(F.min("at").alias("first"), (F.max("at") + F.col("size")).alias("last"), F.count_distinct("at").alias("windows"))
        .where(F.col("windows") + F.col("size") - 1 >= F.least(F.lit(LEAST_WORDS), "item_words")), "benchmark_matches")

    found = (texts.join(runs, "doc_id").join(items.select("item_id", "item", "item_template"), "item_id")
             .withColumn("words", words_of(F.col("text"))).drop("text")
             .withColumn("template", template_of(F.slice("words", F.col("first") + F.col("shift") + 1, F.col("last") - F.col("first")))))
    length = F.col("last") - F.col("first")
    aligned = F.arrays_zip(F.slice("item", F.col("first") + 1, length).alias("asked"),
                           F.slice("words", F.col("first") + F.col("shift") + 1, length).alias("given"),
                           F.slice("item_template", F.col("first") + 1, length).alias("kind"), F.col("template").alias("same"))
    slots = F.filter("aligned", lambda x: (x["kind"] == x["same"]) & x["kind"].startswith("<"))
    equal = F.array_join(F.transform("aligned", lambda x: F.when(_caseless(x["asked"]) == _caseless(x["given"]), "=").otherwise(".")), "")
    verbatim = F.contains(equal, F.repeat(F.lit("="), F.least(F.lit(LEAST_WORDS), "item_words")))
    pairs = F.array_distinct(F.transform("slots", lambda x: F.struct(
        _caseless(x["asked"]).alias("asked"), _caseless(x["given"]).alias("given"))))
    consistent = ((F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["asked"]))))
                  & (F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["given"])))))
    return (found.withColumn("aligned", aligned).withColumn("slots", slots).withColumn("pairs", pairs).where(verbatim | consistent)
            .groupBy("doc_id", "item_id").agg(
                F.max(length).cast("int").alias("matched_words"), F.max("item_words").alias("item_words"),
                F.min(F.size(F.filter("slots", lambda x: _caseless(x["asked"]) != _caseless(x["given"])))).alias("changed_slots")))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` that hold a passage of ``benchmark``, with the item."""
    return find_benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
