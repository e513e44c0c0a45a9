"""Toxicity scores from boosted trees over a few dense text features.

The lexicon is a short list of insults and the word beginnings that labelled
texts show to be far more frequent in toxic ones.  Features are how often it
is met, how often near words that address somebody, how often in disguised
spelling, and the shares of capitals, exclamation marks and odd spellings.
Gradient-boosted trees turn them into a margin, and isotonic regression on
labelled rows that the trees have not seen turns margins into probabilities.

The model is fitted on at most about ``max_rows`` labelled rows, chosen by a
hash of the text; every document is scored, each over its whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.llm.common import read_table, release_memory, written

MAX_ROWS = 20_000
MAX_LEXICON = 2_000
THRESHOLD = 0.3
NEAR = 40

# Common insults in English, German, French and Spanish.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown",
           "dumb", "bastard", "asshole", "bitch", "fuck", "retard", "arschloch", "dummkopf", "hurensohn", "wichser",
           "connard", "salope", "encul", "merde", "imbécile", "gilipollas", "cabrón", "pendejo", "puta", "estúpid")
# Words that address somebody, in the same languages.
SECOND_PERSON = ("you", "your", "yours", "yourself", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "toi", "ton", "ta", "tes", "vous", "votre", "te", "ti", "usted", "vosotros")
_PREFIXES = (4, 5, 6)


def _learned_stems(texts: DataFrame) -> list[str]:
    """Word beginnings and words of ``texts`` (text, label) that mark toxic texts beyond chance."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    stems = F.flatten(F.transform(words, lambda w: F.array(F.concat(w, F.lit(" ")), *(F.left(w, F.lit(n)) for n in _PREFIXES))))
    counts = (texts.select("label", F.explode(F.array_distinct(stems)).alias("stem"))
              .groupBy("stem").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("k")).where("k >= 3"))
    rate = float(texts.agg(F.avg("label")).first()[0])
    clean = F.col("n") - F.col("k")
    # How surprising the toxic share of a stem is, in natural logarithms of its odds.
    surprise = (F.col("k") * F.log(F.col("k") / (F.col("n") * rate))
                + F.when(clean > 0, clean * F.log(clean / (F.col("n") * (1 - rate)))).otherwise(0.0))
    best = counts.where((F.col("k") > 0.8 * F.col("n")) & (surprise > 13)).orderBy(F.desc(surprise), "stem").limit(MAX_LEXICON)
    return [row.stem for row in best.select("stem").collect()]


def text_features(stems: list[str]) -> Callable[[Column], Column]:
    """A function from a text column to an array of features; null counts as empty."""
    leet = str.maketrans("01345$@!7", "oieassait")
    blank = {ord(c): " " for c in "\t\n\r\x0b\x0c.,;:!?\"'()[]{}<>«»„“”‚‘’¿¡-–—/\\|*_#~`=+&%"}

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        import ahocorasick

        finder = ahocorasick.Automaton()
        for stem in stems:
            finder.add_word(" " + stem, 1)
        for word in SECOND_PERSON:
            finder.add_word(f" {word} ", 0)
        finder.make_automaton()
        odd = re.compile(r"[^\W\d_][0-9$@!*]+[^\W\d_]|([^\W\d_])\1\1")
        capital = re.compile(r"[A-ZÀ-ÖØ-Þ]{2,}")

        def describe(text: str | None) -> list[float]:
            text = text or ""
            flat = f" {text.lower().translate(blank)} "
            words = max(1, text.count(" ") + text.count("\n") + 1)
            hits, near, last_hit, last_you = 0, 0, -10 * NEAR, -10 * NEAR
            for at, toxic in finder.iter(flat):
                if toxic:
                    hits, last_hit = hits + 1, at
                    near += at - last_you < NEAR
                else:
                    near += at - last_hit < NEAR
                    last_you = at
            strange = [re.split(r"\s", text[max(0, m.start() - NEAR):m.start()])[-1] + re.split(r"\s", text[m.start():m.end() + NEAR])[0]
                       for m in odd.finditer(text)]
            plain = " " + " ".join(re.sub(r"(.)\1\1+", r"\1", w.lower().translate(leet)) for w in strange) + " "
            disguised = sum(toxic for _, toxic in finder.iter(plain)) if strange else 0
            return [min(hits, 20.0), hits / words, min(near, 20.0), near / words, min(disguised, 20.0), len(strange) / words,
                    sum(len(w) for w in capital.findall(text)) / (len(text) + 1), text.count("!") / words, text.count("?") / words]

        found = pa.array([describe(t.as_py()) for t in texts], pa.list_(pa.float64()))
        release_memory()
        return found

    return features


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model; ``rate`` alone is used when the labels were of one kind."""

    stems: list[str]
    rate: float
    trees: GBTClassificationModel | None = None
    scale: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``text`` replaced by ``score`` (0 to 1, higher: toxic is likelier), also where there was one."""
        rest = [c for c in docs.columns if c not in (text, "score")]
        if self.trees is None or self.scale is None:
            return docs.select(*rest, F.lit(self.rate).alias("score"))
        described = docs.select(*rest, array_to_vector(text_features(self.stems)(F.col(text))).alias("__features"))
        scored = self.scale.transform(_with_margin(self.trees, described))
        return scored.select(*rest, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "__score")).alias("score"))


def _with_margin(trees: GBTClassificationModel, described: DataFrame) -> DataFrame:
    return trees.transform(described).withColumn("__margin", vector_to_array("__raw")[1])


def fit_toxicity(labelled: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Fit on ``labelled`` (text string, label 0 or 1); rows with a null label are left out.

    A third of the rows only serves to calibrate.  Without rows of both kinds
    in both parts, the share of toxic rows is the score of every text.
    """
    known = labelled.where("label IS NOT NULL").select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    n = known.count()
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    sample = written(known.where(place <= 1_000_003 * min(1.0, max_rows / max(1, n))).withColumn("part", place % 3), "toxicity_sample")
    train, calibrate = sample.where("part > 0"), sample.where("part = 0")
    kinds = sample.groupBy(F.col("part") > 0).agg(F.min("label").alias("low"), F.max("label").alias("high")).collect()
    if [(k.low, k.high) for k in kinds] != [(0, 1), (0, 1)]:
        return ToxicityModel([], float(sample.agg(F.avg("label")).first()[0] or 0.0))
    stems = sorted({*INSULTS, *_learned_stems(train)})
    described = written(sample.select("part", "label", text_features(stems)(F.col("text")).alias("values")), "toxicity_features")
    described = described.select("part", "label", array_to_vector("values").alias("__features")).coalesce(4)
    boosting = GBTClassifier(featuresCol="__features", labelCol="label", predictionCol="__class", maxIter=12, maxDepth=3,
                             stepSize=0.3, seed=1).setRawPredictionCol("__raw").setProbabilityCol("__probability")
    trees = boosting.fit(described.where("part > 0"))
    scale = IsotonicRegression(featuresCol="__margin", labelCol="label", predictionCol="__score").fit(
        _with_margin(trees, described.where("part = 0")))
    return ToxicityModel(stems, 0.0, trees, scale)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def corpus_model(spark: SparkSession, base_dir: str) -> ToxicityModel:
    """The model fitted on the labelled ``documents`` that are not held out."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("label")).where(~held_out(F.col("doc_id")))
    return fit_toxicity(read_table(spark, base_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of all ``documents``; predicted is 1 from a score of 0.3."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return corpus_model(spark, base_dir).score(docs).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
