"""Quality scores from naive Bayes support vectors over n-grams of words and of their shapes.

A text is described by which n-grams it holds: one or two words, and one to
three shapes in a row.  A shape says how a word is written: capitals, digits,
punctuation around it, whether it starts a line or repeats the word before.
Each indicator is scaled by the logarithm of how much more frequent it is in
good texts than in poor ones, and a linear hinge-loss model is fitted to the
scaled indicators by dual coordinate descent.  A logistic curve fitted on other
labelled rows turns its margins into probabilities.

The model learns from at most about ``max_rows`` labelled rows, chosen by a hash
of their ids.  Every document is scored over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.llm.common import read_table, written
from tagsmith.llm.shingles import Shingler, mix
from tagsmith.llm.toxicity import held_out

#: Labelled rows that a model learns from.
MAX_ROWS = 20_000
THRESHOLD = 0.7
#: N-grams are told apart by hashes of so many values; value 0 is the constant that every text has.
FEATURES = 1 << 18

_SLICE_BYTES = 1_000_000
_U = np.uint64
# For each byte: a capital, another letter, a digit or punctuation, counted 16 bits apart.
_KIND = np.full(256, 1 << 48, _U)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[48:58] = 1 << 32
_KIND[97:123] = _KIND[128:] = 1 << 16
_KIND[65:91] = 1
_PUNCTUATION = np.where(_KIND == 1 << 48, np.arange(256), 0).astype(_U)


def _hashed(values: np.ndarray, seed: int) -> np.ndarray:
    return (mix(values, seed) % _U(FEATURES - 1)).astype("i4") + 1


def _shapes(data: np.ndarray, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number for how each word is written."""
    sums = np.add.reduceat(_KIND[data], places)
    capitals, letters, digits, marks = (((sums >> _U(16 * i)) & _U(0xFFFF)).astype("i8") for i in range(4))
    last = places + np.maximum(capitals + letters + digits + marks, 1) - 1
    flags = [capitals > 0, (capitals > 1) & (letters == 0), letters > 0, digits > 0, np.concatenate([[False], hashes[1:] == hashes[:-1]]),
             data[places - 1] == 10, marks > 1, marks > 2]
    shape = sum(flag.astype(_U) << _U(i) for i, flag in enumerate(flags))
    for i, at in enumerate((places, np.maximum(last - 1, places), last)):
        shape |= _PUNCTUATION[data[np.minimum(at, len(data) - 1)]] << _U(8 * (i + 1))
    return shape


def ngrams_of(texts: pa.Array, shingler: Shingler) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams, counts): the distinct hashed n-grams of all texts in a row, and how many each text has."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, "i8", len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, "u1")[offsets[0]:offsets[-1]] if data else np.zeros(0, "u1")
    offsets = offsets - offsets[0]
    words, places = shingler.words(data, offsets[:-1])
    grams = []
    if len(words):
        shapes = _shapes(data, words, places)
        for values, longest, seed in ((words, 2, 20), (shapes, 3, 30)):
            rolling = values
            for n in range(1, longest + 1):
                grams.append((n, _hashed(rolling, seed + n)))
                rolling = mix(rolling[:-1]) + values[n:]
    ends, out = np.searchsorted(places, offsets), []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        out.append(np.unique(np.concatenate([np.zeros(1, "i4"), *(hashed[a:max(a, b - n + 1)] for n, hashed in grams)])))
    return np.concatenate(out), np.array([len(o) for o in out])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the n-grams of their texts."""
    shingler = Shingler(1)
    for batch in batches:
        step = max(1, int(len(batch) * _SLICE_BYTES / max(1, batch.column("text").nbytes)))
        for part in (batch.slice(i, step) for i in range(0, len(batch), step)):
            yield part, *ngrams_of(part.column("text"), shingler)


def _keep_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, grams, counts in _described(batches):
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype("i4"), grams)
        yield pa.RecordBatch.from_arrays([part.column("label"), part.column("calibrates"), lists], names=["label", "calibrates", "ngrams"])


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each n-gram, the logarithm of its share among those of good rows over that of poor ones, both counted from 1."""
    counts = np.ones((2, FEATURES))
    for row, label in zip(rows, good.astype("i8")):
        counts[label, row] += 1
    poor, good = counts / counts.sum(axis=1, keepdims=True)
    ratios = np.log(good / poor)
    ratios[0] = 1.0
    return ratios


def descend(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: float = 1.0, rounds: int = 10) -> np.ndarray:
    """Weights of the hinge-loss model of ``rows``, each the indicators that are set, times ``scale``, at unit length.

    Dual coordinate descent: one row after the other gets the multiplier,
    between 0 and ``cost``, that is best while all others stay.
    """
    weights, alphas, rng = np.zeros(len(scale)), np.zeros(len(rows)), np.random.default_rng(1)
    lengths = [np.sqrt((scale[row] ** 2).sum()) for row in rows]
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            row, values = rows[i], scale[rows[i]] / lengths[i]
            alpha = min(max(alphas[i] - (signs[i] * (weights[row] @ values) - 1), 0.0), cost)
            if alpha != alphas[i]:
                weights[row] += (alpha - alphas[i]) * signs[i] * values
                alphas[i] = alpha
    return weights


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``labels``, by Newton's method with a small penalty."""
    x, at = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.01 * np.eye(2), x.T @ (labels - p) - 0.01 * at)
        at = at + np.clip(step, -5, 5)
    return float(at[0]), float(at[1])


@dataclass(frozen=True)
class QualityModel:
    """``weights`` and squared ``scale`` by n-gram, and the curve over margins; without weights the offset decides alone."""

    weights: np.ndarray
    squares: np.ndarray
    slope: float
    offset: float

    def margins(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(self.weights[grams], starts) / np.sqrt(np.add.reduceat(self.squares[grams], starts))

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` (doc_id, text) as doc_id and ``score`` (0 to 1, higher: good is likelier); null texts count as empty."""
        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, grams, counts in _described(batches):
                power = np.clip(self.slope * self.margins(grams, counts) + self.offset, -30, 30)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-power)))], names=["doc_id", "score"])

        return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on ``labelled`` (text string, label 0 or 1), a bounded sample; rows with a null label are left out.

    A third of the rows only serves to calibrate.  Without rows of both kinds
    in both parts, every text gets the share of good rows.
    """
    place = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(3))
    known = labelled.where("label IS NOT NULL").select("text", F.col("label").cast("int").alias("label"), (place == 0).alias("calibrates"))
    sample = written(known.mapInArrow(_keep_ngrams, "label int, calibrates boolean, ngrams array<int>"), "quality_sample")
    sizes = {(r.calibrates, r.label): r["count"] for r in sample.groupBy("calibrates", "label").count().collect()}
    if len(sizes) < 4:
        share = (sum(n for (_, label), n in sizes.items() if label) + 0.5) / (sum(sizes.values()) + 1)
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), 0.0, float(np.log(share / (1 - share))))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        grams, labels = [row.values.to_numpy() for row in table.column("ngrams")], table.column("label").to_numpy()
        other = table.column("calibrates").to_numpy()
        learned, kept = ([g for g, o in zip(grams, other) if o == part] for part in (False, True))
        scale = log_count_ratios(learned, labels[~other])
        model = QualityModel(descend(learned, 2.0 * labels[~other] - 1, scale) * scale, scale ** 2, 1.0, 0.0)
        slope, offset = _logistic(model.margins(np.concatenate(kept), np.array([len(g) for g in kept])), labels[other])
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "squares": [model.squares.tobytes()], "slope": [slope], "offset": [offset]})

    fitted = sample.coalesce(1).mapInArrow(fit, "weights binary, squares binary, slope double, offset double").first()
    return QualityModel(np.frombuffer(fitted["weights"]), np.frombuffer(fitted["squares"]), fitted["slope"], fitted["offset"])


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) with the label of ``labels`` (doc_id, label), for at most about ``max_rows`` ids.

    The sample is drawn from the labels, so only their ids are copied to the
    tasks that read texts, and no text is shuffled.
    """
    share = min(1.0, max_rows / max(1, labels.count()))
    return docs.join(F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) <= 1_000_003 * share)), "doc_id").select("text", "label")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of all ``documents``; predicted is 1 from a score of 0.7.

    The model is fitted on labelled documents that are not held out.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out(F.col("doc_id")))
    return fit_quality(labelled_sample(docs, labels)).score(docs).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
