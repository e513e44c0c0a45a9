"""Phrases whose words stand together far more often than chance, counted through FM-indexes over word ids.

1. Every task cuts its texts into shards of one language each: a sequence of
   word ids with breaks at punctuation, and the words behind the ids.
2. An FM-index of each shard extends every word by the one on its left, which
   gives all pairs with their counts.  Sums across shards, by a hash of word or
   pair, are never too low, so they show what cannot be frequent.  The rest is
   marked in a bitmap of fixed size that goes to all tasks.  Then the same is
   done for three words in a row whose pairs are marked: most are rare, and the
   more text there is, the more of them there are.
3. Shards are broken again wherever a pair is not marked.  What is left is
   indexed four words deep, and interval extension counts the phrases of two to
   five words.  Those with three words in a row that are not marked are left out.
   Sums across shards by the phrases themselves are exact.
4. A phrase is left out when one of its left or right extensions is as frequent
   as itself; the others are scored.

Languages are never gathered in one task: a frequent one has more shards.  Where
the bitmap is crowded, more phrases are counted that turn out to be rare, but
the results stay the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsmith.llm.common import read_table, release_memory, written
from tagsmith.llm.shingles import Shingler, mix

LONGEST = 5
LEAST_COUNT = 100
BEST = 2_000
#: Bytes of text that a task holds before it turns those of the largest language into a shard.
HELD_BYTES = 6_000_000
#: Bits of the map of what may be frequent: 16 MB for every task.
MAP_BITS = 27

_SLICE_BYTES = 2_000_000
_SHARDS = "lang string, n long, length long, ids binary, hashes binary, words binary"
_HASHES = "key long, n long"
_PHRASES = "lang string, phrase string, n long"
_U = np.uint64
_BYTES = np.arange(256, dtype="u1")
_BYTES[65:91] += 32
_BYTES[[ord(c) for c in ".,;:!?\x0b\x0c\r"]] = 10


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values), codec="zstd", asbytes=True)


def _make_shard(texts: list[pa.Array], lang: str) -> Iterator[pa.RecordBatch]:
    """The words of ``texts``, with ids from 1, and their sequence with 0 for breaks."""
    joined = pc.binary_join_element_wise(pa.chunked_array(texts).combine_chunks(), *(pa.scalar(s, pa.large_string()) for s in ("", "\n")))
    _, offsets, data = joined.buffers()
    ends = np.frombuffer(offsets, "i8", len(joined) + 1, joined.offset * 8)
    data = _BYTES[np.frombuffer(data, "u1")[ends[0]:ends[-1]]]
    hashes, starts = Shingler(1).words(data, np.zeros(1, "i8"))
    if not len(hashes):
        return
    hashes, first, ids = np.unique(hashes, return_index=True, return_inverse=True)
    pieces = np.searchsorted(np.flatnonzero(data == 10), starts)
    places = np.arange(1, len(ids) + 1) + np.cumsum(np.diff(pieces, prepend=pieces[0]) > 0)
    sequence = np.zeros(places[-1] + 2, "u4")
    sequence[places] = ids + 1

    # Each word with the blank after it, which becomes a line end.
    blanks, start = np.flatnonzero((data == 32) | (data == 9) | (data == 10)), starts[first]
    lengths = blanks[np.searchsorted(blanks, start)] + 1 - start
    bounds = np.cumsum(lengths)
    letters = data[np.repeat(start - bounds + lengths, lengths) + np.arange(bounds[-1])]
    letters[bounds - 1] = 10
    yield pa.RecordBatch.from_pydict({
        "lang": [lang], "n": [len(ids)], "length": [len(sequence)], "ids": [_packed(sequence)],
        "hashes": [(hashes >> _U(32)).astype("u4").tobytes()], "words": [letters.tobytes()]})


def _cut_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of the texts of one task."""
    held: dict[str, list[pa.Array]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        step = max(1, int(len(batch) * _SLICE_BYTES / max(1, batch.column("text").nbytes)))
        for part in (batch.slice(i, step) for i in range(0, len(batch), step)):
            for lang in pc.unique(part.column("lang")).to_pylist():
                texts = part.column("text").filter(pc.equal(part.column("lang"), lang)).cast(pa.large_string())
                held.setdefault(lang, []).append(texts)
                sizes[lang] = sizes.get(lang, 0) + texts.nbytes
            while sum(sizes.values()) > HELD_BYTES:
                largest = max(sizes, key=sizes.__getitem__)
                sizes.pop(largest)
                yield from _make_shard(held.pop(largest), largest)
    for lang in held:
        yield from _make_shard(held[lang], lang)


def _sorted_by(keys: np.ndarray) -> np.ndarray:
    """Rows in the order of their ``keys`` (below 2 ** 31), equal ones by place."""
    packed = (keys.astype("i8") << 32) | np.arange(len(keys))
    packed.sort()
    return packed & 0xFFFFFFFF


def _ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Dense ranks of the pairs of ``high`` and ``low``."""
    return np.unique((high.astype("i8") << 32) | low.astype("i8"), return_inverse=True)[1]


class WordIndex:
    """FM-index of a sequence of word ids that starts and ends with a break, 0.

    Suffixes are sorted by their first ``depth`` words (1, 2 or 4), which is as
    much as the extension to phrases of ``depth`` + 1 words needs.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        ranks, done = ids.astype("i8"), 1
        while done < depth:
            ranks, done = _ranks(ranks, np.concatenate([ranks[done:], np.zeros(done, "i8")])), 2 * done
        rows = _sorted_by(ranks)
        self._heads = ids[rows]
        self._before = ids[rows - 1]
        self._extended = _sorted_by(self._before)

    def phrases(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(words, counts) of all phrases of 2 words, then of 3, and so on up to ``longest``.

        An interval of suffixes that start with a phrase is extended by each
        word that stands before it: where that word's own interval starts, plus
        how often it stood before earlier suffixes.  For all phrases of a length
        together, that is the order of ``_before``, cut wherever word or phrase change.
        """
        heads = np.flatnonzero(np.diff(self._heads, prepend=-1))
        words = self._heads[heads][:, None]
        interval = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(self._heads)))
        for _ in range(2, longest + 1):
            left, right = self._before[self._extended], interval[self._extended]
            starts = np.flatnonzero((np.diff(left, prepend=-1) != 0) | (np.diff(right, prepend=-1) != 0))
            counts = np.diff(starts, append=len(left))
            words = np.column_stack([left[starts], words[right[starts]]])
            whole = (words > 0).all(axis=1)
            yield words[whole], counts[whole]
            interval = np.repeat(np.arange(len(starts)), counts)


class _Shard:
    """A row of the shards, unpacked."""

    def __init__(self, row: dict):
        self.lang = row["lang"]
        self.ids = np.frombuffer(pa.decompress(row["ids"], row["length"] * 4, codec="zstd"), "u4").astype("i8")
        self.packed_words = row["words"]
        self._hashes = np.concatenate([[0], np.frombuffer(row["hashes"], "u4")]).astype(_U)
        self._salt = _U(zlib.crc32(self.lang.encode()))

    def keys(self, first: np.ndarray, second: np.ndarray, *more: np.ndarray) -> np.ndarray:
        """Hashes of phrases of two ids or more, the same in all shards of a language; the second id of a single word is 0."""
        keys = mix((self._hashes[first] << _U(32) | self._hashes[second]) ^ self._salt)
        for ids in more:
            keys = mix(keys ^ self._hashes[ids])
        return keys

    def linked(self, marked: np.ndarray) -> np.ndarray:
        """Whether each word and the one after it are a pair that is ``marked``."""
        first, second = self.ids[:-1], self.ids[1:]
        return _is_marked(marked, self.keys(first, second)) & (first > 0) & (second > 0)


def _is_marked(marked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & _U(64 * len(marked) - 1)
    return (marked[at >> _U(6)] >> (at & _U(63))) & _U(1) > 0


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    for batch in batches:
        for i in range(len(batch)):
            yield _Shard(batch.slice(i, 1).to_pylist()[0])
            release_memory()


def _count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all words and pairs of each shard, with their counts."""
    for shard in _shards(batches):
        singles = np.bincount(shard.ids)[1:]
        pairs, counts = next(WordIndex(shard.ids, 1).phrases(2))
        ids = np.arange(1, len(singles) + 1)
        keys = np.concatenate([shard.keys(ids, np.zeros(len(ids), "i8")), shard.keys(*pairs.T)])
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys.view("i8")), "n": pa.array(np.concatenate([singles, counts]))})


def _count_triples(marked: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of three words in a row whose pairs are ``marked``, with their counts in each shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            linked = shard.linked(marked)
            at = np.flatnonzero(linked[:-1] & linked[1:])
            keys, counts = np.unique(shard.keys(*(shard.ids[at + i] for i in range(3))), return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys.view("i8")), "n": pa.array(counts)})

    return count


def _count_phrases(marked: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the words of each shard that are ``marked`` and of the phrases whose pairs and triples all are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            ids, words = shard.ids, pa.array(shard.packed_words.decode().split("\n")[:-1], pa.string())
            singles = np.bincount(ids)
            kept = np.flatnonzero(_is_marked(marked, shard.keys(np.arange(len(singles)), np.zeros(len(singles), "i8"))) & (np.arange(len(singles)) > 0))
            found = [(words.take(pa.array(kept - 1)), singles[kept])]

            linked = shard.linked(marked)
            # Words in no marked pair go; a break follows those whose pair with the next word is not marked.
            parted = np.zeros((len(ids), 2), "i8")
            parted[:, 0] = np.where(np.concatenate([linked, [False]]) | np.concatenate([[False], linked]), ids, 0)
            keep = np.ones(parted.shape, bool)
            keep[:-1, 1] = ~linked
            parted = parted[keep]
            parted = parted[(parted > 0) | (np.concatenate([[1], parted[:-1]]) > 0)]
            if len(parted) > 1:
                used, dense = np.unique(parted, return_inverse=True)
                for phrases, counts in WordIndex(dense, 4).phrases(LONGEST):
                    frequent = np.ones(len(counts), bool)
                    for i in range(phrases.shape[1] - 2):
                        frequent &= _is_marked(marked, shard.keys(*(used[column] for column in phrases.T[i:i + 3])))
                    columns, counts = [words.take(pa.array(used[column[frequent]] - 1)) for column in phrases.T], counts[frequent]
                    found.append((pc.binary_join_element_wise(*columns, " "), counts))
            for text, counts in found:
                yield pa.RecordBatch.from_pydict({"lang": pa.array([shard.lang]).take(pa.array(np.zeros(len(text), "i4"))),
                                                  "phrase": text, "n": pa.array(counts)})

    return count


def _marked(hashes: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the ``hashes`` (key, n) that come to ``least``, by their last bits."""
    place = F.col("key").bitwiseAND((1 << MAP_BITS) - 1)
    bits = (hashes.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .groupBy(F.shiftright(place, 6).alias("part")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(key & 63 AS INT))")).alias("bits")).toArrow())  # at most 2 ** 21 rows
    marked = np.zeros(1 << MAP_BITS - 6, _U)
    marked[bits.column("part").to_numpy()] = bits.column("bits").to_numpy().view("u8")
    return marked


def _mark_frequent(shards: DataFrame, least: int) -> np.ndarray:
    """A bitmap of all words, pairs and triples of ``shards`` that may occur ``least`` times."""
    marked = _marked(shards.mapInArrow(_count_hashes, _HASHES), least)
    return marked | _marked(shards.mapInArrow(_count_triples(marked), _HASHES), least)


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """How often the words and phrases of ``docs`` (lang, text) occur in each language.

    Returns (phrases, totals): lang, phrase, words and n of all words and
    phrases of up to five words that occur at least ``least`` times, and lang
    with n, all its words.  Words are separated by spaces and tabs, A-Z counts
    as a-z, and phrases do not reach over punctuation or line ends.  Null texts
    are empty; a null language is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shards = written(texts.mapInArrow(_cut_shards, _SHARDS), "phrase_shards")
    phrases = (shards.mapInArrow(_count_phrases(_mark_frequent(shards, least)), _PHRASES).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
               .where(F.col("n") >= least).withColumn("words", F.size(F.split("phrase", " "))))
    return written(phrases, "frequent_phrases"), shards.groupBy("lang").agg(F.sum("n").alias("n"))


def find_collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` collocations of each language in ``docs`` (lang, text).

    Returns lang, rank (from 1), phrase (two to five words), a (its count), l
    and r (the counts of the two parts of the cut that scores lowest), n (all
    words of the language) and score: 1000 times how much more often the parts
    stand together than chance would have it.  A phrase is left out if a longer
    one that holds it is as frequent.  Languages without frequent phrases have
    no rows.
    """
    counts, totals = count_phrases(docs, least)
    long = counts.where("words > 1")
    # A phrase is the left extension of its end, and the right extension of its beginning.
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', 1 - words)"), F.expr("substring_index(phrase, ' ', words - 1)")))
    extended = long.where("words > 2").select("lang", inner.alias("phrase"), F.col("n").alias("most")).groupBy("lang", "phrase").agg(F.max("most").alias("most"))
    kept = long.join(extended, ["lang", "phrase"], "left").where("most IS NULL OR most < n")

    parts = counts.select("lang", "phrase", "n")
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = (cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)"))
            .join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(totals, "lang"))
    exact = F.expr("(1000BD * CAST(a AS DECIMAL(16,0)) * CAST(n AS DECIMAL(16,0))) DIV (CAST(l AS DECIMAL(16,0)) * CAST(r AS DECIMAL(16,0)))")
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(exact.alias("score"), "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language of ``documents``."""
    return find_collocations(read_table(spark, base_dir, "documents"))
