"""Token ids in binary files of patched frame-of-reference blocks.

Documents are encoded in ascending ``doc_id`` order.  A file is a Parquet
dataset whose rows are *frames*: some whole documents with their ids, packed
in blocks of 256.  A block stores its smallest id, the distance of every id
from it in a fixed number of bits, and exceptions.  The width fits 90 % of the
distances; the high bits of the others stand in an exception list.  Every
frame holds the byte at which each block starts, so a reader can unpack a few
blocks alone.  Spark commits the files, so lost tasks leave no partial frames.

Frame content, little-endian: number of documents and of ids (u64 each); per
document its id (i64), whether it is null (u8) and its number of ids (u64);
per block its smallest id (u32), width (u8), number of exceptions (u16) and
first byte (u64); the packed distances; per exception its place in the block
(u8) and high bits (u32).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsmith.llm.common import read_table, release_memory
from tagsmith.llm.tokenizing import slices, text_encoder, tokenizer_json
from tagsmith.session import new_run_dir

BLOCK = 256
PERCENTILE = 0.9
FRAME_IDS = 1_000_000

FRAMES = "shard int, first_token long, n_docs long, n_tokens long, data binary"
DOCUMENTS = "shard int, doc_id long, offset long, n_tokens long, ids_crc32 long"


def _bits(values: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(values.astype("f8") + 1)).astype("u1")


def _groups(blocks: np.ndarray, most: int = 256) -> Iterator[np.ndarray]:
    """``blocks`` a few at a time, as their single bits take much memory."""
    return (blocks[i:i + most] for i in range(0, len(blocks), most))


def pack_blocks(ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """(smallest ids, widths, exception counts, first bytes, packed bytes, exception places, exception high bits)."""
    short = -len(ids) % BLOCK
    table = np.concatenate([ids, np.repeat(ids[-1:], short)]).astype("u4").reshape(-1, BLOCK)
    low = table.min(axis=1)
    away = table - low[:, None]
    at = int(PERCENTILE * (BLOCK - 1))
    width = _bits(np.partition(away, at, axis=1)[:, at]) if len(table) else np.zeros(0, "u1")
    high = away >> width[:, None].astype("u4")
    rows, places = np.nonzero(high)
    ends = np.cumsum(width.astype("u8") * (BLOCK // 8), dtype="u8")
    starts = ends - width.astype("u8") * (BLOCK // 8)
    packed = np.zeros(int(ends[-1]) if len(ends) else 0, "u1")
    for w in np.unique(width[width > 0]).tolist():
        for own in _groups(np.flatnonzero(width == w)):
            bits = np.unpackbits(away[own].astype("<u4").view("u1").reshape(-1, 4), axis=1, count=w, bitorder="little")
            packed[starts[own].astype("i8")[:, None] + np.arange(w * BLOCK // 8)] = np.packbits(
                bits.reshape(len(own), -1), axis=1)
    counts = np.bincount(rows, minlength=len(table)).astype("u2")
    return low, width, counts, starts, packed, places.astype("u1"), high[rows, places]


def unpack_blocks(low: np.ndarray, width: np.ndarray, counts: np.ndarray, starts: np.ndarray, packed: np.ndarray,
                  places: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The ids of the given blocks; the exact inverse of ``pack_blocks``, padding included."""
    away = np.zeros((len(low), BLOCK), "u4")
    for w in np.unique(width[width > 0]).tolist():
        for own in _groups(np.flatnonzero(width == w)):
            data = packed[starts[own].astype("i8")[:, None] + np.arange(w * BLOCK // 8)]
            bits = np.zeros((len(own) * BLOCK, 32), "u1")
            bits[:, :w] = np.unpackbits(data, axis=1).reshape(-1, w)
            away[own] = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
    rows = np.repeat(np.arange(len(low)), counts)
    away[rows, places] |= (high.astype("u8") << width[rows].astype("u8")).astype("u4")
    return (away + low[:, None]).reshape(-1)


def write_frame(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    lengths = np.array([len(x) for x in ids], "<u8")
    low, width, counts, starts, packed, places, high = pack_blocks(np.concatenate(ids))
    parts = (np.array([len(ids), lengths.sum()], "<u8"), np.array([d or 0 for d in doc_ids], "<i8"),
             np.array([d is None for d in doc_ids], "u1"), lengths, low.astype("<u4"), width,
             counts.astype("<u2"), starts.astype("<u8"), packed, places, high.astype("<u4"))
    return b"".join(p.tobytes() for p in parts)


class Frame:
    """A frame's documents; ``ids(first, last)`` unpacks only the blocks that hold that range."""

    def __init__(self, data: bytes):
        self._data, self._at = data, 0
        n_docs, self.n_tokens = self._take("<u8", 2).tolist()
        doc_ids, null = self._take("<i8", n_docs).tolist(), self._take("u1", n_docs).tolist()
        self.doc_ids = [None if n else d for d, n in zip(doc_ids, null)]
        self.lengths = self._take("<u8", n_docs).astype("i8")
        blocks = -(-self.n_tokens // BLOCK)
        self._low, self._width = self._take("<u4", blocks), self._take("u1", blocks)
        self._counts, self._starts = self._take("<u2", blocks), self._take("<u8", blocks)
        self._packed = self._take("u1", int(self._width.astype("i8").sum()) * BLOCK // 8)
        exceptions = int(self._counts.astype("i8").sum())
        self._places, self._high = self._take("u1", exceptions), self._take("<u4", exceptions)

    def _take(self, kind: str, n: int) -> np.ndarray:
        out = np.frombuffer(self._data, kind, n, self._at)
        self._at += out.nbytes
        return out

    def ids(self, first: int = 0, last: int | None = None) -> np.ndarray:
        last = self.n_tokens if last is None else last
        a, b = first // BLOCK, -(-last // BLOCK)
        skip = int(self._counts[:a].astype("i8").sum())
        upto = skip + int(self._counts[a:b].astype("i8").sum())
        found = unpack_blocks(self._low[a:b], self._width[a:b], self._counts[a:b], self._starts[a:b], self._packed,
                              self._places[skip:upto], self._high[skip:upto])
        return found[first - a * BLOCK:last - a * BLOCK]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id long, text string) and write them to ``path`` in ascending ``doc_id`` order.

    A null text counts as empty, and every document ends with ``end_id``.
    Null ids come first; rows that share an id stand in the order of a hash of
    their texts, and repeated rows each get their own place.  An empty table
    gives files without frames.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(definition), np.array([end_id], "<u4")
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        shard = first = held = 0

        def frame() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "first_token": pa.array([first], pa.int64()),
                "n_docs": pa.array([len(ids)], pa.int64()), "n_tokens": pa.array([held], pa.int64()),
                "data": pa.array([write_frame(doc_ids, ids)], pa.binary())})

        for batch in batches:
            numbers = batch.column("doc_id").to_pylist()
            if numbers:
                shard = batch.column("shard")[0].as_py()
            for start, part in slices(batch.column("text")):
                for i, found in enumerate(encoder.encode(part)):
                    doc_ids.append(numbers[start + i])
                    ids.append(np.concatenate([found, end]))
                    held += len(ids[-1])
                    if held >= FRAME_IDS:
                        yield frame()
                        first, held, doc_ids, ids = first + held, 0, [], []
                        release_memory()
        if ids:
            yield frame()
        release_memory()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text"))
               .withColumn("shard", F.spark_partition_id()))
    ordered.mapInArrow(encode, FRAMES).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: doc_id, start, n_tokens and ids_crc32, all from the stored ids.

    ``start`` counts the ids of all documents before it.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, first, data in zip(*(batch.column(c).to_pylist() for c in ("shard", "first_token", "data"))):
                frame = Frame(data)
                ids, ends = frame.ids().astype("<u4"), np.cumsum(frame.lengths)
                starts = ends - frame.lengths
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard] * len(starts), pa.int32()),
                    "doc_id": pa.array(frame.doc_ids, pa.int64()), "offset": pa.array(starts + first, pa.int64()),
                    "n_tokens": pa.array(frame.lengths, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64())})

    frames = spark.read.schema(FRAMES).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (frames.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    documents = frames.select("shard", "first_token", "data").mapInArrow(decode, DOCUMENTS)
    return documents.join(shards, "shard").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def encode_corpus(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared work folder and describe every document from them."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "token_files")
    write_token_files(docs, path, tokenizer_json(tokenizer_path))
    return read_token_files(spark, path)


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` as token files: (doc_id, start, n_tokens, ids_crc32) per document, read back from them."""
    return encode_corpus(read_table(spark, base_dir, "documents"))
