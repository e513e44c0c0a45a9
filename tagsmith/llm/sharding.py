"""Documents dealt to shards on a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of hash values, and a row belongs
to the first node clockwise of its own hash.  A shard takes rows only up to
its bound; what is left continues clockwise to the next node whose shard has
room.  With bounds that add up to the number of rows, row counts differ by at
most one, and another shard count moves few rows besides those that it must.

Only counts per arc between two nodes reach the driver, never rows.  They fix
which ranks of each arc go to which shard and at which slot, so every row
finds its place from its rank within its arc.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsmith.llm.common import read_table, written

SHARDS = 24
VIRTUAL_NODES = 128


def ring(n_shards: int, virtual_nodes: int = VIRTUAL_NODES) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the virtual nodes in clockwise order, and the shard of each."""
    nodes = sorted((int.from_bytes(hashlib.blake2b(f"{shard}/{copy}".encode(), digest_size=8).digest(), "big", signed=True),
                    shard) for shard in range(n_shards) for copy in range(virtual_nodes))
    return np.array([n[0] for n in nodes]), np.array([n[1] for n in nodes])


def place_arcs(counts: list[int], owners: list[int], bounds: list[int]) -> list[tuple[int, int, int, int, int]]:
    """(arc, first rank, last rank exclusive, shard, slot of the first) for all rows of all arcs.

    Each shard first takes rows of its own arcs; then what overflowed goes
    clockwise to the next nodes whose shards have room.
    """
    room, taken, placed, over = list(bounds), [0] * len(bounds), [], []

    def put(arc: int, first: int, shard: int) -> int:
        last = min(counts[arc], first + room[shard])
        if last > first:
            placed.append((arc, first, last, shard, taken[shard]))
            room[shard] -= last - first
            taken[shard] += last - first
        return last

    for arc, owner in enumerate(owners):
        last = put(arc, 0, owner)
        if last < counts[arc]:
            over.append((arc, last))
    for arc, first in over:
        node = arc
        while first < counts[arc]:
            node = (node + 1) % len(owners)
            first = put(arc, first, owners[node])
    return placed


def shard_by_ring(rows: DataFrame, key: list[str], n_shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (place in the shard, without gaps from 0).

    ``key`` names the columns that are hashed.  Rows that are equal in all of
    them lie on one arc and fill shards like any others; nulls hash like a
    value.  An empty table stays empty.  Columns called shard or slot are
    replaced.  ``rows`` is read twice, so pass a stored table.
    """
    rows = rows.drop("shard", "slot")
    spark = rows.sparkSession
    positions, owners = ring(n_shards, virtual_nodes)

    @F.pandas_udf("int")
    def arc_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(positions, at.to_numpy()) % len(positions)).astype("int32")

    keyed = rows.withColumn("__at", F.xxhash64(*key)).withColumn("__arc", arc_of("__at"))
    counts = dict(keyed.groupBy("__arc").count().collect())
    total = sum(counts.values())
    bounds = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    placed = place_arcs([counts.get(a, 0) for a in range(len(owners))], owners.tolist(), bounds)
    ranges = spark.createDataFrame(placed, "__arc int, __first long, __last long, shard int, __slot long")
    rank = F.row_number().over(Window.partitionBy("__arc").orderBy("__at", *key)) - 1
    # At most two ranges for each virtual node, and one more for each shard that fills up.
    dealt = keyed.withColumn("__rank", rank).join(F.broadcast(ranges), "__arc").where("__rank >= __first AND __rank < __last")
    return dealt.withColumn("slot", F.col("__slot") + F.col("__rank") - F.col("__first")).select(*rows.columns, "shard", "slot")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` in 24 shards whose row counts differ by at most one.

    Columns: doc_id; size (bytes of the text and 8 more); text_crc32; law, the
    balance that holds ("rows"); shard; slot; grown_shard (null, as rows also
    move between old shards when one is added).  A null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")),
        "document_sizes")
    return shard_by_ring(rows, ["doc_id", "text_crc32"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
