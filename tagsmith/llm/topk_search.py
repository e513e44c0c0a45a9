"""Exact search for the vectors with the highest inner products, by Fagin's threshold algorithm.

Candidates are dealt into blocks, and queries into blocks of their own.  Where
two blocks meet, the candidates are listed once per dimension in order of that
component.  A query reads all lists at once from the end that helps it: the
highest components where its own is positive, the lowest where it is negative.
Every vector met is scored in full.  No unseen vector can score more than the
products at the current depth add up to, so reading stops when that bound
falls below the k-th best score.  Each block returns k rows for a query, and a
last ranking keeps the best k of all blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsmith.llm.common import read_table, written

TOP = 10
CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 256
_FIRST_STEP = 16


def top_of_block(vectors: np.ndarray, ids: np.ndarray, order: np.ndarray, query: np.ndarray, query_id: int,
                 k: int) -> list[tuple[int, int]]:
    """The ``k`` best (score, id) of a block for one query, ties to the smaller id.

    ``order`` holds for every dimension the rows by ascending component; the
    query's own id is left out.
    """
    n = len(ids)
    used = np.flatnonzero(query)
    rising, weights = query[used] > 0, query[used]
    lists = order[:, used]
    seen = ids == query_id
    scores, found = np.zeros(0, vectors.dtype), np.zeros(0, "i8")
    depth, step = 0, _FIRST_STEP
    while not seen.all():
        to = min(n, depth + step) if len(used) else n
        if len(used):
            met = np.concatenate([lists[n - to:n - depth, rising].ravel(), lists[depth:to, ~rising].ravel()])
            new = np.zeros(n, bool)
            new[met] = True
            new &= ~seen
        else:
            new = ~seen
        seen |= new
        rows = np.flatnonzero(new)
        scores = np.concatenate([scores, vectors[rows] @ query])
        found = np.concatenate([found, ids[rows]])
        best = np.lexsort((found, -scores))[:k]
        scores, found = scores[best], found[best]
        if len(used):
            edge = np.where(rising, lists[n - to], lists[to - 1])
            bound = (vectors[edge, used] * weights).sum()
            if len(scores) == k and scores[-1] > bound:
                break
        depth, step = to, step * 2
    return list(zip(scores.tolist(), found.tolist()))


def _search_blocks(k: int):
    top = np.iinfo("i8").max

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            vectors, asked = np.stack(candidates["vector"].to_list()), np.stack(queries["vector"].to_list())
            reach = float(np.abs(vectors.astype("f8")).max(initial=0)) * float(np.abs(asked.astype("f8")).max(initial=0))
            if reach * max(1, vectors.shape[1]) >= 2.0 ** 62:  # sums would leave 64 bits: go on with exact integers
                vectors, asked = vectors.astype(object), asked.astype(object)
            ids, order = candidates["vec_id"].to_numpy(), np.argsort(vectors, axis=0, kind="stable")
            for query_id, query in zip(queries["vec_id"].tolist(), asked):
                found += [(query_id, vec_id, max(-top, min(top, score)))
                          for score, vec_id in top_of_block(vectors, ids, order, query, query_id, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The ``k`` best partners among ``vectors`` for those of them where ``is_query`` holds.

    ``vectors`` has vec_id long and vector array<long>, and is read several
    times.  Returns query_id, rank from 1, vec_id and score.  A vector is
    compared with those of its own length and never with its own id; if fewer
    than ``k`` exist, all are returned.  Scores beyond 64 bits are cut to the
    nearest that fits.  An empty table gives no rows.
    """
    known = vectors.withColumn("dims", F.size("vector"))
    n, asked = known.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    blocks, asks = max(1, -(-n // CANDIDATES_PER_BLOCK)), max(1, -(-asked // QUERIES_PER_BLOCK))
    numbers = {side: F.explode(F.sequence(F.lit(0), F.lit(last - 1))) for side, last in (("block", blocks), ("asks", asks))}
    own = F.xxhash64("vec_id")
    candidates = known.withColumn("block", F.pmod(own, F.lit(blocks)).cast("int")).withColumn("asks", numbers["asks"])
    queries = known.where(is_query).withColumn("asks", F.pmod(own, F.lit(asks)).cast("int")).withColumn("block", numbers["block"])
    keys = ["dims", "block", "asks"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        _search_blocks(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x).

    Rows without an id or vector, and vectors with a component that is null or
    not finite, are left out.  Of several rows with one id, the smallest
    vector stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .groupBy("vec_id").agg(F.min(vector).alias("vector")))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every hundredth vector of ``embeddings``, the ten others with the highest inner products."""
    vectors = written(scaled_vectors(read_table(spark, base_dir, "embeddings")), "vectors")
    return top_k(vectors, F.col("vec_id") % 100 == 0)
