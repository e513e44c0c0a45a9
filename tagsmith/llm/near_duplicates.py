"""Groups of near copies, found by an inverted join over MinHash signature coordinates.

1. Every text becomes its set of word shingles and a signature of 64
   coordinates.  Texts with equal sets count once from here on.
2. Each set is posted under its first coordinates with their values.  Two sets
   of the wanted similarity agree in at least one of these, but for a chance
   of 0.2 ** 12.  Only posting lists with several members go on.
3. Within a list, collisions over the whole signature are counted, and pairs
   above a match threshold (missed with a chance below 1e-7) hold together.
   What already hangs together is skipped, so a list gives fewer links than it
   has members.
4. The groups that result are candidates.  Inside each one, links are confirmed
   on the full shingle sets, and confirmed links give the components.

Long lists and large groups are cut into parts.  One member, the same in every
part, is compared with all others; near copies hang together by it, so a group
of copies costs no more than its length.  Only members that it does not hold
meet all other parts.  Long lists are posted anew before that, under two
coordinates together, which parts unrelated texts with a common passage.  No
pair is lost, and no task holds a whole list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.llm.common import read_table, release_memory, written
from tagsmith.llm.components import connected_components
from tagsmith.llm.shingles import Shingler, mix
from tagsmith.operators.sizing import broadcast_if_small

COORDINATES = 64
POSTED = 12
MATCHES = 33
SIMILAR_PERCENT = 80
#: Most members of a part of a posting list and of a candidate group, and shingles of the latter, on average.
LIST_MEMBERS = 5_000
GROUP_MEMBERS = 250
GROUP_SHINGLES = 4_000_000

_SLICE_BYTES = 1_000_000
_SIGNED = "doc_id long, n_shingles long, node long, check long, posts array<long>, signature binary"
# A member of a divided group that the group's first one does not hold is linked with itself.
_LINKS = "key long, a long, b long"
Compare = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with texts of about ``_SLICE_BYTES`` together."""
    step = max(1, int(len(batch) * _SLICE_BYTES / max(1, batch.column("text").nbytes)))
    for start in range(0, len(batch), step):
        yield batch.slice(start, step)


def sign_texts(docs: DataFrame, words: int) -> DataFrame:
    """Shingle count, set hash, posting keys and signature of every row of ``docs`` (doc_id, text).

    ``node`` and ``check`` hash the set, so equal sets share them; they are
    null, like the rest, for texts without words.
    """
    seeds = np.random.default_rng(7).integers(1, 2 ** 63, (2, COORDINATES), dtype="u8")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        factors, shifts = seeds[0] * np.uint64(2) + np.uint64(1), seeds[1]
        for part in (p for b in batches for p in _slices(b)):
            shingles, counts = shingler.sets(part.column("text"))
            full = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[full]
            posts, signature = np.zeros((len(full), POSTED), "u8"), np.zeros((len(full), COORDINATES), "u1")
            short = (shingles >> np.uint64(32)).astype("u4")
            for j in range(COORDINATES if len(full) else 0):
                if j < POSTED:
                    low = np.minimum.reduceat(mix(shingles, j + 10), starts)
                    posts[:, j] = mix(low, j + 100)
                else:
                    low = np.minimum.reduceat(short * np.uint32(factors[j] & 0xFFFFFFFF) + np.uint32(shifts[j] & 0xFFFFFFFF), starts)
                signature[:, j] = low & 0xFF
            sums = [np.add.reduceat(mix(shingles, s), starts) if len(full) else np.zeros(0, "u8") for s in (3, 4)]
            at = np.full(len(part), -1)
            at[full] = np.arange(len(full))
            take = pa.array(at, mask=at < 0)
            lists = pa.ListArray.from_arrays(np.arange(0, posts.size + 1, POSTED, dtype="i4"), posts.view("i8").ravel())
            raw = pa.array([row.tobytes() for row in signature], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts), *(pa.array(s.view("i8")).take(take) for s in sums),
                 lists.take(take), raw.take(take)],
                names=["doc_id", "n_shingles", "node", "check", "posts", "signature"])
        release_memory()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, _SIGNED)


def _by_group(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups and the first row of each; rows come sorted by the first ``keys`` columns."""
    held: list[pa.RecordBatch] = []

    def firsts(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        new[:1] = True
        for i in range(keys):
            column = table.column(i).to_numpy()
            new[1:] |= column[1:] != column[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if held[0] is not batch and all(held[0].column(i)[0] == batch.column(i)[-1] for i in range(keys)):
            continue
        table = pa.Table.from_batches(held)
        starts = firsts(table)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
            held = table.slice(starts[-1]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, firsts(table)


def spanning_links(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that hold together what ``similar`` links among ``n`` members, each member reached once.

    ``similar(i, others)`` says which others ``i`` is linked with.  Members
    already reached are not compared again.
    """
    links, left = [], np.arange(n)
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            member = reached.pop()
            hit = similar(member, left)
            new = left[hit].tolist()
            links += [(member, other) for other in new]
            reached += new
            left = left[~hit]
    return links


def _loose(n: int, links: list[tuple[int, int]]) -> np.ndarray:
    """Which of ``n`` members the first one does not hold by ``links``, given in the order of ``spanning_links``."""
    held = np.zeros(n, bool)
    held[0] = True
    for member, other in links:
        held[other] |= held[member]
    return np.flatnonzero(~held)


def _link_table(table: pa.Table, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """``pairs`` of rows of ``table`` as links."""
    a, b = (np.concatenate([np.zeros(0, "i8"), *(p[i] for p in pairs)]) for i in (0, 1))
    keys, nodes = table.column("key").to_numpy(), table.column("node").to_numpy()
    return pa.RecordBatch.from_pydict({"key": pa.array(keys[a]), "a": pa.array(nodes[a]), "b": pa.array(nodes[b])})


def _link_rows(start: int, end: int, divided: bool, similar: Callable[[int, np.ndarray], np.ndarray]
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that link the group from ``start`` to ``end``, and the loose members if it is ``divided``."""
    links = spanning_links(end - start, similar)
    found = np.array(links, "i8").reshape(-1, 2) + start
    yield found[:, 0], found[:, 1]
    if divided:
        loose = _loose(end - start, links) + start
        yield loose, loose


def _match_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members of posting lists with enough signature collisions and similar set sizes."""
    for table, starts in _by_group(batches, 2):
        sizes, divided = table.column("n_shingles").to_numpy(), table.column("parts").to_numpy() > 1
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), "u1").reshape(-1, COORDINATES)
        ends = np.append(starts[1:], len(table))

        def match(a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
            fit = np.minimum(sizes[a], sizes[b]) * 100 >= np.maximum(sizes[a], sizes[b]) * SIMILAR_PERCENT
            return fit & ((signatures[a] == signatures[b]).sum(axis=1) >= MATCHES)

        two = starts[(ends - starts == 2) & ~divided[starts]]
        two = two[match(two, two + 1)]
        pairs = [(two, two + 1)]
        for start, end in zip(starts.tolist(), ends.tolist()):
            if end - start > 2 or divided[start]:
                pairs += _link_rows(start, end, divided[start], lambda i, others: match(start + i, start + others))
        yield _link_table(table, pairs)


def _confirm_groups(words: int) -> Compare:
    """Links between members of candidate groups whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for table, starts in _by_group(batches, 2):
            divided, pairs = table.column("parts").to_numpy() > 1, []
            for start, end in zip(starts.tolist(), np.append(starts[1:], len(table)).tolist()):
                shingles, sizes = shingler.sets(table.column("text").slice(start, end - start).combine_chunks())
                _, shingles = np.unique(shingles, return_inverse=True)
                firsts = np.cumsum(sizes) - sizes
                marked = np.zeros(shingles.max(initial=0) + 1, "i8")
                packed = [np.arange(len(sizes)), shingles, firsts]

                def similar(i: int, others: np.ndarray) -> np.ndarray:
                    if 2 * len(others) < len(packed[0]):  # compare with the rest alone once it is much smaller
                        packed[:] = [others, np.concatenate([shingles[firsts[o]:firsts[o] + sizes[o]] for o in others]),
                                     np.cumsum(sizes[others]) - sizes[others]]
                    own = shingles[firsts[i]:firsts[i] + sizes[i]]
                    marked[own] = 1
                    shared = np.add.reduceat(marked[packed[1]], packed[2])[np.searchsorted(packed[0], others)]
                    marked[own] = 0
                    return 100 * shared >= SIMILAR_PERCENT * (sizes[i] + sizes[others] - shared)

                pairs += _link_rows(start, end, divided[start], similar)
            yield _link_table(table, pairs)

    return confirm


def _part(seed: int, parts: str) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.col(parts))


def _numbers(end: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(end) - 1)


def _link_parts(members: DataFrame, groups: DataFrame, compare: Compare) -> tuple[DataFrame, DataFrame]:
    """Links within the parts of each group, and the loose members (key, node) of divided groups.

    ``members`` has key, node and what ``compare`` needs; ``groups`` has key,
    members, parts and first, the node that goes to every part.
    """
    first = F.col("node") == F.col("first")
    parts = F.explode(F.when(first, _numbers("parts")).otherwise(F.array(_part(1, "parts"))))
    dealt = (members.join(groups.drop("members"), "key").withColumn("part", parts).repartition("key", "part")
             .sortWithinPartitions("key", "part", ~first))
    links = written(dealt.select("key", "part", "parts", *members.drop("key").columns).mapInArrow(compare, _LINKS), "links_in_parts")
    loose = links.where("a = b").join(groups.where("parts > 1"), "key", "left_semi")
    return links.select("a", "b"), written(loose.select("key", F.col("a").alias("node")).distinct(), "loose_members")


def _link_loose(members: DataFrame, groups: DataFrame, loose: DataFrame, compare: Compare) -> DataFrame:
    """Links of the ``loose`` members, each compared with all members of its group, in meetings of two parts."""
    askers = loose.groupBy("key").agg(F.count(F.lit(1)).alias("loose")).join(groups, "key").select(
        "key", "parts", F.ceil(F.col("parts") * F.col("loose") / F.col("members")).alias("asking"))
    asked = F.transform(_numbers("asking"), lambda i: i * F.col("parts") + _part(1, "parts"))
    asks = F.transform(_numbers("parts"), lambda j: _part(2, "asking") * F.col("parts") + j)
    dealt = (members.join(askers, "key").join(loose.withColumn("is_loose", F.lit(True)), ["key", "node"], "left")
             .withColumn("part", F.explode(F.when(F.col("is_loose"), F.array_union(asked, asks)).otherwise(asked)))
             .withColumn("parts", F.lit(1).cast("long")).repartition("key", "part").sortWithinPartitions("key", "part"))
    return dealt.select("key", "part", "parts", *members.drop("key").columns).mapInArrow(compare, _LINKS).select("a", "b")


def _posting_lists(posted: DataFrame) -> DataFrame:
    """The lists of ``posted`` (key, node) that have several members."""
    return (posted.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("first")).where("members > 1")
            .withColumn("parts", F.ceil(F.col("members") / LIST_MEMBERS)))


def match_signatures(sets: DataFrame) -> DataFrame:
    """Links (a, b) that hold together all nodes of ``sets`` whose signatures collide often enough."""
    posted = sets.select(F.explode("posts").alias("key"), "node", "n_shingles", "signature")
    links, loose = _link_parts(posted, _posting_lists(posted.select("key", "node")), _match_lists)
    if loose.isEmpty():
        return links
    # Wanted pairs agree in two posted coordinates at least, but for a chance below 1e-6.
    long = sets.withColumn("key", F.explode("posts")).join(loose.select("key").distinct(), "key", "left_semi")
    two = F.transform(F.array_remove("posts", F.col("key")), lambda other: F.xxhash64(F.least("key", other), F.greatest("key", other)))
    posted = written(long.select(F.explode(two).alias("key"), "node", "n_shingles", "signature")
                     .dropDuplicates(["key", "node"]), "long_lists")
    lists = written(_posting_lists(posted), "long_list_sizes")
    more, loose = _link_parts(posted, lists, _match_lists)
    return links.union(more).union(_link_loose(posted, lists, loose, _match_lists))


def group_near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """Near-duplicate groups of ``docs`` (doc_id long, text string).

    Returns one row per row of ``docs``: doc_id, n_shingles (distinct shingles
    of ``words`` words), component_id (the smallest doc_id that links reach)
    and kept (whether that is the document itself).  Two documents are linked
    when they share at least 80 % of their joint shingles.  Texts that are null
    or without words are linked with nothing.  Repeated rows and rows that
    share a text are linked; null ids never stand for a group if another id can.
    """
    docs = docs.select("doc_id", "text")
    signed = written(sign_texts(docs, words), "signatures")
    sets = written(signed.where("node IS NOT NULL").groupBy("node", "check").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("posts").alias("posts"),
        F.first("signature").alias("signature")), "shingle_sets")

    candidates = written(connected_components(match_signatures(sets)).withColumnRenamed("component", "key").join(
        sets.select("node", "doc_id", "n_shingles"), "node"), "candidates")

    groups = candidates.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"), F.min("node").alias("first"),
        F.greatest(F.ceil(F.count(F.lit(1)) / GROUP_MEMBERS), F.ceil(F.sum("n_shingles") / GROUP_SHINGLES)).alias("parts"))
    # Ids alone, once their number is checked, keep all other texts out of the shuffle.
    near = docs.join(broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    texts = near.join(candidates, "doc_id").select("key", "node", "text")
    confirmed, loose = _link_parts(texts, groups, _confirm_groups(words))
    if not loose.isEmpty():
        confirmed = confirmed.union(_link_loose(texts, groups, loose, _confirm_groups(words)))
    components = written(connected_components(confirmed), "components")
    smallest = components.join(sets.select("node", "doc_id"), "node").groupBy("component").agg(F.min("doc_id").alias("linked_id"))
    linked = components.join(smallest, "component").select("node", "linked_id")
    own = sets.select("node", F.col("doc_id").alias("own_id")).join(linked, "node", "left").select(
        "node", F.coalesce("linked_id", "own_id").alias("group_id"))
    return signed.join(own, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("group_id", "doc_id")).alias("kept"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, by shingles of four words."""
    return group_near_duplicates(read_table(spark, base_dir, "documents"), words=4)
