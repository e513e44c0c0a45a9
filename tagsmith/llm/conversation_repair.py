"""The cheapest edits that turn damaged conversations into well-formed ones.

A well-formed conversation has an optional system turn first, then pairs of a
user's and an assistant's turn.  Rows can be kept, given another role, or
deleted, and empty turns can be inserted.  Each conversation is a lattice:
one axis counts its rows, the other says what the edited conversation ends
with so far.  A search from both ends meets in the middle, finishes all
crossings of equal cost and takes the least sequence of edits.

Long conversations are cut into pieces that are searched apart, for every state
they can start and end with; the pieces are then joined at equal states, which
gives the same edits as one search.  So no task searches a whole long conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.llm.common import written

#: Rows of a conversation that are searched at once.
PIECE_ROWS = 200
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# What the edited conversation ends with: nothing, a system turn, a user's turn, an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_FREE = {state: ("u", after) if state != USER else ("a", after)
         for state, after in ((NOTHING, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))}
_STATES = (NOTHING, SYSTEM, USER, ASSISTANT)
_COMPLETE = (NOTHING, ASSISTANT)
_WORDS = {"u": "user", "a": "assistant"}

Node = tuple[int, int]


def _edits(rows: str, at: int, state: int) -> Iterator[tuple[int, str, Node]]:
    """(cost, edit, next node) of everything that can be done at a node.

    ``rows`` has two letters for each row: the initial of its role, and ``x``
    if it must go, ``t`` if it is truncated, else ``.``.
    """
    _, after = _FREE[state]
    yield INSERT, "I", (at, after)
    if 2 * at < len(rows):
        role, fault = rows[2 * at], rows[2 * at + 1]
        yield DELETE, "D", (at + 1, state)
        if fault != "x":
            extra = TRUNCATED if fault == "t" else 0
            yield RELABEL + extra, "R", (at + 1, after)
            if (state, role) in _NEXT:
                yield extra, "K", (at + 1, _NEXT[state, role])


def cheapest_edits(rows: str, start: int = NOTHING, ends: tuple[int, ...] = _COMPLETE) -> tuple[int, str] | None:
    """The cost and the letters of the cheapest edits from ``start`` to one of ``ends``; ties go to the least letters.

    Nodes are taken by cost, then by rows done, so that a node is final once
    taken: edits without a cost always finish a row.
    """
    n = len(rows) // 2
    before: dict[Node, list[tuple[int, str, Node]]] = {}
    for node in ((i, q) for i in range(n + 1) for q in _STATES):
        for cost, edit, after in _edits(rows, *node):
            before.setdefault(after, []).append((cost, edit, node))
    labels: tuple[dict[Node, tuple[int, str]], ...] = ({(0, start): (0, "")}, {(n, q): (0, "") for q in ends})
    heaps = ([(0, 0, "", start)], [(0, 0, "", q) for q in sorted(ends)])
    done: tuple[set[Node], ...] = (set(), set())
    best = min((0 for node in labels[0] if node in labels[1]), default=float("inf"))
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = heaps[1][0][0] < heaps[0][0][0]
        cost, rows_done, letters, state = heappop(heaps[back])
        node = (n - rows_done if back else rows_done, state)
        if node in done[back]:
            continue
        done[back].add(node)
        for more, edit, other in before.get(node, ()) if back else _edits(rows, *node):
            label = (cost + more, edit + letters if back else letters + edit)
            if other not in done[back] and (other not in labels[back] or label < labels[back][other]):
                labels[back][other] = label
                heappush(heaps[back], (label[0], n - other[0] if back else other[0], label[1], other[1]))
                if other in labels[not back]:
                    best = min(best, label[0] + labels[not back][other][0])
    meetings = [(labels[0][node][0] + labels[1][node][0], labels[0][node][1] + labels[1][node][1])
                for node in labels[0] if node in labels[1]]
    return min(meetings, default=None)


def _steps(rows: str, letters: str, state: int) -> list[dict]:
    """One entry for each edit: its letter, the row it is about (if any) and the role it gives (if any)."""
    out, at = [], 0
    for edit in letters:
        role, place = None, None if edit == "I" else at
        if edit in "RI":
            initial, state = _FREE[state]
            role = _WORDS[initial]
        elif edit == "K":
            state = _NEXT[state, rows[2 * at]]
        at += edit != "I"
        out.append({"edit": edit, "place": place, "new_role": role})
    return out


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``piece`` and ``place`` in it to rows sorted by conversation."""
    piece, used, last = TaskContext.get().partitionId() << 32, 0, None
    for batch in batches:
        pieces, places = np.empty(len(batch), "i8"), np.empty(len(batch), "i4")
        for i, conversation in enumerate(batch.column("conv_id").to_pylist()):
            if conversation != last or used == PIECE_ROWS:
                piece, used, last = piece + 1, 0, conversation
            pieces[i], places[i], used = piece, used, used + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces), pa.array(places)], names=[*batch.schema.names, "piece", "place"])


def find_faults(rows: DataFrame) -> DataFrame:
    """``rows`` (conv_id, turn, role, text) with ``fault``: blank, duplicate, truncated or null; sorted and cut into pieces.

    Turns without a number come first; rows of one turn are ordered by role and
    text.  Null roles and texts are empty.  A row is a duplicate if its role and
    text came before in the conversation, and truncated if it does not end with
    ``.``, ``!`` or ``?``.
    """
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    counted = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    # Blank rows need no comparison, so they are spread by turn.
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    earlier = Window.partitionBy("conv_id", "role", "text", F.when(blank, F.col("turn"))).orderBy(F.col("turn").asc_nulls_first())
    copies = counted.withColumn("met", F.row_number().over(earlier)).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    fault = (F.when(blank, "blank").when((F.col("met") > 1) | (F.col("copy") > 1), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role"]
    placed = (copies.select("conv_id", "turn", "role", "text", "copy", fault.alias("fault"))
              .repartitionByRange(*order, F.left("text", F.lit(20)), "copy").sortWithinPartitions(*order, "text", "copy").drop("copy"))
    schema = f"conv_id {dict(rows.dtypes)['conv_id']}, turn long, role string, text string, fault string, piece long, place int"
    return written(placed.mapInArrow(_cut_pieces, schema), "conversation_pieces")


_STEPS = "steps array<struct<edit: string, place: int, new_role: string>>"
_WAYS = "array<struct<start: int, end: int, cost: long, letters: string>>"


def _edit_whole(rows: pd.Series) -> pd.DataFrame:
    found = {r: cheapest_edits(r) for r in rows.unique()}
    return pd.DataFrame({"cost": [found[r][0] for r in rows], "steps": [_steps(r, found[r][1], NOTHING) for r in rows]})


def _edit_piece(rows: pd.Series) -> pd.Series:
    def ways(piece: str) -> list[dict]:
        found = {(start, end): cheapest_edits(piece, start, (end,)) for start in _STATES for end in _STATES}
        return [{"start": s, "end": e, "cost": way[0], "letters": way[1]} for (s, e), way in found.items() if way]

    return rows.map(ways)


def _join_pieces(pieces: pd.DataFrame) -> pd.DataFrame:
    """The edits of each piece of one conversation that are cheapest together."""
    pieces = pieces.sort_values("piece")
    # From each state before a piece: cost and letters to the end, and the way through the piece.
    ahead = {state: (0, "") for state in _COMPLETE}
    chosen = []
    for ways in reversed(pieces["ways"].tolist()):
        options: dict[int, tuple] = {}
        for way in ways:
            if way["end"] in ahead:
                cost, letters = ahead[way["end"]]
                option = (way["cost"] + cost, way["letters"] + letters, way["end"], way["letters"], way["cost"])
                options[way["start"]] = min(option, options.get(way["start"], option))
        ahead = {state: option[:2] for state, option in options.items()}
        chosen.append({state: option[2:] for state, option in options.items()})
    state, out = NOTHING, []
    for rows, piece, ways in zip(pieces["rows"], pieces["piece"], reversed(chosen)):
        end, letters, cost = ways[state]
        out.append((piece, cost, _steps(rows, letters, state)))
        state = end
    return pd.DataFrame(out, columns=["piece", "cost", "steps"])


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edits, summary) of the conversations in ``rows`` (conv_id, turn, role, text).

    ``edits`` has a row for every edit, in the order of piece and step within a
    conversation: conv_id, piece, step, edit (K keep, R other role, D delete,
    I insert), role and text as they are afterwards, and the row's ``fault``
    (see ``find_faults``).  ``summary`` has a row for each conversation: gaps
    (turn numbers missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbours whose roles cannot follow each other) and
    cost.  Conversations that cannot be saved end up empty.
    """
    placed = find_faults(rows)
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    fault = F.when(F.col("fault").isNull(), ".").when(F.col("fault") == "truncated", "t").otherwise("x")
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", F.concat(initial, fault).alias("row")))), lambda r: r["row"]), "")
    pieces = placed.groupBy("conv_id", "piece").agg(letters.alias("rows"))
    whole = Window.partitionBy("conv_id")
    pieces = written(pieces.withColumn("pieces", F.count(F.lit(1)).over(whole))
                     .withColumn("before", F.right(F.lag("rows").over(whole.orderBy("piece")), F.lit(2))), "conversation_rows")

    single = pieces.where("pieces = 1").select("piece", F.pandas_udf(_edit_whole, f"cost long, {_STEPS}")("rows").alias("found")).select("piece", "found.*")
    long = (pieces.where("pieces > 1").repartition("piece").select("conv_id", "piece", "rows", F.pandas_udf(_edit_piece, _WAYS)("rows").alias("ways"))
            .groupBy("conv_id").applyInPandas(_join_pieces, f"piece long, cost long, {_STEPS}"))
    found = written(single.unionByName(long), "conversation_edits")

    steps = found.select("piece", F.posexplode("steps").alias("step", "s")).select("piece", "step", "s.*")
    edits = (steps.join(pieces.select("conv_id", "piece"), "piece").join(placed.drop("conv_id"), ["piece", "place"], "left")
             .select("conv_id", "piece", "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "fault"))

    # Initials stand at every second place; legal neighbours are su, ua and au.
    roles = F.regexp_replace(F.concat(F.coalesce("before", F.lit("")), "rows"), "(.).", "$1")
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(roles) - 1, F.lit(1))), lambda i: F.substring(roles, i, F.lit(2)))
    illegal = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au")))
    order = pieces.select("conv_id", "piece", illegal.alias("illegal")).join(found.select("piece", "cost"), "piece").groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    faults = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault").eqNullSafe(kind)).alias(kind) for kind in ("blank", "duplicate", "truncated")))
    return edits, faults.join(order, "conv_id")
