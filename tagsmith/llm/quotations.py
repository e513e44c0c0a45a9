"""Conversations rebuilt from messages that quote each other.

A message's lines are sorted by their quote level.  What it quotes is hashed
after normalising case and white space: the quoted message together with what
that one quotes in turn, and every quoted line for itself.  Joined with the
same hashes of all messages, this names the message it replies to, first by
the whole passage, else by the most lines.  Following replies upwards gives
conversations in reply order, whose texts no longer repeat what they quote.

Equal texts cannot be told apart by a quotation; the earliest then stands for
all of them.  So a hash has one row, and no common text multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.llm.common import written


def _lines(text: Column) -> Column:
    """(level, line) of every line: how many ``>`` it starts with, and the rest."""
    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, r"^((?:[ \t]*+>)*+)", 1)
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                        F.substr(line, F.length(marks) + 1).alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), parse)


def _at(level: int) -> Column:
    return F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["line"])


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _keys(level: int) -> Column:
    """Hashes by which the text at ``level`` is known: (whole, key) with what it quotes, and for every line."""
    own, quoted = _plain(F.array_join(_at(level), " ")), _plain(F.array_join(_at(level + 1), " "))
    lines = F.array_distinct(F.filter(F.transform(_at(level), _plain), lambda x: x != ""))
    whole = F.struct(F.lit(True).alias("whole"), F.xxhash64(own, quoted).alias("key"))
    each = F.transform(lines, lambda x: F.struct(F.lit(False).alias("whole"), F.xxhash64(x).alias("key")))
    return F.when(own != "", F.concat(F.array(whole), each)).otherwise(F.array().cast("array<struct<whole:boolean,key:bigint>>"))


def link_replies(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id): the earlier message that each message replies to, null if it quotes none.

    ``messages`` has message_id long, which grows with time, and text string.
    """
    parsed = messages.where("message_id IS NOT NULL").select("message_id", _lines(F.col("text")).alias("lines"))
    hashed = written(parsed.select("message_id", _keys(0).alias("own"), _keys(1).alias("quoted")), "quotation_keys")
    originals = hashed.select("message_id", F.inline("own")).groupBy("whole", "key").agg(F.min("message_id").alias("parent_id"))
    found = (hashed.select("message_id", F.inline("quoted")).join(originals, ["whole", "key"])
             .where("parent_id < message_id").groupBy("message_id", "parent_id")
             .agg(F.max("whole").alias("whole"), F.count(F.lit(1)).alias("lines"))
             .groupBy("message_id").agg(F.max_by("parent_id", F.struct("whole", "lines", "parent_id")).alias("parent_id")))
    return hashed.select("message_id").distinct().join(found, "message_id", "left")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages`` (message_id long, text string), sorted by reply order.

    Columns: conversation_id (its first message), depth (replies since then),
    message_id, parent_id and text without quoted lines.  A message that
    quotes nothing known starts a conversation.  Rows without an id are left
    out, repeated rows come once, and null texts become empty.
    """
    replies = written(link_replies(messages), "replies")
    climbed = replies.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                             F.col("parent_id").isNotNull().cast("int").alias("depth"))
    while True:  # each round doubles the distance climbed
        above = climbed.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        climbed = written(climbed.join(above, "top").select(
            "message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("more") > 0).alias("moved")), "conversation_tops")
        if climbed.where("moved").isEmpty():
            break
        climbed = climbed.drop("moved")
    texts = messages.select("message_id", F.trim(F.array_join(F.transform(
        F.filter(_lines(F.col("text")), lambda x: x["level"] == 0), lambda x: x["line"]), "\n")).alias("text"))
    return (texts.groupBy("message_id").agg(F.min("text").alias("text"))
            .join(climbed, "message_id").join(replies, "message_id")
            .select(F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", "text")
            .repartitionByRange("conversation_id", "depth", "message_id")
            .sortWithinPartitions("conversation_id", "depth", "message_id"))
