"""Conversations from mail-like messages, put in reply order by what they quote.

Messages name no parent, but replies quote it. Each message is split into its own words
and quoted ones by nesting level. Sentences are normalised and hashed, and every quoted
sentence is joined to the nearest earlier message that wrote it. The message most of the
quoted text comes from is the parent. The conversations then hold each message's own
words only, each after the one it answers.
"""

from __future__ import annotations

import re
from typing import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.storage import stored, text_or_empty

MARKS = re.compile(r"\s?((?:>\s?)+)")
INTRODUCES = re.compile(r"(wrote|writes|schrieb|écrit|escribió)\s*:\s*$", re.IGNORECASE)
SENTENCE_END = re.compile(r"(?<=[.!?…])\s+")


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Level (0 for the message's own words) and content of every line. A line that only
    introduces the quotation after it belongs to the quotation and has level -1."""
    out: list[tuple[int, str]] = []
    for line in text.split("\n"):
        marks = MARKS.match(line)
        level = marks[1].count(">") if marks else 0
        if level and out and out[-1][0] == 0 and INTRODUCES.search(out[-1][1]):
            out[-1] = (-1, out[-1][1])
        out.append((level, line[marks.end():] if marks else line))
    return out


def own_words(text: str) -> str:
    """The message without quotations and their introductions."""
    return "\n".join(line for level, line in quote_levels(text) if level == 0).strip()


def passages(text: str) -> Iterator[tuple[int, str]]:
    """Level and normalised text of every sentence; line breaks, spacing and case don't
    matter."""
    block: list[str] = []
    before = 0
    for level, line in [*quote_levels(text), (-2, "")]:
        if level != before or not line.strip():
            for sentence in SENTENCE_END.split(" ".join(" ".join(block).split())):
                if sentence:
                    yield before, sentence.casefold()
            block = []
        before = level
        block.append(line)


def _hashed_passages(messages: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(i, level, xxhash.xxh64_intdigest(p.encode("utf-8", "replace")) - 2 ** 63, len(p))
                    for i, text in zip(b["message_id"], b["text"]) for level, p in passages(text) if level >= 0]
            yield pd.DataFrame(rows, columns=["message_id", "level", "passage", "chars"])

    return messages.mapInPandas(run, "message_id long, level int, passage long, chars long")


def _sources(found: DataFrame) -> DataFrame:
    """Each quoted passage with ``source``, the nearest earlier message that wrote it.

    A passage may be very common. Its rows are therefore cut into ranges of message ids,
    and each range takes over the latest writer from the ranges before it.
    """
    low, high, n = found.agg(F.min("message_id"), F.max("message_id"), F.count(F.lit(1))).first()
    width = ((high or 0) - (low or 0)) // max(1, int((n or 1) ** 0.5)) + 1
    rows = found.withColumn("range", F.floor((F.col("message_id") - F.lit(low or 0)) / width))
    wrote = F.when(F.col("level") == 0, F.col("message_id"))
    ranges = (rows.groupBy("passage", "range").agg(F.max(wrote).alias("latest"), F.max("level").alias("most"))
              .withColumn("carried", F.max("latest").over(
                  Window.partitionBy("passage").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)))
              .where("most > 0").select("passage", "range", "carried"))
    earlier = Window.partitionBy("passage", "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("near", F.max(wrote).over(earlier)).where("level > 0")
            .join(ranges, ["passage", "range"])
            .select("message_id", "level", "chars", F.coalesce("near", "carried").alias("source"))
            .where("source IS NOT NULL"))


def reply_parents(messages: DataFrame) -> DataFrame:
    """message_id and parent_id of every message that quotes an earlier one.

    The least deeply nested quotations that can be traced decide; among their sources, the
    one with the most quoted characters, then the latest.
    """
    votes = (_sources(stored(_hashed_passages(messages), "reply-passages"))
             .groupBy("message_id", "level", "source").agg(F.sum("chars").alias("chars")))
    best = F.max(F.struct((-F.col("level")).alias("near"), "chars", "source"))
    return votes.groupBy("message_id").agg(best.alias("best")).select("message_id", F.col("best.source").alias("parent_id"))


def _thread_of(links: DataFrame) -> DataFrame:
    """conversation_id (the first message) and depth for every message_id.

    Each round doubles how far up a message sees, and takes only those that don't yet see
    the first one."""
    seen = stored(links.select("message_id", F.coalesce("parent_id", "message_id").alias("up"),
                               F.col("parent_id").isNotNull().cast("int").alias("depth"),
                               F.col("parent_id").isNull().alias("done")), "reply-threads")
    while not (climbing := seen.where("NOT done")).isEmpty():
        above = seen.select(F.col("message_id").alias("up"), F.col("up").alias("next"),
                            F.col("depth").alias("more"), F.col("done").alias("top"))
        moved = climbing.join(above, "up").select("message_id", F.col("next").alias("up"),
                                                  (F.col("depth") + F.col("more")).alias("depth"),
                                                  F.col("top").alias("done"))
        seen = stored(seen.where("done").unionByName(moved), "reply-threads")
    return seen.select("message_id", F.col("up").alias("conversation_id"), "depth")


def link_replies(messages: DataFrame) -> DataFrame:
    """Messages (message_id, text; ids rise with time) as reply-ordered conversations.

    Returns conversation_id (id of the first message), position (gapless from 0, every
    message after its parent), message_id, parent_id (NULL for a first message), depth and
    text (own words only). A message that quotes nothing known starts a conversation.
    Repeated rows count once; rows without an id are left out, as nothing can refer to
    them; NULL texts count as empty.
    """
    rows = stored(messages.where("message_id IS NOT NULL").select(F.col("message_id").cast("long").alias("message_id"),
                                                                  text_or_empty().alias("text"))
                  .groupBy("message_id").agg(F.max("text").alias("text")), "reply-messages")
    links = stored(rows.select("message_id").join(reply_parents(rows), "message_id", "left"), "reply-links")
    threads = stored(_thread_of(links), "reply-depths")
    levels = (threads.groupBy("conversation_id", "depth").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("above", F.sum("n").over(Window.partitionBy("conversation_id").orderBy("depth")) - F.col("n"))
              .drop("n"))

    @F.pandas_udf("string")
    def own(texts: pd.Series) -> pd.Series:
        return texts.map(own_words)

    nth = F.row_number().over(Window.partitionBy("conversation_id", "depth").orderBy("message_id"))
    placed = (threads.withColumn("nth", nth).join(levels, ["conversation_id", "depth"])
              .withColumn("position", F.col("above") + F.col("nth") - 1))
    return (placed.join(links, "message_id").join(rows.withColumn("text", own("text")), "message_id")
            .select("conversation_id", "position", "message_id", "parent_id", "depth", "text"))
