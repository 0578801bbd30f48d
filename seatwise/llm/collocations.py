"""Words that occur together more often than apart, counted over a whole corpus.

Phrases grow by one word at a time. Words that are frequent enough get ids in order of
frequency, so that common ids are small. Pairs of neighbouring ids are counted in square
tiles: tiles near the origin are full and are counted in dense tables addressed by the two
ids; all others hold few pairs and are kept as sorted coordinates. Frequent pairs are
ranked in turn and take the place of the words: two neighbouring pairs overlap in a word
and make a phrase of three, and so on.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.llm.blocks import block_numbers, in_filter, looked_up, numbered, one_list, pair_filter
from seatwise.llm.storage import read_table, stored, text_or_empty

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
TO_DOTS = bytes.maketrans(PIECE_ENDS, b"." * len(PIECE_ENDS))
BLOCK_BYTES = 4_000_000   # text held by a task before it is written out as blocks
SIDE_BITS = 11            # a tile is 2048 ids wide and high
DENSE_TILES = 8           # tiles a side that may be dense
COUNTED_PAIRS = 1_000_000  # pairs collected before they are counted
UNKNOWN = "und"


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (columns lang, text) as blocks of one language: the distinct words, how often
    each occurs, and the text as places in that list, with -1 between pieces."""
    numbers = block_numbers()

    def block(lang: str, parts: list[bytes]) -> pa.RecordBatch:
        words = b".".join(parts).replace(b".", b" . ").split()
        known: dict[bytes, int] = defaultdict(count(1).__next__, {b".": 0})
        stream = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
        times = np.bincount(stream, minlength=len(known))[1:]
        distinct = pa.array(list(known)[1:], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array([next(numbers)]), pa.array([lang]), one_list(distinct), one_list(times),
             pa.array([(stream - 1).tobytes()])], ["block", "lang", "words", "times", "stream"])

    waiting: dict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text, at = text.as_py().lower().translate(TO_DOTS), 0  # bytes: only A-Z change
            while at < len(text):
                end = text.find(b".", at + BLOCK_BYTES)  # very long texts are cut between pieces
                end = len(text) if end < 0 else end
                waiting[lang].append(text[at:end])
                size, at = size + end - at, end
                if size > BLOCK_BYTES:
                    yield from (block(*w) for w in waiting.items())
                    waiting.clear()
                    size = 0
    yield from (block(*w) for w in waiting.items())


def ranked_streams(blocks: DataFrame) -> DataFrame:
    """``blocks`` with ``found`` ids as (block, ids): the stream with every key's id in its
    place, -1 for keys without one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block, stream, found in zip(*b.columns):
                stream, found = np.frombuffer(stream.as_py(), np.int32), found.values
                ids = np.full(stream.max(initial=-1) + 2, -1, np.int32)  # the last one is for gaps
                if found is not None:
                    ids[found.field("at").to_numpy()] = found.field("id").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), pa.array([ids[stream].tobytes()])],
                                                 ["block", "ids"])

    return blocks.select("block", "stream", "found").mapInArrow(run, "block long, ids binary")


def neighbours(ids: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where in a stream two ids follow each other, with both."""
    stream = np.frombuffer(ids, np.int32)
    at = np.flatnonzero((stream[:-1] >= 0) & (stream[1:] >= 0))
    return at, stream[at].astype(np.int64), stream[at + 1].astype(np.int64)


def count_tiles(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ids, as left << 31 | right, and how often each occurs."""
    side, found = 1 << SIDE_BITS, []
    across, down = left >> SIDE_BITS, right >> SIDE_BITS
    tile = np.where((across < DENSE_TILES) & (down < DENSE_TILES), across * DENSE_TILES + down, DENSE_TILES ** 2)
    dense = np.bincount(tile, minlength=DENSE_TILES ** 2 + 1) > side * side // 16
    dense[-1] = False  # everything further out
    for t in np.flatnonzero(dense):
        here = tile == t
        table = np.bincount((left[here] % side) * side + right[here] % side, minlength=side * side)
        cell = np.flatnonzero(table)
        found.append((cell // side + t // DENSE_TILES * side << 31 | cell % side + t % DENSE_TILES * side, table[cell]))
    rest = ~dense[tile]
    found.append(np.unique(left[rest] << 31 | right[rest], return_counts=True))
    return tuple(np.concatenate(columns) for columns in zip(*found))


def frequent_pairs(streams: DataFrame, least: int) -> DataFrame:
    """Pairs of neighbouring ids (left, right) that occur ``a`` >= ``least`` times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            pair, n = count_tiles(*(np.concatenate(c) for c in zip(*waiting)))
            return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

        for b in batches:
            for ids in b.column("ids"):
                _, left, right = neighbours(ids.as_py())
                waiting.append((left, right))
                size += len(left)
                if size > COUNTED_PAIRS:
                    yield counted()
                    waiting, size = [], 0
        if waiting:
            yield counted()

    pairs = streams.select("ids").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("a"))
    return pairs.where(F.col("a") >= least).select(
        F.shiftright("pair", 31).alias("left"), F.col("pair").bitwiseAND((1 << 31) - 1).alias("right"), "a")


def pair_blocks(streams: DataFrame, pairs: DataFrame) -> DataFrame:
    """The streams as blocks whose keys are pairs of neighbouring ids, ``pairs`` among them.
    Pairs that no other one follows or precedes can't grow and are left out."""
    bits = streams.sparkSession.sparkContext.broadcast(pair_filter(pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block, ids in zip(b.column("block"), b.column("ids")):
                at, left, right = neighbours(ids.as_py())
                likely = np.zeros(len(ids.as_py()) // 4 + 1, bool)
                likely[at] = in_filter(bits.value, left, right)
                likely[1:-1] &= likely[:-2] | likely[2:]
                likely[:1] &= likely[1:2]
                likely = likely[at]
                keys, which = np.unique(left[likely] << 31 | right[likely], return_inverse=True)
                stream = np.full(len(ids.as_py()) // 4, -1, np.int32)
                stream[at[likely]] = which
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), one_list(keys), pa.array([stream.tobytes()])],
                                                 ["block", "pairs", "stream"])

    return streams.mapInArrow(run, "block long, pairs array<long>, stream binary")


def longer_phrases(pairs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Numbered ``pairs`` of overlapping phrases with their words and the counts of all
    their beginnings (``heads``) and ends (``tails``), shortest first."""
    first = phrases.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("begin"), "heads")
    last = phrases.select(F.col("id").alias("right"), F.substring_index("phrase", " ", -1).alias("end"), "tails")
    return (pairs.join(first, "left").join(last, "right")
            .select("id", "lang", F.concat_ws(" ", "begin", "end").alias("phrase"), "a", "left", "right",
                    F.array_append("heads", F.col("a")).alias("heads"),
                    F.array_append("tails", F.col("a")).alias("tails")))


def weakest_cut(words: int) -> Column:
    """The cut of a phrase with the lowest score, as (score, cut, l, r); ties to the first.

    Counts below 10 ** 13 keep all products exact."""
    exact = lambda c: c.cast("decimal(13,0)")

    def cut(k: int) -> Column:
        l, r = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(words - k - 1))
        pair = F.struct(exact(F.col("a")).alias("a"), exact(l).alias("l"), exact(r).alias("r"))
        score = F.transform(F.array(pair), lambda p: F.call_function(
            "div", F.lit(1_000_000).cast("decimal(7,0)") * (p["a"] * p["a"]), p["l"] * p["r"]))
        return F.struct(F.get(score, F.lit(0)).alias("score"), F.lit(k).alias("cut"), l.alias("l"), r.alias("r"))

    return F.array_min(F.array(*map(cut, range(1, words))))


def collocations(docs: DataFrame, least: int = 10, most_words: int = 3, share: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts are cut at punctuation and line ends, and A-Z is lower-cased. Phrases of 2 to
    ``most_words`` words that occur ``least`` times count. A phrase is cut in two where
    its parts explain it best: score = floor(10 ** 6 * a * a / (l * r)) for ``a``
    occurrences of the phrase, ``l`` of the first part and ``r`` of the rest. A phrase
    that a longer one contains in ``share`` per cent of its occurrences is left out.

    Returns lang, rank, phrase, a, l, r, n (words of that language) and score. NULL texts
    count as empty and a NULL language as ``und``; repeated rows count every time. A
    corpus without frequent phrases gives no rows. ``least`` may be 1 or more, and up to
    2 ** 31 words and phrases of one length may reach it.
    """
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
                       text_or_empty().cast("binary").alias("text"))
    blocks = stored(rows.mapInArrow(
        word_blocks, "block long, lang string, words array<string>, times array<long>, stream binary"), "word-blocks")
    totals = (blocks.select("lang", F.aggregate("times", F.lit(0).cast("long"), lambda x, y: x + y).alias("n"))
              .groupBy("lang").agg(F.sum("n").alias("n")))
    words = (blocks.select("lang", F.explode(F.arrays_zip("words", "times")).alias("w"))
             .groupBy("lang", F.col("w.words").alias("phrase")).agg(F.sum("w.times").alias("a")).where(F.col("a") >= least))
    alone = F.array("a")
    phrases = stored(numbered(words, F.desc("a"), F.asc("lang"), F.asc("phrase"))
                     .select("id", "lang", "phrase", "a", alone.alias("heads"), alone.alias("tails")), "phrases")
    found = looked_up(blocks.select("block", "lang", "words", "stream"), "words",
                      phrases.select("lang", F.col("phrase").alias("word"), "id"), "word", ["lang"])
    kept = []
    for length in range(2, most_words + 1):
        streams = stored(ranked_streams(found), "phrase-streams")
        pairs = numbered(frequent_pairs(streams, least), F.desc("a"), F.asc("left"), F.asc("right"))
        pairs = stored(pairs, "phrase-pairs")
        phrases = stored(longer_phrases(pairs, phrases), "phrases")
        kept.append(phrases.withColumn("best", weakest_cut(length)))
        if length < most_words:
            key = F.shiftleft("left", 31).bitwiseOR(F.col("right")).alias("pair")
            found = looked_up(stored(pair_blocks(streams, pairs), "phrase-blocks"), "pairs", pairs.select(key, "id"), "pair")
    for k, longer in enumerate(kept[1:]):
        inside = (longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("longer"))
                  .groupBy("id").agg(F.max("longer").alias("longer")))
        kept[k] = (kept[k].join(inside, "id", "left")
                   .where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True))).drop("longer"))
    every = kept[0]
    for more in kept[1:]:
        every = every.unionByName(more)
    best = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return (ranked.join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n", "best.score"))


def run_collocations(spark: SparkSession, path: str) -> DataFrame:
    """The first 2000 collocations of every language in the whole ``documents`` table."""
    return collocations(read_table(spark, path, "documents").select("lang", "text"))
