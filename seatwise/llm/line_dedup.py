"""Removal of lines that many documents share, with an index of levelled sorted runs.

Every batch of documents adds one run: its line hashes with the number of documents
having each, sorted by hash. When a level holds ``fan_in`` runs they are merged into one
run of the next level, so a hash is rewritten only a logarithmic number of times. A line
that already reached the document limit is settled: each new batch is merge-anti-joined
with the settled hashes of the runs first and adds only what is still undecided.

Everything runs as DataFrame functions. A line's key is the line without surrounding
white space and with A-Z in lower case.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.storage import read_table, stored, text_or_empty

WHITE = " \t\n\x0b\x0c\r"
KEY = ["k1", "k2"]  # 128 bits of hash
ROW = ["row_id", "row_hash"]


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE)), string.ascii_uppercase, string.ascii_lowercase)


@dataclass
class LineRuns:
    """The runs of line hashes: columns k1, k2, n_docs, each run sorted by hash."""

    min_docs: int = 10
    fan_in: int = 3
    levels: list[list[DataFrame]] = field(default_factory=list)

    def _run(self, counts: DataFrame) -> DataFrame:
        return stored(counts.sortWithinPartitions(*KEY), "line-runs")

    def _all(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _union(self, runs: list[DataFrame]) -> DataFrame:
        out = runs[0]
        for run in runs[1:]:
            out = out.unionByName(run)
        return out

    def add(self, lines: DataFrame) -> None:
        """Take in a batch: one row per document and line key (repeats count once)."""
        # counted first, so that a very common line is one row when it meets the runs
        fresh = (lines.select(*KEY, *ROW).distinct().groupBy(*KEY)
                 .agg(F.count(F.lit(1)).alias("n_docs")))
        if self.levels:
            settled = self._union(self._all()).where(F.col("n_docs") >= self.min_docs)
            fresh = fresh.join(settled.select(*KEY).hint("merge"), KEY, "left_anti")
        self._place(self._run(fresh), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fan_in:
            merged = self._union(self.levels[level]).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"))
            self.levels[level] = []
            self._place(self._run(merged), level + 1)

    def frequent(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents."""
        return (self._union(self._all()).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"))
                .where(F.col("n_docs") >= self.min_docs).select(*KEY))


def _rows(docs: DataFrame) -> DataFrame:
    """The whole row, its text and what identifies it; rows equal in id and text are one
    document."""
    text = text_or_empty()
    return docs.select(F.struct("*").alias("doc"), text.alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2 ** 63))).alias("row_id"),
                       F.xxhash64(text).alias("row_hash"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                      batches: int = 4, copies_count_once: bool = False) -> DataFrame:
    """Every document without the lines that at least ``min_docs`` documents have.

    With ``copies_count_once``, documents with the same text count as one, so that a text
    doesn't lose its lines for being copied often.

    Returns doc (the input row as a struct), n_lines, n_dropped and kept (the other
    lines joined by newlines). Keys shorter than ``min_chars`` never count. A NULL or
    empty text is one empty line. A document whose lines all go keeps an empty text.
    ``batches`` is the number of portions in which the index takes in the corpus; it does
    not change the result.
    """
    rows = _rows(docs)
    key = line_key(F.col("line"))
    lines = (rows.select(*ROW, F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .select(*ROW, "at", key.alias("key")).where(F.char_length("key") >= min_chars)
             .select(*ROW, "at", F.xxhash64("key").alias("k1"),
                     F.xxhash64(F.lit("second"), "key").alias("k2"),
                     F.pmod("row_hash", F.lit(batches)).cast("int").alias("batch")))
    lines = stored(lines, "line-keys")
    runs = LineRuns(min_docs)
    counted = lines.withColumn("row_id", F.lit(0)) if copies_count_once else lines
    for batch in range(batches):
        runs.add(counted.where(F.col("batch") == batch))
    drops = (lines.join(stored(runs.frequent(), "line-frequent"), KEY)
             .groupBy(*ROW).agg(F.collect_set("at").alias("drops")))
    split = F.split("text", "\n")
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(every, "drops"), lambda i: F.get("lines", i))
    return (rows.join(drops, ROW, "left").withColumn("lines", split)
            .select("doc", F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("drops").isNull(), F.col("text"))
                    .otherwise(F.array_join(kept, "\n")).alias("kept")))


def run_drop_common_lines(spark: SparkSession, path: str) -> DataFrame:
    """Line counts and a digest of what is left, for the whole ``documents`` table."""
    out = drop_common_lines(read_table(spark, path, "documents").select("doc_id", "text"))
    return out.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
