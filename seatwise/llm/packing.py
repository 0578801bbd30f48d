"""Packing tokenised documents into fixed windows by histogram and least squares.

Documents longer than a window fill whole windows; what is left of each is one piece. The
pieces' lengths form a histogram whose size depends on the window alone. All ways to fill
a window with up to three lengths are enumerated on a coarse grid, and non-negative least
squares finds how often to use each so that together they use up the histogram. The
counts are rounded down, and the pieces left over are packed greedily by exact length.

Only the histogram reaches the driver. Each piece then finds its window from its length
and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from functools import lru_cache
from itertools import islice
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.llm.storage import read_table, stored, text_or_empty

GRID = 256             # grid steps in a window
CACHED_WORDS = 800_000
PUNCTUATION = ".,;:!?*&%$#|"
WORD_END = "</w>"      # ends the names of tokens that end a run of letters
WORDS_TOGETHER = 500
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "task int, nth long")


def only_letters(word: str) -> bool:
    """Whether a tokenizer that composes and lower-cases characters finds one run of letters."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that ignores white space and letter case
    and separates letters from punctuation.

    Such a tokenizer gives a text the ids of its words one after another, and a word that
    ends in an ASCII letter those of its letters and of the punctuation after them. Each
    distinct one is tokenised once and remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        self.model = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        names = self.model.get_vocab()
        self.ends_word = np.zeros(max(names.values()) + 1, bool)
        self.ends_word[[i for name, i in names.items() if name.endswith(WORD_END)]] = True

    def _learn(self, words: set[str]) -> None:
        parts = {}
        for word in words:
            core = word.rstrip(PUNCTUATION)
            # normalisation can end other letters in a combining mark, which joins the punctuation
            if core and core[-1].isascii() and core[-1].isalpha():
                parts[word] = (core.lower() if core.isascii() else core, word[len(core):])
            else:
                parts[word] = (word, "")
        new = {p for pair in parts.values() for p in pair}.difference(self.known)
        letters = list(filter(only_letters, new))
        others = list(new.difference(letters))
        coded = self.model.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((p, array("I", c.ids).tobytes()) for p, c in zip(others, coded))
        for k in range(0, len(letters), WORDS_TOGETHER):  # one call for many words takes half the time
            some = letters[k:k + WORDS_TOGETHER]
            ids = np.array(self.model.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            data = ids.tobytes()
            self.known.update((w, data[a:b]) for w, a, b in zip(some, [0, *ends], ends))
        self.known.update((w, self.known[a] + self.known[b]) for w, (a, b) in parts.items())

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as unsigned 32-bit numbers."""
        for text in texts:
            words = text.replace("\n", " ").replace("\t", " ").split(" ")
            new = set(words).difference(self.known)
            if new:
                if len(self.known) > CACHED_WORDS:  # common words come early, so the first half stays
                    self.known = dict(islice(self.known.items(), CACHED_WORDS // 2))
                    new = set(words).difference(self.known)
                self._learn(new)
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer with what it remembers, kept by a worker from task to task."""
    return WordTokenizer(path)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, window: int, end_id: int) -> DataFrame:
    """Every document cut into whole windows and a rest, with each piece's checksum.

    ``task`` and ``nth`` number the pieces of one length as they were written."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, task = word_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(window + 1, np.int64)
        for b in batches:
            rows = []
            for doc_id, ids in zip(b["doc_id"], tokenizer.ids(b["text"])):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, window):
                    length = min(window, total - start)
                    rows.append((doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]),
                                 total, task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInPandas(run, PIECES)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 minimising |a x - b|, by the active-set method: at most as many entries are
    positive as ``a`` has rows."""
    columns = a.shape[1]
    x, active = np.zeros(columns), np.zeros(columns, bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max(initial=0))
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        if gain.max() <= tolerance:
            break
        active[gain.argmax()] = True
        while True:
            chosen = np.flatnonzero(active)
            part = a[:, chosen]
            normal = part.T @ part
            normal[np.diag_indices_from(normal)] += 1e-8  # dependent columns share the weight
            best = np.linalg.solve(normal, part.T @ b)
            if (best > tolerance).all():
                x[:] = 0
                x[chosen] = best
                break
            low = best <= tolerance
            now = x[chosen]
            step = (now[low] / np.maximum(now[low] - best[low], 1e-300)).min()
            x[chosen] = now + step * (best - now)
            x[chosen[x[chosen] <= tolerance]] = 0
            active = x > 0
            if not active.any():
                break
    return x


def filling_combinations(steps: int) -> np.ndarray:
    """All non-increasing (a, b, c) with a + b + c = steps; b and c may be 0."""
    a, b = np.meshgrid(np.arange(1, steps + 1), np.arange(steps + 1), indexing="ij")
    c = steps - a - b
    ok = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[ok], b[ok], c[ok]], axis=1)


class WindowPlan:
    """Which window takes the piece with a given length and rank.

    ``counts[l]`` is the number of pieces of length l, up to the window's length.
    """

    def __init__(self, counts: np.ndarray):
        self.window = len(counts) - 1
        self.left = counts.astype(np.int64).copy()
        self.used = np.zeros_like(self.left)
        self.ranges: list[tuple[int, int, int, int]] = []  # length, first rank, first window, pieces a window
        self.windows = 0
        self._take(self.window, int(self.left[self.window]), self.windows, 1)
        self.windows += int(self.used[self.window])
        self._least_squares()
        self._greedy()
        table = np.array(sorted(self.ranges), np.int64).reshape(-1, 4)
        self.keys = table[:, 0] << 48 | table[:, 1]
        self.table = table

    def _take(self, length: int, n: int, first_window: int, per_window: int) -> None:
        if n:
            self.ranges.append((length, int(self.used[length]), first_window, per_window))
            self.used[length] += n
            self.left[length] -= n

    def _least_squares(self) -> None:
        step = max(1, self.window // GRID)
        steps = self.window // step
        size = -(-np.arange(self.window + 1) // step)  # grid steps a length takes up
        have = np.bincount(size, self.left, steps + 1).astype(np.int64)
        combos = filling_combinations(steps)
        a = np.zeros((steps + 1, len(combos)))
        for slot in range(3):
            np.add.at(a, (combos[:, slot], np.arange(len(combos))), 1)
        repeats = np.floor(nonnegative_least_squares(a[1:], have[1:].astype(float)) + 1e-6).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            sizes, times = np.unique(combos[k][combos[k] > 0], return_counts=True)
            n = int(min(repeats[k], (have[sizes] // times).min()))
            if n <= 0:
                continue
            for s in combos[k][combos[k] > 0]:
                have[s] -= n
                todo, at = n, self.windows
                for length in range(min(self.window, s * step), (s - 1) * step, -1):  # longest first
                    part = min(todo, int(self.left[length]))
                    self._take(length, part, at, 1)
                    todo, at = todo - part, at + part
            self.windows += n

    def _greedy(self) -> None:
        """Fill each window with the longest pieces that fit; repeat it while pieces last."""
        while (lengths := np.flatnonzero(self.left)).size:
            room, content = self.window, []
            while (at := np.searchsorted(lengths, room, "right") - 1) >= 0:
                length = int(lengths[at])
                n = min(int(self.left[length]), room // length)
                content.append((length, n))
                room -= n * length
                lengths = lengths[:at]
            repeat = min(int(self.left[length]) // n for length, n in content)
            for length, n in content:
                self._take(length, n * repeat, self.windows, n)
            self.windows += repeat

    def window_of(self, length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        _, first, window, per_window = self.table[
            np.searchsorted(self.keys, length << 48 | rank, "right") - 1].T
        return window + (rank - first) // per_window


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Every document's pieces and their places in sequences of at most ``window`` tokens.

    Returns doc_id, start, length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    numbers), doc_tokens, sequence_id and offset. ``end_id`` closes each document, so an
    empty or NULL text is one token. Only documents longer than a window are cut. Repeated
    rows and NULL ids are packed like any others; an empty table gives no pieces.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_path, window, end_id), "packing-pieces")
    counts = np.zeros(window + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():  # one row per length at most
        counts[r["length"]] = r["count"]
    plan = WindowPlan(counts)
    before = Window.partitionBy("length").orderBy("task")
    starts = (pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("first", F.sum("n").over(before) - F.col("n")).drop("n"))
    ranked = pieces.join(starts, ["length", "task"]).withColumn("rank", F.col("first") + F.col("nth"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b["sequence_id"] = plan.window_of(b["length"].to_numpy(), b["rank"].to_numpy())
            yield b

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    placed = ranked.select(*columns, "rank").mapInPandas(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, rank long, sequence_id long")
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank")
    return placed.select(*columns, "sequence_id", (F.sum("length").over(inside) - F.col("length")).alias("offset"))


def run_pack_documents(spark: SparkSession, path: str) -> DataFrame:
    """The whole ``documents`` table in windows of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, path, "documents"), tokenizer)
