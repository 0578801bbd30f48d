"""Removal of long passages that occur more than once, by sorting suffixes.

Sorting every suffix of a corpus would move many times its size. A repeated passage of
``window`` bytes has, however, the same anchor wherever it stands: the place of the
smallest hash of a few bytes inside it. So only the suffixes that begin at anchors are
sorted, and of those only the ones whose first bytes occur elsewhere.

Tasks sort their suffixes into runs and front-code them: each suffix is stored as the
length of the prefix it shares with the one before, and the rest. The runs are dealt out
by the order's leading hash and merged by a loser tree that compares two suffixes only
from where their known common prefix ends. The common prefixes left by the merge, together
with the bytes before each anchor, say exactly which passages are repeated.
"""

from __future__ import annotations

import pickle
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.storage import read_table, stored, text_or_empty

PLACE_BITS = np.uint64(28)       # of a position in a text
FILTER_BITS = 28                 # the filter of repeated beginnings has 2 ** 28 bits: 32 MB
RUN_BYTES = 48_000_000           # suffixes sorted at once
MERGE_ROWS = 20_000              # suffixes merged by one group on average
ROW = ["row_id", "row_hash"]
_BYTE = np.random.default_rng(20).integers(0, 2 ** 64, 256, dtype=np.uint64)
_STEP, _JOIN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every substring of the given length, built up by doubling."""
    n = len(data) - length + 1
    out, part, size, at = np.zeros(n, np.uint64), _BYTE[data], 1, 0
    while size <= length:
        if length & size:
            out = out * _JOIN + part[at:at + n]
            at += size
        if 2 * size <= length:
            part = part[:-size] * _STEP + part[size:]
            part ^= part >> np.uint64(29)
        size *= 2
    return (out ^ (out >> np.uint64(32))) * _STEP


class Anchors:
    """Anchor of every window of a text. Windows ``first[k]`` to ``last[k]`` share the
    anchor ``at[k]``; ``begins[k]`` hashes the bytes that follow it in all of them."""

    def __init__(self, data: bytes, window: int):
        span = window * 4 // 5                 # an anchor is among a window's first bytes
        sure = window - span + 1               # bytes after the anchor that any window has
        values = np.frombuffer(data, np.uint8)
        n = len(values) - window + 1
        if len(values) >> int(PLACE_BITS):
            raise ValueError(f"a text of {len(values)} bytes is too long; {1 << int(PLACE_BITS)} is the limit")
        if n <= 0:
            self.at = self.first = self.last = np.zeros(0, np.int64)
            self.begins = np.zeros(0, np.uint64)
            return
        low = substring_hashes(values, min(16, sure))
        low = low >> PLACE_BITS << PLACE_BITS | np.arange(len(low), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[:n], low[span - width:span - width + n])
        at = (low & (np.uint64(1) << PLACE_BITS) - np.uint64(1)).astype(np.int64)
        self.first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        self.last = np.append(self.first[1:], n) - 1
        self.at = at[self.first]
        self.begins = substring_hashes(values, sure)[self.at]


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of a and b, which share ``known`` bytes at least."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Sorted strings as shared prefix lengths, lengths of the rests, and the rests."""
    shared = [0] + [common_prefix(a, b, 0) for a, b in zip(strings, strings[1:])]
    rests = [s[k:] for s, k in zip(strings, shared)]
    return np.array(shared, np.int32), np.array([len(r) for r in rests], np.int32), b"".join(rests)


def front_decode(shared: np.ndarray, sizes: np.ndarray, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """Shared prefix length and string, one after another."""
    string, at = b"", 0
    for k, n in zip(shared.tolist(), sizes.tolist()):
        string = string[:k] + rests[at:at + n]
        at += n
        yield k, string


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs: number of the run, prefix shared with the string before, string.

    Every waiting string knows how much it shares with the last one given out. The one
    sharing more comes first; only on a tie are bytes compared, from there on.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    heads: list[tuple[int, bytes] | None] = [next(r, None) for r in runs] + [None] * (leaves - len(runs))
    shared = [0] * leaves
    losers = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y = heads[a][1], heads[b][1]
        known = common_prefix(x, y, shared[a])
        if x[known:known + 1] <= y[known:known + 1]:
            shared[b] = known
            return a, b
        shared[a] = known
        return b, a

    winners = [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if leaves > 1 else 0
    while heads[best] is not None:
        yield best, shared[best], heads[best][1]
        heads[best] = next(runs[best], None)
        if heads[best] is not None:
            shared[best] = heads[best][0]
        node = (best + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_windows(shared: np.ndarray, strings: list[bytes], least: np.ndarray, window: int) -> np.ndarray:
    """Which windows around sorted anchors occur more than once.

    A string is 8 bytes of hash, ``window`` bytes from the anchor on, and the bytes before
    it backwards. Column d of the result is about the window starting d bytes before the
    anchor; an anchor has windows from d = ``least`` to the number of bytes before it.
    """
    before = np.array([len(s) for s in strings]) - 8 - window
    most = int(before.max(initial=0))
    back = np.frombuffer(b"".join(s[8 + window:].ljust(most, b"\0") for s in strings), np.uint8).reshape(len(strings), most)
    repeated = np.zeros((len(strings), most + 1), bool)
    left = np.zeros(len(strings), np.uint64)
    for d in range(most + 1):
        if d:
            left = (left ^ (left >> np.uint64(31))) * _STEP + _BYTE[back[:, d - 1]]
        rows = np.flatnonzero((least <= d) & (d <= before))
        same_after = np.cumsum(shared < 8 + window - d)[rows].astype(np.uint64)
        _, which, n = np.unique(left[rows] * _JOIN + same_after * _STEP, return_inverse=True, return_counts=True)
        repeated[rows, d] = n[which] > 1
    return repeated


def _filter_of(begins: DataFrame) -> np.ndarray:
    """Bit set of the hashes in ``begins``, by their lowest bits. Its size is fixed; when
    it fills up, more suffixes than needed are sorted."""
    cell = F.pmod("begin", F.lit(1 << FILTER_BITS)) + 1  # Spark's bitmaps count from 1
    bits = np.zeros(((1 << FILTER_BITS) // 32768, 4096), np.uint8)
    maps = (begins.select(cell.alias("cell")).groupBy(F.expr("bitmap_bucket_number(cell)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(cell))").alias("bits")))
    for r in maps.toLocalIterator():
        bits[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return bits.reshape(-1)


def repeated_starts(rows: DataFrame, window: int) -> DataFrame:
    """Ranges [first, last] of the starts of repeated windows, for every document of
    ``rows`` (row_id, row_hash, text)."""
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [Anchors(t.encode(), window).begins for t in b["text"]]
            begin, n = np.unique(np.concatenate(found).view(np.int64), return_counts=True)
            yield pd.DataFrame({"begin": begin, "n": n})

    begins = stored(rows.select("text").mapInPandas(anchors, "begin long, n long").groupBy("begin")
                    .agg(F.sum("n").alias("n")).where("n > 1"), "substring-begins")
    total = begins.agg(F.sum("n")).first()[0] or 0
    spark = rows.sparkSession
    bits = spark.sparkContext.broadcast(_filter_of(begins))
    groups = max(1, total // MERGE_ROWS)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple] = []
        size = 0
        for b in batches:
            for row_id, row_hash, text in zip(b["row_id"], b["row_hash"], b["text"]):
                data = text.encode()
                a = Anchors(data, window)
                cell = a.begins & np.uint64((1 << FILTER_BITS) - 1)
                hit = bits.value[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8) & 1
                for k in np.flatnonzero(hit).tolist():
                    at, first = int(a.at[k]), int(a.first[k])
                    string = (int(a.begins[k]).to_bytes(8, "big") + data[at:at + window].ljust(window, b"\xff")
                              + data[first:at][::-1])
                    waiting.append((string, at - int(a.last[k]), row_id, row_hash, at))
                    size += len(string)
                if size > RUN_BYTES:
                    yield _run_parts(waiting, groups)
                    waiting, size = [], 0
        if waiting:
            yield _run_parts(waiting, groups)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        parts = [pickle.loads(r) for r in group["run"]]
        order, shared, strings = [], [], []
        taken = [0] * len(parts)
        for run, k, string in merge_runs([front_decode(*p[0]) for p in parts]):
            order.append((run, taken[run]))
            taken[run] += 1
            shared.append(k)
            strings.append(string)
        places = np.concatenate([p[1] for p in parts])
        starts = np.cumsum([0] + [len(p[1]) for p in parts])
        places = places[[starts[run] + k for run, k in order]]
        repeated = repeated_windows(np.array(shared), strings, places[:, 0], window)
        edge = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        i, nearest = np.nonzero(edge == 1)
        _, beyond = np.nonzero(edge == -1)
        at = places[i, 3]
        return pd.DataFrame({"row_id": places[i, 1], "row_hash": places[i, 2], "first": at - beyond + 1,
                             "last": at - nearest})

    dealt = rows.mapInPandas(runs, "part int, run binary")
    return dealt.groupBy("part").applyInPandas(merge, "row_id long, row_hash long, first long, last long")


def _run_parts(waiting: list[tuple], groups: int) -> pd.DataFrame:
    """One sorted run, cut by the leading hash and front-coded."""
    waiting.sort(key=lambda w: w[0])
    heads = np.array([int.from_bytes(w[0][:8], "big") for w in waiting], np.uint64)
    part = (heads >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(waiting)]
    out = []
    for a, b in zip(cuts, cuts[1:]):
        places = np.array([w[1:] for w in waiting[a:b]], np.int64)
        out.append((int(part[a]), pickle.dumps((front_code([w[0] for w in waiting[a:b]]), places))))
    return pd.DataFrame(out, columns=["part", "run"])


def drop_repeated_passages(docs: DataFrame, window: int = 200) -> DataFrame:
    """Every document without the bytes covered by a ``window``-byte string that also
    starts anywhere else, in the same document too.

    Returns doc (the input row as a struct), n_bytes, n_removed, n_spans (maximal removed
    runs) and kept (the remaining UTF-8 bytes, which may begin or end inside a character).
    All strings are judged on the input. NULL texts count as empty. Rows that repeat
    another's text lose it whole if it is long enough, repeated ids included. A text of
    256 MiB or more is refused with an error.
    """
    text = text_or_empty()
    rows = docs.select(F.struct("*").alias("doc"), text.alias("text"), F.xxhash64(text).alias("row_hash"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2 ** 63))).alias("row_id"))
    ranges = (repeated_starts(rows.select(*ROW, "text"), window).groupBy(*ROW)
              .agg(F.collect_set(F.struct("first", "last")).alias("ranges")))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        out = []
        for t, first, last in zip(texts, firsts, lasts):
            data = t.encode()
            kept, at, spans, removed = [], 0, 0, 0
            for a, b in sorted(zip(first, last)) if first is not None else ():
                b += window
                if a > at or not spans:
                    kept.append(data[at:a])
                    spans += 1
                    at = a
                removed += max(0, b - at)
                at = max(at, b)
            out.append((len(data), removed, spans, b"".join(kept) + data[at:]))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return (rows.join(ranges, ROW, "left")
            .select("doc", cut("text", "ranges.first", "ranges.last").alias("cut")).select("doc", "cut.*"))


def run_drop_repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """What the whole ``documents`` table loses to passages of 200 bytes and more."""
    out = drop_repeated_passages(read_table(spark, path, "documents").select("doc_id", "text"))
    return out.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
