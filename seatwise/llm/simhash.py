"""Near-duplicate documents by 64-bit SimHash fingerprints and a Gray-order index.

Two fingerprints link when they differ in few bits. With ``distance`` differing bits
allowed and the fingerprint cut into more blocks than that, two linked fingerprints agree
in some of the blocks, so every fingerprint is filed once under each choice of blocks and
only compared with the ones filed under the same bits.

Inside a file the fingerprints are sorted by their rank in the Gray code, where
neighbours share most bits. Runs of neighbours form nodes that carry the bits all their
members share; a parent's shared bits are taken out of its children. A search walks down,
adding up the differences in the shared bits, and leaves a whole group as soon as they
exceed the distance.
"""

from __future__ import annotations

from itertools import combinations
from typing import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components, join_roots
from seatwise.llm.meeting import meeting_places
from seatwise.llm.storage import read_table, stored, text_or_empty

FANOUT = 16
CELL_ROWS = 4096       # fingerprints compared in one group
HOT_FILE = 8192        # a file larger than this is compared in pairs of parts
FRONTIER = 4_000_000   # comparisons held in memory at once


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """SimHash of the word shingles of ``text``, repeats included; 0 without words.

    Words are separated by ASCII white space, A-Z count as a-z. A bit is 1 if it is set
    in over half of the shingles' XXH64 hashes (seed 42).
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:n - 1] + 1)).tolist()
    ends = ends[shingle_words - 1:].tolist() if len(words) >= shingle_words else [len(joined)]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 65536):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[k:k + 65536], ends[k:k + 65536])],
                          np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << b for b in np.flatnonzero(2 * ones > n).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every whole text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in b["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": b["doc_id"], "print": prints.view(np.int64)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInPandas(run, "doc_id long, print long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Tree over fingerprints of several files; ``file`` says which file each is in."""

    def __init__(self, file: np.ndarray, prints: np.ndarray):
        self.order = np.lexsort((gray_rank(prints), file))
        self.prints, file = prints[self.order], file[self.order]
        full = np.full(len(prints), ~np.uint64(0))
        # per level: shared bits' mask, their values, first child and number of children
        self.levels = [(full, self.prints, None, None)]
        low, high = self.prints, self.prints
        while len(file) > 1 and (file[1:] == file[:-1]).any():
            first = np.flatnonzero(np.concatenate(([True], file[1:] != file[:-1])))
            place = np.arange(len(file)) - np.repeat(first, np.diff(np.append(first, len(file))))
            starts = np.flatnonzero(place % FANOUT == 0)
            low, high = np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts)
            self.levels.append((~(low ^ high), low, starts, np.diff(np.append(starts, len(file)))))
            file = file[starts]
        self.root_of = self._ancestors()

    def _ancestors(self) -> np.ndarray:
        at = np.arange(len(self.prints))
        for _, _, starts, sizes in self.levels[1:]:
            at = np.repeat(np.arange(len(starts)), sizes)[at]
        return at

    def links(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions (in the given order) within ``distance``, in portions."""
        step = max(1, FRONTIER // int(np.bincount(self.root_of).max(initial=1)))
        for start in range(0, len(self.prints), step):
            i, j = self._search(np.arange(start, min(start + step, len(self.prints))), distance)
            yield self.order[i], self.order[j]

    def _search(self, query: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        node = self.root_of[query]
        mask, value, _, _ = self.levels[-1]
        differ = np.bitwise_count((self.prints[query] ^ value[node]) & mask[node])
        for depth in range(len(self.levels) - 1, 0, -1):
            above, _, starts, sizes = self.levels[depth]
            mask, value, _, _ = self.levels[depth - 1]
            n = sizes[node]
            child = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[node], n)
            query, differ, new = np.repeat(query, n), np.repeat(differ, n), ~np.repeat(above[node], n)
            differ = differ + np.bitwise_count((self.prints[query] ^ value[child]) & mask[child] & new)
            near = differ <= distance
            query, node, differ = query[near], child[near], differ[near]
        later = node > query
        return query[later], node[later]


def _blocks(n: int, distance: int) -> list[int]:
    """Masks under which fingerprints are filed: as few blocks as keep files small for
    ``n`` fingerprints spread evenly."""
    blocks = distance + 1
    while n >> (64 * (blocks - distance) // blocks) > CELL_ROWS and blocks < distance + 4:
        blocks += 1
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``print`` values within ``distance``
    bits of each other, directly or through others. Columns: print, node."""
    n = prints.count()
    masks = _blocks(n, distance)
    filed = prints.select("print", "node", F.explode(F.array(*[
        F.struct(F.lit(k).alias("choice"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bits"))
        for k, m in enumerate(masks)])).alias("f")).select("print", "node", "f.*")
    met = meeting_places(filed, ["choice", "bits"], "print", HOT_FILE)
    cells = max(1, n * len(masks) // CELL_ROWS)
    met = met.select("print", "node", "place", F.pmod("place", F.lit(cells)).alias("cell"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        index = GrayIndex(group["place"].to_numpy(), group["print"].to_numpy().view(np.uint64))
        root = np.arange(len(group))
        for i, j in index.links(distance):
            root = join_roots(root, i, j)
        node, linked = group["node"].to_numpy(), np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": node[linked], "b": node[root[linked]]})

    return met.groupBy("cell").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, distance: int = 4, shingle_words: int = 4) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates.

    Returns doc_id, print (signed long) and component_id: the smallest doc_id reachable
    over fingerprints that differ in at most ``distance`` bits, itself included. NULL and
    empty texts have fingerprint 0 and link like any other. Rows with a NULL id get a
    fingerprint but no group. Repeated rows share their group.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash-prints")
    nodes = stored(prints.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("node")),
                   "simhash-nodes")
    components = connected_components(fingerprint_links(nodes, distance))
    groups = (nodes.join(components, "node", "left")
              .select("print", F.coalesce("component", "node").alias("component")))
    return (prints.join(groups, "print", "left")
            .select("doc_id", "print",
                    F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id")))


def run_near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return (near_duplicates(read_table(spark, path, "documents"))
            .select("doc_id", digits.alias("fingerprint"), "component_id"))
