"""Near-duplicate embeddings found with a forest of random-projection trees.

Each tree halves the vectors again and again along random directions. Vectors close to a
cut go to both sides, so neighbours are rarely torn apart, and the trees make up for each
other. How close is set by how far apart linked vectors can be. Where the vectors are so
dense that this would put a large part of them on both sides, they are not cut: a group of
near vectors stays whole however large it is. Vectors are compared by cosine within the
leaves only; linked ones are united.

The cuts are fitted on a bounded sample, but every vector is put into every tree. Equal
vectors travel as one with their number.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components, join_roots
from seatwise.llm.meeting import meeting_places
from seatwise.llm.storage import read_table, stored

LEAF_ROWS = 512
HOT_LEAF = 8192
BLOCK = 512
PAIRS = 4_000_000      # bounds the pairs, times their leaves, looked at in one step
MOST_ON_BOTH_SIDES = 1 / 3
KEY = ["k1", "k2"]


class Forest:
    """Cuts of all trees: a direction per tree and level, a threshold per node.

    ``reach`` is the largest distance of two linked vectors. Along a random direction they
    differ by a normal variable of that deviation at most, and only those that differ by
    two margins can be torn apart.
    """

    def __init__(self, sample: np.ndarray, n: int, trees: int, overlap: float, reach: float, seed: int = 11):
        random = np.random.default_rng(seed)
        self.trees = trees
        self.depth = max(0, int(np.ceil(np.log2(max(1, n) / LEAF_ROWS))))
        self.directions = random.standard_normal((trees, self.depth, sample.shape[1]))
        self.cut = np.zeros((trees, 1 << self.depth))
        self.margin = np.zeros((trees, 1 << self.depth))
        for t in range(trees):
            at = np.ones(len(sample), np.int64)  # node numbers as in a heap
            for level in range(self.depth):
                along = sample @ self.directions[t, level]
                for node in range(1 << level, 2 << level):
                    inside = along[at == node]
                    if len(inside) < 16:  # too few sampled rows: cut where all are halved
                        inside = along
                    self.cut[t, node] = np.median(inside)
                    away = np.abs(inside - self.cut[t, node])
                    self.margin[t, node] = max(np.quantile(away, overlap), reach / 2)
                    if np.mean(away < self.margin[t, node]) > MOST_ON_BOTH_SIDES:
                        self.cut[t, node] = np.inf  # all go left, to be cut along another direction
                at = 2 * at + (along >= self.cut[t, at])

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they are in, over all trees, ordered by leaf within a row."""
        rows, codes = [], []
        for t in range(self.trees):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for level in range(self.depth):
                away = (vectors @ self.directions[t, level])[row] - self.cut[t, node]
                left, right = away < self.margin[t, node], away >= -self.margin[t, node]
                row = np.concatenate((row[left], row[right]))
                node = np.concatenate((2 * node[left], 2 * node[right] + 1))
            rows.append(row)
            codes.append((t << self.depth + 1) + node)
        row, code = np.concatenate(rows), np.concatenate(codes)
        order = np.lexsort((code, row))
        return row[order], code[order]


def _unit(column: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(column), size))
    for k, v in enumerate(column):
        out[k, :len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)  # no overflow in the squares
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def _links_in_leaf(unit: np.ndarray, part: np.ndarray, whole: bool, code: int, of: np.ndarray,
                   leaf: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of one leaf that share no leaf with a smaller number; ``of`` and
    ``leaf`` list the leaves of every row."""
    span = int(leaf.max()) + 1
    filed = of * span + leaf
    first = np.searchsorted(of, np.arange(len(unit)))
    earlier = np.searchsorted(filed, np.arange(len(unit)) * span + code) - first
    lead = leaf[first]
    block = min(BLOCK, max(1, PAIRS // (len(unit) * (1 + int(earlier.max())))))
    for start in range(0, len(unit), block):
        near = unit[start:start + block] @ unit[start:].T >= threshold
        ahead = lead[start:start + block, None]
        near &= (ahead != lead[start:]) | (ahead == code)  # most pairs of a large group met in the first tree
        i, j = np.nonzero(near)
        i, j = i + start, j + start
        new = (j > i) & ((part[i] == part[j]) == whole)
        i, j = i[new], j[new]
        n = earlier[i]
        pair = np.repeat(np.arange(len(i)), n)
        other = leaf[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[i], n)]
        wanted = j[pair] * span + other
        found = filed[np.minimum(np.searchsorted(filed, wanted), len(filed) - 1)] == wanted
        new = np.ones(len(i), bool)
        new[pair[found]] = False
        yield i[new], j[new]


def near_vectors(vectors: DataFrame, threshold: float = 0.95, trees: int = 10, overlap: float = 0.1,
                 sample_rows: int = 16384) -> DataFrame:
    """How every vector is linked with others of cosine ``threshold`` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    reachable, itself included) and kept (whether that is the vector itself). Vectors that
    are NULL, empty, zero or hold a NULL or non-finite number link with nothing. Shorter
    vectors count as ending in zeros. Repeated rows are vectors of their own.

    ``overlap`` is the least share of a node's vectors on each side of a cut that go to
    both sides; ``sample_rows`` bounds the rows on which the cuts are fitted.
    """
    e = F.col("embedding")
    sound = F.coalesce(e.isNotNull() & ~F.exists(e, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
                       & F.exists(e, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", sound.alias("sound"),
                          F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit("second"), "embedding").alias("k2"))
    distinct = stored(rows.where("sound AND vec_id IS NOT NULL").groupBy(*KEY).agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"),
        F.first("embedding").alias("embedding")), "forest-vectors")
    n, size = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    sample = distinct.orderBy(F.xxhash64("node")).limit(sample_rows).select("embedding").toPandas()
    forest = Forest(_unit(sample["embedding"], size), n, trees, overlap, max(0.0, 2 - 2 * threshold) ** 0.5)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            row, leaf = forest.leaves(_unit(b["embedding"], size))
            yield b.iloc[row].assign(leaf=leaf)

    kind = distinct.schema["embedding"].dataType.simpleString()
    filed = distinct.select("node", "copies", "embedding").mapInPandas(
        file, f"node long, copies long, embedding {kind}, leaf long")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["place", "node"], ignore_index=True)
        node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        part = group["part"].to_numpy()
        unit = _unit(group["embedding"], size)
        links, root = np.zeros(len(group), np.int64), np.arange(len(group))
        for at in group.groupby("place").indices.values():
            start, stop = at[0], at[-1] + 1
            of, leaf = forest.leaves(unit[start:stop])
            for i, j in _links_in_leaf(unit[start:stop], part[start:stop], bool(group["whole"][start]),
                                       int(group["leaf"][start]), of, leaf, threshold):
                np.add.at(links, i + start, copies[j + start])
                np.add.at(links, j + start, copies[i + start])
                root = join_roots(root, i + start, j + start)
        linked = np.flatnonzero(links)
        return pd.DataFrame({"a": node[linked], "b": node[root[linked]], "links": links[linked]})

    met = meeting_places(filed, ["leaf"], "node", HOT_LEAF)
    cells = max(1, 2 * n * trees // (4 * LEAF_ROWS))
    found = stored(met.withColumn("cell", F.pmod("place", F.lit(cells))).groupBy("cell")
                   .applyInPandas(compare, "a long, b long, links long"), "forest-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = (distinct.select(*KEY, "node", "copies").join(counts, "node", "left")
               .join(connected_components(found.select("a", "b")), "node", "left")
               .select(*KEY, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    ok = F.col("sound") & F.col("vec_id").isNotNull()
    return (rows.select("vec_id", *KEY, "sound").join(classes, KEY, "left")
            .select("vec_id", F.when(ok, F.col("n_links")).otherwise(0).alias("n_links"),
                    F.when(ok, F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def run_near_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Links and groups of the whole ``embeddings`` table."""
    return near_vectors(read_table(spark, path, "embeddings"))
