"""Dealing documents into shards of near-equal bytes without separating equal texts.

Groups of equal texts are indivisible. They are packed by best-fit decreasing: largest
first, each into the shard whose remaining capacity is tightest. The free capacities are
kept in sorted order, so each placement is a binary search. A group that matters for the
balance is placed on its own; the many small ones are placed in lots, cut by a hash of
the text, so the number of things to place is bounded whatever the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from seatwise.llm.storage import read_table, stored, text_or_empty

# Lots per shard. A group above an even lot's size is placed alone, so at most twice as
# many things per shard are placed.
LOTS_PER_SHARD = 512


def best_fit_decreasing(sizes: dict, capacity: int) -> list[list]:
    """Fewest-shards heuristic: keys of ``sizes`` in lists whose sizes sum to at most
    ``capacity``. A key larger than the capacity gets a shard of its own."""
    shards: list[list] = []
    free: list[tuple[int, int]] = []  # (remaining capacity, shard), ascending
    for key, size in sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0])):
        at = bisect_left(free, (size, -1))
        if at == len(free):
            shards.append([key])
            insort(free, (max(0, capacity - size), len(shards) - 1))
        else:
            room, shard = free.pop(at)
            shards[shard].append(key)
            insort(free, (room - size, shard))
    return shards


def balanced_shards(sizes: dict, n_shards: int) -> list[list]:
    """At most ``n_shards`` lists of keys with near-equal sums.

    A group larger than an even share takes a shard alone and the rest share what is
    left. For the rest, bisection finds the smallest capacity at which best-fit
    decreasing needs no more than the given number of shards.
    """
    rest, alone = dict(sizes), []
    for key in sorted(sizes, key=lambda k: (-sizes[k], k)):
        left = n_shards - len(alone)
        if left <= 1 or sizes[key] * left <= sum(rest.values()):
            break
        alone.append([key])
        del rest[key]
    left = n_shards - len(alone)
    if not rest:
        return alone
    low = max(max(rest.values()), -(-sum(rest.values()) // left))
    high = max(rest.values()) + low
    while low < high:
        middle = (low + high) // 2
        if len(best_fit_decreasing(rest, middle)) <= left:
            high = middle
        else:
            low = middle + 1
    return alone + best_fit_decreasing(rest, high)


def shard_documents(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """A shard and a gapless place in it for every row.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; NULL counts as empty),
    text_crc32, shard (0 to n_shards - 1) and slot. Rows with equal texts share a shard;
    a group above an even share therefore makes its shard larger than the others.
    Repeated rows and NULL ids are rows like any other; an empty table gives no rows.
    """
    spark = docs.sparkSession
    text = text_or_empty()
    lots = n_shards * LOTS_PER_SHARD
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        # two texts with one hash would merely travel together
        F.xxhash64(text).alias("group")), "sharding-rows")
    n_rows, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    # fewer than `lots` groups can exceed an even lot, so both lists are bounded
    large = {r["group"]: r["size"] for r in groups.where(F.col("size") * lots > total).collect()}
    lot = F.pmod("group", F.lit(lots)).cast("int")
    small = groups.where(F.col("size") * lots <= total).groupBy(lot.alias("lot")).agg(F.sum("size").alias("size"))
    items = {(0, k): v for k, v in large.items()} | {(1, r["lot"]): r["size"] for r in small.collect()}
    placed = [(kind, key, shard) for shard, keys in enumerate(balanced_shards(items, n_shards))
              for kind, key in keys] if items else []
    alone = spark.createDataFrame([(k, s) for kind, k, s in placed if kind == 0], "group long, own_shard int")
    by_lot = spark.createDataFrame([(k, s) for kind, k, s in placed if kind == 1], "lot int, lot_shard int")

    # slots: rows are numbered inside small cells of a shard, and each cell starts where
    # the ones before it end
    cells = max(1, int((n_rows / n_shards) ** 0.5))
    dealt = (rows.join(F.broadcast(alone), "group", "left").withColumn("lot", lot)
             .join(F.broadcast(by_lot), "lot", "left")
             .withColumn("shard", F.coalesce("own_shard", "lot_shard"))
             .withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)).cast("int")))
    starts = (dealt.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("start", F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n"))
              .drop("n"))
    nth = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size"))
    return (dealt.withColumn("nth", nth).join(starts, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth") - 1).alias("slot")))


def run_shard_documents(spark: SparkSession, path: str) -> DataFrame:
    """The whole ``documents`` table in eight shards of near-equal bytes."""
    return (shard_documents(read_table(spark, path, "documents"), 8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
