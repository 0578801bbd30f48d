"""Blocks of text whose distinct words, or other keys, are listed once and looked up by joins.

A task that turns texts into numbers needs a dictionary, and a corpus has more words than
one machine should hold. So every block brings the list of its own keys; Spark joins the
lists with the table that knows the numbers and hands each block back its share.
"""

from __future__ import annotations

from itertools import count
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.storage import stored

FILTER_BITS = 27  # a filter of pairs has 2 ** 27 bits: 16 MB, whatever the corpus


def block_numbers() -> Iterator[int]:
    """Numbers that no other task of the stage gives out."""
    return count(TaskContext.get().partitionId() << 32)


def one_list(values: np.ndarray | pa.Array) -> pa.Array:
    """A column of one row that holds all ``values`` as its list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def looked_up(blocks: DataFrame, keys: str, table: DataFrame, on: str, shared: list[str] = []) -> DataFrame:
    """``blocks`` with ``found``: a list of ``at`` (the place of a key in the array column
    ``keys``) with the other columns of ``table`` for that key.

    ``table`` has at most one row per key and ``shared`` columns, which blocks have too.
    Keys that it lacks are missing from the list.
    """
    entries = blocks.select("block", *shared, F.posexplode(keys).alias("at", on))
    others = [c for c in table.columns if c != on and c not in shared]
    found = (entries.join(table, [*shared, on]).groupBy("block")
             .agg(F.collect_list(F.struct("at", *others)).alias("found")))
    return blocks.join(found, "block", "left")


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``id``: 0, 1, 2 ... in the given order, which no two rows may share.

    Every partition of a range-partitioned, sorted table numbers its own rows and adds the
    sizes of the partitions before it; only those sizes meet in one task.
    """
    sorted_rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("part", F.spark_partition_id())
                         .withColumn("nth", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "numbered")
    sizes = sorted_rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    first = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    return (sorted_rows.join(F.broadcast(first), "part")
            .withColumn("id", F.col("first") + F.col("nth")).drop("part", "nth", "first"))


def pair_cell(left, right):
    """Bit of a pair of ids in the filter, for columns as for numpy arrays."""
    return (left * 1_000_003 + right) % (1 << FILTER_BITS)


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """Bit set of the ``left`` and ``right`` ids in ``pairs``. Its size is fixed; when it
    fills up, it lets more other pairs through."""
    bits = np.zeros(((1 << FILTER_BITS) // 32768, 4096), np.uint8)
    cells = pairs.select((pair_cell(F.col("left"), F.col("right")) + 1).alias("cell"))  # Spark's bitmaps count from 1
    maps = (cells.groupBy(F.expr("bitmap_bucket_number(cell)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(cell))").alias("bits")))
    for r in maps.toLocalIterator():
        bits[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return bits.reshape(-1)


def in_filter(bits: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    cell = pair_cell(left, right)
    return (bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
