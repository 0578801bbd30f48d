"""Consecutive id assignment in log order without a single-partition window.

``AUTO_INCREMENT`` hands out ids one at a time in arrival order. A global row_number
would run in one task, so the log is cut into seq buckets instead: each bucket numbers
its own rows, a tiny per-bucket count table is turned into cumulative offsets, and every
row adds its bucket's offset. The result equals numbering the whole log in seq order.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.sources.tables import Tables

TARGET_BUCKETS = 256


def running_count(df: DataFrame, flag: Column, order_col: str = "seq",
                  out: str = "n_upto", buckets: int = TARGET_BUCKETS) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` true whose ``order_col`` is at most
    this row's (``order_col`` is unique). Rows without the flag get the count too.

    Bucket edges are approximate quantiles of ``order_col``, so buckets hold similar
    row counts however sparse or clustered the values are. Bucket numbers rise with
    ``order_col``, which is all the offsets need to be exact.
    """
    probs = [i / buckets for i in range(1, buckets)]
    # at least one inner edge: the bucketizer needs three splits even for an empty log
    cuts = sorted(set(df.approxQuantile(order_col, probs, 0.001))) or [0.0]
    splits = [float("-inf"), *cuts, float("inf")]
    marked = (Bucketizer(splits=splits, inputCol=order_col, outputCol="_bd")
              .transform(df.withColumn("_f", F.when(flag, 1).otherwise(0).cast("bigint")))
              .withColumn("_b", F.col("_bd").cast("int")).drop("_bd"))
    # per bucket: flagged rows, then exclusive cumulative offsets (one row per bucket)
    per_bucket = marked.groupBy("_b").agg(F.sum("_f").alias("_nb"))
    offsets = per_bucket.withColumn(
        "_off", F.sum("_nb").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_b", F.coalesce("_off", F.lit(0).cast("bigint")).alias("_off"))
    within = Window.partitionBy("_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (marked.join(F.broadcast(offsets), "_b")
            .withColumn(out, (F.col("_off") + F.sum("_f").over(within)).cast("bigint"))
            .drop("_b", "_f", "_off"))


def assign_ids(df: DataFrame, flag: Column, high_water: Column | int, order_col: str = "seq",
               out: str = "new_id") -> DataFrame:
    """New consecutive ids above ``high_water`` for the flagged rows in ``order_col``
    order; other rows get NULL. Ids of refused rows are not consumed."""
    hw = high_water if isinstance(high_water, Column) else F.lit(high_water)
    counted = running_count(df, flag, order_col, "_n")
    return counted.withColumn(out, F.when(flag, hw.cast("bigint") + F.col("_n"))).drop("_n")


def high_water(t: Tables, name: str) -> int:
    """Highest id that a table has or had (0 when it never had any); one small aggregate."""
    v = t.ids_given(name).where(F.col("table_name") == name).first()
    return int(v["id"]) if v and v["id"] is not None else 0
