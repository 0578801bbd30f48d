"""Groups in which items that share a key are compared, with very full groups divided."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_places(items: DataFrame, keys: list[str], spread: str, most: int) -> DataFrame:
    """``items`` with ``place`` (long, the group to compare in) and ``whole`` (boolean).

    Items that share ``keys`` share a place. A key with more than ``most`` items is cut
    into parts by a hash of ``spread``, and every two parts meet in a place of their own:
    no place holds many more than ``most`` items and no pair is lost. ``part`` is the
    item's part. Pairs of one part belong to the place where ``whole`` is true, pairs of
    different parts to the one where it is false.
    """
    hot = (items.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
           .select(*keys, F.ceil(F.col("n") * 2 / most).cast("int").alias("parts")))
    part = F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64(spread), F.col("parts"))).cast("int")
    others = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    return (items.join(hot, keys, "left").withColumn("part", part).withColumn("other", F.explode(others))
            .withColumn("place", F.xxhash64(*keys, F.least("part", "other"), F.greatest("part", "other")))
            .withColumn("whole", F.col("part") == F.col("other")).drop("parts", "other"))
