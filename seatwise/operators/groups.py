"""Deciding a batch once, and joining groups of rows that have something in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.session import shared_dir


def decided(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept below the shared checkpoint folder, for a batch whose
    outcomes and new rows are both read from it."""
    shared_dir(df.sparkSession)  # records where checkpoints go
    return df.checkpoint()


def united(links: DataFrame, key: str, member: str) -> DataFrame:
    """``member`` and ``root``: members that share a ``key``, directly or through others,
    get the same root, the smallest of them. Each round is checkpointed."""
    now = decided(links.select(key, member).distinct().withColumn("root", F.col(member)))
    total = None
    while True:
        reached = now.agg(F.sum(F.col("root").cast("decimal(20,0)"))).first()[0]
        if reached == total:
            return now.select(member, "root").distinct()
        total = reached
        by_key = now.groupBy(key).agg(F.min("root").alias("low"))
        by_member = now.join(by_key, key).groupBy(member).agg(F.min("low").alias("root"))
        now = decided(now.select(key, member).join(by_member, member))
