"""Mixing sources to target weights by temperature, drawn in blocks with exact budgets.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the natural
shares, 0 makes all sources equal. Bisection finds the flattest mix that respects a limit
on how often a source is repeated, or the exponent whose mix has a wanted entropy.

The mix is then drawn without chance. Every source is passed over in a freshly permuted
order until its token budget is used up, and its tokens are spread evenly over the blocks
of the result, so each block has the target weights. Inside a block the documents are
permuted again.
"""

from __future__ import annotations

import math
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.llm.storage import read_table, stored, text_or_empty

ROW = ["row_id", "row_hash"]
SECTIONS = 16  # exponents tried in one pass over the sources


def _bisect(low_is_fine: Callable[[list[float]], list[bool]], passes: int = 6) -> float:
    """The smallest exponent from 0 to 1 that is fine, every larger one being fine too."""
    low, high = 0.0, 1.0
    if low_is_fine([0.0])[0]:
        return 0.0
    for _ in range(passes):
        steps = [low + (high - low) * k / SECTIONS for k in range(1, SECTIONS)]
        fine = low_is_fine(steps) + [True]
        first = fine.index(True)
        low, high = ([low] + steps)[first], (steps + [high])[first]
    return high


def source_weights(totals: DataFrame, max_repeats: float | None = 2.0,
                   target_entropy: float | None = None) -> DataFrame:
    """``totals`` (source, tokens) with ``weight`` and ``repeats``.

    The budget is the smallest that uses every document at least once, so ``repeats`` is 1
    for the largest source. ``target_entropy`` is a part, 0 to 1, of the entropy of equal
    weights; the exponent is then the largest that reaches it, and ``max_repeats`` is not
    used. Sums over the sources run on the executors, for many exponents at once.
    """
    total, largest, smallest, n = totals.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens"),
                                             F.count(F.lit(1))).first()
    if not n:
        return totals.withColumns({"weight": F.lit(0.0), "repeats": F.lit(0.0)})
    share = F.col("tokens") / F.lit(float(total))

    def entropies(exponents: list[float]) -> list[float]:
        sums = totals.agg(*[F.sum(F.pow(share, F.lit(a))) for a in exponents],
                          *[F.sum(F.pow(share, F.lit(a)) * F.log(share)) for a in exponents]).first()
        k = len(exponents)
        return [math.log(sums[i]) - a * sums[k + i] / sums[i] for i, a in enumerate(exponents)]

    if target_entropy is None:
        exponent = _bisect(lambda steps: [(largest / smallest) ** (1 - a) <= max_repeats + 1e-9 for a in steps])
    else:
        wanted = target_entropy * math.log(n) if n > 1 else 0.0
        # entropy falls as the exponent grows: look for the first exponent that is too low
        exponent = _bisect(lambda steps: [h < wanted for h in entropies(steps)])
    power = F.pow(share, F.lit(exponent))
    norm = totals.agg(F.sum(power)).first()[0]
    return totals.withColumns({"weight": power / F.lit(norm),
                               "repeats": F.pow(F.col("tokens") / F.lit(float(largest)), F.lit(exponent - 1.0))})


def _token_count(text: Column) -> Column:
    """About the number of tokens in any language: one for every four bytes, and one for
    the end of the document."""
    return (F.ceil(F.octet_length(text) / 4) + 1).cast("long")


def draw_mix(docs: DataFrame, max_repeats: float | None = 2.0, target_entropy: float | None = None,
             block_tokens: int = 1_000_000) -> DataFrame:
    """The places that documents take in the mixed corpus, one row per place.

    Returns row_id, row_hash (which document: its id, and a hash of its text), source,
    pass (0 for the first time), tokens, weight (of the source), block and slot (gapless
    within the block). Every document is drawn at least once, and a source's last pass
    ends with the document that uses up its budget. NULL sources form a source of their
    own; NULL texts count as empty; repeated rows are drawn together.
    """
    text = text_or_empty()
    rows = stored(docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2 ** 63))).alias("row_id"), F.xxhash64(text).alias("row_hash"),
        F.col("source").cast("string").alias("source"), _token_count(text).alias("tokens"))
        .groupBy(*ROW, "source").agg(F.sum("tokens").alias("tokens")), "mixing-rows")
    totals = rows.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n"))
    weights = stored(source_weights(totals, max_repeats, target_entropy)
                     .withColumnsRenamed({"tokens": "source_tokens", "n": "source_rows"}), "mixing-weights")
    budget = weights.agg(F.sum(F.col("repeats") * F.col("source_tokens"))).first()[0] or 1.0
    blocks = max(1, round(budget / block_tokens))

    # a pass's order is that of a hash; the order is cut into cells to sum up tokens in two steps
    mix = weights.withColumnRenamed("source", "mix_source")
    drawn = (rows.join(mix, F.col("source").eqNullSafe(F.col("mix_source"))).drop("mix_source")
             .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("repeats") - 1e-9).cast("int") - 1)))
             .withColumn("at", F.xxhash64("pass", *ROW))
             .withColumn("cell", F.floor((F.col("at") / F.lit(2.0 ** 64) + 0.5) * F.ceil(F.sqrt("source_rows"))).cast("int")))
    group = ["source", "pass"]
    cells = (drawn.groupBy(*group, "cell").agg(F.sum("tokens").alias("cell_tokens"))
             .withColumn("cell_start", F.sum("cell_tokens").over(Window.partitionBy(*group).orderBy("cell"))
                         - F.col("cell_tokens")).drop("cell_tokens")
             .withColumnsRenamed({"source": "cell_source", "pass": "cell_pass", "cell": "cell_number"}))
    inside = Window.partitionBy(*group, "cell").orderBy("at", *ROW)
    start = (F.col("pass") * F.col("source_tokens") + F.col("cell_start") + F.col("before"))
    placed = (drawn.withColumn("before", F.sum("tokens").over(inside) - F.col("tokens"))
              .join(cells, F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("pass") == F.col("cell_pass"))
                    & (F.col("cell") == F.col("cell_number")))
              .withColumn("done", start / (F.col("repeats") * F.col("source_tokens")))
              .where("done < 1 OR pass = 0")
              .withColumn("block", F.least(F.floor(F.col("done") * blocks), F.lit(blocks - 1)).cast("long")))
    order = Window.partitionBy("block").orderBy(F.xxhash64(F.lit("block"), *ROW, "pass"), *ROW, "pass")
    return placed.select(*ROW, "source", "pass", "tokens", "weight", "block",
                         (F.row_number().over(order) - 1).cast("long").alias("slot"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix as ``doc`` (the input row) with pass, block and slot.
    A document of a source that is repeated comes several times."""
    text = text_or_empty()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(text).alias("row_hash"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2 ** 63))).alias("row_id"),
                       F.col("source").cast("string").alias("of"))
    places = draw_mix(docs, **options)
    same = [rows[c] == places[c] for c in ROW] + [rows["of"].eqNullSafe(places["source"])]
    return rows.join(places, same).select("doc", "pass", "block", "slot")


def run_draw_mix(spark: SparkSession, path: str) -> DataFrame:
    """The mix of the whole ``documents`` table with no source repeated more than twice."""
    places = draw_mix(read_table(spark, path, "documents"))
    return places.select(F.when(F.col("row_id") != -(2 ** 63), F.col("row_id")).alias("doc_id"), "source",
                         "pass", "tokens", "weight", "block", "slot")
