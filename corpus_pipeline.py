"""From raw documents to training sequences, in five stages.

Each stage takes the documents the one before it kept, as (spark, docs, path), and returns
documents with the same columns; the last returns the packed pieces. ``path`` is the
folder with the corpus tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.line_dedup import drop_common_lines
from seatwise.llm.mixing import mix_documents
from seatwise.llm.packing import pack_documents
from seatwise.llm.quality import score_quality
from seatwise.llm.simhash import near_duplicates
from seatwise.llm.storage import read_table, stored

LOWEST_SCORE = 0.3


def keep_good_text(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents whose quality score is not too low."""
    return score_quality(docs, read_table(spark, path, "labels")).where(F.col("score") >= LOWEST_SCORE).select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """All documents, without the lines that ten or more different texts have."""
    changed = F.col("doc").withField("text", F.col("kept")).withField(
        "n_chars", F.char_length("kept").cast(docs.schema["n_chars"].dataType))
    out = drop_common_lines(docs, copies_count_once=True).select(F.when(F.col("n_dropped") > 0, changed).otherwise(F.col("doc")).alias("doc"))
    return out.select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Every document at least once; those of small sources up to twice."""
    return mix_documents(docs, max_repeats=2.0).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """The documents' tokens in windows of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """All stages over the whole ``documents`` table; each one's result is written first,
    so a lost executor never repeats an earlier stage."""
    docs = read_table(spark, path, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, path), "corpus")
    return docs
