"""Exact deduplication of a document stream with keyed state on disk.

The documents arrive as files. A streaming aggregation keeps one state entry per text
digest: how many rows had it, and where the row that stays is (its ``doc_id``, file and
row in the file). The state lives in RocksDB, is checkpointed to the shared folder and
never expires, because a copy may arrive at any time. A restart with the same
``state_dir`` goes on where the last run ended and reads new files only.

A digest that several rows share is only a hit. The texts behind every hit are compared
byte by byte, and rows whose digests agree but whose texts differ get groups of their own.
"""

from __future__ import annotations

from contextlib import contextmanager
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatwise.llm.storage import stored, text_or_empty
from seatwise.session import new_run_dir

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # one shared memory bound for all state partitions of an executor
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "300",
    # the checkpoint has the state; executors needn't keep their copies of every partition
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256_digest(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _session_conf(spark: SparkSession, values: dict[str, str]):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """doc_id, whole text, digest and the row's place: id first, so the largest place is
    the row with the largest id (a NULL id is smallest)."""
    place = F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                     F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    text = text_or_empty()
    return docs.select(place.alias("place"), text.alias("text"), digest(text).alias("digest"))


def _columns(spark: SparkSession, source: str) -> StructType:
    """The columns that count; others may have any name, also that of Spark's file details."""
    return StructType([f for f in spark.read.parquet(source).schema if f.name in ("doc_id", "text")])


def absorb_documents(spark: SparkSession, source: str, state_dir: str,
                     digest: Callable[[Column], Column] = sha256_digest,
                     files_per_batch: int | None = None) -> None:
    """Take every file below ``source`` that the state has not seen into the state."""
    reader = spark.readStream.schema(_columns(spark, source))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # a file stream takes a folder or a pattern; the pattern also lets a single file through
    files = reader.parquet(f"{source[:-1]}[{source[-1]}]")
    entries = (_located(files, digest).groupBy("digest")
               .agg(F.max("place").alias("keeper"), F.count(F.lit(1)).alias("copies")))
    with _session_conf(spark, STATE_CONF):
        query = (entries.writeStream.outputMode("update").format("noop")
                 .option("checkpointLocation", state_dir).trigger(availableNow=True).start())
        query.awaitTermination()


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state's entries: digest, keeper (place of the row that stays), copies."""
    with _session_conf(spark, STATE_CONF):
        entries = spark.read.format("statestore").load(state_dir)
        keeper, copies = (f"value.`{f.name}`" for f in entries.schema["value"].dataType.fields)
        return entries.select(F.col("key.digest").alias("digest"), F.col(keeper).alias("keeper"),
                              F.col(copies).alias("copies"))


def deduplicate(spark: SparkSession, source: str, state_dir: str,
                digest: Callable[[Column], Column] = sha256_digest,
                files_per_batch: int | None = None) -> DataFrame:
    """Every row of the document files with the row that stays for its text.

    Returns doc_id, keep_id, group_size, kept, text_sha256. NULL texts count as empty.
    Of rows with equal texts the one with the largest doc_id stays, and of rows repeating
    that id exactly one. A NULL doc_id stays only if no copy has an id. An empty table
    gives an empty result.
    """
    absorb_documents(spark, source, state_dir, digest, files_per_batch)
    state = stored(read_state(spark, state_dir), "exact-dedup-state")
    rows = _located(spark.read.schema(_columns(spark, source)).parquet(source), digest)

    # every hit's text, fetched once: no aggregate sits on this join, so Spark can split
    # the partition of a very frequent text
    hits = stored(rows.join(state.where("copies > 1").select("digest"), "digest"),
                  "exact-dedup-hits")
    texts = hits.groupBy("digest", "text").agg(F.max("place").alias("keeper"),
                                               F.count(F.lit(1)).alias("copies"))
    texts = stored(texts.withColumn("text_sha256", F.sha2("text", 256)).drop("text"),
                   "exact-dedup-texts")
    clashes = texts.groupBy("digest").count().where("count > 1").select("digest")

    light = rows.select("place", "digest", F.sha2("text", 256).alias("text_sha256"))
    same = light.join(state.join(clashes, "digest", "left_anti"), "digest")
    apart = (hits.join(clashes, "digest", "left_semi")
             .select("place", "digest", F.sha2("text", 256).alias("text_sha256"))
             .join(texts, ["digest", "text_sha256"]))
    columns = [F.col("place.doc_id").alias("doc_id"), F.col("keeper.doc_id").alias("keep_id"),
               F.col("copies").alias("group_size"), (F.col("place") == F.col("keeper")).alias("kept"),
               "text_sha256"]
    return same.select(*columns).unionByName(apart.select(*columns))


def run_deduplicate(spark: SparkSession, path: str) -> DataFrame:
    """Exact deduplication of the whole ``documents`` table, starting from an empty state."""
    return deduplicate(spark, f"{path.rstrip('/')}/documents.parquet",
                       new_run_dir(spark, "exact-dedup-stream"))
