"""Reading the corpus tables and keeping intermediate results where every executor sees them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.session import new_run_dir


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def stored(df: DataFrame, kind: str, **options) -> DataFrame:
    """``df`` written once below the session's shared checkpoint folder and read back.

    Later stages read the files instead of recomputing, and losing an executor loses
    nothing. Spark leaves the files there; clear the folder as for any checkpoint.
    ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    target = new_run_dir(spark, kind)
    df.write.options(**options).parquet(target)
    return spark.read.schema(df.schema).parquet(target)
