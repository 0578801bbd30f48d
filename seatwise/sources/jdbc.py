"""Reading the six tables straight from the booking system's relational database.

Each table is read in parallel ranges of its primary key (``spark.read.jdbc`` with a
partition column and bounds taken from one MIN/MAX query), then typed into the declared
schemas: the misspelt fare column becomes ``price`` DECIMAL(10,2), clock times become
seconds after midnight, and password hashes are never selected.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.sources.tables import PRIMARY_KEYS, SCHEMAS, TABLE_NAMES, Tables

# Table names in the booking system's database, by our table name.
SOURCE_TABLES = {
    "users": "User",
    "employees": "employee",
    "buses": "Bus",
    "routes": "Route",
    "schedules": "Schedule",
    "tickets": "Ticket",
}
# Source columns whose names differ from ours.
SOURCE_COLUMNS = {("schedules", "price"): "priec"}
TIME_COLUMNS = {"schedules": ("departure_time", "arrival_time")}


def clock_to_seconds(c) -> F.Column:
    """A TIME value read as a timestamp (or as ``HH:MM:SS`` text) in seconds after midnight."""
    as_text = c.cast("string")
    hms = F.regexp_extract(as_text, r"([0-9]{1,2}):([0-9]{2}):([0-9]{2})(\.[0-9]*)?$", 0)
    parts = F.split(F.regexp_replace(hms, r"\..*$", ""), ":")
    return (parts[0].cast("int") * 3600 + parts[1].cast("int") * 60 + parts[2].cast("int"))


def type_source_table(df: DataFrame, name: str) -> DataFrame:
    """Select and type one source table into its declared schema (passwords dropped)."""
    cols = []
    for field in SCHEMAS[name].fields:
        src = SOURCE_COLUMNS.get((name, field.name), field.name)
        c = F.col(src)
        if field.name in TIME_COLUMNS.get(name, ()):
            c = clock_to_seconds(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _bounds(spark: SparkSession, url: str, props: dict, table: str, key: str):
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=props).first()
    return row["lo"], row["hi"]


def load_jdbc(spark: SparkSession, url: str, properties: dict,
              partitions: Optional[dict[str, int]] = None, default_partitions: int = 8) -> Tables:
    """The six tables read over JDBC in ``partitions[name]`` primary-key ranges each."""
    frames = {}
    for name in TABLE_NAMES:
        table, key = SOURCE_TABLES[name], PRIMARY_KEYS[name]
        n = (partitions or {}).get(name, default_partitions)
        lo, hi = _bounds(spark, url, properties, table, key)
        if lo is None:
            raw = spark.read.jdbc(url, table, properties=properties)
        else:
            raw = spark.read.jdbc(url, table, column=key, lowerBound=int(lo),
                                  upperBound=int(hi) + 1, numPartitions=max(1, n),
                                  properties=properties)
        frames[name] = type_source_table(raw, name)
    return Tables(**frames)


def read_from_database(spark: SparkSession, url: str, properties: dict, target: str,
                       partitions: Optional[dict[str, int]] = None) -> str:
    """Copy the live tables into a typed snapshot folder ``target``."""
    from seatwise.sources.snapshot import write_snapshot

    return write_snapshot(load_jdbc(spark, url, properties, partitions), target)
