"""Declared schemas and the typed reader of the six booking tables and the request logs.

Each table is read with an explicit ``StructType`` so that nothing is inferred and a
column that drifts in type fails fast. Passwords are not part of any export.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
I = T.IntegerType()
D = T.DateType()
TS = T.TimestampNTZType()
PRICE = T.DecimalType(10, 2)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("user_id", L), ("username", S), ("first_name", S), ("last_name", S), ("tel", S)),
    "employees": _schema(
        ("employee_id", L), ("username", S), ("first_name", S), ("last_name", S), ("tel", S)
    ),
    "buses": _schema(("bus_id", L), ("bus_name", S), ("bus_type", S)),
    "routes": _schema(("route_id", L), ("source", S), ("destination", S), ("detail", S)),
    "schedules": _schema(
        ("schedule_id", L), ("bus_id", L), ("route_id", L), ("employee_id", L),
        ("date_travel", D), ("departure_time", I), ("arrival_time", I), ("price", PRICE),
    ),
    "tickets": _schema(
        ("ticket_id", L), ("user_id", L), ("schedule_id", L), ("employee_id", L),
        ("seat_number", S), ("status", S), ("booking_date", D), ("ticket_date", D),
    ),
    # request logs, as they arrive from the forms
    "ticket_commands": _schema(
        ("seq", L), ("ts", TS), ("op", S), ("ticket_id", L), ("schedule_id", L),
        ("seat_number", S), ("user_id", L), ("status", S),
    ),
    "trip_searches": _schema(
        ("search_id", L), ("ts", TS), ("user_id", L), ("source", S), ("destination", S),
        ("date_travel", S),
    ),
    "schedule_changes": _schema(
        ("seq", L), ("ts", TS), ("schedule_id", S), ("bus_id", S), ("route_id", S),
        ("acting_employee_id", L), ("date_travel", S), ("departure_time", S),
        ("arrival_time", S), ("price", S),
    ),
    "bus_changes": _schema(("seq", L), ("ts", TS), ("bus_id", S), ("bus_name", S), ("bus_type", S)),
    "route_changes": _schema(
        ("seq", L), ("ts", TS), ("route_id", S), ("source", S), ("destination", S), ("detail", S)
    ),
    "account_changes": _schema(
        ("seq", L), ("ts", TS), ("kind", S), ("role", S), ("account_id", L), ("username", S),
        ("first_name", S), ("last_name", S), ("tel", S),
    ),
}

TABLE_NAMES = ("users", "employees", "buses", "routes", "schedules", "tickets")
LOG_NAMES = (
    "ticket_commands", "trip_searches", "schedule_changes", "bus_changes", "route_changes",
    "account_changes",
)

# Primary key (first column) of each table.
PRIMARY_KEYS = {
    "users": "user_id",
    "employees": "employee_id",
    "buses": "bus_id",
    "routes": "route_id",
    "schedules": "schedule_id",
    "tickets": "ticket_id",
}

# Columns that may hold NULL; every other table column is declared NOT NULL.
NULLABLE = {"routes": {"detail"}, "tickets": {"seat_number", "booking_date", "ticket_date"}}

# VARCHAR limits of the schema, in characters.
LENGTH_LIMITS = {
    "users": {"username": 50, "first_name": 50, "last_name": 50, "tel": 20},
    "employees": {"username": 50, "first_name": 50, "last_name": 50, "tel": 20},
    "buses": {"bus_name": 50, "bus_type": 50},
    "routes": {"source": 50, "destination": 50, "detail": 200},
    "tickets": {"seat_number": 25, "status": 20},
}


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one export ``{path}/{name}.{fmt}`` with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = (reader.option("header", "true").option("nullValue", "\\N")
                  .option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    return reader.load(f"{path.rstrip('/')}/{name}.{fmt}")


@dataclass(frozen=True)
class Tables:
    """The six tables of one snapshot.

    ``clean`` says the tickets are already free of repeated rows (a written snapshot),
    so operators can skip the deduplicating shuffle. ``highest`` (table_name, id) holds ids
    that were given out before, so that those of deleted rows are never used again.
    """

    users: DataFrame
    employees: DataFrame
    buses: DataFrame
    routes: DataFrame
    schedules: DataFrame
    tickets: DataFrame
    clean: bool = False
    highest: Optional[DataFrame] = None

    def distinct_tickets(self, *cols: str) -> DataFrame:
        """Tickets with exact repeats collapsed, keeping ``ticket_id`` and ``cols`` (all
        columns when none are named).

        Repeats are exact copies, so the projection comes first and a plain ``distinct``
        follows: a hash aggregate over only the needed columns.
        """
        keep = list(dict.fromkeys(["ticket_id", *cols])) if cols else self.tickets.columns
        df = self.tickets.select(*keep)
        return df if self.clean else df.distinct()

    def with_(self, **changes) -> "Tables":
        return replace(self, **changes)

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def ids_given(self, *names: str) -> DataFrame:
        """The highest id that each of these tables has or had, as (table_name, id)."""
        rows = self.highest
        for name in names:
            own = self.get(name).agg(F.max(PRIMARY_KEYS[name]).alias("id")).select(F.lit(name).alias("table_name"), "id")
            rows = own if rows is None else rows.unionByName(own)
        return rows.groupBy("table_name").agg(F.max("id").alias("id"))

    def after_delete(self, **changes) -> "Tables":
        """Like :meth:`with_`, for tables that lost rows: their highest ids stay taken."""
        return self.with_(highest=self.ids_given(*(n for n in changes if n in TABLE_NAMES)), **changes)


def load_tables(
    spark: SparkSession, path: str, fmt: str = "parquet", clean: Optional[bool] = None
) -> Tables:
    """Typed scan of the six tables under ``path``.

    Reads are lazy; Catalyst prunes columns and pushes filters into each scan. Pass
    ``clean=True`` only for exports known to hold no repeated ticket rows; written
    snapshots are read with :func:`seatwise.sources.snapshot.read_snapshot`, which does.
    """
    frames = {name: read_table(spark, path, name, fmt) for name in TABLE_NAMES}
    return Tables(**frames, clean=bool(clean))


def load_log(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of one request log."""
    return read_table(spark, path, name, fmt)
