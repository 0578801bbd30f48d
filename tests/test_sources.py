"""Typed readers: CSV exports and the typing of database rows."""

import datetime as dt
import os
import uuid
from decimal import Decimal

from seatwise.sources.jdbc import type_source_table
from seatwise.sources.tables import load_tables
from tests.compare import rows_of_spark
from tests.conftest import sf_dir


def test_csv_exports_read_like_parquet(spark, scratch_dir):
    src = load_tables(spark, sf_dir("odd"))
    out = os.path.join(scratch_dir, f"csv-{uuid.uuid4().hex[:8]}")
    for name in ("users", "employees", "buses", "routes", "schedules", "tickets"):
        (src.get(name).coalesce(1).write.option("header", "true").option("nullValue", "\\N")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(os.path.join(out, f"{name}.csv")))
    back = load_tables(spark, out, fmt="csv")
    for name in ("routes", "schedules", "tickets"):
        assert sorted(rows_of_spark(back.get(name)), key=repr) == sorted(
            rows_of_spark(src.get(name)), key=repr)


def test_database_rows_are_typed_and_passwords_dropped(spark):
    # rows shaped like the booking database returns them (values made up for the test)
    raw = spark.createDataFrame(
        [(1, 2, 3, 4, dt.date(2024, 3, 10), dt.datetime(1970, 1, 1, 21, 0, 0),
          dt.datetime(1970, 1, 1, 6, 30, 15), 650.5, "secret")],
        "schedule_id long, bus_id long, route_id long, employee_id long, date_travel date, "
        "departure_time timestamp, arrival_time timestamp, priec double, password string")
    typed = type_source_table(raw, "schedules")
    assert typed.columns == ["schedule_id", "bus_id", "route_id", "employee_id", "date_travel",
                             "departure_time", "arrival_time", "price"]
    row = typed.first()
    assert (row.departure_time, row.arrival_time) == (75600, 23415)
    assert row.price == Decimal("650.50")
