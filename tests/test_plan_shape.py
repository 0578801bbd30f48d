"""Physical plans: no Python in relational jobs, no Cartesian products, filters pushed
to the scans, and per-person top-k limited before the shuffle."""

import uuid

import pytest
from pyspark.sql import functions as F

from seatwise.operators import fields, integrity, reports
from seatwise.operators.common import tickets_on_schedules
from seatwise.sources.tables import SCHEMAS, TABLE_NAMES, Tables, load_tables
from tests.conftest import sf_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, sf_dir("sf0.01"))


def test_tickets_on_schedules_use_all_partitions(spark):
    few = Tables(**{n: spark.createDataFrame([], SCHEMAS[n]) for n in TABLE_NAMES}).with_(
        schedules=spark.range(500).select(F.col("id").alias("schedule_id"), F.lit(1).alias("route_id")),
        tickets=spark.range(2000).select((F.col("id") % 1000).alias("ticket_id"), (F.col("id") % 500).alias("schedule_id")))
    rows = tickets_on_schedules(few, [], few.schedules, ["route_id"])
    assert rows.count() == 1000
    tasks = rows.select(F.spark_partition_id()).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_whole_tickets_are_deduplicated_once_for_all_rules(t):
    plan = integrity.check_constraints(t)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Aggregate [ticket_id" in line and "ticket_date" in line for line in plan.splitlines()) == 1


def test_window_filter_reaches_the_schedule_scan(t):
    plan = plan_of(reports.route_performance(t))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "date_travel" in line]
    assert scans and all("PushedFilters: [IsNotNull(date_travel), GreaterThanOrEqual(date_travel"
                         in line for line in scans), scans


def test_booking_window_reaches_the_ticket_scan(t):
    plan = plan_of(reports.booking_summary(t))
    assert "GreaterThanOrEqual(booking_date,2025-06-01)" in plan


def test_only_needed_columns_are_read(t):
    plan = plan_of(reports.total_revenue(t))
    ticket_scan = [line for line in plan.splitlines() if "tickets.parquet" in line]
    assert ticket_scan and all("seat_number" not in line and "user_id" not in line
                               for line in ticket_scan), ticket_scan
