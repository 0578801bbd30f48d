"""Hand-sized fixture with worked-out answers: row order, NULLs, odd seats and statuses.

The rows below are made up for the test. Report window 2024-03-01 to 2024-03-31,
as_of 2024-03-10 12:00:00.
"""

import datetime as dt
from decimal import Decimal

import pytest

from seatwise.functions import expressions as X
from seatwise.operators import fields as FD
from seatwise.operators import integrity as IG
from seatwise.operators import reports as R
from seatwise.sources.tables import SCHEMAS, Tables

AS_OF = "2024-03-10 12:00:00"
START, END = "2024-03-01", "2024-03-31"
D = dt.date.fromisoformat


def hm(text):
    h, m = text.split(":")
    return int(h) * 3600 + int(m) * 60


@pytest.fixture(scope="module")
def t(spark):
    rows = {
        "users": [(1, "ann", "Ann", "Aster", "0800000001"), (2, "sam", "Sam", "Birch", "0800000002"),
                  (3, "cy", "Cy", "Cedar", "0800000003")],
        "employees": [(1, "sam", "Sam", "Dale", "0900000001"), (2, "kit", "Kit", "Elm", ""),
                      (3, "lee", "Lee", "Fern", "0900000003")],
        "buses": [(1, "North 1", "VIP"), (2, "South 1", "Standard"), (3, "Spare", "Standard")],
        "routes": [(1, "Bangkok", "Chiang Mai", "express"), (2, "Bangkok", "Phuket", ""),
                   (3, "ลำปาง", "ขอนแก่น", None), (4, "Phuket", "Krabi", "0")],
        "schedules": [
            (1, 1, 1, 1, D("2024-03-09"), hm("08:00"), hm("17:30"), Decimal("500.00")),
            (2, 1, 1, 1, D("2024-03-10"), hm("21:00"), hm("06:00"), Decimal("650.50")),
            (3, 2, 2, 2, D("2024-03-11"), hm("07:00"), hm("19:00"), Decimal("800.00")),
            (4, 2, 2, 2, D("2024-04-01"), hm("07:00"), hm("19:00"), Decimal("820.00")),
            (5, 2, 3, 1, D("2024-03-31"), hm("09:00"), hm("15:00"), Decimal("300.00")),
        ],
        "tickets": [
            (1, 1, 1, 1, "1A", "issued", D("2024-02-29"), D("2024-03-01")),
            (2, 2, 1, 1, "1B", "confirmed", D("2024-03-01"), None),
            (3, 1, 2, 1, "1A", "cancelled", D("2024-03-01"), None),
            (4, 2, 2, 1, "1A", "confirmed", D("2024-03-05"), None),
            (5, 1, 3, 2, "10D", "pending", D("2024-03-05"), None),
            (6, 1, 4, 2, "2C", "issued", D("2024-03-10"), D("2024-03-10")),
            (7, 1, 3, 2, None, "pending", None, None),
            (8, 1, 3, 2, "99Z", "refunded", D("2024-03-05"), None),
            (8, 1, 3, 2, "99Z", "refunded", D("2024-03-05"), None),  # an exact repeat
        ],
    }
    frames = {n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()}
    return Tables(**frames)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_figures(t):
    assert rows(R.total_revenue(t)) == [(Decimal("2470.50"),)]
    assert rows(R.month_revenue(t, AS_OF)) == [(Decimal("1970.50"),)]


def test_booking_summary_and_empty_window(t):
    assert rows(R.booking_summary(t, START, END)) == [(6, 1, 2, 1, 1, Decimal("1970.50"))]
    assert rows(R.booking_summary(t, "2020-01-01", "2020-12-31")) == [(0, None, None, None, None, None)]


def test_daily_bookings(t):
    got = sorted(rows(R.daily_bookings(t, START, END)))
    assert got == [(D("2024-03-01"), 2, Decimal("500.00")), (D("2024-03-05"), 3, Decimal("650.50")),
                   (D("2024-03-10"), 1, Decimal("820.00"))]


def test_entity_reports_keep_idle_rows(t):
    z = Decimal("0.00")
    assert sorted((r[0], *r[3:]) for r in rows(R.route_performance(t, START, END))) == [
        (1, 2, 4, 3, Decimal("1650.50")), (2, 1, 3, 0, z), (3, 1, 0, 0, z), (4, 0, 0, 0, z)]
    assert sorted((r[0], *r[3:]) for r in rows(R.bus_utilization(t, START, END))) == [
        (1, 2, 4, 3, Decimal("1650.50")), (2, 2, 3, 0, z), (3, 0, 0, 0, z)]
    assert sorted((r[0], *r[3:]) for r in rows(R.employee_performance(t, START, END))) == [
        (1, 3, 4, 3, Decimal("1650.50")), (2, 1, 3, 0, z), (3, 0, 0, 0, z)]


def test_durations_and_flags(t):
    d = {r.schedule_id: (r.duration_text, r.wrapped_seconds) for r in FD.travel_duration(t).collect()}
    assert d[1] == ("09:30:00", 9 * 3600 + 1800)
    assert d[2] == ("-15:00:00", 9 * 3600)


def test_cancel_cut_off(t, spark):
    now = X.as_timestamp(AS_OF)
    got = {r.schedule_id: r.b for r in t.schedules.select(
        "schedule_id", X.cancel_blocked("date_travel", now).alias("b")).collect()}
    assert got == {1: False, 2: False, 3: True, 4: False, 5: False}


def _commands(spark, rows_):
    ts = dt.datetime(2024, 3, 10, 12, 0, 0)
    return spark.createDataFrame([(seq, ts, *r) for seq, r in enumerate(rows_, start=1)],
                                 SCHEMAS["ticket_commands"])


def test_guarded_delete_only_childless(t):
    applied = sorted((r.table_name, r.id) for r in IG.guarded_delete_all(t).where("outcome = 'applied'").collect())
    assert applied == [("buses", 3), ("employees", 3), ("routes", 4), ("schedules", 5), ("users", 3)]


def test_cascade_reaches_both_employee_links(t, spark):
    gone = spark.createDataFrame([(2,)], "employee_id long")
    new, summary = IG.cascade_delete(t, gone)
    assert sorted(r.schedule_id for r in new.schedules.collect()) == [1, 2, 5]
    assert sorted(r.ticket_id for r in new.tickets.collect()) == [1, 2, 3, 4]
    assert dict(rows(summary)) == {"employees": 1, "schedules": 2, "tickets": 4}


def test_validation_lists_every_failing_field(spark):
    from seatwise.operators.changes import validate_changes

    # made-up form posts
    posts = spark.createDataFrame(
        [(1, "0", None), (2, " ", "x" * 51), (3, "Coach", "VIP")], "seq long, bus_name string, bus_type string")
    got = {r.seq: list(r.errors) for r in validate_changes("buses", posts).collect()}
    assert got == {1: ["bus_name", "bus_type"], 2: ["bus_type"], 3: []}
