"""Bus rotation and booking pace against SQL that compares every pair."""

import datetime as dt
from decimal import Decimal

import pytest

from seatwise.operators import planning as P
from seatwise.sources.tables import SCHEMAS, load_tables
from tests.compare import assert_same_rows
from tests.conftest import duck_for, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", [(P.run_bus_rotation, P.BUS_ROTATION_SQL), (P.run_booking_pace, P.BOOKING_PACE_SQL),
                                     (P.run_fleet_peak_demand, P.FLEET_PEAK_DEMAND_SQL)],
                         ids=["rotation", "pace", "peak"])
def test_planning_matches_sql(spark, folder, run, sql):
    assert_same_rows(run(spark, sf_dir(folder)), duck_for(sf_dir(folder)), sql)


def test_overlaps_of_zero_length_and_overnight_trips(spark):
    day, h = dt.date(2025, 6, 1), 3600
    times = [(8, 8), (8, 8), (7, 9), (8, 10), (23, 1), (23, 23), (9, 9), (10, 12)]
    trips = [(i, 1, 1, 1, day, a * h, b * h, Decimal(1)) for i, (a, b) in enumerate(times)]
    trips.append((8, 1, 1, 1, day + dt.timedelta(1), 0, 2 * h, Decimal(1)))
    t = load_tables(spark, sf_dir("odd")).with_(schedules=spark.createDataFrame(trips, SCHEMAS["schedules"]))
    got = {r["schedule_id"]: r["overlaps"] for r in P.bus_rotation(t).collect()}
    span = {i: (a, b + 24 * (b < a)) for i, (a, b) in enumerate(times)} | {8: (24, 26)}
    want = {i: sum(j != i and c < b and d > a for j, (c, d) in span.items()) for i, (a, b) in span.items()}
    assert got == want and sum(got.values()) % 2 == 0


def test_routes_without_earlier_departures_have_no_usual_sale(spark):
    trips = [(1, 1, 1, 1, dt.date(2025, 6, 20), 0, 1, Decimal(1)), (2, 1, 2, 1, dt.date(2025, 6, 20), 0, 1, Decimal(1)),
             (3, 1, 2, 1, dt.date(2025, 5, 1), 0, 1, Decimal(1))]
    t = load_tables(spark, sf_dir("odd")).with_(schedules=spark.createDataFrame(trips, SCHEMAS["schedules"]))
    t = t.with_(tickets=t.tickets.limit(0))
    got = {r["schedule_id"]: (r["sold"], r["usual_sold"], r["pace"]) for r in P.booking_pace(t).collect()}
    assert got == {1: (0, None, None), 2: (0, 0.0, None)}
