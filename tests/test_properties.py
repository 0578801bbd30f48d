"""Laws between jobs, and splitting a log at a seq does not change the result."""

import pytest
from pyspark.sql import functions as F

from seatwise.operators import changes as CH
from seatwise.operators import reports as R
from seatwise.sources.tables import load_log, load_tables
from tests.compare import rows_of_spark
from tests.conftest import sf_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, request):
    return load_tables(spark, sf_dir(request.param)), sf_dir(request.param)


def test_daily_bookings_add_up_to_the_summary(t):
    tables, _ = t
    total = R.daily_bookings(tables).agg(F.sum("total_bookings")).first()[0] or 0
    assert total == R.booking_summary(tables).first().total_bookings


def test_route_and_bus_totals_agree_when_parents_exist(t):
    tables, _ = t
    orphans = (tables.schedules.join(tables.routes, "route_id", "left_anti").count()
               + tables.schedules.join(tables.buses, "bus_id", "left_anti").count())
    if orphans:
        pytest.skip("some schedules point at a missing route or bus")
    cols = ["total_schedules", "total_bookings", "confirmed_bookings", "revenue"]
    a = R.route_performance(tables).agg(*[F.sum(c) for c in cols]).first()
    b = R.bus_utilization(tables).agg(*[F.sum(c) for c in cols]).first()
    assert tuple(a) == tuple(b)


def test_monthly_spend_adds_up_to_monthly_revenue(t):
    tables, _ = t
    spend = R.user_monthly_spend(tables).groupBy("month").agg(F.sum("amount").alias("amount"))
    hist = R.monthly_revenue_history(tables)
    joined = hist.join(spend, "month", "left").where(F.col("revenue") != F.col("amount"))
    assert joined.count() == 0


def test_month_history_matches_month_revenue(t):
    tables, _ = t
    june = R.monthly_revenue_history(tables).where(F.col("month") == F.lit("2025-06-01").cast("date"))
    want = R.month_revenue(tables, "2025-06-15 12:00:00").first().revenue
    got = june.first().revenue if june.count() else 0
    assert got == want


def _halves(log):
    cut = log.approxQuantile("seq", [0.5], 0.0)[0]
    return log.where(F.col("seq") <= cut), log.where(F.col("seq") > cut)


def test_bus_changes_split_at_a_seq(t):
    tables, path = t
    log = load_log(tables.users.sparkSession, path, "bus_changes")
    whole, _ = CH.apply_bus_changes(tables, log)
    first, second = _halves(log)
    mid, _ = CH.apply_bus_changes(tables, first)
    end, _ = CH.apply_bus_changes(mid, second)
    assert sorted(rows_of_spark(end.buses)) == sorted(rows_of_spark(whole.buses))
