"""Reports against plain join-then-group SQL run by DuckDB on the same exports."""

import pytest

from seatwise.operators import reports as R
from tests.compare import assert_same_rows
from tests.conftest import duck_for, sf_dir

CASES = [
    (R.run_booking_summary, R.BOOKING_SUMMARY_SQL),
    (R.run_daily_bookings, R.DAILY_BOOKINGS_SQL),
    (R.run_route_performance, R.ROUTE_PERFORMANCE_SQL),
    (R.run_bus_utilization, R.BUS_UTILIZATION_SQL),
    (R.run_employee_performance, R.EMPLOYEE_PERFORMANCE_SQL),
    (R.run_monthly_revenue_history, R.MONTHLY_REVENUE_HISTORY_SQL),
    (R.run_user_monthly_spend, R.USER_MONTHLY_SPEND_SQL),
    (R.run_total_revenue, R.TOTAL_REVENUE_SQL),
    (R.run_month_revenue, R.MONTH_REVENUE_SQL),
    (R.run_entity_counts, R.ENTITY_COUNTS_SQL),
    (R.run_status_counts, R.STATUS_COUNTS_SQL),
    (R.run_day_counts, R.DAY_COUNTS_SQL),
    (R.run_daily_activity_all_days, R.DAILY_ACTIVITY_ALL_DAYS_SQL),
    (R.run_staff_dashboard, R.STAFF_DASHBOARD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, run, sql):
    path = sf_dir(folder)
    assert_same_rows(run(spark, path), duck_for(path), sql)
