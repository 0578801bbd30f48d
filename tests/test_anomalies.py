"""Issue lags and unusual fares against plain SQL over the same exports."""

import pytest

from seatwise.operators import anomalies as AN
from seatwise.sources.tables import load_tables
from tests.compare import assert_same_rows
from tests.conftest import duck_for, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(AN.issue_lag_per_employee, AN.ISSUE_LAG_PER_EMPLOYEE_SQL),
                                      (AN.route_fare_changes, AN.ROUTE_FARE_CHANGES_SQL)])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(load_tables(spark, sf_dir(folder))), duck_for(sf_dir(folder)), sql)


def test_a_larger_share_lists_no_more(spark):
    t = load_tables(spark, sf_dir("odd"))
    few, many = (AN.route_fare_changes(t, s).select("schedule_id") for s in (0.8, 0.3))
    assert few.subtract(many).count() == 0 < many.count()
