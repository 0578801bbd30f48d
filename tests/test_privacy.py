"""Erasing inactive passengers: who, what is left of them, and figures that stay the same."""

import pytest

from seatwise.operators import privacy as PR
from seatwise.operators import reports as RE
from seatwise.sources.tables import load_log, load_tables
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck_for, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erased_passengers_match_sql(spark, folder):
    assert_same_rows(PR.run_erase_inactive_passengers(spark, sf_dir(folder)), duck_for(sf_dir(folder)),
                     PR.ERASE_INACTIVE_PASSENGERS_SQL)


def test_nothing_personal_is_left_and_figures_stay(spark):
    path = sf_dir("odd")
    t, logs = load_tables(spark, path), [load_log(spark, path, n) for n in ("trip_searches", "ticket_commands", "account_changes")]
    new, searches, posts, erased = PR.erase_inactive_passengers(t, *logs)
    ids = {r["user_id"] for r in erased.collect()}
    before, after = ({r["user_id"]: tuple(r)[1:] for r in x.users.collect()} for x in (t, new))
    assert ids and {k for k in before if before[k] != after[k]} == ids
    assert all(after[k] == (f"erased-{k}", "", "", "") for k in ids)
    assert searches.count() == logs[0].count() and searches.join(erased, "user_id", "left_semi").count() == 0
    assert all(r["role"] != "user" or r["account_id"] not in ids for r in posts.collect())
    assert rows_of_spark(RE.monthly_revenue_history(new)) == rows_of_spark(RE.monthly_revenue_history(t))
