"""Integrity checks, deletes and snapshot cleaning against DuckDB SQL."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from seatwise.operators import integrity as IG
from seatwise.sources.tables import PRIMARY_KEYS, load_tables
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


@pytest.mark.parametrize("table", ["buses", "routes", "employees", "users", "schedules"])
def test_cascade_from_every_parent_removes_what_the_impact_says(spark, table):
    """One parent row at a time, so that the impact of each is the cascade's summary."""
    t = load_tables(spark, sf_dir("odd"))
    impact = IG.cascade_delete_impact(t).where(f"table_name = '{table}'").orderBy(F.desc("tickets_removed"), "id").first()
    key = PRIMARY_KEYS[table]
    new, summary = IG.cascade_delete(t, t.get(table).where(F.col(key) == impact["id"]), table)
    removed = {r["table_name"]: r["rows_removed"] for r in summary.collect()}
    own = removed.pop(table)
    assert own == 1 and removed.pop("tickets") == impact["tickets_removed"] > 0
    assert removed.get("schedules", 0) == impact["schedules_removed"]
    for child, column, parent in IG.FOREIGN_KEYS:  # no new orphans
        orphans = lambda x: x.get(child).distinct().join(x.get(parent), x.get(child)[column] == x.get(parent)[PRIMARY_KEYS[parent]], "left_anti").count()
        assert orphans(new) <= orphans(t)


def test_cascade_removes_everything_reachable(spark):
    t = load_tables(spark, sf_dir("odd"))
    gone = IG.blank_phone_employees(t)
    new, _ = IG.cascade_delete(t, gone)
    assert new.schedules.join(gone, "employee_id", "left_semi").count() == 0
    assert new.tickets.join(gone, "employee_id", "left_semi").count() == 0
    removed_sched = t.schedules.join(gone, "employee_id", "left_semi").select("schedule_id")
    assert new.tickets.join(removed_sched, "schedule_id", "left_semi").count() == 0
