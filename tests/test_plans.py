"""Report publishing and the resumable nightly refresh."""

import os
import uuid

import pytest

from seatwise.plans import nightly as NR
from seatwise.plans import publish as PB
from seatwise.sources.tables import load_tables
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck_for, sf_dir


def test_publish_counts_match_sql_and_rerun_replaces(spark, scratch_dir):
    path = sf_dir("sf0.01")
    root = os.path.join(scratch_dir, f"reports-{uuid.uuid4().hex[:8]}")
    t = load_tables(spark, path)
    first = PB.publish_monthly_reports(t, root)
    assert_same_rows(first, duck_for(path), PB.PUBLISH_MONTHLY_REPORTS_SQL)
    again = PB.publish_monthly_reports(t, root)
    assert sorted(rows_of_spark(again)) == sorted(rows_of_spark(first))
    folder = PB.window_folder(root, "2025-06-01", "2025-06-30")
    assert spark.read.parquet(f"{folder}/route_performance").count() == t.routes.count()


def test_public_runner_resumes_a_stopped_run(spark, scratch_dir):
    path = sf_dir("odd")
    run = os.path.join(scratch_dir, f"nightly-{uuid.uuid4().hex[:8]}")
    with pytest.raises(NR.StageStopped):
        NR.nightly_refresh(spark, path, run, stop_after="bus_changes")
    written = os.path.getmtime(f"{run}/bus_changes/outcomes/_SUCCESS")
    assert NR.run_nightly_refresh(spark, path, run_dir=run).count() > 0
    assert os.path.getmtime(f"{run}/bus_changes/outcomes/_SUCCESS") == written
