"""The command line resolves every job and runs one."""

from seatwise.__main__ import main
from tests.conftest import sf_dir


def test_run_writes_the_result(spark, scratch_dir):
    import os
    import uuid

    out = os.path.join(scratch_dir, f"cli-{uuid.uuid4().hex[:8]}")
    assert main(["run", "route_performance", sf_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(sf_dir("sf0.001"), "routes.parquet")).count()
