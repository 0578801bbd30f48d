"""Publish the five staff reports of one date window to their own folders."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from seatwise.operators import reports as R
from seatwise.operators.common import DEFAULT_END, DEFAULT_START
from seatwise.sources.tables import Tables, load_tables

REPORTS = {
    "booking_summary": R.booking_summary,
    "daily_bookings": R.daily_bookings,
    "route_performance": R.route_performance,
    "bus_utilization": R.bus_utilization,
    "employee_performance": R.employee_performance,
}


def window_folder(root: str, start, end) -> str:
    return f"{root.rstrip('/')}/window={start}_{end}"


def publish_monthly_reports(t: Tables, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Write each report for the window to ``<root>/window=<start>_<end>/<report>`` and
    return ``(report_name, row_count)`` counted from what was written. A rerun for the
    same window overwrites that window's folders and leaves other windows alone.

    All five reports are computed from the one ``Tables`` snapshot passed in.
    """
    spark = t.users.sparkSession
    base = window_folder(root, start, end)
    rows = []
    for name, fn in REPORTS.items():
        target = f"{base}/{name}"
        fn(t, start, end).write.mode("overwrite").parquet(target)
        rows.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


def run_publish_monthly_reports(spark: SparkSession, path: str, run_dir: Optional[str] = None) -> DataFrame:
    """The reports in a new folder, or in one where earlier reports of the window are replaced."""
    from seatwise.session import new_run_dir

    return publish_monthly_reports(load_tables(spark, path), run_dir or new_run_dir(spark, "reports"))


PUBLISH_MONTHLY_REPORTS_SQL = f"""
SELECT 'booking_summary' AS report_name, 1 AS row_count
UNION ALL SELECT 'daily_bookings', (SELECT count(*) FROM ({R.DAILY_BOOKINGS_SQL}))
UNION ALL SELECT 'route_performance', (SELECT count(*) FROM routes)
UNION ALL SELECT 'bus_utilization', (SELECT count(*) FROM buses)
UNION ALL SELECT 'employee_performance', (SELECT count(*) FROM employees)
"""
