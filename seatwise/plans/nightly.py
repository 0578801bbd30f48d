"""The nightly refresh: exports in, every request log applied in a fixed order, a new
snapshot and the month's reports out, resumable after a stop.

Each stage reads the previous stages' written output, writes its own output to the run
folder and only then writes a completion marker. A restart with the same run folder
skips every stage that has its marker and reruns the first one that does not, so no
log is applied twice and the final tables are the same however often the run stopped.
"""

from __future__ import annotations

from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from seatwise.operators import changes as CH
from seatwise.operators import commands as CM
from seatwise.operators.common import DEFAULT_END, DEFAULT_START
from seatwise.plans.publish import publish_monthly_reports
from seatwise.sources.snapshot import (
    load_snapshot, read_highest_ids, read_snapshot, write_highest_ids, write_snapshot,
)
from seatwise.sources.tables import SCHEMAS, Tables, load_log

# Logs in the order they are applied, with the table each one changes.
LOG_ORDER = [
    ("bus_changes", ("buses",)),
    ("route_changes", ("routes",)),
    ("schedule_changes", ("schedules",)),
    ("account_changes", ("users", "employees")),
    ("ticket_commands", ("tickets",)),
]
APPLY = {
    "bus_changes": CH.apply_bus_changes,
    "route_changes": CH.apply_route_changes,
    "schedule_changes": CH.apply_schedule_changes,
    "account_changes": CH.apply_account_changes,
    "ticket_commands": CM.replay_ticket_commands,
}


class StageStopped(RuntimeError):
    """Raised when a run is asked to stop after a given stage (used to rehearse restarts)."""


def _done(spark: SparkSession, run: str, stage: str) -> bool:
    try:
        spark.read.parquet(f"{run}/_done/{stage}").limit(1).collect()
        return True
    except AnalysisException:
        return False


def _mark(spark: SparkSession, run: str, stage: str) -> None:
    spark.createDataFrame([(stage,)], "stage string").coalesce(1).write.mode("overwrite") \
        .parquet(f"{run}/_done/{stage}")


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    cols = [f.name for f in SCHEMAS[name].fields]
    df = spark.read.parquet(f"{folder}/{name}")
    return df.select(*[F.col(c).cast(SCHEMAS[name][c].dataType) for c in cols])


def _tables_after(spark: SparkSession, run: str, upto: int) -> Tables:
    """The snapshot with the changes of the first ``upto`` logs, read from storage."""
    t = read_snapshot(spark, f"{run}/snapshot")
    for name, changed in LOG_ORDER[:upto]:
        t = t.with_(**{tbl: _read_table(spark, f"{run}/{name}", tbl) for tbl in changed},
                    highest=read_highest_ids(spark, f"{run}/{name}") or t.highest)
    return t


def nightly_refresh(spark: SparkSession, source: str, run: str, start=DEFAULT_START,
                    end=DEFAULT_END, stop_after: Optional[str] = None) -> DataFrame:
    """Run (or resume) the refresh of the exports under ``source`` in folder ``run``.

    Returns one row per (log_name, outcome) with the number of distinct seqs.
    ``stop_after`` names a stage after which the run stops, to rehearse a restart.
    """
    run = run.rstrip("/")

    def stage(name: str, body: Callable[[], None]) -> None:
        if not _done(spark, run, name):
            body()
            _mark(spark, run, name)
        if stop_after == name:
            raise StageStopped(name)

    stage("snapshot", lambda: load_snapshot(spark, source, f"{run}/snapshot")
          .write.mode("overwrite").parquet(f"{run}/snapshot_counts"))

    for i, (name, changed) in enumerate(LOG_ORDER):
        def apply(i=i, name=name, changed=changed):
            t = _tables_after(spark, run, i)
            log = load_log(spark, source, name)
            if name == "ticket_commands":
                new, out = APPLY[name](t, log, stage_dir=f"{run}/{name}/_folded")
            else:
                new, out = APPLY[name](t, log)
            for tbl in changed:
                new.get(tbl).write.mode("overwrite").parquet(f"{run}/{name}/{tbl}")
            if new.highest is not t.highest:  # rows were deleted
                write_highest_ids(new, f"{run}/{name}")
            out.write.mode("overwrite").parquet(f"{run}/{name}/outcomes")
        stage(name, apply)

    stage("new_snapshot", lambda: write_snapshot(_tables_after(spark, run, len(LOG_ORDER)),
                                                 f"{run}/new_snapshot"))
    stage("reports", lambda: publish_monthly_reports(
        read_snapshot(spark, f"{run}/new_snapshot", with_months=True), f"{run}/reports",
        start, end)
        .write.mode("overwrite").parquet(f"{run}/reports/_row_counts"))

    summary = None
    for name, _ in LOG_ORDER:
        part = (spark.read.parquet(f"{run}/{name}/outcomes").select("seq", "outcome")
                .dropDuplicates(["seq"]).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(name).alias("log_name"), "outcome", "n"))
        summary = part if summary is None else summary.unionByName(part)
    return summary


def run_nightly_refresh(spark: SparkSession, path: str, run_dir: Optional[str] = None) -> DataFrame:
    """The refresh in a new folder, or resumed in that of an earlier run."""
    from seatwise.session import new_run_dir

    return nightly_refresh(spark, path, run_dir or new_run_dir(spark, "nightly"))
