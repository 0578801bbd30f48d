"""Session settings and the shared output folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Defaults a job relies on. Callers on a cluster keep their own values for anything set.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "seatwise", **conf) -> SparkSession:
    """A session with the job defaults; extra ``conf`` entries override them."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for k, v in {**JOB_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write snapshots, outcome tables and streaming checkpoints below it. When the
    session names none, the session's warehouse folder is used and recorded as the
    checkpoint folder, so later checkpoints land there too. On a cluster that folder must
    not be on one machine's disk.
    """
    sc = spark.sparkContext
    cp = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not cp:
        base = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and base.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        cp = f"{base.rstrip('/')}/seatwise-checkpoints"
        sc.setCheckpointDir(cp)
    return cp.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run's output below the shared folder."""
    return f"{shared_dir(spark)}/{kind}/run-{uuid.uuid4().hex[:12]}"
