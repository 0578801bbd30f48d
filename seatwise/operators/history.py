"""What the current tables can't show: past ticket statuses, and revenue before fare edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.expressions import is_paid
from seatwise.operators.changes import apply_schedule_changes
from seatwise.operators.commands import replay_ticket_commands
from seatwise.operators.common import tickets_on_schedules
from seatwise.sources.tables import Tables, load_log, load_tables


def ticket_status_history(t: Tables, commands: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every period in which a ticket existed with one unchanged status.

    ``outcomes`` are those of replaying ``commands`` on ``t``. A period begins with the
    snapshot or with the command that gave the status, and ends with the next command that
    changes it or deletes the ticket; both are named by seq and ts."""
    changed = (outcomes.where("outcome = 'applied' AND old_status IS DISTINCT FROM new_status")
               .select("ticket_id", F.col("new_status").alias("status"), "seq")
               .join(commands.select("seq", "ts").distinct(), "seq"))
    first = t.distinct_tickets("status").select(
        F.lit(None).cast("bigint").alias("seq"), "ticket_id", "status", F.lit(None).cast("timestamp_ntz").alias("ts"))
    in_order = Window.partitionBy("ticket_id").orderBy(F.asc_nulls_first("seq"))
    steps = first.unionByName(changed).select(
        "*", F.lead("seq").over(in_order).alias("to_seq"), F.lead("ts").over(in_order).alias("to_ts"),
        F.count("status").over(in_order).cast("int").alias("period"))
    return steps.where("status IS NOT NULL").select(
        "ticket_id", "period", "status", F.col("seq").alias("from_seq"), F.col("ts").alias("from_ts"), "to_seq", "to_ts")


def revenue_restatement(t: Tables, posts: DataFrame) -> DataFrame:
    """Paid revenue per booking month before and after the logged schedule posts, and the
    paid tickets whose fare they change. Tickets keep no fare of their own, so an edited
    schedule changes revenue that was already reported."""
    after = apply_schedule_changes(t, posts)[0].schedules.select("schedule_id", F.col("price").alias("new_price"))
    fares = t.schedules.select("schedule_id", "price").join(after, "schedule_id")
    paid = t.with_(tickets=t.tickets.where(is_paid("status") & F.col("booking_date").isNotNull()))
    month = F.trunc("booking_date", "month").alias("month")
    return (tickets_on_schedules(paid, ["booking_date"], fares, ["price", "new_price"]).groupBy(month)
            .agg(F.sum("price").cast("decimal(20,2)").alias("revenue_before"),
                 F.sum("new_price").cast("decimal(20,2)").alias("revenue_after"),
                 F.count_if(F.col("price") != F.col("new_price")).alias("repriced_tickets")))


# --- runners ------------------------------------------------------------------------

def run_ticket_status_history(spark: SparkSession, path: str) -> DataFrame:
    """Replay the command log, write the history and return it."""
    from seatwise.session import new_run_dir

    t, log, folder = load_tables(spark, path), load_log(spark, path, "ticket_commands"), new_run_dir(spark, "status_history")
    _, outcomes = replay_ticket_commands(t, log, stage_dir=f"{folder}/_folded")
    ticket_status_history(t, log, outcomes).write.parquet(f"{folder}/history")
    return spark.read.parquet(f"{folder}/history")


def run_revenue_restatement(spark: SparkSession, path: str) -> DataFrame:
    return revenue_restatement(load_tables(spark, path), load_log(spark, path, "schedule_changes"))
