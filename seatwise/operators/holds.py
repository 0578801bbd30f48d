"""Seats blocked by unpaid tickets: taken back, and given to passengers who were refused them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.expressions import is_active
from seatwise.operators.commands import TICKET_COLUMNS, replay_ticket_commands
from seatwise.operators.groups import decided
from seatwise.operators.ids import assign_ids, high_water
from seatwise.sources.tables import Tables, load_log, load_tables

DEFAULT_AS_OF = "2025-07-01 00:00:00"
SEAT = ["schedule_id", "seat_number"]


def release_unpaid_seats(t: Tables, commands: DataFrame, outcomes: DataFrame, as_of=DEFAULT_AS_OF,
                         hold_days: int = 3) -> tuple[Tables, DataFrame]:
    """Cancel pending tickets of coming departures that were booked at least ``hold_days``
    days ago, and book each seat that this frees for the first passenger refused for it.

    ``t`` and ``outcomes`` are the result of replaying ``commands``. Nobody gets back a seat
    that was just taken from them. Returns the new tables and a row per released ticket."""
    today = F.to_date(F.lit(as_of).cast("timestamp_ntz"))
    tickets = t.distinct_tickets(*TICKET_COLUMNS)
    coming = t.schedules.where(F.col("date_travel") >= today).select("schedule_id", F.col("employee_id").alias("creator_id"))
    overdue = F.coalesce((F.col("status") == "pending") & (F.col("booking_date") <= F.date_sub(today, hold_days)), F.lit(False))
    released = decided(tickets.where(overdue).join(coming, "schedule_id", "left_semi").select("ticket_id", "user_id", *SEAT))
    seats = released.where("seat_number IS NOT NULL").select(*SEAT).distinct()
    still_held = (tickets.where(is_active("status")).select("ticket_id", *SEAT).join(seats, SEAT, "left_semi")
                  .join(released.select("ticket_id"), "ticket_id", "left_anti").select(*SEAT).distinct())
    free = decided(seats.join(still_held, SEAT, "left_anti").withColumn("free", F.lit(True)))
    refused = (outcomes.where("op = 'book' AND outcome = 'seat_taken'").select("seq")
               .join(commands.select("seq", "user_id", *SEAT).distinct(), "seq"))
    following = decided(refused.join(free, SEAT).join(released.select("user_id", *SEAT), ["user_id", *SEAT], "left_anti")
                        .groupBy(*SEAT).agg(F.min(F.struct("seq", "user_id")).alias("next"))
                        .select(*SEAT, F.col("next.seq").alias("next_seq"), F.col("next.user_id").alias("next_user_id")))
    out = (released.join(free, SEAT, "left").join(following, SEAT, "left")
           .select("ticket_id", *SEAT, F.when(F.col("seat_number").isNotNull(), F.coalesce("free", F.lit(False))).alias("seat_free"),
                   "next_seq", "next_user_id"))
    booked = assign_ids(following, F.lit(True), high_water(t, "tickets"), "next_seq", "ticket_id").join(coming, "schedule_id").select(
        "ticket_id", F.col("next_user_id").alias("user_id"), "schedule_id", F.col("creator_id").alias("employee_id"), "seat_number",
        F.lit("pending").alias("status"), today.alias("booking_date"), F.lit(None).cast("date").alias("ticket_date"))
    gone = released.select("ticket_id", F.lit("cancelled").alias("now"))
    checked = tickets.where(overdue).join(gone, "ticket_id", "left").withColumn("status", F.coalesce("now", "status"))
    kept = tickets.where(~overdue).unionByName(checked.select(*TICKET_COLUMNS))
    return t.with_(tickets=kept.unionByName(booked), clean=True), out


def run_release_unpaid_seats(spark: SparkSession, path: str) -> DataFrame:
    """Replay the command log, release, write the new tickets and return what was released."""
    from seatwise.session import new_run_dir
    from seatwise.sources.snapshot import write_table

    folder, log = new_run_dir(spark, "release_seats"), load_log(spark, path, "ticket_commands")
    t, outcomes = replay_ticket_commands(load_tables(spark, path), log, stage_dir=f"{folder}/_folded")
    new, out = release_unpaid_seats(t, log, outcomes)
    write_table(new.tickets, "tickets", folder)
    return out
