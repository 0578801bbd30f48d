"""Erasing personal data of passengers who have gone, without touching any figure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.expressions import as_date
from seatwise.operators.groups import decided
from seatwise.sources.tables import Tables, load_log, load_tables

DEFAULT_CUTOFF = "2025-06-15"


def last_activity(t: Tables, searches: DataFrame, commands: DataFrame, account_posts: DataFrame) -> DataFrame:
    """Per user_id the latest date in tickets and logs, with the distinct tickets and searches.

    Every source is reduced to one row per passenger before they meet, so an agency with
    very many tickets costs no more than anyone else."""
    none = F.lit(0).cast("bigint")
    travel = t.schedules.select("schedule_id", "date_travel")
    tickets = (t.distinct_tickets("user_id", "schedule_id", "booking_date", "ticket_date").join(travel, "schedule_id", "left")
               .groupBy("user_id").agg(F.max(F.greatest("booking_date", "ticket_date", "date_travel")).alias("day"),
                                       F.count(F.lit(1)).alias("tickets"), F.max(none).alias("searches")))
    searched = (searches.select("search_id", "user_id", "ts").distinct().groupBy("user_id")
                .agg(F.to_date(F.max("ts")).alias("day"), F.max(none).alias("tickets"), F.count(F.lit(1)).alias("searches")))
    posts = account_posts.where("role = 'user'").select(F.col("account_id").alias("user_id"), "ts")
    others = (commands.select("user_id", "ts").unionByName(posts).groupBy("user_id")
              .agg(F.to_date(F.max("ts")).alias("day"), F.max(none).alias("tickets"), F.max(none).alias("searches")))
    return (tickets.unionByName(searched).unionByName(others).groupBy("user_id")
            .agg(F.max("day").alias("last_active"), F.sum("tickets").alias("tickets"), F.sum("searches").alias("searches")))


def erase_inactive_passengers(t: Tables, searches: DataFrame, commands: DataFrame, account_posts: DataFrame,
                              cutoff=DEFAULT_CUTOFF) -> tuple[Tables, DataFrame, DataFrame, DataFrame]:
    """Erase names, phone and username of passengers last active before ``cutoff``; those
    without any activity stay.

    Their tickets and ticket commands are kept, so that counts and revenue stay the same.
    Returns the new tables, the searches without their ids, the account posts without
    theirs, and a row per erased passenger."""
    active = last_activity(t, searches, commands, account_posts).where(F.col("last_active") < as_date(cutoff))
    erased = decided(active.join(t.users.select("user_id").distinct(), "user_id").select(
        "user_id", "last_active", "tickets", "searches"))
    gone = erased.select("user_id", F.lit(True).alias("gone"))
    blank = {c: F.when(F.col("gone"), "").otherwise(F.col(c)) for c in ("first_name", "last_name", "tel")}
    name = F.when(F.col("gone"), F.concat(F.lit("erased-"), F.col("user_id").cast("string"))).otherwise(F.col("username"))
    users = t.users.join(gone, "user_id", "left").withColumns(blank | {"username": name}).select(*t.users.columns)
    kept_searches = searches.join(gone, "user_id", "left").withColumn(
        "user_id", F.when(F.col("gone").isNull(), F.col("user_id"))).select(*searches.columns)
    theirs = gone.select(F.col("user_id").alias("account_id"), F.lit("user").alias("role"))
    kept_posts = account_posts.join(theirs, ["account_id", "role"], "left_anti").select(*account_posts.columns)
    return t.with_(users=users), kept_searches, kept_posts, erased


def run_erase_inactive_passengers(spark: SparkSession, path: str) -> DataFrame:
    """Erase, write the new users table and both logs, and return who was erased."""
    from seatwise.session import new_run_dir

    logs = [load_log(spark, path, name) for name in ("trip_searches", "ticket_commands", "account_changes")]
    new, searches, posts, erased = erase_inactive_passengers(load_tables(spark, path), *logs)
    folder = new_run_dir(spark, "erase_passengers")
    for name, rows in (("users", new.users), ("trip_searches", searches), ("account_changes", posts)):
        rows.write.parquet(f"{folder}/{name}")
    return erased


# --- reference SQL over the raw exports ------------------------------------------------

ERASE_INACTIVE_PASSENGERS_SQL = """
WITH tk AS (SELECT DISTINCT tk.*, s.date_travel FROM tickets tk LEFT JOIN schedules s USING (schedule_id)),
a AS (
  SELECT user_id, booking_date AS day FROM tk UNION ALL SELECT user_id, ticket_date FROM tk
  UNION ALL SELECT user_id, date_travel FROM tk UNION ALL SELECT user_id, CAST(ts AS DATE) FROM trip_searches
  UNION ALL SELECT user_id, CAST(ts AS DATE) FROM ticket_commands
  UNION ALL SELECT account_id, CAST(ts AS DATE) FROM account_changes WHERE role = 'user')
SELECT u.user_id, max(a.day) AS last_active, (SELECT count(*) FROM tk WHERE tk.user_id = u.user_id) AS tickets,
  (SELECT count(DISTINCT search_id) FROM trip_searches s WHERE s.user_id = u.user_id) AS searches
FROM (SELECT DISTINCT user_id FROM users) u JOIN a USING (user_id) GROUP BY 1 HAVING max(a.day) < DATE '2025-06-15'
"""
