"""Upkeep of routes and departures: merging routes entered twice, repeating a week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.expressions import as_date, folded_place, is_blank
from seatwise.operators.groups import decided
from seatwise.operators.ids import high_water
from seatwise.sources.tables import Tables, load_tables

DEFAULT_WEEK = "2025-12-22"
DEFAULT_WEEKS = 26
SLOT = ["bus_id", "route_id", "date_travel", "departure_time"]


def merge_duplicate_routes(t: Tables) -> tuple[Tables, DataFrame]:
    """Merge routes between the same two places, whatever their spelling in case and outer
    spaces, into the one with the lowest id, and move their schedules there.

    A route without detail takes that of the first merged route that has one. Returns the
    new tables and a row per route that stays."""
    detail = F.when(~is_blank("detail"), F.col("detail"))
    same = t.routes.groupBy(folded_place("source").alias("from"), folded_place("destination").alias("to"))
    merged = decided(same.agg(
        F.min_by(F.struct("route_id", "source", "destination", "detail"), "route_id").alias("own"),
        F.min_by(detail, F.when(detail.isNotNull(), F.col("route_id"))).alias("detail"),
        F.sort_array(F.collect_list("route_id")).alias("ids"))
        .select("own.route_id", "own.source", "own.destination", F.coalesce("detail", "own.detail").alias("detail"), "ids"))
    moved = merged.select(F.explode("ids").alias("route_id"), F.col("route_id").alias("kept"))
    schedules = t.schedules.join(moved, "route_id", "left").withColumn("route_id", F.coalesce("kept", "route_id")) \
        .select(*t.schedules.columns)
    n = schedules.groupBy("route_id").agg(F.count(F.lit(1)).alias("schedules"))
    out = merged.join(n, "route_id", "left").select(
        "route_id", "source", "destination", "detail", F.array_remove("ids", F.col("route_id")).alias("merged_ids"),
        F.coalesce("schedules", F.lit(0).cast("bigint")).alias("schedules"))
    return t.after_delete(routes=merged.select(*t.routes.columns)).with_(schedules=schedules), out


def extend_timetable(t: Tables, week_start=DEFAULT_WEEK, weeks: int = DEFAULT_WEEKS) -> tuple[Tables, DataFrame]:
    """Repeat one week's departures in each of the following weeks.

    A departure is left out where the same bus already has one on that route, day and time.
    New ids follow the highest one in order of date and template. Returns the new tables and
    the new schedules with the ``template_id`` that each copies."""
    first = as_date(week_start)
    templates = (t.schedules.where((F.col("date_travel") >= first) & (F.col("date_travel") < F.date_add(first, 7)))
                 .join(t.buses.select("bus_id"), "bus_id", "left_semi").join(t.routes.select("route_id"), "route_id", "left_semi")
                 .join(t.employees.select("employee_id"), "employee_id", "left_semi"))
    copies = (templates.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
              .withColumn("date_travel", F.date_add("date_travel", F.col("week") * 7)))
    rest = [c for c in t.schedules.columns if c not in SLOT]
    copies = decided(copies.join(t.schedules.select(*SLOT), SLOT, "left_anti").groupBy(*SLOT)
                     .agg(F.min_by(F.struct(*rest), "schedule_id").alias("copied"))
                     .select(*SLOT, F.col("copied.schedule_id").alias("template_id"),
                             *(f"copied.{c}" for c in rest if c != "schedule_id")))
    # numbered within each day, above all days before it: there are 7 days a week at most
    sizes = copies.groupBy("date_travel").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("date_travel", (F.sum("n").over(Window.orderBy("date_travel")) - F.col("n")).alias("before"))
    nth = F.row_number().over(Window.partitionBy("date_travel").orderBy("template_id"))
    new = copies.withColumn("nth", nth).join(before, "date_travel").withColumn(
        "schedule_id", F.lit(high_water(t, "schedules")) + F.col("before") + F.col("nth"))
    columns = t.schedules.columns
    return (t.with_(schedules=t.schedules.unionByName(new.select(*columns))),
            new.select("schedule_id", "template_id", *columns[1:]))


# --- runners: write the new tables and return what changed --------------------------------

def run_merge_duplicate_routes(spark: SparkSession, path: str) -> DataFrame:
    from seatwise.session import new_run_dir
    from seatwise.sources.snapshot import write_table

    new, out = merge_duplicate_routes(load_tables(spark, path))
    folder = new_run_dir(spark, "merge_routes")
    for name in ("routes", "schedules"):
        write_table(new.get(name), name, folder)
    return out


def run_extend_timetable(spark: SparkSession, path: str) -> DataFrame:
    from seatwise.session import new_run_dir
    from seatwise.sources.snapshot import write_table

    new, out = extend_timetable(load_tables(spark, path))
    write_table(new.schedules, "schedules", new_run_dir(spark, "extend_timetable"))
    return out


# --- reference SQL over the raw exports ------------------------------------------------

MERGE_DUPLICATE_ROUTES_SQL = """
WITH r AS (SELECT *, min(route_id) OVER (PARTITION BY lower(trim(source)), lower(trim(destination))) AS kept FROM routes)
SELECT k.route_id, k.source, k.destination,
  COALESCE((SELECT arg_min(d.detail, d.route_id) FROM r d WHERE d.kept = k.route_id AND d.detail NOT IN ('', '0')),
           k.detail) AS detail,
  COALESCE((SELECT list(o.route_id ORDER BY o.route_id) FROM r o WHERE o.kept = k.route_id AND o.route_id <> k.route_id),
           []) AS merged_ids,
  (SELECT count(*) FROM schedules s JOIN r o USING (route_id) WHERE o.kept = k.route_id) AS schedules
FROM r k WHERE k.route_id = k.kept
"""

EXTEND_TIMETABLE_SQL = """
WITH c AS (
  SELECT s.* REPLACE (s.date_travel + CAST(7 * w.w AS INTEGER) AS date_travel)
  FROM schedules s, range(1, 27) w(w)
  WHERE s.date_travel BETWEEN DATE '2025-12-22' AND DATE '2025-12-28' AND s.bus_id IN (SELECT bus_id FROM buses)
    AND s.route_id IN (SELECT route_id FROM routes) AND s.employee_id IN (SELECT employee_id FROM employees)),
k AS (
  SELECT * FROM c WHERE NOT EXISTS (
    SELECT 1 FROM schedules s WHERE s.bus_id = c.bus_id AND s.route_id = c.route_id AND s.date_travel = c.date_travel
      AND s.departure_time = c.departure_time)
  QUALIFY row_number() OVER (PARTITION BY bus_id, route_id, date_travel, departure_time ORDER BY schedule_id) = 1)
SELECT (SELECT max(schedule_id) FROM schedules) + row_number() OVER (ORDER BY date_travel, schedule_id) AS schedule_id,
  schedule_id AS template_id, bus_id, route_id, employee_id, date_travel, departure_time, arrival_time, price
FROM k
"""
