"""Trip search over logged searches: direct matches, unmet demand, one-change journeys,
and which places can be reached from which.

Searches are answered per distinct search key ``(source, destination, date)`` first and
joined back to the individual searches afterwards, so a key that many passengers search
is matched against the timetable once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.expressions import collated, folded_place, is_blank, strict_date
from seatwise.session import shared_dir
from seatwise.sources.tables import Tables, load_log, load_tables

KEY = ["source", "destination", "date_travel"]
MIN_CHANGE_SECONDS = 1800


def valid_searches(searches: DataFrame, *others: str) -> DataFrame:
    """Distinct searches whose three fields are non-blank and whose date is a real
    ``YYYY-MM-DD`` date; ``date_travel`` becomes a DATE. ``others`` names more columns to keep."""
    s = searches.distinct()
    ok = ~is_blank("source") & ~is_blank("destination") & ~is_blank("date_travel")
    return s.where(ok).select(
        "search_id", "user_id", *others, "source", "destination",
        strict_date("date_travel").alias("date_travel")).where(F.col("date_travel").isNotNull())


def bulk_trip_search(t: Tables, searches: DataFrame, collation: str | None = None) -> DataFrame:
    """Every valid search with the departures matching source, destination and date;
    schedules missing their bus, route or employee never match. Places match exactly
    unless a ``collation`` is named."""
    places = [collated(c, collation).alias(c) for c in ("source", "destination")]
    s = valid_searches(searches).select("search_id", *places, "date_travel")
    keys = s.select(*KEY).distinct()
    board = (t.schedules.join(t.routes.select("route_id", *places), "route_id")
             .join(t.buses.select("bus_id", "bus_name", "bus_type"), "bus_id")
             .join(t.employees.select("employee_id"), "employee_id", "left_semi"))
    matches = keys.join(board, KEY)
    return s.join(matches, KEY).select(
        "search_id", "schedule_id", "route_id", "departure_time", "arrival_time", "price",
        "bus_name", "bus_type")


def unmet_search_demand(t: Tables, searches: DataFrame) -> DataFrame:
    """Per exact place pair, the valid searches with no departure on their date, and
    the distinct passengers behind them."""
    s = valid_searches(searches)
    offered = t.schedules.select("route_id", "date_travel").join(
        t.routes.select("route_id", "source", "destination"), "route_id").select(*KEY)
    unmet = s.join(offered, KEY, "left_anti")
    return unmet.groupBy("source", "destination").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("searchers"))


def search_conversion(t: Tables, searches: DataFrame, commands: DataFrame) -> DataFrame:
    """Per place pair, whatever its spelling in case and outer spaces: valid searches, those
    with a departure on their date, and those after which the searcher asked to book one
    of these departures.

    Booking requests are reduced to the last one per passenger, places and date before
    they meet the searches, so no search is ever counted twice."""
    folded = [folded_place(c).alias(c) for c in ("source", "destination")]
    s = (valid_searches(searches.select("search_id", "user_id", "ts", "source", "destination", "date_travel"), "ts")
         .select("user_id", "ts", *folded, "date_travel"))
    offered = (t.schedules.join(t.routes.select("route_id", *folded), "route_id")
               .join(t.buses.select("bus_id"), "bus_id", "left_semi")
               .join(t.employees.select("employee_id"), "employee_id", "left_semi")
               .select("schedule_id", *KEY))
    booked = (commands.where((F.col("op") == "book") & F.col("user_id").isNotNull()).select("user_id", "schedule_id", "ts")
              .join(offered, "schedule_id").groupBy("user_id", *KEY).agg(F.max("ts").alias("last_request")))
    found = offered.select(*KEY).distinct().withColumn("answered", F.lit(1))
    return (s.join(found, KEY, "left").join(booked, ["user_id", *KEY], "left").groupBy("source", "destination")
            .agg(F.count(F.lit(1)).alias("searches"), F.count("answered").alias("answered"),
                 F.count_if(F.col("last_request") >= F.col("ts")).alias("requested")))


def suggest_places(t: Tables, searches: DataFrame) -> DataFrame:
    """For every searched place that no route has as typed, the closest name that one has.

    Sources and destinations are handled apart. Distance is the number of changed characters
    apart from case and outer spaces; of equally close names the one on the most routes is
    suggested, then the first in order. The names are a short list that travels with the
    plan, and texts that differ only in case and outer spaces are compared with it once."""
    spark, out = t.routes.sparkSession, None
    for side in ("source", "destination"):
        names = t.routes.where(F.col(side).isNotNull()).groupBy(F.col(side).alias("name")).agg(
            (-F.count(F.lit(1))).alias("fewest")).select(folded_place("name").alias("folded"), "fewest", "name").collect()
        listed = spark.createDataFrame([(side, names)], "side string, names array<struct<folded string, fewest long, name string>>")
        texts = (searches.where(~is_blank(side) & (F.trim(side) != "")).select("search_id", F.col(side).alias("searched"))
                 .distinct().groupBy("searched").agg(F.count(F.lit(1)).alias("searches"))
                 .join(t.routes.select(F.col(side).alias("searched")), "searched", "left_anti")
                 .withColumns({"side": F.lit(side), "typed": folded_place("searched")}))
        closest = F.array_min(F.transform("names", lambda n: F.struct(
            F.levenshtein(F.col("typed"), n["folded"]).alias("distance"), n["fewest"].alias("fewest"), n["name"].alias("name"))))
        best = (texts.select("side", "typed").distinct().join(F.broadcast(listed), "side")
                .select("typed", closest.alias("best")).where("best IS NOT NULL"))
        part = texts.join(best, "typed").select("side", "searched", F.col("best.name").alias("suggestion"), "best.distance", "searches")
        out = part if out is None else out.unionByName(part)
    return out


def search_connections(t: Tables, searches: DataFrame) -> DataFrame:
    """Journeys with exactly one change on the searched date: the first leg leaves from
    the searched place and does not run overnight; the second leaves the change place
    at least 30 minutes after the first arrives and ends at the searched destination."""
    s = valid_searches(searches)
    keys = s.select(*KEY).distinct()
    legs = t.schedules.join(t.routes.select("route_id", "source", "destination"), "route_id") \
        .select("schedule_id", "date_travel", "departure_time", "arrival_time", "price",
                F.col("source").alias("leg_from"), F.col("destination").alias("leg_to"))
    first = legs.where(F.col("arrival_time") >= F.col("departure_time")).select(
        F.col("leg_from").alias("source"), "date_travel",
        F.col("schedule_id").alias("first_schedule_id"), F.col("leg_to").alias("change_place"),
        F.col("arrival_time").alias("first_arrival"), F.col("price").alias("first_price"))
    second = legs.select(
        F.col("leg_from").alias("change_place"), "date_travel",
        F.col("leg_to").alias("destination"), F.col("schedule_id").alias("second_schedule_id"),
        F.col("departure_time").alias("second_departure"), F.col("price").alias("second_price"))
    pairs = (keys.join(first, ["source", "date_travel"])
             .join(second, ["change_place", "date_travel", "destination"])
             .where(F.col("second_departure") >= F.col("first_arrival") + MIN_CHANGE_SECONDS))
    return s.join(pairs, KEY).select(
        "search_id", "first_schedule_id", "second_schedule_id", "change_place",
        (F.col("second_departure") - F.col("first_arrival")).cast("int").alias("wait_seconds"),
        (F.col("first_price") + F.col("second_price")).cast("decimal(11,2)").alias("total_price"))


def route_reachability(t: Tables) -> DataFrame:
    """Every (origin, destination) pair joined by scheduled routes, with the fewest legs.

    A breadth-first expansion: each round joins the newest frontier to the edges and
    keeps only pairs not reached before. The reached set is written to the checkpoint
    folder every round so the plan stays short; the loop ends when a round adds nothing.
    """
    spark = t.routes.sparkSession
    shared_dir(spark)
    edges = (t.routes.join(t.schedules.select("route_id").distinct(), "route_id", "left_semi")
             .select(F.col("source").alias("via"), F.col("destination").alias("to")).distinct())
    reached = (edges.where(F.col("via") != F.col("to"))
               .select(F.col("via").alias("origin"), F.col("to").alias("destination"),
                       F.lit(1).alias("legs"))).checkpoint()
    frontier = reached
    legs = 1
    while frontier.limit(1).count() > 0:
        legs += 1
        step = (frontier.select("origin", F.col("destination").alias("via"))
                .join(edges, "via")
                .where(F.col("origin") != F.col("to"))
                .select("origin", F.col("to").alias("destination")).distinct())
        frontier = (step.join(reached.select("origin", "destination"),
                              ["origin", "destination"], "left_anti")
                    .withColumn("legs", F.lit(legs))).checkpoint()
        reached = reached.unionByName(frontier).checkpoint()
    return reached.select("origin", "destination", F.col("legs").cast("int"))


# --- runners ------------------------------------------------------------------------

def run_bulk_trip_search(spark: SparkSession, path: str) -> DataFrame:
    return bulk_trip_search(load_tables(spark, path), load_log(spark, path, "trip_searches"))


def run_unmet_search_demand(spark: SparkSession, path: str) -> DataFrame:
    return unmet_search_demand(load_tables(spark, path), load_log(spark, path, "trip_searches"))


def run_search_conversion(spark: SparkSession, path: str) -> DataFrame:
    return search_conversion(load_tables(spark, path), load_log(spark, path, "trip_searches"),
                             load_log(spark, path, "ticket_commands"))


def run_suggest_places(spark: SparkSession, path: str) -> DataFrame:
    return suggest_places(load_tables(spark, path), load_log(spark, path, "trip_searches"))


def run_search_connections(spark: SparkSession, path: str) -> DataFrame:
    return search_connections(load_tables(spark, path), load_log(spark, path, "trip_searches"))


def run_route_reachability(spark: SparkSession, path: str) -> DataFrame:
    return route_reachability(load_tables(spark, path))


# --- reference SQL over the raw exports -------------------------------------------------

_VALID = """valid AS (
  SELECT DISTINCT search_id, user_id, source, destination, CAST(date_travel AS DATE) AS date_travel
  FROM trip_searches
  WHERE source IS NOT NULL AND source NOT IN ('', '0')
    AND destination IS NOT NULL AND destination NOT IN ('', '0')
    AND date_travel IS NOT NULL AND date_travel NOT IN ('', '0')
    AND regexp_full_match(date_travel, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(date_travel AS DATE) IS NOT NULL)"""

BULK_TRIP_SEARCH_SQL = f"""
WITH {_VALID}
SELECT v.search_id, s.schedule_id, s.route_id, s.departure_time, s.arrival_time, s.price,
  b.bus_name, b.bus_type
FROM valid v JOIN routes r ON r.source = v.source AND r.destination = v.destination
JOIN schedules s ON s.route_id = r.route_id AND s.date_travel = v.date_travel
JOIN buses b ON b.bus_id = s.bus_id JOIN employees e ON e.employee_id = s.employee_id
"""

UNMET_SEARCH_DEMAND_SQL = f"""
WITH {_VALID}
SELECT v.source, v.destination, count(*) AS searches, count(DISTINCT v.user_id) AS searchers
FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM schedules s JOIN routes r ON r.route_id = s.route_id
                  WHERE r.source = v.source AND r.destination = v.destination
                    AND s.date_travel = v.date_travel)
GROUP BY 1, 2
"""

SEARCH_CONVERSION_SQL = f"""
WITH {_VALID.replace("user_id,", "user_id, ts,", 1)},
offered AS (
  SELECT s.schedule_id, lower(trim(r.source)) AS source, lower(trim(r.destination)) AS destination, s.date_travel
  FROM schedules s JOIN routes r USING (route_id)
  WHERE s.bus_id IN (SELECT bus_id FROM buses) AND s.employee_id IN (SELECT employee_id FROM employees)),
v AS (SELECT search_id, user_id, ts, lower(trim(source)) AS source, lower(trim(destination)) AS destination, date_travel
      FROM valid)
SELECT v.source, v.destination, count(*) AS searches,
  count(*) FILTER (EXISTS (SELECT 1 FROM offered o WHERE o.source = v.source AND o.destination = v.destination
    AND o.date_travel = v.date_travel)) AS answered,
  count(*) FILTER (EXISTS (SELECT 1 FROM offered o JOIN ticket_commands c ON c.schedule_id = o.schedule_id
    WHERE o.source = v.source AND o.destination = v.destination AND o.date_travel = v.date_travel
    AND c.op = 'book' AND c.user_id = v.user_id AND c.ts >= v.ts)) AS requested
FROM v GROUP BY 1, 2
"""

SEARCH_CONNECTIONS_SQL = f"""
WITH {_VALID},
legs AS (SELECT s.*, r.source AS leg_from, r.destination AS leg_to
         FROM schedules s JOIN routes r ON r.route_id = s.route_id)
SELECT v.search_id, a.schedule_id AS first_schedule_id, b.schedule_id AS second_schedule_id,
  a.leg_to AS change_place, CAST(b.departure_time - a.arrival_time AS INTEGER) AS wait_seconds,
  CAST(a.price + b.price AS DECIMAL(11,2)) AS total_price
FROM valid v
JOIN legs a ON a.leg_from = v.source AND a.date_travel = v.date_travel
JOIN legs b ON b.leg_from = a.leg_to AND b.leg_to = v.destination AND b.date_travel = v.date_travel
WHERE a.arrival_time >= a.departure_time AND b.departure_time >= a.arrival_time + 1800
"""

ROUTE_REACHABILITY_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT source AS via, destination AS dest FROM routes
  WHERE route_id IN (SELECT route_id FROM schedules)),
walk(origin, destination, legs) AS (
  SELECT via, dest, 1 FROM edges WHERE via <> dest
  UNION
  SELECT w.origin, e.dest, w.legs + 1 FROM walk w JOIN edges e ON e.via = w.destination
  WHERE w.origin <> e.dest AND w.legs < (SELECT count(*) FROM edges))
SELECT origin, destination, CAST(min(legs) AS INTEGER) AS legs FROM walk GROUP BY 1, 2
"""
