"""Lists and top-k boards of the home and staff pages.

Every ordering ends with the primary key so ties are broken the same way on every run.
Global top-k queries compile to a per-partition top-k followed by a k-row merge, so no
task sorts a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.expressions import as_date, collated
from seatwise.operators.common import DEFAULT_AS_OF, tickets_on_schedules, top_k
from seatwise.sources.tables import Tables, load_tables


def list_dimension(t: Tables, table: str) -> DataFrame:
    """All buses or all routes, columns as stored."""
    return t.get(table)


def distinct_places(t: Tables, side: str = "source", collation: str | None = None) -> DataFrame:
    """Distinct departure (``source``) or arrival (``destination``) places in order. They are
    compared exactly, or by a ``collation``: then the first of equal spellings is listed."""
    if side not in ("source", "destination"):
        raise ValueError("side must be 'source' or 'destination'")
    places = t.routes.select(F.col(side).alias("place"))
    if collation:
        places = places.groupBy(collated("place", collation).alias("same")).agg(F.min("place").alias("place"))
    return places.select("place").distinct().orderBy("place")


def newest_routes(t: Tables, k: int = 6) -> DataFrame:
    """The k routes with the highest route_id; rank 1 is the highest."""
    return top_k(t.routes, [F.desc("route_id")], k).select(
        F.col("rank").cast("int"), "route_id", "source", "destination", "detail")


def _route_ticket_counts(t: Tables) -> DataFrame:
    """Distinct tickets, any status, per route of the schedules they are on."""
    tk = tickets_on_schedules(t, [], t.schedules, ["route_id"])
    return tk.groupBy("route_id").agg(F.count(F.lit(1)).alias("ticket_count"))


def popular_routes_all(t: Tables, k: int = 6) -> DataFrame:
    """The k routes with most tickets; routes without tickets are eligible with 0."""
    counts = t.routes.join(_route_ticket_counts(t), "route_id", "left").withColumn(
        "ticket_count", F.coalesce("ticket_count", F.lit(0).cast("bigint")))
    return top_k(counts, [F.desc("ticket_count"), F.asc("route_id")], k).select(
        F.col("rank").cast("int"), "route_id", "source", "destination", "detail", "ticket_count")


def popular_routes_booked(t: Tables, k: int = 5) -> DataFrame:
    """The k most-booked routes among those with at least one ticket."""
    counts = t.routes.join(_route_ticket_counts(t), "route_id")
    return top_k(counts, [F.desc("ticket_count"), F.asc("route_id")], k).select(
        F.col("rank").cast("int"), "route_id", "source", "destination", "ticket_count")


def upcoming_departures(t: Tables, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The next k departures from today on (today's already-left trips included)."""
    sch = t.schedules.where(F.col("date_travel") >= as_date(as_of))
    board = (
        sch.join(t.routes.select("route_id", "source", "destination"), "route_id")
        .join(t.buses.select("bus_id", "bus_name", "bus_type"), "bus_id")
        .join(t.employees.select("employee_id", "first_name", "last_name"), "employee_id")
    )
    order = [F.asc("date_travel"), F.asc("departure_time"), F.asc("schedule_id")]
    return top_k(board, order, k).select(
        F.col("rank").cast("int"), "schedule_id", "date_travel", "departure_time", "source",
        "destination", "bus_name", "bus_type", "first_name", "last_name")


def recent_tickets(t: Tables, k: int = 5) -> DataFrame:
    """The k latest tickets by booking date (NULL dates last), with passenger and trip."""
    tk = tickets_on_schedules(t, ["user_id", "status", "booking_date"], t.schedules,
                              ["date_travel", "price", "route_id", "bus_id"])
    full = (
        tk.join(t.users.select("user_id", "first_name", "last_name"), "user_id")
        .join(t.routes.select("route_id", "source", "destination"), "route_id")
        .join(t.buses.select("bus_id", "bus_name"), "bus_id")
    )
    order = [F.desc_nulls_last("booking_date"), F.asc("ticket_id")]
    return top_k(full, order, k).select(
        F.col("rank").cast("int"), "ticket_id", "first_name", "last_name", "status",
        "booking_date", "date_travel", "price", "source", "destination", "bus_name")


# --- runners ------------------------------------------------------------------------

def run_list_buses(spark: SparkSession, path: str) -> DataFrame:
    return list_dimension(load_tables(spark, path), "buses")


def run_list_routes(spark: SparkSession, path: str) -> DataFrame:
    return list_dimension(load_tables(spark, path), "routes")


def run_distinct_places(spark: SparkSession, path: str) -> DataFrame:
    return distinct_places(load_tables(spark, path))


def run_newest_routes(spark: SparkSession, path: str) -> DataFrame:
    return newest_routes(load_tables(spark, path))


def run_popular_routes_all(spark: SparkSession, path: str) -> DataFrame:
    return popular_routes_all(load_tables(spark, path))


def run_popular_routes_booked(spark: SparkSession, path: str) -> DataFrame:
    return popular_routes_booked(load_tables(spark, path))


def run_upcoming_departures(spark: SparkSession, path: str) -> DataFrame:
    return upcoming_departures(load_tables(spark, path))


def run_recent_tickets(spark: SparkSession, path: str) -> DataFrame:
    return recent_tickets(load_tables(spark, path))


# --- reference SQL over the raw exports (as_of 2025-06-15) ---------------------------

LIST_BUSES_SQL = "SELECT bus_id, bus_name, bus_type FROM buses"
LIST_ROUTES_SQL = "SELECT route_id, source, destination, detail FROM routes"
DISTINCT_PLACES_SQL = "SELECT DISTINCT source AS place FROM routes"

NEWEST_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY route_id DESC) AS INTEGER) AS rank, route_id, source,
  destination, detail
FROM routes ORDER BY route_id DESC LIMIT 6
"""

_ROUTE_COUNTS = """
rc AS (SELECT s.route_id, count(DISTINCT tk.ticket_id) AS ticket_count
       FROM tickets tk JOIN schedules s ON s.schedule_id = tk.schedule_id GROUP BY s.route_id)"""

POPULAR_ROUTES_ALL_SQL = f"""
WITH {_ROUTE_COUNTS},
c AS (SELECT r.*, COALESCE(rc.ticket_count, 0) AS ticket_count
      FROM routes r LEFT JOIN rc ON rc.route_id = r.route_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ticket_count DESC, route_id) AS INTEGER) AS rank,
    route_id, source, destination, detail, ticket_count FROM c)
WHERE rank <= 6
"""

POPULAR_ROUTES_BOOKED_SQL = f"""
WITH {_ROUTE_COUNTS},
c AS (SELECT r.route_id, r.source, r.destination, rc.ticket_count
      FROM routes r JOIN rc ON rc.route_id = r.route_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ticket_count DESC, route_id) AS INTEGER) AS rank,
    route_id, source, destination, ticket_count FROM c)
WHERE rank <= 5
"""

UPCOMING_DEPARTURES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY s.date_travel, s.departure_time, s.schedule_id) AS INTEGER)
    AS rank, s.schedule_id, s.date_travel, s.departure_time, r.source, r.destination,
    b.bus_name, b.bus_type, e.first_name, e.last_name
  FROM schedules s JOIN routes r ON r.route_id = s.route_id JOIN buses b ON b.bus_id = s.bus_id
  JOIN employees e ON e.employee_id = s.employee_id
  WHERE s.date_travel >= DATE '2025-06-15')
WHERE rank <= 5
"""

RECENT_TICKETS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY tk.booking_date DESC NULLS LAST, tk.ticket_id) AS INTEGER)
    AS rank, tk.ticket_id, u.first_name, u.last_name, tk.status, tk.booking_date, s.date_travel,
    s.price, r.source, r.destination, b.bus_name
  FROM (SELECT DISTINCT * FROM tickets) tk JOIN users u ON u.user_id = tk.user_id
  JOIN schedules s ON s.schedule_id = tk.schedule_id JOIN routes r ON r.route_id = s.route_id
  JOIN buses b ON b.bus_id = s.bus_id)
WHERE rank <= 5
"""
