"""Planning the timetable: how buses rotate between trips, and how coming departures sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.expressions import SECONDS_PER_DAY, as_date, folded_place, is_active
from seatwise.operators.common import DEFAULT_AS_OF, tickets_on_schedules
from seatwise.sources.tables import Tables, load_tables


def trip_times(schedules: DataFrame) -> DataFrame:
    """``schedules`` with each trip's ``start`` and ``end`` in seconds since 1970. A trip
    that arrives earlier in the day than it leaves arrives on the next day."""
    day = F.unix_date("date_travel").cast("bigint") * SECONDS_PER_DAY
    over_midnight = F.when(F.col("arrival_time") < F.col("departure_time"), SECONDS_PER_DAY).otherwise(0)
    return schedules.withColumn("start", day + F.col("departure_time")).withColumn(
        "end", day + F.col("arrival_time") + over_midnight)


def bus_rotation(t: Tables) -> DataFrame:
    """Every trip with the same bus's trip before it, the time between them, whether the
    bus had to drive empty in between, and how many of the bus's other trips overlap it.

    Overlaps are counted without comparing trips: of all trips that start before this one
    ends, those that ended by its start don't overlap. Both counts are running totals
    over the bus's starts and ends in order of time."""
    places = t.routes.select("route_id", folded_place("source").alias("from"), folded_place("destination").alias("to"))
    trips = trip_times(t.schedules).select("schedule_id", "bus_id", "route_id", "start", "end")
    trips = trips.join(places, "route_id", "left")
    in_order = Window.partitionBy("bus_id").orderBy("start", "schedule_id")
    previous = F.lag(F.struct("schedule_id", "end", "to")).over(in_order)
    trips = trips.withColumn("previous", previous)

    moment = F.explode(F.array(F.struct(F.col("start").alias("time"), F.lit(True).alias("starts")),
                               F.struct(F.col("end").alias("time"), F.lit(False).alias("starts"))))
    by_time = Window.partitionBy("bus_id").orderBy("time")
    earlier = by_time.rangeBetween(Window.unboundedPreceding, -1)
    by_now = by_time.rangeBetween(Window.unboundedPreceding, 0)
    now = by_time.rangeBetween(0, 0)
    at_once = F.col("start") == F.col("end")
    moments = trips.select("*", moment.alias("m")).select("*", "m.*")
    # a trip of no length at the same moment has ended, but has not started before it either
    counted = F.when(F.col("starts"), F.when(at_once, F.count_if(F.col("starts") & at_once).over(now)).otherwise(0)
                     - F.count_if(~F.col("starts")).over(by_now)).otherwise(F.count_if("starts").over(earlier))
    itself = F.when(at_once, 0).otherwise(1)
    return (moments.withColumn("counted", counted)
            .groupBy("bus_id", "schedule_id", "start", "end", "from", "previous")
            .agg(F.sum("counted").alias("counted"))
            .select("schedule_id", "bus_id", F.col("previous.schedule_id").alias("previous_schedule_id"),
                    (F.col("start") - F.col("previous.end")).alias("turnaround_seconds"),
                    (F.col("previous.to") != F.col("from")).alias("empty_run"),
                    (F.col("counted") - itself).cast("bigint").alias("overlaps")))


def fleet_peak_demand(t: Tables) -> DataFrame:
    """Per day and bus type, the most trips under way at once, the first second at which
    they were, and the buses owned.

    A trip is under way from its start until just before its end, one without length for a
    second. Trips over midnight are cut there. Starts and ends are counted per second
    before they are put in order, so a day has few rows however many trips it has."""
    types = t.buses.select("bus_id", folded_place("bus_type").alias("bus_type"))
    trips = trip_times(t.schedules).select("bus_id", "date_travel", F.col("departure_time").alias("from"),
                                           (F.col("end") - F.col("start") + F.col("departure_time")).alias("to"))
    trips = trips.withColumn("to", F.greatest("to", F.col("from") + 1)).join(types, "bus_id")
    midnight = F.lit(SECONDS_PER_DAY).cast("bigint")
    parts = F.explode(F.array(
        F.struct(F.col("date_travel").alias("day"), F.col("from").cast("bigint").alias("from"), F.least("to", midnight).alias("to")),
        F.struct(F.date_add("date_travel", 1).alias("day"), F.lit(0).cast("bigint").alias("from"), (F.col("to") - midnight).alias("to"))))
    moments = F.explode(F.array(F.struct(F.col("part.from").alias("second"), F.lit(1).alias("change")),
                                F.struct(F.col("part.to").alias("second"), F.lit(-1).alias("change"))))
    changes = (trips.select("bus_type", parts.alias("part")).where("part.to > part.from")
               .select("bus_type", "part.day", moments.alias("m"))
               .groupBy("day", "bus_type", "m.second").agg(F.sum("m.change").alias("change")))
    so_far = Window.partitionBy("day", "bus_type").orderBy("second")
    peak = F.max(F.struct("trips", (-F.col("second")).alias("before")))
    owned = types.groupBy("bus_type").agg(F.count(F.lit(1)).alias("owned"))
    return (changes.withColumn("trips", F.sum("change").over(so_far)).groupBy("day", "bus_type").agg(peak.alias("peak"))
            .join(owned, "bus_type")
            .select("day", "bus_type", F.col("peak.trips").alias("peak_trips"),
                    (-F.col("peak.before")).cast("int").alias("peak_time"), "owned"))


def booking_pace(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every coming departure with its bookings so far, next to what its route's earlier
    departures had sold on average as many days before travel.

    The earlier bookings of a route are counted per number of days before travel and
    summed from the earliest booking on, so each question is one point of a short curve."""
    today = F.to_date(F.lit(as_of).cast("timestamp_ntz"))
    counted = t.with_(tickets=t.tickets.where(is_active("status") & F.col("booking_date").isNotNull()))
    coming = t.schedules.where(F.col("date_travel") >= today)
    earlier = t.schedules.where(F.col("date_travel") < today)

    sold = (tickets_on_schedules(counted.with_(tickets=counted.tickets.where(F.col("booking_date") <= today)), [], coming, [])
            .groupBy("schedule_id").agg(F.count(F.lit(1)).alias("sold")))
    asked = coming.select("schedule_id", "route_id", F.date_diff("date_travel", today).alias("days_left"))
    curve = (tickets_on_schedules(counted, ["booking_date"], earlier, ["route_id", "date_travel"])
             .groupBy("route_id", F.date_diff("date_travel", "booking_date").alias("days_left"))
             .agg(F.count(F.lit(1)).alias("n"), F.lit(False).alias("asked")))
    points = curve.unionByName(asked.groupBy("route_id", "days_left").agg(
        F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("asked")))
    from_first = Window.partitionBy("route_id").orderBy(F.desc("days_left"))  # equal days count together
    reached = points.withColumn("reached", F.sum("n").over(from_first)).where("asked").drop("n", "asked")
    departures = earlier.groupBy("route_id").agg(F.count(F.lit(1)).alias("departures"))
    usual = F.col("reached") / F.col("departures")
    return (asked.join(sold, "schedule_id", "left").join(reached, ["route_id", "days_left"], "left")
            .join(departures, "route_id", "left")
            .select("schedule_id", "route_id", "days_left", F.coalesce("sold", F.lit(0).cast("bigint")).alias("sold"),
                    usual.alias("usual_sold"),
                    F.when(usual > 0, F.coalesce("sold", F.lit(0)) / usual).alias("pace")))


# --- runners ------------------------------------------------------------------------

def run_bus_rotation(spark: SparkSession, path: str) -> DataFrame:
    return bus_rotation(load_tables(spark, path))


def run_fleet_peak_demand(spark: SparkSession, path: str) -> DataFrame:
    return fleet_peak_demand(load_tables(spark, path))


def run_booking_pace(spark: SparkSession, path: str) -> DataFrame:
    return booking_pace(load_tables(spark, path))


# --- reference SQL over the raw exports ------------------------------------------------

BUS_ROTATION_SQL = """
WITH s AS (
  SELECT *, epoch(date_travel)::BIGINT + departure_time AS b,
    epoch(date_travel)::BIGINT + arrival_time + CASE WHEN arrival_time < departure_time THEN 86400 ELSE 0 END AS e
  FROM schedules),
p AS (SELECT *, lag(schedule_id) OVER w AS prev, lag(e) OVER w AS prev_end, lag(route_id) OVER w AS prev_route
  FROM s WINDOW w AS (PARTITION BY bus_id ORDER BY b, schedule_id))
SELECT p.schedule_id, p.bus_id, p.prev AS previous_schedule_id, p.b - p.prev_end AS turnaround_seconds,
  lower(trim(q.destination)) <> lower(trim(r.source)) AS empty_run,
  (SELECT count(*) FROM s o WHERE o.bus_id = p.bus_id AND o.schedule_id <> p.schedule_id
     AND o.b < p.e AND o.e > p.b) AS overlaps
FROM p LEFT JOIN routes r ON r.route_id = p.route_id LEFT JOIN routes q ON q.route_id = p.prev_route
"""

FLEET_PEAK_DEMAND_SQL = """
WITH b AS (SELECT bus_id, lower(trim(bus_type)) AS bus_type FROM buses),
trip AS (
  SELECT bus_type, date_travel AS day, departure_time AS b,
    greatest(arrival_time + CASE WHEN arrival_time < departure_time THEN 86400 ELSE 0 END, departure_time + 1) AS e
  FROM schedules JOIN b USING (bus_id)),
part AS (SELECT bus_type, day, b, least(e, 86400) AS e FROM trip
         UNION ALL SELECT bus_type, CAST(day + INTERVAL 1 DAY AS DATE), 0, e - 86400 FROM trip WHERE e > 86400),
n AS (SELECT p.day, p.bus_type, p.b,
        (SELECT count(*) FROM part o WHERE o.day = p.day AND o.bus_type = p.bus_type AND o.b <= p.b AND o.e > p.b) AS trips
      FROM (SELECT DISTINCT day, bus_type, b FROM part) p),
r AS (SELECT *, row_number() OVER (PARTITION BY day, bus_type ORDER BY trips DESC, b) AS r FROM n)
SELECT day, bus_type, trips AS peak_trips, CAST(b AS INTEGER) AS peak_time,
  (SELECT count(*) FROM b WHERE b.bus_type = r.bus_type) AS owned
FROM r WHERE r = 1
"""

BOOKING_PACE_SQL = """
WITH tk AS (SELECT DISTINCT * FROM tickets WHERE status IS DISTINCT FROM 'cancelled' AND booking_date IS NOT NULL),
d AS (SELECT schedule_id, route_id, date_travel - DATE '2025-06-15' AS days_left FROM schedules
      WHERE date_travel >= DATE '2025-06-15'),
past AS (SELECT * FROM schedules WHERE date_travel < DATE '2025-06-15'),
n AS (SELECT route_id, count(*) AS departures FROM past GROUP BY 1),
lead AS (SELECT route_id, date_travel - booking_date AS days, count(*) AS n FROM past JOIN tk USING (schedule_id) GROUP BY 1, 2),
u AS (SELECT k.route_id, k.days_left, COALESCE(sum(lead.n), 0) / max(n.departures) AS usual_sold
      FROM (SELECT DISTINCT route_id, days_left FROM d) k JOIN n USING (route_id)
      LEFT JOIN lead ON lead.route_id = k.route_id AND lead.days >= k.days_left GROUP BY 1, 2),
s AS (SELECT schedule_id, count(*) AS sold FROM tk WHERE booking_date <= DATE '2025-06-15' GROUP BY 1)
SELECT d.schedule_id, d.route_id, CAST(d.days_left AS INTEGER) AS days_left, COALESCE(s.sold, 0) AS sold, u.usual_sold,
  CASE WHEN u.usual_sold > 0 THEN COALESCE(s.sold, 0) / u.usual_sold END AS pace
FROM d LEFT JOIN s USING (schedule_id) LEFT JOIN u ON u.route_id = d.route_id AND u.days_left = d.days_left
"""
