"""Per-row derived fields applied to whole tables: durations, flags, display texts,
status captions, typed form posts, the cancellation cut-off and the offered actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions import expressions as X
from seatwise.operators.common import DEFAULT_AS_OF, tickets_on_schedules
from seatwise.sources.tables import Tables, load_log, load_tables


def travel_duration(t: Tables) -> DataFrame:
    """Signed and overnight-wrapped travel time of every schedule."""
    d = X.travel_duration()
    return t.schedules.select(
        "schedule_id", d.alias("duration_seconds"), X.clock_text(d).alias("duration_text"),
        X.travel_duration(wrap_overnight=True).alias("wrapped_seconds"))


def travel_flags(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per distinct ticket with a schedule: is_today, is_upcoming, is_completed."""
    tk = tickets_on_schedules(t, ["status"], t.schedules, ["date_travel"])
    flags = X.travel_flags("date_travel", "status", as_of)
    return tk.select("ticket_id", *[c.alias(n) for n, c in flags.items()])


def display_fields(t: Tables) -> DataFrame:
    """Display texts of every ticket whose user, schedule, route and bus exist."""
    tk = tickets_on_schedules(t, ["user_id", "booking_date", "ticket_date"], t.schedules,
                              ["date_travel", "departure_time", "price", "route_id", "bus_id"])
    j = (
        tk.join(t.users.select("user_id", "first_name", "last_name"), "user_id")
        .join(t.routes.select("route_id", "source", "destination", "detail"), "route_id")
        .join(t.buses.select("bus_id", "bus_name", "bus_type"), "bus_id")
    )
    labels = X.display_labels()
    return j.select(
        "ticket_id",
        X.format_date("date_travel").alias("travel_date_text"),
        X.format_time("departure_time").alias("departure_text"),
        X.format_amount("price", 2).alias("price_text"),
        labels["route_label"].alias("route_label"),
        labels["bus_label"].alias("bus_label"),
        labels["passenger_name"].alias("passenger_name"),
        F.coalesce(X.format_date("booking_date"), F.lit("-")).alias("booking_date_text"),
        F.coalesce(X.format_date("ticket_date"), F.lit("-")).alias("ticket_date_text"),
        X.or_default("detail", X.DEFAULT_ROUTE_DETAIL).alias("detail_text"),
    )


def status_label(t: Tables) -> DataFrame:
    """Every stored status with its staff and passenger captions and ticket count."""
    counts = t.distinct_tickets("status").groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "status", X.status_label("status", "staff").alias("staff_label"),
        X.status_label("status", "passenger").alias("passenger_label"), "n")


def coerce_schedule_fields(changes: DataFrame) -> DataFrame:
    """Type raw schedule form posts: numeric prefixes, strict dates and clock times."""
    return changes.select(
        "seq",
        X.int_prefix("schedule_id").alias("schedule_id"),
        X.int_prefix("bus_id").alias("bus_id"),
        X.int_prefix("route_id").alias("route_id"),
        X.strict_date("date_travel").alias("date_travel"),
        X.clock_seconds("departure_time").alias("departure_time"),
        X.clock_seconds("arrival_time").alias("arrival_time"),
        X.decimal_prefix("price", 2, 12).alias("price"),
    )


def cancel_blocked(t: Tables, commands: DataFrame) -> DataFrame:
    """For each distinct cancel request on a known ticket with a known schedule, whether
    the 24-hour cut-off blocks it. Ownership and status are not checked here."""
    req = commands.where(F.col("op") == "cancel").select("seq", "ticket_id", "ts").distinct()
    tk = t.tickets.select("ticket_id", "schedule_id").distinct()
    sch = t.schedules.select("schedule_id", "date_travel")
    j = req.join(tk, "ticket_id").join(sch, "schedule_id")
    return j.select("seq", "ticket_id", X.cancel_blocked("date_travel", "ts").alias("blocked"))


def allowed_actions(t: Tables) -> DataFrame:
    """Per distinct ticket, the status changes offered to staff and to its passenger."""
    return t.distinct_tickets("status").select(
        "ticket_id", X.allowed_actions("status", "staff").alias("staff_actions"),
        X.allowed_actions("status", "passenger").alias("passenger_actions"))


# --- runners ------------------------------------------------------------------------

def run_travel_duration(spark: SparkSession, path: str) -> DataFrame:
    return travel_duration(load_tables(spark, path))


def run_travel_flags(spark: SparkSession, path: str) -> DataFrame:
    return travel_flags(load_tables(spark, path))


def run_display_fields(spark: SparkSession, path: str) -> DataFrame:
    return display_fields(load_tables(spark, path))


def run_status_label(spark: SparkSession, path: str) -> DataFrame:
    return status_label(load_tables(spark, path))


def run_coerce_schedule_fields(spark: SparkSession, path: str) -> DataFrame:
    return coerce_schedule_fields(load_log(spark, path, "schedule_changes"))


def run_cancel_blocked(spark: SparkSession, path: str) -> DataFrame:
    return cancel_blocked(load_tables(spark, path), load_log(spark, path, "ticket_commands"))


def run_allowed_actions(spark: SparkSession, path: str) -> DataFrame:
    return allowed_actions(load_tables(spark, path))


# --- reference SQL over the raw exports (as_of 2025-06-15) ---------------------------

TRAVEL_DURATION_SQL = """
SELECT schedule_id, arrival_time - departure_time AS duration_seconds,
  (CASE WHEN arrival_time < departure_time THEN '-' ELSE '' END)
  || lpad(CAST(abs(arrival_time - departure_time) // 3600 AS VARCHAR), 2, '0') || ':'
  || lpad(CAST(abs(arrival_time - departure_time) % 3600 // 60 AS VARCHAR), 2, '0') || ':'
  || lpad(CAST(abs(arrival_time - departure_time) % 60 AS VARCHAR), 2, '0') AS duration_text,
  CAST(((arrival_time - departure_time) % 86400 + 86400) % 86400 AS INTEGER) AS wrapped_seconds
FROM schedules
"""

TRAVEL_FLAGS_SQL = """
SELECT DISTINCT tk.ticket_id, s.date_travel = DATE '2025-06-15' AS is_today,
  s.date_travel >= DATE '2025-06-15' AS is_upcoming,
  (tk.status IN ('confirmed', 'issued') AND s.date_travel < DATE '2025-06-15') AS is_completed
FROM tickets tk JOIN schedules s ON s.schedule_id = tk.schedule_id
"""

DISPLAY_FIELDS_SQL = """
SELECT tk.ticket_id, strftime(s.date_travel, '%d/%m/%Y') AS travel_date_text,
  lpad(CAST(s.departure_time // 3600 AS VARCHAR), 2, '0') || ':'
    || lpad(CAST(s.departure_time % 3600 // 60 AS VARCHAR), 2, '0') AS departure_text,
  format('{:,.2f}', s.price) AS price_text,
  r.source || ' - ' || r.destination AS route_label,
  b.bus_name || ' (' || b.bus_type || ')' AS bus_label,
  u.first_name || ' ' || u.last_name AS passenger_name,
  COALESCE(strftime(tk.booking_date, '%d/%m/%Y'), '-') AS booking_date_text,
  COALESCE(strftime(tk.ticket_date, '%d/%m/%Y'), '-') AS ticket_date_text,
  CASE WHEN r.detail IS NULL OR r.detail IN ('', '0') THEN 'เดินทางสะดวก รวดเร็ว ปลอดภัย'
       ELSE r.detail END AS detail_text
FROM (SELECT DISTINCT * FROM tickets) tk JOIN users u ON u.user_id = tk.user_id
JOIN schedules s ON s.schedule_id = tk.schedule_id JOIN routes r ON r.route_id = s.route_id
JOIN buses b ON b.bus_id = s.bus_id
"""

STATUS_LABEL_SQL = """
SELECT status,
  CASE status WHEN 'pending' THEN 'รอการยืนยัน' WHEN 'confirmed' THEN 'ยืนยันแล้ว'
    WHEN 'cancelled' THEN 'ยกเลิกแล้ว' ELSE 'ออกตั๋วแล้ว' END AS staff_label,
  CASE status WHEN 'confirmed' THEN 'ยืนยันแล้ว' WHEN 'pending' THEN 'รอการยืนยัน'
    WHEN 'issued' THEN 'ออกตั๋วแล้ว' ELSE 'ยกเลิก' END AS passenger_label,
  count(DISTINCT ticket_id) AS n
FROM tickets GROUP BY status
"""

CANCEL_BLOCKED_SQL = """
WITH req AS (SELECT DISTINCT seq, ticket_id, ts FROM ticket_commands WHERE op = 'cancel'),
tk AS (SELECT DISTINCT ticket_id, schedule_id FROM tickets)
SELECT req.seq, req.ticket_id,
  (req.ts < CAST(s.date_travel AS TIMESTAMP)
   AND CAST(s.date_travel AS TIMESTAMP) < req.ts + INTERVAL 24 HOURS) AS blocked
FROM req JOIN tk ON tk.ticket_id = req.ticket_id JOIN schedules s ON s.schedule_id = tk.schedule_id
"""

ALLOWED_ACTIONS_SQL = """
SELECT DISTINCT ticket_id,
  CASE WHEN status = 'pending' THEN ['confirmed', 'cancelled', 'delete']
       WHEN status = 'confirmed' THEN ['issued', 'cancelled', 'delete']
       ELSE ['delete'] END AS staff_actions,
  CASE WHEN status = 'pending' THEN ['cancelled'] ELSE []::VARCHAR[] END AS passenger_actions
FROM tickets
"""

_INT = r"COALESCE(TRY_CAST(NULLIF(regexp_extract({c}, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0)"
_TIME = r"([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?"


def _int_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE {_INT.format(c=c)} END AS {c}"


def _time_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_TIME}') THEN CAST("
        f"CAST(regexp_extract({c}, '{_TIME}', 1) AS INTEGER) * 3600"
        f" + CAST(regexp_extract({c}, '{_TIME}', 2) AS INTEGER) * 60"
        f" + COALESCE(TRY_CAST(NULLIF(regexp_extract({c}, '{_TIME}', 4), '') AS INTEGER), 0)"
        f" AS INTEGER) END AS {c}"
    )


COERCE_SCHEDULE_FIELDS_SQL = f"""
SELECT seq, {_int_sql('schedule_id')}, {_int_sql('bus_id')}, {_int_sql('route_id')},
  CASE WHEN regexp_full_match(date_travel, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN TRY_CAST(date_travel AS DATE) END AS date_travel,
  {_time_sql('departure_time')}, {_time_sql('arrival_time')},
  CASE WHEN price IS NULL THEN NULL ELSE COALESCE(TRY_CAST(round(TRY_CAST(NULLIF(regexp_extract(
    price, '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+))', 1), '') AS DECIMAL(38,10)), 2)
    AS DECIMAL(12,2)), 0) END AS price
FROM schedule_changes
"""
