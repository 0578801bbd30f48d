"""Staff reports and dashboard figures.

Revenue is always the schedule's *current* fare summed over paid tickets (tickets hold
no price). Reports over a booking window filter on ``booking_date``; the per-entity
performance reports filter schedules on ``date_travel`` and keep idle entities with
zeros. Repeated ticket rows count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.expressions import as_date, is_paid, month_bounds
from seatwise.operators.common import (
    DEFAULT_AS_OF, DEFAULT_DAY, DEFAULT_END, DEFAULT_START, paid_revenue, within,
    status_count_columns, tickets_on_schedules, zero_if_null,
)
from seatwise.sources.tables import Tables, load_tables

DEC = "decimal(20,2)"


# --- booking-date reports -----------------------------------------------------------

def booked_in_window(t: Tables, start, end) -> DataFrame:
    """Distinct tickets booked in the window whose schedule exists, with the fare."""
    tk = within(t.tickets, "booking_date", start, end)
    return tickets_on_schedules(t.with_(tickets=tk), ["status", "booking_date"], t.schedules,
                                ["price"])


def booking_summary(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row: total bookings, the four status counts and paid revenue in the window.

    Over no ticket the total is 0 and the other five columns are NULL; with tickets but
    none paid, revenue is 0.
    """
    b = booked_in_window(t, start, end)
    n = F.count(F.lit(1))
    counts = status_count_columns(suffix="_bookings", count_if=False)
    rev = F.sum(F.when(is_paid("status"), F.col("price")).otherwise(F.lit(0).cast("decimal(10,2)")))
    return b.agg(
        n.alias("total_bookings"), *counts, rev.cast(DEC).alias("total_revenue")
    )


def daily_bookings(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Tickets booked and paid revenue per booking date in the window; idle days absent."""
    b = booked_in_window(t, start, end)
    return (
        b.groupBy(F.col("booking_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("total_bookings"),
             zero_if_null(paid_revenue()).cast(DEC).alias("revenue"))
    )


def monthly_revenue_history(t: Tables) -> DataFrame:
    """Paid tickets and paid revenue for every booking month holding a paid ticket."""
    tk = t.tickets.where(F.col("booking_date").isNotNull() & is_paid("status"))
    b = tickets_on_schedules(t.with_(tickets=tk), ["booking_date"], t.schedules, ["price"])
    return (
        b.groupBy(F.trunc("booking_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("paid_tickets"), F.sum("price").cast(DEC).alias("revenue"))
    )


def user_monthly_spend(t: Tables) -> DataFrame:
    """Per passenger and booking month: tickets, paid tickets and amount paid."""
    tk = t.tickets.where(F.col("booking_date").isNotNull())
    b = tickets_on_schedules(t.with_(tickets=tk), ["user_id", "status", "booking_date"],
                             t.schedules, ["price"])
    return (
        b.groupBy("user_id", F.trunc("booking_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("tickets"),
             F.count_if(is_paid("status")).alias("paid_tickets"),
             zero_if_null(paid_revenue()).cast(DEC).alias("amount"))
    )


def total_revenue(t: Tables) -> DataFrame:
    """All-time paid revenue at current fares; 0 when none."""
    tk = t.tickets.where(is_paid("status"))
    b = tickets_on_schedules(t.with_(tickets=tk), [], t.schedules, ["price"])
    return b.agg(zero_if_null(F.sum("price")).cast(DEC).alias("revenue"))


def month_revenue(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Paid revenue of tickets booked in the calendar month of ``as_of``."""
    first, last = month_bounds(as_date(as_of))
    tk = within(t.tickets, "booking_date", first, last).where(is_paid("status"))
    b = tickets_on_schedules(t.with_(tickets=tk), [], t.schedules, ["price"])
    return b.agg(zero_if_null(F.sum("price")).cast(DEC).alias("revenue"))


# --- travel-date reports per entity --------------------------------------------------

def _schedule_measures(t: Tables, key: str, start, end) -> DataFrame:
    """Per ``key`` of the schedules travelling in the window: schedules, bookings,
    paid bookings and paid revenue."""
    sch = within(t.schedules, "date_travel", start, end).select(
        "schedule_id", key, "price")
    n_sched = sch.groupBy(key).agg(F.count(F.lit(1)).alias("total_schedules"))
    tk = tickets_on_schedules(t, ["status"], sch, [key, "price"])
    per_key = tk.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.count_if(is_paid("status")).alias("confirmed_bookings"),
        paid_revenue().alias("revenue"),
    )
    return n_sched.join(per_key, key, "left")


def _entity_report(entities: DataFrame, key: str, cols: list[str], measures: DataFrame) -> DataFrame:
    m = F.col
    return entities.select(key, *cols).join(measures, key, "left").select(
        key, *cols,
        F.coalesce(m("total_schedules"), F.lit(0).cast("bigint")).alias("total_schedules"),
        F.coalesce(m("total_bookings"), F.lit(0).cast("bigint")).alias("total_bookings"),
        F.coalesce(m("confirmed_bookings"), F.lit(0).cast("bigint")).alias("confirmed_bookings"),
        zero_if_null(m("revenue")).cast(DEC).alias("revenue"),
    )


def route_performance(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every route with schedules, bookings, paid bookings and revenue of its trips
    travelling in the window. Routes sharing place names stay separate."""
    return _entity_report(t.routes, "route_id", ["source", "destination"],
                          _schedule_measures(t, "route_id", start, end))


def bus_utilization(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The same measures for every bus. No occupancy ratio."""
    return _entity_report(t.buses, "bus_id", ["bus_name", "bus_type"],
                          _schedule_measures(t, "bus_id", start, end))


def employee_performance(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The same measures for every employee, through the schedule's creator."""
    return _entity_report(t.employees, "employee_id", ["first_name", "last_name"],
                          _schedule_measures(t, "employee_id", start, end))


# --- dashboard figures -------------------------------------------------------------

def entity_counts(t: Tables) -> DataFrame:
    """(entity, n): distinct rows of buses, routes, schedules, users and tickets."""
    parts = [
        ("buses", t.buses, "bus_id"), ("routes", t.routes, "route_id"),
        ("schedules", t.schedules, "schedule_id"), ("users", t.users, "user_id"),
        ("tickets", t.tickets, "ticket_id"),
    ]
    out = None
    for name, df, key in parts:
        one = df.agg(F.count_distinct(key).alias("n")).select(F.lit(name).alias("entity"), "n")
        out = one if out is None else out.unionByName(one)
    return out


def status_counts(t: Tables) -> DataFrame:
    """One row of the four exact-status counts, 0 when none."""
    return t.distinct_tickets("status").agg(*status_count_columns())


def day_counts(t: Tables, day=DEFAULT_DAY) -> DataFrame:
    """Departures on ``day`` and the distinct tickets on them, any status."""
    sch = within(t.schedules, "date_travel", day, day).select("schedule_id")
    n_sched = sch.agg(F.count(F.lit(1)).alias("today_schedules"))
    n_tk = tickets_on_schedules(t, [], sch, []).agg(F.count(F.lit(1)))
    return n_sched.select("today_schedules", n_tk.scalar().alias("today_tickets"))


def daily_activity_all_days(t: Tables) -> DataFrame:
    """For every travel date with a schedule: its departures and their tickets."""
    sch = t.schedules.select("schedule_id", "date_travel")
    per_day = sch.groupBy("date_travel").agg(F.count(F.lit(1)).alias("schedules"))
    tk = tickets_on_schedules(t, [], sch, ["date_travel"]).groupBy("date_travel").agg(
        F.count(F.lit(1)).alias("tickets"))
    return per_day.join(tk, "date_travel", "left").select(
        "date_travel", "schedules", F.coalesce("tickets", F.lit(0).cast("bigint")).alias("tickets"))


def staff_dashboard(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row of headline figures for the staff home page.

    The ticket measures come from a single pass over the distinct tickets joined to
    their schedules; the entity totals are one aggregate per table.
    """
    today = as_date(as_of)
    first, last = month_bounds(today)
    counts = {
        "total_buses": t.buses.agg(F.count_distinct("bus_id")),
        "total_routes": t.routes.agg(F.count_distinct("route_id")),
        "total_schedules": t.schedules.agg(F.count_distinct("schedule_id")),
        "total_users": t.users.agg(F.count_distinct("user_id")),
    }
    tk = t.distinct_tickets("schedule_id", "status", "booking_date")
    sch = t.schedules.select("schedule_id", "price", "date_travel")
    # left join keeps tickets whose schedule is missing in the status counts
    j = tk.join(sch, "schedule_id", "left")
    paid_existing = is_paid("status") & F.col("price").isNotNull()
    in_month = (F.col("booking_date") >= first) & (F.col("booking_date") <= last)
    ticket_figs = j.agg(
        F.count(F.lit(1)).alias("total_tickets"),
        *status_count_columns(suffix=""),
        zero_if_null(F.sum(F.when(paid_existing, F.col("price")))).cast(DEC).alias("total_revenue"),
        zero_if_null(F.sum(F.when(paid_existing & in_month, F.col("price")))).cast(DEC)
        .alias("month_revenue"),
        F.count_if(F.col("date_travel") == today).alias("today_tickets"),
    )
    today_sched = t.schedules.where(F.col("date_travel") == today).agg(F.count(F.lit(1)))
    # the one-row figures of the other tables enter as scalar subqueries
    return ticket_figs.select(
        *[df.scalar().alias(name) for name, df in counts.items()],
        "total_tickets", "pending", "confirmed", "issued", "cancelled", "total_revenue",
        "month_revenue", today_sched.scalar().alias("today_schedules"), "today_tickets",
    )


# --- runners over a folder of exports ------------------------------------------------

def run_booking_summary(spark: SparkSession, path: str) -> DataFrame:
    return booking_summary(load_tables(spark, path))


def run_daily_bookings(spark: SparkSession, path: str) -> DataFrame:
    return daily_bookings(load_tables(spark, path))


def run_route_performance(spark: SparkSession, path: str) -> DataFrame:
    return route_performance(load_tables(spark, path))


def run_bus_utilization(spark: SparkSession, path: str) -> DataFrame:
    return bus_utilization(load_tables(spark, path))


def run_employee_performance(spark: SparkSession, path: str) -> DataFrame:
    return employee_performance(load_tables(spark, path))


def run_monthly_revenue_history(spark: SparkSession, path: str) -> DataFrame:
    return monthly_revenue_history(load_tables(spark, path))


def run_user_monthly_spend(spark: SparkSession, path: str) -> DataFrame:
    return user_monthly_spend(load_tables(spark, path))


def run_total_revenue(spark: SparkSession, path: str) -> DataFrame:
    return total_revenue(load_tables(spark, path))


def run_month_revenue(spark: SparkSession, path: str) -> DataFrame:
    return month_revenue(load_tables(spark, path))


def run_entity_counts(spark: SparkSession, path: str) -> DataFrame:
    return entity_counts(load_tables(spark, path))


def run_status_counts(spark: SparkSession, path: str) -> DataFrame:
    return status_counts(load_tables(spark, path))


def run_day_counts(spark: SparkSession, path: str) -> DataFrame:
    return day_counts(load_tables(spark, path))


def run_daily_activity_all_days(spark: SparkSession, path: str) -> DataFrame:
    return daily_activity_all_days(load_tables(spark, path))


def run_staff_dashboard(spark: SparkSession, path: str) -> DataFrame:
    return staff_dashboard(load_tables(spark, path))


# --- the same reports in plain join-then-group SQL, over the raw exports ------------
# Default parameters: window 2025-06-01 to 2025-06-30, as_of 2025-06-15 12:00:00.

_PAID = "status IN ('confirmed', 'issued')"

BOOKING_SUMMARY_SQL = f"""
WITH tk AS (SELECT DISTINCT * FROM tickets),
b AS (
  SELECT tk.status, s.price FROM tk JOIN schedules s ON s.schedule_id = tk.schedule_id
  WHERE tk.booking_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30')
SELECT count(*) AS total_bookings,
  SUM(CASE WHEN status = 'pending' THEN 1 ELSE 0 END) AS pending_bookings,
  SUM(CASE WHEN status = 'confirmed' THEN 1 ELSE 0 END) AS confirmed_bookings,
  SUM(CASE WHEN status = 'issued' THEN 1 ELSE 0 END) AS issued_bookings,
  SUM(CASE WHEN status = 'cancelled' THEN 1 ELSE 0 END) AS cancelled_bookings,
  SUM(CASE WHEN {_PAID} THEN price ELSE 0 END) AS total_revenue
FROM b
"""

DAILY_BOOKINGS_SQL = f"""
WITH tk AS (SELECT DISTINCT * FROM tickets)
SELECT tk.booking_date AS date, count(*) AS total_bookings,
  COALESCE(SUM(CASE WHEN tk.{_PAID} THEN s.price END), 0) AS revenue
FROM tk JOIN schedules s ON s.schedule_id = tk.schedule_id
WHERE tk.booking_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
GROUP BY tk.booking_date
"""


def _performance_sql(entity: str, key: str, cols: str) -> str:
    return f"""
WITH tk AS (SELECT DISTINCT * FROM tickets),
s AS (SELECT * FROM schedules WHERE date_travel BETWEEN DATE '2025-06-01' AND DATE '2025-06-30')
SELECT e.{key}, {cols},
  count(DISTINCT s.schedule_id) AS total_schedules,
  count(DISTINCT tk.ticket_id) AS total_bookings,
  count(DISTINCT CASE WHEN tk.{_PAID} THEN tk.ticket_id END) AS confirmed_bookings,
  COALESCE(SUM(CASE WHEN tk.{_PAID} THEN s.price END), 0) AS revenue
FROM {entity} e
LEFT JOIN s ON s.{key} = e.{key}
LEFT JOIN tk ON tk.schedule_id = s.schedule_id
GROUP BY ALL
"""


ROUTE_PERFORMANCE_SQL = _performance_sql("routes", "route_id", "e.source, e.destination")
BUS_UTILIZATION_SQL = _performance_sql("buses", "bus_id", "e.bus_name, e.bus_type")
EMPLOYEE_PERFORMANCE_SQL = _performance_sql("employees", "employee_id", "e.first_name, e.last_name")

MONTHLY_REVENUE_HISTORY_SQL = f"""
WITH tk AS (SELECT DISTINCT * FROM tickets)
SELECT date_trunc('month', tk.booking_date)::DATE AS month, count(*) AS paid_tickets,
  SUM(s.price) AS revenue
FROM tk JOIN schedules s ON s.schedule_id = tk.schedule_id
WHERE tk.booking_date IS NOT NULL AND tk.{_PAID}
GROUP BY 1
"""

USER_MONTHLY_SPEND_SQL = f"""
WITH tk AS (SELECT DISTINCT * FROM tickets)
SELECT tk.user_id, date_trunc('month', tk.booking_date)::DATE AS month, count(*) AS tickets,
  count(*) FILTER (WHERE tk.{_PAID}) AS paid_tickets,
  COALESCE(SUM(CASE WHEN tk.{_PAID} THEN s.price END), 0) AS amount
FROM tk JOIN schedules s ON s.schedule_id = tk.schedule_id
WHERE tk.booking_date IS NOT NULL
GROUP BY 1, 2
"""

TOTAL_REVENUE_SQL = f"""
WITH tk AS (SELECT DISTINCT * FROM tickets)
SELECT COALESCE(SUM(s.price), 0) AS revenue
FROM tk JOIN schedules s ON s.schedule_id = tk.schedule_id WHERE tk.{_PAID}
"""

MONTH_REVENUE_SQL = f"""
WITH tk AS (SELECT DISTINCT * FROM tickets)
SELECT COALESCE(SUM(s.price), 0) AS revenue
FROM tk JOIN schedules s ON s.schedule_id = tk.schedule_id
WHERE tk.{_PAID} AND tk.booking_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
"""

ENTITY_COUNTS_SQL = """
SELECT 'buses' AS entity, count(DISTINCT bus_id) AS n FROM buses
UNION ALL SELECT 'routes', count(DISTINCT route_id) FROM routes
UNION ALL SELECT 'schedules', count(DISTINCT schedule_id) FROM schedules
UNION ALL SELECT 'users', count(DISTINCT user_id) FROM users
UNION ALL SELECT 'tickets', count(DISTINCT ticket_id) FROM tickets
"""

STATUS_COUNTS_SQL = """
WITH tk AS (SELECT DISTINCT * FROM tickets)
SELECT count(*) FILTER (WHERE status = 'pending') AS pending,
  count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
  count(*) FILTER (WHERE status = 'issued') AS issued,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled
FROM tk
"""

DAY_COUNTS_SQL = """
WITH tk AS (SELECT DISTINCT * FROM tickets)
SELECT count(DISTINCT s.schedule_id) AS today_schedules, count(tk.ticket_id) AS today_tickets
FROM schedules s LEFT JOIN tk ON tk.schedule_id = s.schedule_id
WHERE s.date_travel = DATE '2025-06-15'
"""

DAILY_ACTIVITY_ALL_DAYS_SQL = """
WITH tk AS (SELECT DISTINCT * FROM tickets)
SELECT s.date_travel, count(DISTINCT s.schedule_id) AS schedules, count(tk.ticket_id) AS tickets
FROM schedules s LEFT JOIN tk ON tk.schedule_id = s.schedule_id
GROUP BY s.date_travel
"""

STAFF_DASHBOARD_SQL = f"""
WITH tk AS (SELECT DISTINCT * FROM tickets)
SELECT
  (SELECT count(DISTINCT bus_id) FROM buses) AS total_buses,
  (SELECT count(DISTINCT route_id) FROM routes) AS total_routes,
  (SELECT count(DISTINCT schedule_id) FROM schedules) AS total_schedules,
  (SELECT count(DISTINCT user_id) FROM users) AS total_users,
  (SELECT count(*) FROM tk) AS total_tickets,
  (SELECT count(*) FROM tk WHERE status = 'pending') AS pending,
  (SELECT count(*) FROM tk WHERE status = 'confirmed') AS confirmed,
  (SELECT count(*) FROM tk WHERE status = 'issued') AS issued,
  (SELECT count(*) FROM tk WHERE status = 'cancelled') AS cancelled,
  (SELECT COALESCE(SUM(s.price), 0) FROM tk JOIN schedules s USING (schedule_id)
     WHERE tk.{_PAID}) AS total_revenue,
  (SELECT COALESCE(SUM(s.price), 0) FROM tk JOIN schedules s USING (schedule_id)
     WHERE tk.{_PAID} AND tk.booking_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30')
     AS month_revenue,
  (SELECT count(*) FROM schedules WHERE date_travel = DATE '2025-06-15') AS today_schedules,
  (SELECT count(*) FROM tk JOIN schedules s USING (schedule_id)
     WHERE s.date_travel = DATE '2025-06-15') AS today_tickets
"""
