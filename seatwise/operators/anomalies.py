"""Figures that point at slow desks and at typing errors in fares."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.expressions import status_is
from seatwise.sources.tables import Tables, load_tables


def issue_lag_per_employee(t: Tables) -> DataFrame:
    """Per employee on the ticket and month of issue: issued tickets and the mean, median
    and largest number of days from booking to issue."""
    issued = (t.distinct_tickets("employee_id", "status", "booking_date", "ticket_date")
              .where(status_is("status", "issued") & F.col("booking_date").isNotNull()
                     & F.col("ticket_date").isNotNull()))
    lag = F.datediff("ticket_date", "booking_date")
    return (issued.groupBy("employee_id", F.trunc("ticket_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("issued_tickets"), F.avg(lag).alias("mean_days"),
                 F.median(lag).alias("median_days"), F.max(lag).alias("max_days")))


def route_fare_changes(t: Tables, share: float = 0.5) -> DataFrame:
    """Schedules whose fare is more than ``share`` of their route's median fare above or
    below it. ``deviation`` is NULL when the median is 0."""
    median = (t.schedules.groupBy("route_id")
              .agg(F.median("price").cast("decimal(11,3)").alias("median_price")))
    apart = F.abs(F.col("price") - F.col("median_price")) > F.lit(Decimal(str(share))) * F.col("median_price")
    middle = F.col("median_price").cast("double")
    return t.schedules.join(median, "route_id").where(apart).select(
        "schedule_id", "route_id", "employee_id", "date_travel", "price", "median_price",
        ((F.col("price") - F.col("median_price")).cast("double") / F.nullif(middle, F.lit(0.0))).alias("deviation"))


def run_issue_lag_per_employee(spark: SparkSession, path: str) -> DataFrame:
    return issue_lag_per_employee(load_tables(spark, path))


def run_route_fare_changes(spark: SparkSession, path: str) -> DataFrame:
    return route_fare_changes(load_tables(spark, path))


ISSUE_LAG_PER_EMPLOYEE_SQL = """
SELECT employee_id, CAST(date_trunc('month', ticket_date) AS DATE) AS month, count(*) AS issued_tickets,
       avg(ticket_date - booking_date) AS mean_days, median(CAST(ticket_date - booking_date AS DOUBLE)) AS median_days,
       CAST(max(ticket_date - booking_date) AS INT) AS max_days
FROM (SELECT DISTINCT * FROM tickets)
WHERE status = 'issued' AND booking_date IS NOT NULL AND ticket_date IS NOT NULL
GROUP BY ALL
"""

ROUTE_FARE_CHANGES_SQL = """
SELECT schedule_id, route_id, employee_id, date_travel, price, median_price,
       CAST(price - median_price AS DOUBLE) / nullif(CAST(median_price AS DOUBLE), 0) AS deviation
FROM schedules JOIN (SELECT route_id, CAST(median(CAST(price AS DOUBLE)) AS DECIMAL(11,3)) AS median_price
                     FROM schedules GROUP BY route_id) USING (route_id)
WHERE abs(price - median_price) > 0.5 * median_price
"""
