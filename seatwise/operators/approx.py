"""Approximate route statistics from mergeable sketches.

Each sketch is a partial aggregate: map tasks build small per-route states that are
merged after the shuffle, so a route holding a large share of all tickets costs no more
than any other, and no ticket-level deduplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators.common import top_k
from seatwise.sources.tables import Tables, load_tables

# Relative rank error of the quantile sketch (1 / accuracy).
QUANTILE_ACCURACY = 2000
# Relative standard deviation of the distinct-count sketches.
PASSENGER_RSD = 0.01
TICKET_RSD = 0.005
# Below this estimate a route's passengers are counted exactly.
EXACT_BELOW = 200


def approx_fare_quantiles(t: Tables) -> DataFrame:
    """Per route in schedules: schedule count and approximate median and 90th-percentile
    fare (rank error at most n / 2000)."""
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    per = t.schedules.groupBy("route_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("route_id", "n", F.col("q")[0].cast("decimal(10,2)").alias("p50"),
                      F.col("q")[1].cast("decimal(10,2)").alias("p90"))


def _route_tickets(t: Tables) -> DataFrame:
    return t.tickets.select("ticket_id", "user_id", "schedule_id").join(
        t.schedules.select("schedule_id", "route_id"), "schedule_id")


def approx_passengers_per_route(t: Tables) -> DataFrame:
    """Estimated distinct passengers per route with at least one ticket.

    A HyperLogLog++ estimate (1% standard error) for every route; routes whose estimate
    is small are recounted exactly from distinct (route, user) pairs, so small counts are
    exact. Repeated ticket rows do not change either count.
    """
    rt = _route_tickets(t)
    est = rt.groupBy("route_id").agg(
        F.approx_count_distinct("user_id", PASSENGER_RSD).alias("est"))
    small = est.where(F.col("est") < EXACT_BELOW).select("route_id")
    exact = (rt.join(small, "route_id", "left_semi").select("route_id", "user_id").distinct()
             .groupBy("route_id").agg(F.count("user_id").alias("exact")))
    return est.join(exact, "route_id", "left").select(
        "route_id", F.coalesce("exact", "est").cast("bigint").alias("passengers"))


def approx_top_routes(t: Tables, k: int = 20) -> DataFrame:
    """The k routes with the most distinct tickets by a HyperLogLog++ estimate per route
    (0.5% standard error of the route's count, well inside 1% of all tickets)."""
    est = _route_tickets(t).groupBy("route_id").agg(
        F.approx_count_distinct("ticket_id", TICKET_RSD).alias("est_count"))
    return top_k(est, [F.desc("est_count"), F.asc("route_id")], k).select(
        F.col("rank").cast("int"), "route_id", F.col("est_count").cast("bigint"))


# --- runners ------------------------------------------------------------------------

def run_approx_fare_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx_fare_quantiles(load_tables(spark, path))


def run_approx_passengers_per_route(spark: SparkSession, path: str) -> DataFrame:
    return approx_passengers_per_route(load_tables(spark, path))


def run_approx_top_routes(spark: SparkSession, path: str) -> DataFrame:
    return approx_top_routes(load_tables(spark, path))
