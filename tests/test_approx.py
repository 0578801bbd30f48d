"""Approximate route statistics checked against exact counts with the stated bounds."""

from types import SimpleNamespace

import pytest

from seatwise.operators import approx as AP
from tests.conftest import duck_for, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fare_quantiles_within_rank_bounds(spark, folder):
    path = sf_dir(folder)
    con = duck_for(path)
    prices = {}
    for rid, p in con.execute("SELECT route_id, price FROM schedules").fetchall():
        prices.setdefault(rid, []).append(float(p))
    got = {r.route_id: r for r in AP.run_approx_fare_quantiles(spark, path).collect()}
    assert set(got) == set(prices)
    for rid, ps in prices.items():
        ps.sort()
        n = len(ps)
        row = got[rid]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = sum(1 for x in ps if x < float(v))
            hi = sum(1 for x in ps if x <= float(v))
            target = q * n
            # some rank of the value lies within 1% of n of the exact rank
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (rid, q, v, lo, hi, n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_passengers_per_route_within_five_percent(spark, folder):
    path = sf_dir(folder)
    want = dict(duck_for(path).execute(
        "SELECT s.route_id, count(DISTINCT tk.user_id) FROM tickets tk "
        "JOIN schedules s ON s.schedule_id = tk.schedule_id GROUP BY 1").fetchall())
    got = {r.route_id: r.passengers for r in AP.run_approx_passengers_per_route(spark, path).collect()}
    assert set(got) == set(want)
    for rid, n in want.items():
        if n < 100:
            assert got[rid] == n
        else:
            assert abs(got[rid] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_routes_bounds(spark, folder):
    path = sf_dir(folder)
    con = duck_for(path)
    true = dict(con.execute(
        "SELECT s.route_id, count(DISTINCT tk.ticket_id) FROM tickets tk "
        "JOIN schedules s ON s.schedule_id = tk.schedule_id GROUP BY 1").fetchall())
    total = con.execute("SELECT count(DISTINCT ticket_id) FROM tickets").fetchone()[0]
    rows = AP.run_approx_top_routes(spark, path).collect()
    assert [r.rank for r in rows] == list(range(1, 21))
    assert [r.est_count for r in rows] == sorted([r.est_count for r in rows], reverse=True)
    for r in rows:
        assert abs(r.est_count - true[r.route_id]) <= 0.01 * total
    kth = sorted(true.values(), reverse=True)[19]
    listed = {r.route_id for r in rows}
    for rid, n in true.items():
        if n > kth + 0.02 * total:
            assert rid in listed


def test_top_routes_estimates_hold_for_a_third_of_all_tickets(spark):
    """1% of all tickets is 3% of a route that has a third of them."""
    tickets = spark.range(800_000).selectExpr("id AS ticket_id", "id AS user_id", "id % 40 AS schedule_id")
    schedules = spark.range(40).selectExpr("id AS schedule_id", "id AS route_id")
    rows = AP.approx_top_routes(SimpleNamespace(tickets=tickets, schedules=schedules), 40).collect()
    assert len(rows) == 40
    assert max(abs(r.est_count - 20_000) for r in rows) <= 0.03 * 20_000
