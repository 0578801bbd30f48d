"""Trip search, unmet demand, connections and reachability against DuckDB SQL."""

import pytest

from seatwise.operators import search as SR
from tests.compare import assert_same_rows
from tests.conftest import duck_for, sf_dir

CASES = [
    (SR.run_bulk_trip_search, SR.BULK_TRIP_SEARCH_SQL),
    (SR.run_unmet_search_demand, SR.UNMET_SEARCH_DEMAND_SQL),
    (SR.run_search_conversion, SR.SEARCH_CONVERSION_SQL),
    (SR.run_search_connections, SR.SEARCH_CONNECTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_search_matches_sql(spark, folder, run, sql):
    path = sf_dir(folder)
    assert_same_rows(run(spark, path), duck_for(path), sql)


def _bfs(edges):
    """Plain breadth-first search from every place, for comparison."""
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    out = {}
    for origin in adj:
        seen = {origin: 0}
        frontier = [origin]
        d = 0
        while frontier:
            d += 1
            nxt = []
            for p in frontier:
                for q in adj.get(p, ()):
                    if q not in seen:
                        seen[q] = d
                        nxt.append(q)
            frontier = nxt
        for q, legs in seen.items():
            if q != origin:
                out[(origin, q)] = legs
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reachability_matches_breadth_first_search(spark, folder):
    path = sf_dir(folder)
    con = duck_for(path)
    edges = con.execute(
        "SELECT DISTINCT source, destination FROM routes "
        "WHERE route_id IN (SELECT route_id FROM schedules)").fetchall()
    want = _bfs(edges)
    got = {(r.origin, r.destination): r.legs for r in SR.run_route_reachability(spark, path).collect()}
    assert got == want


def _edits(a, b):
    """Fewest insertions, deletions and replacements that turn a into b."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_are_the_closest_names(spark, folder):
    path, con = sf_dir(folder), duck_for(sf_dir(folder))
    fold, want = lambda s: s.lower().strip(" "), set()
    for side in ("source", "destination"):
        names = con.execute(f"SELECT {side}, count(*) FROM routes WHERE {side} IS NOT NULL GROUP BY 1").fetchall()
        texts = con.execute(f"SELECT {side}, count(DISTINCT search_id) FROM trip_searches WHERE trim({side}) NOT IN ('') "
                            f"AND {side} <> '0' AND {side} NOT IN (SELECT {side} FROM routes WHERE {side} IS NOT NULL) GROUP BY 1")
        for text, n in texts.fetchall():
            distance, _, name = min((_edits(fold(text), fold(name)), -k, name) for name, k in names)
            want.add((side, text, name, distance, n))
    assert {tuple(r) for r in SR.run_suggest_places(spark, path).collect()} == want and want
