"""Status periods against a walk over the replay's outcomes, and restated revenue."""

import pytest
from pyspark.sql import functions as F

from seatwise.operators import changes as CH
from seatwise.operators import history as HI
from seatwise.operators import reports as RE
from seatwise.sources.tables import load_log, load_tables
from tests.conftest import sf_dir


def walked(tickets, log, outcomes):
    """Periods by ticket: (status, from seq, to seq)."""
    periods = {k: [[v["status"], None, None]] for k, v in tickets.items()}
    exists = set(tickets)
    for seq in sorted(outcomes):
        o, ticket = outcomes[seq], log[seq]["ticket_id"]
        if o["outcome"] != "applied" or o["old_status"] == o["new_status"]:
            continue
        mine = periods.setdefault(ticket, [])
        if ticket in exists:
            mine[-1][2] = seq
        if o["new_status"] is None:
            exists.discard(ticket)
        else:
            exists.add(ticket)
            mine.append([o["new_status"], seq, None])
    return {(k, i + 1, *p) for k, ps in periods.items() for i, p in enumerate(ps)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_revenue(spark, folder):
    t, posts = load_tables(spark, sf_dir(folder)), load_log(spark, sf_dir(folder), "schedule_changes")
    history = lambda tables: {r["month"]: r["revenue"] for r in RE.monthly_revenue_history(tables).where("month IS NOT NULL").collect()}
    rows = {r["month"]: r for r in HI.revenue_restatement(t, posts).collect()}
    assert {m: r["revenue_before"] for m, r in rows.items()} == history(t)
    prices = CH.apply_schedule_changes(t, posts)[0].schedules.join(t.schedules.select("schedule_id"), "schedule_id", "left_semi")
    assert {m: r["revenue_after"] for m, r in rows.items()} == history(t.with_(schedules=prices))
    assert sum(r["repriced_tickets"] for r in rows.values()) > 0
    same = HI.revenue_restatement(t, posts.limit(0)).where(F.col("revenue_before") != F.col("revenue_after"))
    assert same.count() == 0
