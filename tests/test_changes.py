"""Change batches against a one-at-a-time Python walk of the same log."""

import pytest

from seatwise.operators import changes as CH
from seatwise.sources.tables import LENGTH_LIMITS, load_log, load_tables
from tests import serial as S
from tests.compare import norm
from tests.conftest import sf_dir

FOLDERS = ["sf0.01", "odd"]


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def _table(df, key):
    return {r[key]: {k: v for k, v in r.items() if k != key} for r in _dicts(df)}


def _check(out_df, key_col, want_out, new_df, key, want_rows):
    got = {r["seq"]: (r[key_col], r["outcome"], list(r["errors"]) if "errors" in r else None)
           for r in _dicts(out_df)}
    for seq, (i, o, e) in want_out.items():
        g = got[seq]
        assert (g[0], g[1]) == (i, o), (seq, g, (i, o, e))
        if g[2] is not None:
            assert g[2] == e, (seq, g, e)
    assert set(got) == set(want_out)
    got_rows = _table(new_df, key)
    assert set(got_rows) == set(want_rows)
    for k, v in want_rows.items():
        assert {f: norm(x) for f, x in got_rows[k].items()} == {f: norm(v[f]) for f in got_rows[k]}, k


@pytest.mark.parametrize("folder", FOLDERS)
def test_bus_changes_equal_serial_walk(spark, folder):
    path = sf_dir(folder)
    t = load_tables(spark, path)
    posts = load_log(spark, path, "bus_changes")
    rows = _table(t.buses, "bus_id")
    lim = LENGTH_LIMITS["buses"]
    want = S.upsert(rows, "bus_id", _dicts(posts), ["bus_name", "bus_type"],
                    lambda p: S.text_errors(p, ["bus_name", "bus_type"], limits=lim),
                    lambda p: S.int_prefix(p["bus_id"]))
    new, out = CH.apply_bus_changes(t, posts)
    _check(out, "bus_id", want, new.buses, "bus_id", rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_changes_equal_serial_walk(spark, folder):
    path = sf_dir(folder)
    t = load_tables(spark, path)
    posts = load_log(spark, path, "route_changes")
    rows = _table(t.routes, "route_id")
    lim = LENGTH_LIMITS["routes"]
    want = S.upsert(rows, "route_id", _dicts(posts), ["source", "destination", "detail"],
                    lambda p: S.text_errors(p, ["source", "destination"], ["detail"], limits=lim),
                    lambda p: S.int_prefix(p["route_id"]))
    new, out = CH.apply_route_changes(t, posts)
    _check(out, "route_id", want, new.routes, "route_id", rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_schedule_changes_equal_serial_walk(spark, folder):
    path = sf_dir(folder)
    t = load_tables(spark, path)
    posts = load_log(spark, path, "schedule_changes")
    rows = _table(t.schedules, "schedule_id")
    buses = {r["bus_id"] for r in _dicts(t.buses)}
    routes = {r["route_id"] for r in _dicts(t.routes)}
    typed = []
    for p in _dicts(posts):
        q = dict(p)
        q["target"] = S.int_prefix(p["schedule_id"])
        q["bus_id"] = S.int_prefix(p["bus_id"])
        q["route_id"] = S.int_prefix(p["route_id"])
        q["date_travel"] = S.day(p["date_travel"])
        q["departure_time"] = S.clock(p["departure_time"])
        q["arrival_time"] = S.clock(p["arrival_time"])
        q["price"] = S.dec_prefix(p["price"])
        typed.append(q)

    def errors(q):
        e = []
        if q["bus_id"] <= 0 or q["bus_id"] not in buses:
            e.append("bus_id")
        if q["route_id"] <= 0 or q["route_id"] not in routes:
            e.append("route_id")
        for f in ("date_travel", "departure_time", "arrival_time"):
            if q[f] is None:
                e.append(f)
        if not q["price"] > 0:
            e.append("price")
        return e

    fields = ["bus_id", "route_id", "date_travel", "departure_time", "arrival_time", "price"]
    want = S.upsert(rows, "schedule_id", typed, fields, errors, lambda q: q["target"],
                    make_row=lambda q: {**{f: q[f] for f in fields},
                                        "employee_id": q["acting_employee_id"]})
    new, out = CH.apply_schedule_changes(t, posts)
    _check(out, "schedule_id", want, new.schedules, "schedule_id", rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_account_changes_equal_serial_walk(spark, folder):
    path = sf_dir(folder)
    t = load_tables(spark, path)
    posts = load_log(spark, path, "account_changes")
    tables = {"user": _table(t.users, "user_id"), "employee": _table(t.employees, "employee_id")}
    hw = {r: max(v) for r, v in tables.items()}
    lim = LENGTH_LIMITS["users"]

    def over(p, f):
        return p[f] is not None and len(p[f]) > lim[f]

    want = {}
    for p in sorted(_dicts(posts), key=lambda r: r["seq"]):
        role, kind = p["role"], p["kind"]
        if role not in tables or kind not in ("register", "profile"):
            want[p["seq"]] = (None, "invalid")
            continue
        rows = tables[role]
        if kind == "register":
            if (any(p[f] is None for f in ("username", "first_name", "last_name", "tel"))
                    or p["username"] in ("", "0")
                    or any(over(p, f) for f in ("username", "first_name", "last_name", "tel"))):
                want[p["seq"]] = (None, "invalid")
            elif any(r["username"] == p["username"] for r in rows.values()):
                want[p["seq"]] = (None, "duplicate")
            else:
                hw[role] += 1
                rows[hw[role]] = {f: p[f] for f in ("username", "first_name", "last_name", "tel")}
                want[p["seq"]] = (hw[role], "applied")
        else:
            a = p["account_id"]
            if a not in rows:
                want[p["seq"]] = (a, "not_found")
            elif (any(p[f] is None for f in ("first_name", "last_name", "tel"))
                  or any(over(p, f) for f in ("first_name", "last_name", "tel"))):
                want[p["seq"]] = (a, "invalid")
            else:
                for f in ("first_name", "last_name", "tel"):
                    rows[a][f] = p[f]
                want[p["seq"]] = (a, "applied")
    new, out = CH.apply_account_changes(t, posts)
    got = {r["seq"]: (r["account_id"], r["outcome"]) for r in _dicts(out)}
    assert got == want
    for role, df, key in (("user", new.users, "user_id"), ("employee", new.employees, "employee_id")):
        assert _table(df, key) == tables[role]


def test_schedule_posts_are_validated_without_being_applied(spark):
    t, posts = load_tables(spark, sf_dir("odd")), load_log(spark, sf_dir("odd"), "schedule_changes")
    checked = {r["seq"]: r["errors"] for r in CH.validate_changes("schedules", posts, t).collect()}
    assert checked == {r["seq"]: r["errors"] for r in CH.apply_schedule_changes(t, posts)[1].collect()}
    assert any(checked.values()) and not all(checked.values())
