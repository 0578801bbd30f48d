"""One-at-a-time implementations of the change logs in plain Python, for comparison.

Each walks its log in seq order and mutates dictionaries, exactly as a form handler
would; the Spark operators must produce the same outcomes and final tables.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

INT_PREFIX = re.compile(r"^\s*([+-]?[0-9]+)")
DEC_PREFIX = re.compile(r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))")
TIME = re.compile(r"^([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def blank(v):
    return v is None or v == "" or v == "0"


def int_prefix(v):
    if v is None:
        return 0
    m = INT_PREFIX.match(v)
    if not m:
        return 0
    n = int(m.group(1))
    return n if -(2 ** 63) <= n < 2 ** 63 else 0


def dec_prefix(v):
    if v is None:
        return Decimal(0)
    m = DEC_PREFIX.match(v)
    if not m:
        return Decimal(0)
    return Decimal(m.group(1)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def clock(v):
    if v is None:
        return None
    m = TIME.match(v)
    if not m:
        return None
    return int(m.group(1)) * 3600 + int(m.group(2)) * 60 + int(m.group(4) or 0)


def day(v):
    if v is None or not DATE.match(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def text_errors(post, fields, optional=(), limits=None):
    errs = []
    for f in fields:
        v = post[f]
        if blank(v) or len(v) > limits[f]:
            errs.append(f)
    for f in optional:
        v = post[f]
        if v is not None and len(v) > limits[f]:
            errs.append(f)
    return errs


def upsert(rows, key, posts, value_fields, errors_of, target_of, make_row=None):
    """rows: {id: dict}. Returns outcomes {seq: (id, outcome, errors)}."""
    hw = max(rows) if rows else 0
    out = {}
    for p in sorted(posts, key=lambda r: r["seq"]):
        target = target_of(p)
        errs = errors_of(p)
        if errs:
            out[p["seq"]] = (target if target > 0 else None, "invalid", errs)
            continue
        if target > 0:
            if target not in rows:
                out[p["seq"]] = (target, "not_found", errs)
                continue
            for f in value_fields:
                rows[target][f] = p[f]
            out[p["seq"]] = (target, "applied", errs)
        else:
            hw += 1
            rows[hw] = make_row(p) if make_row else {f: p[f] for f in value_fields}
            out[p["seq"]] = (hw, "applied", errs)
    return out


def replay(tickets, schedules, users, commands):
    """Whole-log serial replay. tickets: {id: row}; schedules: {id: row}; users: set."""
    out = {}
    by_seat = {}
    for v in tickets.values():
        by_seat.setdefault((v["schedule_id"], v["seat_number"]), set()).add(v["ticket_id"])
    for c in sorted(commands, key=lambda r: r["seq"]):
        op, tid, ts = c["op"], c["ticket_id"], c["ts"]
        cur = tickets.get(tid)
        old = cur["status"] if cur else None
        outcome = "invalid"
        if op == "book":
            sch = schedules.get(c["schedule_id"])
            if blank(c["seat_number"]) or sch is None or c["user_id"] not in users:
                outcome = "invalid"
            elif cur is not None:
                outcome = "duplicate"
            elif any(tickets[i]["status"] != "cancelled"
                     for i in by_seat.get((c["schedule_id"], c["seat_number"]), ())):
                outcome = "seat_taken"
            else:
                outcome = "applied"
                by_seat.setdefault((c["schedule_id"], c["seat_number"]), set()).add(tid)
                cur = tickets[tid] = {
                    "ticket_id": tid, "user_id": c["user_id"], "schedule_id": c["schedule_id"],
                    "employee_id": sch["employee_id"], "seat_number": c["seat_number"],
                    "status": "pending", "booking_date": ts.date(), "ticket_date": None}
        elif op == "set_status":
            if cur is None:
                outcome = "not_found"
            elif c["status"] is None or len(c["status"]) > 20:
                outcome = "invalid"
            else:
                outcome = "applied"
                cur["status"] = c["status"]
                if c["status"] == "issued":
                    cur["ticket_date"] = ts.date()
        elif op == "cancel":
            sch = schedules.get(cur["schedule_id"]) if cur else None
            if cur is None or cur["user_id"] != c["user_id"] or c["user_id"] is None or sch is None:
                outcome = "not_found"
            elif cur["status"] == "cancelled":
                outcome = "not_cancellable"
            else:
                m = dt.datetime.combine(sch["date_travel"], dt.time())
                if ts < m < ts + dt.timedelta(hours=24):
                    outcome = "too_close"
                else:
                    outcome = "applied"
                    cur["status"] = "cancelled"
        elif op == "delete":
            if cur is None:
                outcome = "not_found"
            else:
                outcome = "applied"
                by_seat[(cur["schedule_id"], cur["seat_number"])].discard(tid)
                del tickets[tid]
        after = tickets.get(tid)
        ref = after or cur
        out[c["seq"]] = {
            "op": op, "ticket_id": tid,
            "schedule_id": ref["schedule_id"] if ref else c["schedule_id"],
            "booking_date": ref["booking_date"] if ref else None,
            "old_status": old, "new_status": after["status"] if after else None,
            "outcome": outcome}
    return out
