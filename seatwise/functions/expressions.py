"""Native Column expressions used across the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen;
there is no Python UDF in this module.
"""

from __future__ import annotations

import datetime as _dt
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]

# The four lifecycle statuses, in report order.
STATUSES = ("pending", "confirmed", "issued", "cancelled")
# Statuses that count as paid.
PAID_STATUSES = ("confirmed", "issued")

# Thai captions of the ticket statuses, as the staff list shows them.
STAFF_LABELS = {
    "pending": "รอการยืนยัน",
    "confirmed": "ยืนยันแล้ว",
    "cancelled": "ยกเลิกแล้ว",
}
STAFF_LABEL_OTHERWISE = "ออกตั๋วแล้ว"
# Thai captions of the ticket statuses, as the passenger list shows them.
PASSENGER_LABELS = {
    "confirmed": "ยืนยันแล้ว",
    "pending": "รอการยืนยัน",
    "issued": "ออกตั๋วแล้ว",
}
PASSENGER_LABEL_OTHERWISE = "ยกเลิก"
# Text shown for a route whose detail is blank.
DEFAULT_ROUTE_DETAIL = "เดินทางสะดวก รวดเร็ว ปลอดภัย"

SECONDS_PER_DAY = 86400


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: ColumnOrName) -> Column:
    """Form emptiness: NULL, '' or '0'. Whitespace alone is not blank."""
    c = col(c)
    return c.isNull() | (c == F.lit("")) | (c == F.lit("0"))


def folded_place(c: ColumnOrName) -> Column:
    """A place or other name in lower case and without spaces around it."""
    return F.trim(F.lower(col(c)))


def collated(c: ColumnOrName, collation: str | None) -> Column:
    """Text that compares by a Spark collation, such as ``UNICODE_CI_AI_RTRIM``, which
    ignores case, accents and trailing spaces; exactly when None."""
    return F.collate(col(c), collation) if collation else col(c)


def is_paid(status: ColumnOrName = "status") -> Column:
    """Paid: status exactly 'confirmed' or 'issued'. NULL status is not paid."""
    return F.coalesce(col(status).isin(*PAID_STATUSES), F.lit(False))


def is_active(status: ColumnOrName = "status") -> Column:
    """Active: status not exactly 'cancelled' (unknown spellings are active)."""
    return ~col(status).eqNullSafe(F.lit("cancelled"))


def status_is(status: ColumnOrName, word: str) -> Column:
    """Exact status match that is false, never NULL, for a NULL status."""
    return col(status).eqNullSafe(F.lit(word))


def as_date(value) -> Column:
    """A date literal from a date, datetime or ISO string."""
    if isinstance(value, Column):
        return F.to_date(value)
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def as_timestamp(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or ISO string."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def clock_text(seconds: ColumnOrName) -> Column:
    """Signed seconds as ``[-]HH:MM:SS`` with two-digit fields."""
    s = col(seconds)
    a = F.abs(s)
    return F.format_string(
        "%s%02d:%02d:%02d",
        F.when(s < 0, F.lit("-")).otherwise(F.lit("")),
        (a / 3600).cast("int"),
        ((a % 3600) / 60).cast("int"),
        (a % 60).cast("int"),
    )


def travel_duration(dep: ColumnOrName = "departure_time", arr: ColumnOrName = "arrival_time",
                    wrap_overnight: bool = False) -> Column:
    """Arrival minus departure in seconds; negative for overnight trips unless wrapped."""
    d = col(arr) - col(dep)
    return F.pmod(d, F.lit(SECONDS_PER_DAY)) if wrap_overnight else d


def month_bounds(d: ColumnOrName):
    """First and last day of the month holding ``d``."""
    d = col(d)
    return F.trunc(d, "month"), F.last_day(d)


def travel_flags(date_travel: ColumnOrName, status: ColumnOrName, as_of) -> dict[str, Column]:
    """Trip flags relative to the date of ``as_of``: today, upcoming, completed (paid, past)."""
    today = as_date(as_of)
    dt = col(date_travel)
    return {
        "is_today": dt == today,
        "is_upcoming": dt >= today,
        "is_completed": is_paid(status) & (dt < today),
    }


DATE_STYLES = {"d/m/Y": "dd/MM/yyyy", "d": "dd", "M Y": "MMM yyyy", "d/m/Y H:i": "dd/MM/yyyy HH:mm"}


def format_date(d: ColumnOrName, style: str = "d/m/Y") -> Column:
    """Display styles of the pages: ``d/m/Y``, ``d``, ``M Y`` and ``d/m/Y H:i``."""
    return F.date_format(col(d), DATE_STYLES[style])


def format_time(seconds: ColumnOrName) -> Column:
    """Seconds after midnight as ``HH:MM``, seconds dropped."""
    s = col(seconds)
    return F.format_string("%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"))


def format_amount(x: ColumnOrName, places: int = 2) -> Column:
    """Comma thousands separators, rounded half up to ``places`` decimals."""
    return F.format_number(F.round(col(x), places), places)


def or_default(x: ColumnOrName, fallback) -> Column:
    """``fallback`` where ``x`` is blank (NULL, '' or '0'), else ``x``."""
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return F.when(is_blank(x), fb).otherwise(col(x))


def staff_status_label(status: ColumnOrName = "status") -> Column:
    s = col(status)
    out = F.lit(STAFF_LABEL_OTHERWISE)
    expr = None
    for word, label in STAFF_LABELS.items():
        expr = (F.when(status_is(s, word), F.lit(label)) if expr is None
                else expr.when(status_is(s, word), F.lit(label)))
    return expr.otherwise(out)


def passenger_status_label(status: ColumnOrName = "status") -> Column:
    s = col(status)
    expr = None
    for word, label in PASSENGER_LABELS.items():
        expr = (F.when(status_is(s, word), F.lit(label)) if expr is None
                else expr.when(status_is(s, word), F.lit(label)))
    return expr.otherwise(F.lit(PASSENGER_LABEL_OTHERWISE))


def status_label(status: ColumnOrName, view: str) -> Column:
    """Thai caption of a status for the ``staff`` or the ``passenger`` list."""
    return staff_status_label(status) if view == "staff" else passenger_status_label(status)


# --- form text coercion ------------------------------------------------------------

_INT_PREFIX = r"^\s*([+-]?[0-9]+)"
_DEC_PREFIX = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_TEXT = r"^([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"


def int_prefix(c: ColumnOrName, null_stays_null: bool = True) -> Column:
    """The leading optional sign and digits after leading spaces as BIGINT, else 0.

    A number too large for BIGINT also reads as 0. With ``null_stays_null=False`` a NULL
    reads as 0 too.
    """
    c = col(c)
    digits = F.regexp_extract(c, _INT_PREFIX, 1)
    parsed = F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))
    if null_stays_null:
        return F.when(c.isNull(), F.lit(None).cast("bigint")).otherwise(parsed)
    return parsed


def decimal_prefix(c: ColumnOrName, places: int = 2, precision: int = 12,
                   null_stays_null: bool = True) -> Column:
    """The leading decimal number after leading spaces, else 0, rounded half up."""
    c = col(c)
    text = F.regexp_extract(c, _DEC_PREFIX, 1)
    num = F.coalesce(text.try_cast("decimal(38,10)"), F.lit(0).cast("decimal(38,10)"))
    parsed = F.round(num, places).try_cast(f"decimal({precision},{places})")
    parsed = F.coalesce(parsed, F.lit(0).cast(f"decimal({precision},{places})"))
    if null_stays_null:
        return F.when(c.isNull(), F.lit(None).cast(f"decimal({precision},{places})")).otherwise(parsed)
    return parsed


def strict_date(c: ColumnOrName) -> Column:
    """The date when the text is a real date written ``YYYY-MM-DD``, else NULL."""
    c = col(c)
    return F.when(c.rlike(_DATE_TEXT), c.try_cast("date"))


def clock_seconds(c: ColumnOrName) -> Column:
    """Seconds after midnight of ``HH:MM`` or ``HH:MM:SS`` (hours 0-23), else NULL."""
    c = col(c)
    ok = c.rlike(_TIME_TEXT)
    h = F.regexp_extract(c, _TIME_TEXT, 1).try_cast("int")
    m = F.regexp_extract(c, _TIME_TEXT, 2).try_cast("int")
    s = F.coalesce(F.nullif(F.regexp_extract(c, _TIME_TEXT, 4), F.lit("")).try_cast("int"), F.lit(0))
    return F.when(ok, h * 3600 + m * 60 + s)


def char_len(c: ColumnOrName) -> Column:
    """Length in characters."""
    return F.char_length(col(c))


def cancel_blocked(date_travel: ColumnOrName, now: ColumnOrName) -> Column:
    """The 24-hour cut-off: midnight starting the travel day lies after ``now`` and
    less than 24 hours away. Same-day and past trips are never blocked."""
    m = col(date_travel).cast("timestamp_ntz")
    n = col(now)
    return (n < m) & (m < n + F.expr("INTERVAL 24 HOURS"))


def allowed_actions(status: ColumnOrName, role: str) -> Column:
    """Status changes on offer for a ticket: ``staff`` or ``passenger`` view."""
    s = col(status)
    if role == "staff":
        return (
            F.when(status_is(s, "pending"), F.array(*[F.lit(x) for x in ("confirmed", "cancelled", "delete")]))
            .when(status_is(s, "confirmed"), F.array(*[F.lit(x) for x in ("issued", "cancelled", "delete")]))
            .otherwise(F.array(F.lit("delete")))
        )
    return F.when(status_is(s, "pending"), F.array(F.lit("cancelled"))).otherwise(
        F.array().cast("array<string>")
    )


def display_labels(source="source", destination="destination", bus_name="bus_name",
                   bus_type="bus_type", first_name="first_name", last_name="last_name") -> dict:
    """Route, bus and person labels as the pages print them."""
    return {
        "route_label": F.concat(col(source), F.lit(" - "), col(destination)),
        "bus_label": F.concat(col(bus_name), F.lit(" ("), col(bus_type), F.lit(")")),
        "passenger_name": F.concat(col(first_name), F.lit(" "), col(last_name)),
    }
