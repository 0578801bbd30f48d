"""Names that differ in case, accents or trailing spaces, found only when asked for."""

import datetime as dt
from decimal import Decimal

from seatwise.operators import changes as CH
from seatwise.operators import listings as LI
from seatwise.operators import search as SR
from seatwise.sources.tables import SCHEMAS, load_tables
from tests.conftest import sf_dir

LOOSE = "UNICODE_CI_AI_RTRIM"


def tables(spark):
    """A few invented rows whose names have several spellings."""
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    day = dt.date(2025, 6, 20)
    return load_tables(spark, sf_dir("odd")).with_(
        routes=make("routes", [(1, "Bangkok", "Phuket", None), (2, "bangkok ", "Trat", None), (3, "กระบี่", "Trat", None)]),
        buses=make("buses", [(1, "A", "VIP")]), employees=make("employees", [(1, "Zoë", "a", "b", "1")]),
        users=make("users", [(7, "ZOE ", "a", "b", "1"), (8, "zoe", "a", "b", "1")]),
        schedules=make("schedules", [(1, 1, 1, 1, day, 0, 1, Decimal(5))]))


def test_search(spark):
    t = tables(spark)
    asked = [(1, None, 1, "bangkok ", "PHUKET", "2025-06-20"), (2, None, 1, "Bangkok", "Phuket", "2025-06-20")]
    searches = spark.createDataFrame(asked, SCHEMAS["trip_searches"])
    found = lambda **how: sorted(r["search_id"] for r in SR.bulk_trip_search(t, searches, **how).collect())
    assert found() == [2] and found(collation=LOOSE) == [1, 2]


def test_places(spark):
    places = lambda **how: [r["place"] for r in LI.distinct_places(tables(spark), **how).collect()]
    assert places() == ["Bangkok", "bangkok ", "กระบี่"] and places(collation=LOOSE) == ["Bangkok", "กระบี่"]


def test_registrations(spark):
    now = dt.datetime(2025, 6, 1)
    posts = [(k, now, "register", "user", None, name, "a", "b", "1") for k, name in enumerate(["Zoe", "new", "NEW "])]
    log = spark.createDataFrame(posts, SCHEMAS["account_changes"])
    outcomes = lambda **how: [r["outcome"] for r in CH.apply_account_changes(tables(spark), log, **how)[1].orderBy("seq").collect()]
    assert outcomes() == ["applied"] * 3 and outcomes(collation=LOOSE) == ["duplicate", "applied", "duplicate"]
