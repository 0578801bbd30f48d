"""Building blocks shared by the operators: ticket facts, status counts, top-k."""

from __future__ import annotations

from typing import Iterable, Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.expressions import STATUSES, as_date, is_paid, status_is
from seatwise.sources.tables import TABLE_NAMES, Tables

DEFAULT_AS_OF = "2025-06-15 12:00:00"
DEFAULT_START = "2025-06-01"
DEFAULT_END = "2025-06-30"
DEFAULT_DAY = "2025-06-15"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over all shuffle partitions of the session.

    Left to itself, Spark merges partitions until 64 MB of compressed rows meet in one task;
    sorting and deduplicating that many tickets takes over 20 times as much memory. An
    explicit count keeps the partitions apart.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def tickets_on_schedules(t: Tables, ticket_cols: Sequence[str], schedules: DataFrame,
                         schedule_cols: Sequence[str]) -> DataFrame:
    """Distinct tickets joined to the schedules they are on.

    The join comes first and the repeat removal second, as a ``distinct`` over the few
    projected columns: a hash aggregate whose clustering (it includes schedule_id) the
    tickets' partitioning already provides. Repeated ticket rows share every column, so
    this equals removing them before the join.
    """
    tcols = list(dict.fromkeys(["ticket_id", "schedule_id", *ticket_cols]))
    scols = list(dict.fromkeys(["schedule_id", *schedule_cols]))
    tickets = t.tickets.select(*tcols)
    if t.clean:
        return tickets.join(schedules.select(*scols), "schedule_id")
    return spread(tickets, "schedule_id").join(schedules.select(*scols), "schedule_id").distinct()


def status_count_columns(status: str = "status", suffix: str = "", count_if=True) -> list[Column]:
    """The four exact-status counts, named ``<status><suffix>``.

    ``count_if=True`` gives 0 over no rows; ``False`` gives SUM(CASE ...), NULL over no rows.
    """
    cols = []
    for word in STATUSES:
        hit = status_is(status, word)
        if count_if:
            c = F.count_if(hit)
        else:
            c = F.sum(F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        cols.append(c.alias(f"{word}{suffix}"))
    return cols


def paid_revenue(price: str = "price", status: str = "status") -> Column:
    """SUM of the fare over paid tickets; NULL over no paid ticket."""
    return F.sum(F.when(is_paid(status), F.col(price)))


def zero_if_null(c: Column, dtype: str = "decimal(20,2)") -> Column:
    return F.coalesce(c, F.lit(0).cast(dtype))


def in_window(c: str, start, end) -> Column:
    """Inclusive date window, written as a range so it is pushed to the scan."""
    return (F.col(c) >= as_date(start)) & (F.col(c) <= as_date(end))


# Month partition column of a fact read from a written snapshot, by its date column.
MONTH_PARTITIONS = {"date_travel": "travel_month", "booking_date": "booking_month"}


def within(df: DataFrame, c: str, start, end) -> DataFrame:
    """Rows of ``df`` whose date ``c`` lies in the inclusive window.

    On a snapshot partitioned by month the same window is also applied to the month
    partition column, so whole month folders outside it are never listed or read.
    """
    out = df.where(in_window(c, start, end))
    part = MONTH_PARTITIONS.get(c)
    if part and part in df.columns:
        lo = F.date_format(as_date(start), "yyyy-MM")
        hi = F.date_format(as_date(end), "yyyy-MM")
        out = out.where((F.col(part) >= lo) & (F.col(part) <= hi))
    return out


def top_k_per_group(df: DataFrame, group: Iterable[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Ranks 1..k per group by ``order``.

    The rank filter sits right above its window so Spark plans a WindowGroupLimit:
    each map task keeps at most k rows per group before the shuffle, which bounds the
    data a hot group (one account with a large share of tickets) sends to one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k with a 1-based rank; Spark plans TakeOrderedAndProject-style limits."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def with_ids(ids: Optional[DataFrame], df: DataFrame, key: str) -> DataFrame:
    """Restrict ``df`` to the keys in ``ids`` (a semi-join), or keep all when None."""
    if ids is None:
        return df
    return df.join(ids.select(key), key, "left_semi")


def only(t: Tables, ids: Optional[DataFrame], key: str) -> Tables:
    """The tables with just the rows of the keys in ``ids``, cut before any join or
    aggregate; everything when None."""
    if ids is None:
        return t
    return t.with_(**{name: with_ids(ids, t.get(name), key) for name in TABLE_NAMES
                      if key in t.get(name).columns})
