"""Integrity checks and deletes along the six foreign keys.

The schema declares primary keys, NOT NULL columns, VARCHAR limits and foreign keys
(all ON DELETE CASCADE), while the application itself refuses to delete a parent that
still has children. Both delete semantics are here: guarded (restrict) and cascade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.expressions import is_active, is_paid
from seatwise.operators.common import spread, with_ids
from seatwise.sources.tables import (
    LENGTH_LIMITS, NULLABLE, PRIMARY_KEYS, SCHEMAS, TABLE_NAMES, Tables, load_tables,
)

# Foreign keys: (child table, child column, parent table).
FOREIGN_KEYS = [
    ("schedules", "bus_id", "buses"),
    ("schedules", "route_id", "routes"),
    ("schedules", "employee_id", "employees"),
    ("tickets", "user_id", "users"),
    ("tickets", "schedule_id", "schedules"),
    ("tickets", "employee_id", "employees"),
]

VIOLATION_COLUMNS = ["table_name", "id", "rule", "column_name"]


def not_null_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if f.name not in NULLABLE.get(table, set())]


def _row_rules(df: DataFrame, table: str) -> DataFrame:
    """NOT NULL and length violations of each row, found in one pass over the table."""
    pk = PRIMARY_KEYS[table]
    checks = [(F.col(c).isNull(), "not_null", c) for c in not_null_columns(table)]
    checks += [(F.char_length(c) > n, "length", c) for c, n in LENGTH_LIMITS.get(table, {}).items()]
    hits = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name")))
        for cond, rule, c in checks
    ]))
    return df.select(F.lit(table).alias("table_name"), F.col(pk).alias("id"),
                     F.explode(hits).alias("v")).select(
        "table_name", "id", "v.rule", "v.column_name")


def _primary_key_rule(df: DataFrame, table: str) -> DataFrame:
    """Ids of several distinct rows. Dealt by id, rows meet once for both steps."""
    pk = PRIMARY_KEYS[table]
    return (spread(df.where(F.col(pk).isNotNull()), pk).distinct().groupBy(pk).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2)
            .select(F.lit(table).alias("table_name"), F.col(pk).alias("id"),
                    F.lit("primary_key").alias("rule"),
                    F.lit(None).cast("string").alias("column_name")))


def _foreign_key_rule(child: DataFrame, table: str, column: str, parent: DataFrame,
                      parent_table: str) -> DataFrame:
    pk = PRIMARY_KEYS[parent_table]
    keys = parent.select(F.col(pk).alias(column))
    return (child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
            .select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("id"),
                    F.lit("foreign_key").alias("rule"), F.lit(column).alias("column_name")))


def _unique_username_rule(df: DataFrame, table: str) -> DataFrame:
    pk = PRIMARY_KEYS[table]
    taken = df.groupBy("username").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return (df.join(taken.select("username"), "username", "left_semi")
            .select(F.lit(table).alias("table_name"), F.col(pk).alias("id"),
                    F.lit("unique_username").alias("rule"),
                    F.lit(None).cast("string").alias("column_name")))


def _seat_taken_rule(tickets: DataFrame) -> DataFrame:
    """Active tickets on a seat another active ticket of the schedule also holds; the
    lowest ticket_id keeps the seat. The per-seat minimum is a partial aggregate joined
    back, so a crowded seat is never gathered in one task."""
    act = tickets.where(is_active("status") & F.col("seat_number").isNotNull()).select(
        "ticket_id", "schedule_id", "seat_number")
    first = act.groupBy("schedule_id", "seat_number").agg(F.min("ticket_id").alias("first_id"))
    return (act.join(first, ["schedule_id", "seat_number"])
            .where(F.col("ticket_id") > F.col("first_id"))
            .select(F.lit("tickets").alias("table_name"), F.col("ticket_id").alias("id"),
                    F.lit("seat_taken").alias("rule"),
                    F.lit(None).cast("string").alias("column_name")))


def check_constraints(t: Tables) -> DataFrame:
    """``(table_name, id, rule, column_name)`` for every broken rule: primary_key,
    not_null, length, foreign_key, unique_username and seat_taken. Exact repeated rows
    count as one row."""
    # only the key rule counts rows; for all others the final distinct removes repeats
    parts = []
    for name in TABLE_NAMES:
        parts.append(_row_rules(t.get(name), name))
        parts.append(_primary_key_rule(t.get(name), name))
    for child, column, parent in FOREIGN_KEYS:
        parts.append(_foreign_key_rule(t.get(child), child, column, t.get(parent), parent))
    for name in ("users", "employees"):
        parts.append(_unique_username_rule(t.get(name).distinct(), name))
    parts.append(_seat_taken_rule(t.tickets))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# --- children per parent --------------------------------------------------------------

# Parent links as (parent table, child table, child column).
PARENT_LINKS = [
    ("buses", "schedules", "bus_id"),
    ("routes", "schedules", "route_id"),
    ("employees", "schedules", "employee_id"),
    ("employees", "tickets", "employee_id"),
    ("users", "tickets", "user_id"),
    ("schedules", "tickets", "schedule_id"),
]


def _children(t: Tables, child: str) -> DataFrame:
    return t.distinct_tickets("user_id", "schedule_id", "employee_id") if child == "tickets" \
        else t.get(child)


def dependent_counts(t: Tables, table: str | None = None, ids: DataFrame | None = None) -> DataFrame:
    """Per parent row and child link, the number of distinct child rows (0 when none).
    Cancelled tickets count. ``table`` asks for one parent table, ``ids`` for these of its
    keys only."""
    out = None
    for parent, child, column in PARENT_LINKS:
        if table not in (None, parent):
            continue
        pk = PRIMARY_KEYS[parent]
        children = _children(t, child).withColumnRenamed(column, pk)
        n = with_ids(ids, children, pk).groupBy(pk).agg(F.count(F.lit(1)).alias("n"))
        part = (with_ids(ids, t.get(parent), pk).select(pk).distinct().join(n, pk, "left")
                .select(F.lit(parent).alias("parent_table"), F.col(pk).alias("parent_id"),
                        F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                        F.coalesce("n", F.lit(0).cast("bigint")).alias("n")))
        out = part if out is None else out.unionByName(part)
    return out


def guarded_delete(t: Tables, table: str, ids: DataFrame) -> DataFrame:
    """Try to delete ``ids`` of one table against the snapshot: ``has_dependents`` when
    any child row references the id (a cancelled ticket still blocks), else ``applied``.
    Returns ``(table_name, id, outcome)``."""
    pk = PRIMARY_KEYS[table]
    refs = None
    for parent, child, column in PARENT_LINKS:
        if parent != table:
            continue
        r = t.get(child).select(F.col(column).alias(pk))
        refs = r if refs is None else refs.unionByName(r)
    req = ids.select(F.col(pk)).distinct()
    if refs is None:
        flagged = req.withColumn("blocked", F.lit(False))
    else:
        blocked = req.join(refs, pk, "left_semi").withColumn("blocked", F.lit(True))
        flagged = req.join(blocked, pk, "left").fillna(False, ["blocked"])
    return flagged.select(
        F.lit(table).alias("table_name"), F.col(pk).alias("id"),
        F.when(F.col("blocked"), F.lit("has_dependents")).otherwise(F.lit("applied")).alias("outcome"))


def apply_guarded_delete(t: Tables, table: str, ids: DataFrame) -> tuple[Tables, DataFrame]:
    """The guarded delete and the snapshot without the deleted rows."""
    outcomes = guarded_delete(t, table, ids)
    pk = PRIMARY_KEYS[table]
    gone = outcomes.where(F.col("outcome") == "applied").select(F.col("id").alias(pk))
    return t.after_delete(**{table: t.get(table).join(gone, pk, "left_anti")}), outcomes


def guarded_delete_all(t: Tables) -> DataFrame:
    """Each of the five parent tables tried separately with every one of its ids."""
    out = None
    for table in ("buses", "routes", "schedules", "users", "employees"):
        part = guarded_delete(t, table, t.get(table))
        out = part if out is None else out.unionByName(part)
    return out


def cascade_delete(t: Tables, ids: DataFrame, table: str = "employees") -> tuple[Tables, DataFrame]:
    """The schema's ON DELETE CASCADE for rows of one parent table, given by their ids.

    Schedules of a deleted bus, route or employee go, and with every deleted schedule its
    tickets; so do tickets that carry a deleted user's or employee's id. Returns the new
    snapshot and ``(table_name, rows_removed)`` for the tables that can lose rows, counted
    over distinct rows."""
    pk = PRIMARY_KEYS[table]
    gone = ids.select(pk).distinct()
    removed, kept = {}, {}
    for name in dict.fromkeys((table, "schedules", "tickets")):
        rows = t.distinct_tickets() if name == "tickets" else t.get(name).distinct()
        marks = [gone] if pk in rows.columns else []
        if name == "tickets" and "schedules" in removed and table != "schedules":
            marks.append(removed["schedules"].select("schedule_id"))
        if marks:
            kept[name], hit = rows, None
            for m in marks:
                kept[name] = kept[name].join(m, m.columns, "left_anti")
                part = rows.join(m, m.columns, "left_semi")
                hit = part if hit is None else hit.unionByName(part)
            removed[name] = hit.distinct() if len(marks) > 1 else hit
    summary = None
    for name, rows in removed.items():
        n = rows.agg(F.count(F.lit(1)).alias("rows_removed")).select(F.lit(name).alias("table_name"), "rows_removed")
        summary = n if summary is None else summary.unionByName(n)
    return t.after_delete(**kept, clean=True), summary


def cascade_delete_impact(t: Tables) -> DataFrame:
    """What deleting each bus, route, employee, user or schedule alone would remove.

    Every schedule and every ticket names the rows whose deletion would take it along, each
    once, and the names are counted; no path is followed twice. ``revenue_removed`` is the
    current fare of the removed paid tickets."""
    def named(*parents: tuple[str, str]) -> Column:
        return F.array_distinct(F.array(*(F.struct(F.lit(name).alias("table_name"), F.col(c).alias("id"))
                                          for name, c in parents)))

    def counted(rows: DataFrame, parents: Column, row: int, schedules: int, tickets: int, revenue: Column) -> DataFrame:
        return rows.select(F.explode(parents).alias("p"), F.lit(row).alias("n"), F.lit(schedules).alias("schedules"),
                           F.lit(tickets).alias("tickets"), revenue.alias("revenue"))

    nothing = F.lit(0).cast("decimal(10,2)")
    parts = [counted(t.get(name).select(PRIMARY_KEYS[name]).distinct(), named((name, PRIMARY_KEYS[name])), 1, 0, 0, nothing)
             for name in ("buses", "routes", "employees", "users", "schedules")]
    schedules = t.schedules.select("schedule_id", "bus_id", "route_id", F.col("employee_id").alias("creator_id"), "price")
    parts.append(counted(schedules, named(("buses", "bus_id"), ("routes", "route_id"), ("employees", "creator_id")),
                         0, 1, 0, nothing))
    tickets = t.distinct_tickets("user_id", "schedule_id", "employee_id", "status").join(schedules, "schedule_id", "left")
    parts.append(counted(
        tickets, named(("users", "user_id"), ("employees", "employee_id"), ("schedules", "schedule_id"), ("buses", "bus_id"),
                       ("routes", "route_id"), ("employees", "creator_id")),
        0, 0, 1, F.when(is_paid("status"), F.coalesce("price", nothing)).otherwise(nothing)))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return (every.groupBy("p.table_name", "p.id")
            .agg(F.max("n").alias("n"), F.sum("schedules").alias("schedules_removed"),
                 F.sum("tickets").alias("tickets_removed"), F.sum("revenue").cast("decimal(20,2)").alias("revenue_removed"))
            .where("n = 1").drop("n"))


def blank_phone_employees(t: Tables) -> DataFrame:
    """Staff records whose phone number is exactly empty."""
    return t.employees.where(F.col("tel") == "").select("employee_id")


# --- runners ------------------------------------------------------------------------

def run_check_constraints(spark: SparkSession, path: str) -> DataFrame:
    return check_constraints(load_tables(spark, path))


def run_dependent_counts(spark: SparkSession, path: str) -> DataFrame:
    return dependent_counts(load_tables(spark, path))


def run_guarded_delete(spark: SparkSession, path: str) -> DataFrame:
    return guarded_delete_all(load_tables(spark, path))


def run_cascade_delete_impact(spark: SparkSession, path: str) -> DataFrame:
    return cascade_delete_impact(load_tables(spark, path))


def run_cascade_delete(spark: SparkSession, path: str) -> DataFrame:
    """Cascade-delete staff with an empty phone and write the new snapshot."""
    from seatwise.session import new_run_dir
    from seatwise.sources.snapshot import write_snapshot

    t = load_tables(spark, path)
    new, summary = cascade_delete(t, blank_phone_employees(t))
    write_snapshot(new, new_run_dir(spark, "cascade_delete"))
    return summary


# --- reference SQL over the raw exports ------------------------------------------------

def _check_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        pk = PRIMARY_KEYS[name]
        src = f"(SELECT DISTINCT * FROM {name})"
        for c in not_null_columns(name):
            parts.append(f"SELECT '{name}', {pk}, 'not_null', '{c}' FROM {src} WHERE {c} IS NULL")
        for c, n in LENGTH_LIMITS.get(name, {}).items():
            parts.append(f"SELECT '{name}', {pk}, 'length', '{c}' FROM {src} WHERE length({c}) > {n}")
        parts.append(f"SELECT '{name}', {pk}, 'primary_key', NULL FROM {src} WHERE {pk} IS NOT NULL "
                     f"GROUP BY {pk} HAVING count(*) >= 2")
    for child, column, parent in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}', {PRIMARY_KEYS[child]}, 'foreign_key', '{column}' FROM {child} c "
            f"WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p "
            f"WHERE p.{PRIMARY_KEYS[parent]} = c.{column})")
    for name in ("users", "employees"):
        pk = PRIMARY_KEYS[name]
        parts.append(
            f"SELECT '{name}', {pk}, 'unique_username', NULL FROM (SELECT DISTINCT * FROM {name}) a "
            f"WHERE (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) b "
            f"WHERE b.username = a.username) >= 2")
    parts.append(
        "SELECT 'tickets', ticket_id, 'seat_taken', NULL FROM (SELECT DISTINCT * FROM tickets) a "
        "WHERE status IS DISTINCT FROM 'cancelled' AND seat_number IS NOT NULL AND ticket_id > ("
        "SELECT min(ticket_id) FROM tickets b WHERE b.schedule_id = a.schedule_id "
        "AND b.seat_number = a.seat_number AND b.status IS DISTINCT FROM 'cancelled')")
    body = "\nUNION ALL ".join(parts)
    return ("SELECT DISTINCT * FROM (" + body +
            ") v(table_name, id, rule, column_name)")


CHECK_CONSTRAINTS_SQL = _check_sql()

DEPENDENT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{parent}' AS parent_table, p.{PRIMARY_KEYS[parent]} AS parent_id, "
    f"'{child}' AS child_table, '{column}' AS child_column, "
    f"(SELECT count(DISTINCT c.{PRIMARY_KEYS[child]}) FROM {child} c "
    f"WHERE c.{column} = p.{PRIMARY_KEYS[parent]}) AS n "
    f"FROM (SELECT DISTINCT {PRIMARY_KEYS[parent]} FROM {parent}) p"
    for parent, child, column in PARENT_LINKS)

GUARDED_DELETE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, p.{PRIMARY_KEYS[table]} AS id, CASE WHEN "
    + " OR ".join(
        f"EXISTS (SELECT 1 FROM {child} c WHERE c.{column} = p.{PRIMARY_KEYS[table]})"
        for parent, child, column in PARENT_LINKS if parent == table)
    + f" THEN 'has_dependents' ELSE 'applied' END AS outcome "
      f"FROM (SELECT DISTINCT {PRIMARY_KEYS[table]} FROM {table}) p"
    for table in ("buses", "routes", "schedules", "users", "employees"))

CASCADE_DELETE_SQL = """
WITH e AS (SELECT DISTINCT employee_id FROM employees WHERE tel = ''),
s AS (SELECT DISTINCT schedule_id FROM schedules WHERE employee_id IN (SELECT employee_id FROM e))
SELECT 'employees' AS table_name,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM employees) WHERE employee_id IN (SELECT * FROM e)) AS rows_removed
UNION ALL SELECT 'schedules',
  (SELECT count(*) FROM (SELECT DISTINCT * FROM schedules) WHERE employee_id IN (SELECT * FROM e))
UNION ALL SELECT 'tickets',
  (SELECT count(DISTINCT ticket_id) FROM tickets
   WHERE schedule_id IN (SELECT * FROM s) OR employee_id IN (SELECT * FROM e))
"""

CASCADE_DELETE_IMPACT_SQL = """
WITH tk AS (SELECT DISTINCT * FROM tickets),
hit AS (
  SELECT 'buses' AS table_name, s.bus_id AS id, tk.ticket_id FROM tk JOIN schedules s USING (schedule_id)
  UNION SELECT 'routes', s.route_id, tk.ticket_id FROM tk JOIN schedules s USING (schedule_id)
  UNION SELECT 'employees', s.employee_id, tk.ticket_id FROM tk JOIN schedules s USING (schedule_id)
  UNION SELECT 'employees', employee_id, ticket_id FROM tk
  UNION SELECT 'users', user_id, ticket_id FROM tk
  UNION SELECT 'schedules', schedule_id, ticket_id FROM tk),
t AS (
  SELECT table_name, id, count(*) AS n,
    sum(CASE WHEN tk.status IN ('confirmed', 'issued') THEN COALESCE(s.price, 0) ELSE 0 END) AS revenue
  FROM hit JOIN tk USING (ticket_id) LEFT JOIN schedules s USING (schedule_id) GROUP BY 1, 2),
sc AS (
  SELECT 'buses' AS table_name, bus_id AS id, count(*) AS n FROM schedules GROUP BY 2
  UNION ALL SELECT 'routes', route_id, count(*) FROM schedules GROUP BY 2
  UNION ALL SELECT 'employees', employee_id, count(*) FROM schedules GROUP BY 2),
p AS (
  SELECT 'buses' AS table_name, bus_id AS id FROM buses UNION SELECT 'routes', route_id FROM routes
  UNION SELECT 'employees', employee_id FROM employees UNION SELECT 'users', user_id FROM users
  UNION SELECT 'schedules', schedule_id FROM schedules)
SELECT p.table_name, p.id, COALESCE(sc.n, 0) AS schedules_removed, COALESCE(t.n, 0) AS tickets_removed,
  CAST(COALESCE(t.revenue, 0) AS DECIMAL(20,2)) AS revenue_removed
FROM p LEFT JOIN sc USING (table_name, id) LEFT JOIN t USING (table_name, id)
"""
