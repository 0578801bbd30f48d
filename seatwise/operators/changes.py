"""Form posts re-aimed as change batches: buses, routes, schedules and accounts.

A batch is applied to a snapshot and the result equals applying its posts one at a
time in ``seq`` order. Because posts in these logs only insert rows or overwrite a
row's fields (nothing here deletes), the serial result has a closed form:

* an insert is applied exactly when it validates, and its new id is the snapshot's
  highest id plus the number of applied inserts up to its seq (:mod:`ids`);
* an update of id ``x`` at seq ``s`` finds its row when ``x`` is in the snapshot or was
  handed out by an insert before ``s``;
* the final value of each row is the one written by its last applied post
  (``max_by`` over seq, a partial aggregate that stays cheap for a hot row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.expressions import (
    clock_seconds, collated, decimal_prefix, int_prefix, is_blank, strict_date,
)
from seatwise.operators.groups import decided
from seatwise.operators.ids import high_water, running_count
from seatwise.sources.tables import LENGTH_LIMITS, PRIMARY_KEYS, Tables, load_log, load_tables

OUTCOME_COLUMNS = ["seq", "outcome"]


def _errors(*checks: tuple[Column, str]) -> Column:
    """Names of the failing fields, in the given order."""
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for c, name in checks]))


def _text_errors(limits: dict[str, int], required: list[str], optional: list[str]) -> Column:
    checks = [(is_blank(c) | (F.char_length(c) > limits[c]), c) for c in required]
    checks += [(F.coalesce(F.char_length(c) > limits[c], F.lit(False)), c) for c in optional]
    return _errors(*checks)


def _upsert(t: Tables, name: str, posts: DataFrame, value_cols: list[str],
            valid: Column) -> tuple[DataFrame, DataFrame]:
    """Serial insert-or-update of ``posts`` (with ``seq``, ``target`` = parsed id and the
    value columns) against one table. Returns the new table and per-post
    ``(seq, new_or_target_id, outcome, valid, is_insert)``."""
    snapshot, key, hw = t.get(name), PRIMARY_KEYS[name], high_water(t, name)
    p = posts.withColumn("_valid", valid).withColumn("_insert", ~(F.col("target") > 0))
    applied_insert = F.col("_valid") & F.col("_insert")
    p = running_count(p, applied_insert, "seq", "_ins_upto")
    p = p.withColumn("_new_id", F.when(applied_insert, F.lit(hw) + F.col("_ins_upto")))
    known = snapshot.select(F.col(key).alias("target")).distinct().withColumn("_known", F.lit(True))
    p = p.join(known, "target", "left")
    inserted_before = (F.col("target") > F.lit(hw)) & (F.col("target") <= F.lit(hw) + F.col("_ins_upto"))
    found = F.coalesce(F.col("_known"), F.lit(False)) | inserted_before
    outcome = (F.when(~F.col("_valid"), F.lit("invalid"))
               .when(F.col("_insert"), F.lit("applied"))
               .when(found, F.lit("applied"))
               .otherwise(F.lit("not_found")))
    p = p.withColumn("outcome", outcome).withColumn(
        "out_id", F.when(F.col("_insert"), F.col("_new_id")).otherwise(F.col("target")))
    p = decided(p)
    writes = p.where(F.col("outcome") == "applied").select(
        F.col("out_id").alias(key), "seq", *value_cols)
    base = snapshot.select(key, F.lit(None).cast("bigint").alias("seq"), *value_cols)
    merged = (base.unionByName(writes)
              .groupBy(key)
              .agg(F.max_by(F.struct(*value_cols), F.coalesce("seq", F.lit(-1).cast("bigint")))
                   .alias("_v"))
              .select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols]))
    return merged, p


def apply_bus_changes(t: Tables, posts: DataFrame) -> tuple[Tables, DataFrame]:
    """Bus form posts: id > 0 updates name and type, anything else inserts."""
    lim = LENGTH_LIMITS["buses"]
    errors = _text_errors(lim, ["bus_name", "bus_type"], [])
    p = posts.select("seq", int_prefix("bus_id", null_stays_null=False).alias("target"),
                     "bus_name", "bus_type", errors.alias("errors"))
    new, out = _upsert(t, "buses", p, ["bus_name", "bus_type"], F.size("errors") == 0)
    return t.with_(buses=new), out.select("seq", F.col("out_id").alias("bus_id"), "outcome", "errors")


def apply_route_changes(t: Tables, posts: DataFrame) -> tuple[Tables, DataFrame]:
    """Route form posts: id > 0 updates places and detail (a blank detail overwrites),
    anything else inserts. Duplicate place pairs are accepted."""
    lim = LENGTH_LIMITS["routes"]
    errors = _text_errors(lim, ["source", "destination"], ["detail"])
    p = posts.select("seq", int_prefix("route_id", null_stays_null=False).alias("target"),
                     "source", "destination", "detail", errors.alias("errors"))
    new, out = _upsert(t, "routes", p, ["source", "destination", "detail"],
                       F.size("errors") == 0)
    return t.with_(routes=new), out.select("seq", F.col("out_id").alias("route_id"), "outcome",
                                           "errors")


def typed_schedule_posts(t: Tables, posts: DataFrame, *others: str) -> DataFrame:
    """Schedule form posts typed from raw text, with the ``errors`` found against the buses
    and routes tables. ``others`` names columns to keep as they are."""
    typed = posts.select(
        "seq", *others,
        int_prefix("schedule_id", null_stays_null=False).alias("target"),
        int_prefix("bus_id", null_stays_null=False).alias("bus_id"),
        int_prefix("route_id", null_stays_null=False).alias("route_id"),
        strict_date("date_travel").alias("date_travel"),
        clock_seconds("departure_time").alias("departure_time"),
        clock_seconds("arrival_time").alias("arrival_time"),
        decimal_prefix("price", 10, 38, null_stays_null=False).alias("price_sent"),
    )
    buses = t.buses.select("bus_id").distinct().withColumn("_bus_ok", F.lit(True))
    routes = t.routes.select("route_id").distinct().withColumn("_route_ok", F.lit(True))
    typed = typed.join(buses, "bus_id", "left").join(routes, "route_id", "left")
    errors = _errors(
        ((F.col("bus_id") <= 0) | F.col("_bus_ok").isNull(), "bus_id"),
        ((F.col("route_id") <= 0) | F.col("_route_ok").isNull(), "route_id"),
        (F.col("date_travel").isNull(), "date_travel"),
        (F.col("departure_time").isNull(), "departure_time"),
        (F.col("arrival_time").isNull(), "arrival_time"),
        (~(F.col("price_sent") > 0) | F.col("price_sent").try_cast("decimal(10,2)").isNull(), "price"),
    )
    return typed.withColumn("errors", errors).withColumn(
        "price", F.col("price_sent").try_cast("decimal(10,2)"))


def apply_schedule_changes(t: Tables, posts: DataFrame) -> tuple[Tables, DataFrame]:
    """Schedule form posts, typed from raw text, validated against the buses and routes
    tables, then inserted (recording the acting employee) or updated (employee kept)."""
    p = typed_schedule_posts(t, posts, "acting_employee_id")
    value_cols = ["bus_id", "route_id", "date_travel", "departure_time", "arrival_time", "price"]
    new, out = _upsert(t, "schedules", p, value_cols, F.size("errors") == 0)
    # inserts record the acting employee; updates keep the stored employee_id
    stored_emp = t.schedules.select("schedule_id", F.col("employee_id").alias("_stored_emp"))
    first_emp = (out.where(F.col("_insert") & (F.col("outcome") == "applied"))
                 .select(F.col("out_id").alias("schedule_id"),
                         F.col("acting_employee_id").alias("_ins_emp")))
    new = (new.join(stored_emp, "schedule_id", "left")
           .join(first_emp, "schedule_id", "left")
           .withColumn("employee_id", F.coalesce("_stored_emp", "_ins_emp"))
           .select("schedule_id", "bus_id", "route_id", "employee_id", "date_travel",
                   "departure_time", "arrival_time", "price"))
    return t.with_(schedules=new), out.select(
        "seq", F.col("out_id").alias("schedule_id"), "outcome", "errors")


# --- accounts -------------------------------------------------------------------------

ROLE_TABLES = {"user": ("users", "user_id"), "employee": ("employees", "employee_id")}


def apply_account_changes(t: Tables, posts: DataFrame, collation: str | None = None) -> tuple[Tables, DataFrame]:
    """Registrations and profile edits of passengers (role 'user') and staff (role
    'employee') in seq order. A username already in that table, or registered at a lower
    seq, is refused as 'duplicate'; usernames are compared exactly unless a ``collation`` is
    named. Profile edits overwrite names and phone only."""
    lim, name = LENGTH_LIMITS["users"], collated("username", collation)

    def too_long(c: str, n: int) -> Column:
        return F.coalesce(F.char_length(c) > n, F.lit(False))

    reg_invalid = (F.col("username").isNull() | F.col("first_name").isNull()
                   | F.col("last_name").isNull() | F.col("tel").isNull()
                   | F.col("username").isin("", "0")
                   | too_long("username", lim["username"]) | too_long("first_name", lim["first_name"])
                   | too_long("last_name", lim["last_name"]) | too_long("tel", lim["tel"]))
    prof_invalid = (F.col("first_name").isNull() | F.col("last_name").isNull()
                    | F.col("tel").isNull() | too_long("first_name", lim["first_name"])
                    | too_long("last_name", lim["last_name"]) | too_long("tel", lim["tel"]))
    outcomes = []
    new_tables = {}
    known_role = F.col("role").isin(*ROLE_TABLES)
    known_kind = F.col("kind").isin("register", "profile")
    for role, (table, key) in ROLE_TABLES.items():
        snap = t.get(table)
        hw = high_water(t, table)
        mine = posts.where(known_role & known_kind & (F.col("role") == role))
        # registrations: first valid one per new username wins, in seq order
        reg = mine.where(F.col("kind") == "register").withColumn("_invalid", reg_invalid) \
            .withColumn("_name", name)
        taken = snap.select(name.alias("_name")).distinct().withColumn("_taken", F.lit(True))
        first = (reg.where(~F.col("_invalid")).groupBy("_name")
                 .agg(F.min("seq").alias("_first_seq")))
        reg = reg.join(taken, "_name", "left").join(first, "_name", "left").drop("_name")
        ok = ~F.col("_invalid") & F.col("_taken").isNull() & (F.col("seq") == F.col("_first_seq"))
        reg = running_count(reg, ok, "seq", "_n")
        reg = reg.withColumn("outcome", F.when(F.col("_invalid"), F.lit("invalid"))
                             .when(ok, F.lit("applied")).otherwise(F.lit("duplicate"))) \
                 .withColumn("account_id", F.when(ok, F.lit(hw) + F.col("_n")))
        reg = decided(reg)
        # profile edits: the account exists in the snapshot or was registered earlier
        prof = mine.where(F.col("kind") == "profile")
        ids = snap.select(F.col(key).alias("account_id")).distinct().withColumn("_known", F.lit(True))
        new_rows = reg.where(F.col("outcome") == "applied").select(
            "account_id", F.col("seq").alias("_reg_seq"))
        prof = prof.join(ids, "account_id", "left").join(new_rows, "account_id", "left")
        found = F.col("_known").isNotNull() | F.coalesce(F.col("_reg_seq") < F.col("seq"), F.lit(False))
        prof = prof.withColumn("outcome", F.when(~found, F.lit("not_found"))
                               .when(prof_invalid, F.lit("invalid")).otherwise(F.lit("applied")))
        outcomes.append(reg.select("seq", "role", "account_id", "outcome"))
        outcomes.append(prof.select("seq", "role", "account_id", "outcome"))
        # final table: snapshot + registrations, then the last applied profile edit
        vals = ["first_name", "last_name", "tel"]
        base = snap.select(key, "username", *vals, F.lit(None).cast("bigint").alias("seq"))
        added = reg.where(F.col("outcome") == "applied").select(
            F.col("account_id").alias(key), "username", *vals, "seq")
        edits = prof.where(F.col("outcome") == "applied").select(
            F.col("account_id").alias(key), F.lit(None).cast("string").alias("username"),
            *vals, "seq")
        rows = base.unionByName(added).unionByName(edits)
        latest = rows.groupBy(key).agg(
            F.max_by(F.struct(*vals), F.coalesce("seq", F.lit(-1).cast("bigint"))).alias("_v"),
            F.max("username").alias("username"))
        new_tables[table] = latest.select(key, "username", *[F.col(f"_v.{c}").alias(c) for c in vals])
    other = posts.where(~(known_role & known_kind) | F.col("role").isNull() | F.col("kind").isNull()) \
        .select("seq", "role", F.lit(None).cast("bigint").alias("account_id"),
                F.lit("invalid").alias("outcome"))
    out = outcomes[0]
    for o in outcomes[1:]:
        out = out.unionByName(o)
    return t.with_(**new_tables), out.unionByName(other)


# --- runners: apply a log to the exports, write the new table and the outcomes --------

def _write_and_return(spark: SparkSession, kind: str, tables: dict[str, DataFrame],
                      outcomes: DataFrame) -> DataFrame:
    from seatwise.session import new_run_dir

    out_dir = new_run_dir(spark, kind)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    return spark.read.parquet(f"{out_dir}/outcomes")


def run_apply_bus_changes(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    new, out = apply_bus_changes(t, load_log(spark, path, "bus_changes"))
    return _write_and_return(spark, "bus_changes", {"buses": new.buses}, out)


def run_apply_route_changes(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    new, out = apply_route_changes(t, load_log(spark, path, "route_changes"))
    return _write_and_return(spark, "route_changes", {"routes": new.routes}, out)


def run_apply_schedule_changes(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    new, out = apply_schedule_changes(t, load_log(spark, path, "schedule_changes"))
    return _write_and_return(spark, "schedule_changes", {"schedules": new.schedules}, out)


def run_apply_account_changes(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    new, out = apply_account_changes(t, load_log(spark, path, "account_changes"))
    return _write_and_return(spark, "account_changes",
                             {"users": new.users, "employees": new.employees}, out)


# --- validation on its own --------------------------------------------------------------

def validate_changes(table: str, batch: DataFrame, t: Tables | None = None) -> DataFrame:
    """The batch with ``errors``: every failing field of each post, in form order.

    ``table`` is 'buses', 'routes', 'bookings' (ticket_commands rows asking to book, where
    only a blank seat is an error here) or 'schedules', whose buses and routes are looked up
    in ``t``.
    """
    if table == "schedules":
        return batch.join(typed_schedule_posts(t, batch).select("seq", "errors"), "seq").select(*batch.columns, "errors")
    if table == "buses":
        errors = _text_errors(LENGTH_LIMITS["buses"], ["bus_name", "bus_type"], [])
    elif table == "routes":
        errors = _text_errors(LENGTH_LIMITS["routes"], ["source", "destination"], ["detail"])
    elif table == "bookings":
        errors = _errors((is_blank("seat_number"), "seat_number"))
    else:
        raise ValueError("table must be 'buses', 'routes', 'schedules' or 'bookings'")
    return batch.withColumn("errors", errors)
