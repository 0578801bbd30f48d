"""Command line: run one job over a folder of exports.

    python -m seatwise list
    python -m seatwise run route_performance /data/exports --out /data/out/route_perf
    python -m seatwise run nightly_refresh /data/exports --show 20

``run`` writes the job's result as Parquet to ``--out`` when given, and prints the first
``--show`` rows otherwise. Jobs that change data also write their new tables below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

# Job name -> "module:function" of its runner, which takes (spark, exports_folder).
JOBS = {
    name: f"seatwise.operators.{module}:run_{name}"
    for module, names in {
        "reports": ["booking_summary", "daily_bookings", "route_performance", "bus_utilization",
                    "employee_performance", "monthly_revenue_history", "user_monthly_spend",
                    "total_revenue", "month_revenue", "entity_counts", "status_counts",
                    "day_counts", "daily_activity_all_days", "staff_dashboard"],
        "trips": ["schedule_board", "schedule_detail", "departures_on", "ticket_ledger",
                  "ticket_detail_staff", "ticket_detail_owner", "user_tickets", "lookup_by_key"],
        "listings": ["list_buses", "list_routes", "distinct_places", "newest_routes",
                     "popular_routes_all", "popular_routes_booked", "upcoming_departures",
                     "recent_tickets"],
        "seats": ["booked_seats", "seat_map", "seat_occupancy", "seat_conflicts",
                  "double_booked_seats", "reseat_passengers"],
        "fields": ["travel_duration", "travel_flags", "display_fields", "status_label",
                   "coerce_schedule_fields", "cancel_blocked", "allowed_actions"],
        "people": ["user_trip_stats", "user_status_counts", "user_directory", "employee_workload",
                   "recent_bookings_per_user", "upcoming_trips_per_user",
                   "recent_schedules_per_employee", "recent_tickets_per_employee",
                   "routes_booked", "recommend_routes", "resolve_accounts", "passenger_dashboard"],
        "integrity": ["check_constraints", "dependent_counts", "guarded_delete", "cascade_delete",
                      "cascade_delete_impact"],
        "search": ["bulk_trip_search", "unmet_search_demand", "search_connections",
                   "search_conversion", "suggest_places", "route_reachability"],
        "planning": ["bus_rotation", "fleet_peak_demand", "booking_pace"],
        "timetable": ["merge_duplicate_routes", "extend_timetable"],
        "holds": ["release_unpaid_seats"],
        "privacy": ["erase_inactive_passengers"],
        "history": ["ticket_status_history", "revenue_restatement"],
        "approx": ["approx_fare_quantiles", "approx_passengers_per_route", "approx_top_routes"],
        "changes": ["apply_bus_changes", "apply_route_changes", "apply_schedule_changes",
                    "apply_account_changes"],
        "commands": ["replay_ticket_commands", "book_seats", "set_ticket_status_strict"],
        "anomalies": ["issue_lag_per_employee", "route_fare_changes"],
        "models": ["cancellation_model", "route_recommender_cf", "demand_forecast"],
    }.items()
    for name in names
}
JOBS.update({
    "load_snapshot": "seatwise.sources.snapshot:run_load_snapshot",
    "stream_ticket_commands": "seatwise.streaming.live:run_stream_ticket_commands",
    "stream_daily_bookings": "seatwise.streaming.live:run_stream_daily_bookings",
    "stream_seat_availability": "seatwise.streaming.live:run_stream_seat_availability",
    "publish_monthly_reports": "seatwise.plans.publish:run_publish_monthly_reports",
    "nightly_refresh": "seatwise.plans.nightly:run_nightly_refresh",
})


KEEPS_RUNS = {"nightly_refresh", "publish_monthly_reports", "stream_ticket_commands",
              "stream_daily_bookings", "stream_seat_availability"}


def runner(name: str):
    module, func = JOBS[name].split(":")
    return getattr(importlib.import_module(module), func)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="seatwise")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of exports")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("exports")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--run-dir", help="folder of the run: a stopped nightly refresh or stream "
                     "resumes there, and reports replace earlier ones of their window")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.cmd == "run" and args.run_dir and args.job not in KEEPS_RUNS:
        parser.error(f"{args.job} has no run folder")
    if args.cmd == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    from pyspark.sql import SparkSession

    from seatwise.session import build_session

    spark = (build_session(args.master) if args.master
             else SparkSession.builder.appName(f"seatwise-{args.job}").getOrCreate())
    df = runner(args.job)(spark, args.exports, **({"run_dir": args.run_dir} if args.run_dir else {}))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
