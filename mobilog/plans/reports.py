"""Runs that store every report of a day, or of a range of days.

From a shell, ``python -m mobilog.plans.reports INPUT TABLES 2026-04-30`` stores the
daily reports of one day, and with a second day the funnel and attribution
results of the range.  A missing or malformed day is an error.
"""

from __future__ import annotations

import datetime as _dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilog.operators import activity, attribution, events, funnel, geo, retention, traffic
from mobilog.session import build_session, stored
from mobilog.sources.tables import day_range, parse_day, read_table


def _store(results: dict[str, DataFrame], tables: str, partition: dict[str, _dt.date]) -> None:
    """Write each result under ``partition``, whole, also when it has no rows."""
    folder = "/".join(f"{name}={day.isoformat()}" for name, day in partition.items())
    for name, rows in results.items():
        rows.write.mode("overwrite").parquet(f"{tables}/{name}/{folder}")


def _count(spark: SparkSession, results: dict[str, DataFrame], tables: str, partition: dict[str, _dt.date], name_column: str) -> DataFrame:
    """How many rows each table holds under ``partition``."""
    folder = "/".join(f"{name}={day.isoformat()}" for name, day in partition.items())
    rows = [(name, spark.read.schema(df.schema).parquet(f"{tables}/{name}/{folder}").count()) for name, df in results.items()]
    return spark.createDataFrame(rows, f"{name_column} string, row_count long")


def daily_reports(spark: SparkSession, source: str, tables: str, day, start="2026-03-01") -> DataFrame:
    """Store the nine reports of ``day`` under ``report_day`` and return (report_name, row_count).

    Reports on devices and funnels look back to ``start``.  The day's sessions, the
    active days and the registry are computed once for all reports.  A rerun
    replaces the day's rows of each report and nothing else.
    """
    day, start = parse_day(day), parse_day(start)
    clean = events.clean_events(read_table(spark, source, "app_event_log")).where(F.col("dt").between(F.lit(start), F.lit(day)))
    dimension, replies = geo.build_geo_dimension(read_table(spark, source, "area_nodes")), read_table(spark, source, "geo_replies")
    sessions = stored(traffic.session_summary(geo.enrich_geo(events.split_sessions(clean.where(F.col("dt") == F.lit(day))), dimension, replies)), "day-sessions")
    active = stored(activity.daily_active(clean), "active-days")
    ranges = stored(activity.active_range_backfill(read_table(spark, source, "active_range_snapshot"), active, day), "active-ranges")
    known = read_table(spark, source, "device_registry")
    registry = stored(retention.registry(known, retention.new_devices(active, known)), "registry")
    cohorts = retention.new_device_counts(registry)
    counts = stored(retention.retention_counts(retention.retained_devices(registry, active)).where(
        F.date_add("create_date", F.col("retention_day")) == F.lit(day)), "retention-counts")
    definitions = funnel.funnel_definitions(read_table(spark, source, "funnel_steps"))
    steps = funnel.funnel_step_counts(funnel.funnel_progress(clean, definitions, start, day), definitions, start, day)
    results = {
        "visit_count": traffic.visit_stats(sessions),
        "traffic_cube": traffic.traffic_cube(sessions),
        "max_streak": activity.max_streak(ranges, F.lit(day)),
        "streak_bands": activity.streak_buckets(ranges, F.lit(day)),
        "silent_devices": activity.silent_devices(ranges, F.lit(day)),
        "new_devices": cohorts.where(F.col("create_date") == F.lit(day)),
        "retention_count": counts,
        "retention_rate": retention.retention_rates(counts, cohorts),
        "funnel_rate": funnel.funnel_rates(steps),
    }
    _store(results, tables, {"report_day": day})
    return _count(spark, results, tables, {"report_day": day}, "report_name")


def conversion_results(spark: SparkSession, source: str, tables: str, start, end) -> DataFrame:
    """Store the funnel and attribution results of the days in [start, end] and return (table_name, start_date, end_date, row_count).

    Only events of these days count, so no journey reaches back before them.  Each
    range has its own part of every table: a rerun replaces it, with equal rows
    kept, and leaves other ranges alone.
    """
    days = day_range(start, end)
    start, end = days[0], days[-1]
    clean = events.clean_events(read_table(spark, source, "app_event_log")).where(F.col("dt").between(F.lit(start), F.lit(end)))
    definitions = funnel.funnel_definitions(read_table(spark, source, "funnel_steps"))
    progress = stored(funnel.funnel_progress(clean, definitions, start, end), "funnel-progress")
    steps = stored(funnel.funnel_step_counts(progress, definitions, start, end), "funnel-steps")
    results = {
        "funnel_progress": progress,
        "funnel_steps": steps,
        "funnel_rates": funnel.funnel_rates(steps),
        "attribution": attribution.first_touch_attribution(clean),
    }
    part = {"start_date": start, "end_date": end}
    _store(results, tables, part)
    return _count(spark, results, tables, part, "table_name").select(
        "table_name", F.lit(start).alias("start_date"), F.lit(end).alias("end_date"), "row_count")


def main(arguments: list[str]) -> int:
    """Run from the shell; 2 stands for wrong arguments."""
    if len(arguments) not in (3, 4):
        print("usage: python -m mobilog.plans.reports INPUT TABLES DAY [LAST_DAY]", file=sys.stderr)
        return 2
    source, tables, *days = arguments
    try:
        days = [parse_day(day) for day in days]
        if len(days) == 2:
            day_range(*days)
    except ValueError as error:
        print(error, file=sys.stderr)
        return 2
    spark = build_session("mobilog-reports")
    (daily_reports if len(days) == 1 else conversion_results)(spark, source, tables, *days).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
