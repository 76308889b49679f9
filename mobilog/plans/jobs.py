"""Ready-made jobs over a warehouse folder of input tables.

Each job takes ``(spark, root)``, where ``root`` holds the input tables as
``<name>.parquet``, and returns the job's result as a DataFrame; reporting
parameters (days, ranges) are keyword arguments with the standard reporting
window as defaults.  Jobs that maintain tables (the daily chain, backfills,
registry upserts, rolling snapshots) write under a fresh folder beneath the
session's checkpoint root and return what they wrote.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilog.functions.columns import geohash5, valid_point
from mobilog.operators import activity as act
from mobilog.operators import approx, attribution, events, funnel, geo, history, identity, nearest, paths, quality, related, retention, traffic
from mobilog.plans import reports, restate, warehouse
from mobilog.plans.activity import rolling_snapshots
from mobilog.plans.tables import appends, creates, keeps
from mobilog.schemas import GEO_DIMENSION
from mobilog.session import scratch_path, stored
from mobilog.sources.sinks import append_rows, create_table, path_exists, replace_partitions
from mobilog.sources.tables import parse_day, read_table, scan_partitions

WINDOW_START = "2026-03-01"  # first day of the standard reporting window
WINDOW_END = "2026-04-30"  # last day of the standard reporting window


# ---------------------------------------------------------------- building blocks

def _raw(spark, root) -> DataFrame:
    return read_table(spark, root, "app_event_log")


def _clean(spark, root) -> DataFrame:
    return events.clean_events(_raw(spark, root))


def _split(spark, root, gap_ms: int = 15_000) -> DataFrame:
    return events.split_sessions(_clean(spark, root), gap_ms=gap_ms)


def _dimension(spark, root) -> DataFrame:
    return geo.build_geo_dimension(read_table(spark, root, "area_nodes"))


def _detail(spark, root) -> DataFrame:
    return geo.enrich_geo(_split(spark, root), _dimension(spark, root), read_table(spark, root, "geo_replies"))


def _sessions(spark, root) -> DataFrame:
    return traffic.session_summary(_detail(spark, root))


def _active(spark, root) -> DataFrame:
    return act.daily_active(_clean(spark, root))


def _window_active(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    return _active(spark, root).where(F.col("dt").between(F.lit(parse_day(start)), F.lit(parse_day(end))))


def _new_devices(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    return retention.new_devices(_window_active(spark, root, start, end), read_table(spark, root, "device_registry"))


def _registry(spark, root) -> DataFrame:
    return retention.registry(read_table(spark, root, "device_registry"), _new_devices(spark, root))


def _snapshot(spark, root) -> DataFrame:
    return read_table(spark, root, "active_range_snapshot")


def _ranges_as_of(spark, root, day=WINDOW_END) -> DataFrame:
    return act.active_range_backfill(_snapshot(spark, root), _active(spark, root), day)


def _funnel_defs(spark, root) -> DataFrame:
    return funnel.funnel_definitions(read_table(spark, root, "funnel_steps"))


def _progress(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    return funnel.funnel_progress(_clean(spark, root), _funnel_defs(spark, root), start, end)


# ---------------------------------------------------------------- event preparation

@keeps("washed", "dt")
def wash_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Clean raw events of every day (see ``events.clean_events``)."""
    return _clean(spark, root)


@keeps("split", "dt", together=True)
def split_event_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Washed events with sessions re-cut at gaps over 15 seconds."""
    return _split(spark, root)


def scan_event_partitions(spark: SparkSession, root: str, start="2026-04-01", end="2026-04-07") -> DataFrame:
    """Raw events of an inclusive range of daily partitions, unfiltered otherwise."""
    return scan_partitions(_raw(spark, root), start, end)


def wash_rejection_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows rejected by cleaning per day and first failing check."""
    return events.rejection_counts(_raw(spark, root))


@keeps("rejected", "dt")
def quarantine_rejected_events(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected raw row with its reason."""
    return events.rejected_events(_raw(spark, root))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows filed under a day other than their event day."""
    return quality.late_events(_raw(spark, root))


def duplicate_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated raw rows per day."""
    return quality.duplicate_audit(_raw(spark, root))


def session_split_skew_audit(spark: SparkSession, root: str) -> DataFrame:
    """Client sessions and devices with more than five percent of a day's clean events."""
    return quality.heavy_keys(_clean(spark, root))


def event_type_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean events and distinct devices per day and exact event id."""
    return (_clean(spark, root).groupBy("dt", "eventid")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("deviceid").alias("devices")))


def device_daily_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per device and day: events, sessions, page views and active span."""
    return traffic.device_daily_profile(_split(spark, root))


# ---------------------------------------------------------------- geography

@creates("area_dimension")
def build_area_geo_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The street-level geo dimension keyed by geohash cell."""
    return _dimension(spark, root)


def assign_geohash_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw event point with its geohash cell."""
    return geo.distinct_point_cells(_raw(spark, root))


def enrich_event_detail(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Split events with province, city and district, kept by day; points that replies name join the geo dimension."""
    tables = tables or scratch_path(spark, "tables")
    detail = replace_partitions(_detail(spark, root), f"{tables}/detail", ["dt"], together=True)
    dimension = _dimension(spark, root)
    _grow(dimension, geo.resolve_geo_misses(detail, dimension, read_table(spark, root, "geo_replies"), resolved_only=True), tables)
    return detail


def _grow(dimension: DataFrame, misses: DataFrame, tables: str) -> DataFrame:
    """The stored geo dimension, created if it is not there, with each resolved point appended once."""
    spark, path = dimension.sparkSession, f"{tables}/geo_dimension"
    if not path_exists(spark, path):
        create_table(dimension, path)
    held = spark.read.schema(GEO_DIMENSION).parquet(path)
    geo.new_dimension_rows(held, misses).write.mode("append").parquet(path)
    return spark.read.schema(GEO_DIMENSION).parquet(path)


@keeps("detail", "dt", together=True)
def enrich_event_detail_without_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Split events named from stored geocoder replies alone."""
    return geo.enrich_geo(_split(spark, root), None, read_table(spark, root, "geo_replies"))


def resolve_geo_misses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clean points outside the dimension, named from stored replies."""
    return geo.resolve_geo_misses(_clean(spark, root), _dimension(spark, root), read_table(spark, root, "geo_replies"))


def grow_geo_dimension(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """The stored dimension after successfully resolved miss points were appended; a rerun appends none."""
    return _grow(_dimension(spark, root), resolve_geo_misses(spark, root), tables or scratch_path(spark, "tables"))


def geo_cell_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Dimension cells whose streets disagree on names."""
    return geo.cell_conflicts(_dimension(spark, root))


@keeps("area_issues", "reason")
def validate_area_tree(spark: SparkSession, root: str) -> DataFrame:
    """Area-tree nodes that cannot give a complete path or lack a street point."""
    return geo.area_tree_issues(read_table(spark, root, "area_nodes"))


def geo_miss_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily enriched events by the rule that named their place.

    Enrichment keeps one row per clean event, so the split is not needed here.
    """
    classified = geo.enrich_geo_classified(_clean(spark, root), _dimension(spark, root),
                                           read_table(spark, root, "geo_replies"))
    src = F.col("geo_source")
    return (classified.groupBy("dt")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(src == "dimension").alias("dimension_hits"),
                 F.count_if(src == "reply").alias("reply_hits"),
                 F.count_if(src == "unknown").alias("unknown"),
                 F.count_if(src == "no_point").alias("no_point")))


def province_daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices and events per day and province of enriched events."""
    detail = geo.enrich_geo(_clean(spark, root), _dimension(spark, root), read_table(spark, root, "geo_replies"))
    return (detail.groupBy("dt", "province")
            .agg(F.count_distinct("deviceid").alias("devices"), F.count(F.lit(1)).alias("events")))


def _cells(spark, root) -> DataFrame:
    return (_clean(spark, root).where(valid_point())
            .select("dt", "deviceid", geohash5().alias("geohash5")))


def geohash_cell_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily events and distinct devices per geohash cell."""
    return (_cells(spark, root).groupBy("dt", "geohash5")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("deviceid").alias("devices")))


def nearest_street_for_unknown_points(spark: SparkSession, root: str) -> DataFrame:
    """The nearest known street of every point that neither the dimension nor a stored reply names."""
    return nearest.nearest_streets(resolve_geo_misses(spark, root).where(~F.col("resolved")), _dimension(spark, root))


# ---------------------------------------------------------------- traffic

@keeps("sessions", "dt")
def session_aggregation_daily(spark: SparkSession, root: str) -> DataFrame:
    """Entry page and duration of each page-view session group."""
    return _sessions(spark, root)


@keeps("visit_count", "dt")
def visit_count_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Daily sessions, devices and sessions per device by province."""
    return traffic.visit_stats(_sessions(spark, root), by=("province",))


@keeps("traffic_cube", "dt")
def session_traffic_cube(spark: SparkSession, root: str) -> DataFrame:
    """Daily session measures over the six fixed groupings."""
    return traffic.traffic_cube(_sessions(spark, root))


def device_type_daily_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits (30-minute sessions with a page view) and devices per device type and day."""
    visits = traffic.session_summary(_split(spark, root, gap_ms=1_800_000),
                                     keys=["dt", "deviceid", "newsessionid", "devicetype"])
    return traffic.visit_stats(visits, by=("devicetype",))


def entry_page_top_urls(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent entry pages of each day."""
    return traffic.top_entry_pages(_sessions(spark, root), 10)


def daily_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers per day: active and new devices, sessions and page-view sessions."""
    new = (_new_devices(spark, root).groupBy(F.col("create_date").alias("dt"))
           .agg(F.count(F.lit(1)).alias("new_devices")))
    out = traffic.daily_session_totals(_detail(spark, root)).join(new, "dt", "left")
    cols = ["active_devices", "new_devices", "sessions", "page_view_sessions", "total_session_time"]
    return out.select("dt", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def page_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    """Moves between pages within sessions, per day, with where sessions enter and leave."""
    return traffic.page_flow(_split(spark, root))


def related_pages(spark: SparkSession, root: str) -> DataFrame:
    """For every page, the ten pages whose audience overlaps its own most."""
    return related.related_pages(_clean(spark, root))


# ---------------------------------------------------------------- activity

@keeps("active_day", "dt")
def daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices with at least one clean event, per day."""
    return _active(spark, root)


@keeps("active_range", "dt")
def active_range_daily_update(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Snapshot of ``day`` (default: the day after the stored snapshot) from the previous one."""
    snap = _snapshot(spark, root)
    if day is None:
        day = snap.agg(F.max("dt")).first()[0] + _dt.timedelta(days=1)
    d = parse_day(day)
    prev = snap.where(F.col("dt") == F.lit(d - _dt.timedelta(days=1)))
    return act.active_range_step(prev, _active(spark, root), d)


@keeps("active_range", "dt")
def active_range_backfill(spark: SparkSession, root: str, day=WINDOW_END) -> DataFrame:
    """Snapshot of ``day`` from the stored snapshot and all activity, in one pass."""
    return _ranges_as_of(spark, root, day)


@keeps("max_streak", "dt")
def max_active_streak_report(spark: SparkSession, root: str, day=WINDOW_END) -> DataFrame:
    """Longest recent run per device as of ``day``."""
    return act.max_streak(_ranges_as_of(spark, root, day), F.lit(parse_day(day)))


@keeps("streak_bands", "dt")
def active_streak_band_report(spark: SparkSession, root: str, day=WINDOW_END) -> DataFrame:
    """Devices with a recent run in each length band as of ``day``."""
    return act.streak_buckets(_ranges_as_of(spark, root, day), F.lit(parse_day(day)))


@keeps("silent_devices", "dt")
def silent_device_report(spark: SparkSession, root: str, day=WINDOW_END) -> DataFrame:
    """Devices silent for more than 3 and 5 of the last 30 days."""
    return act.silent_devices(_ranges_as_of(spark, root, day), F.lit(parse_day(day)))


def dormant_device_list(spark: SparkSession, root: str, day=WINDOW_END) -> DataFrame:
    """Devices inactive for more than five of the last 30 days."""
    s = act.device_silence(_ranges_as_of(spark, root, day), F.lit(parse_day(day)))
    return s.where(F.col("silent_days") > 5).select("deviceid", "first_login", "silent_days", "last_active_day")


def streak_length_histogram(spark: SparkSession, root: str, day=WINDOW_END) -> DataFrame:
    """Devices per longest recent run length."""
    return act.streak_histogram(max_active_streak_report(spark, root, day))


def active_range_rolling_snapshots(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Every daily snapshot of the window, each rolled from the day before."""
    return rolling_snapshots(spark, _snapshot(spark, root), _active(spark, root), start, end,
                             scratch_path(spark, "rolling-snapshots"))


def _all_snapshots(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    return act.active_range_snapshots(_snapshot(spark, root), _active(spark, root), start, end)


def silence_trend_daily(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Silent-device counts of every day of the window from that day's snapshot.

    The daily snapshots are produced in one job (equal to rolling them day by day).
    """
    return act.silent_devices(_all_snapshots(spark, root, start, end))


def streak_bands_daily(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Streak-band counts of every day of the window from that day's snapshot."""
    return act.streak_buckets(_all_snapshots(spark, root, start, end))


def device_growth_accounting(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Each day's active devices as new, continuing and returning, with devices lost and rolling active devices."""
    history = _snapshot(spark, root).where(F.col("dt") == F.date_sub(F.lit(parse_day(start)), 1))
    return act.growth_accounting(history, _active(spark, root), _new_devices(spark, root, start, end), start, end)


# ---------------------------------------------------------------- acquisition and retention

@appends("new_device", "deviceid")
def new_device_registration(spark: SparkSession, root: str) -> DataFrame:
    """Devices first seen in the window and absent from the stored registry."""
    return _new_devices(spark, root)


@keeps("new_devices", "create_date")
def new_device_daily_count(spark: SparkSession, root: str) -> DataFrame:
    """Registered devices per registration day."""
    return retention.new_device_counts(_registry(spark, root))


@keeps("retention", under={"dt": "date_add(create_date, retention_day)"})
def device_retention_detail(spark: SparkSession, root: str) -> DataFrame:
    """Registry entries active exactly 1, 2 or 3 days after registering."""
    return retention.retained_devices(_registry(spark, root), _window_active(spark, root))


def retention_daily_count(spark: SparkSession, root: str) -> DataFrame:
    """Retained devices per cohort and offset."""
    return retention.retention_counts(device_retention_detail(spark, root))


def retention_daily_rate(spark: SparkSession, root: str) -> DataFrame:
    """Retained percentage per cohort and offset, on the day it becomes known."""
    return retention.retention_rates(retention_daily_count(spark, root), new_device_daily_count(spark, root))


def append_unseen_devices(spark: SparkSession, root: str) -> DataFrame:
    """The device registry after appending newly seen devices once (reruns add nothing)."""
    path = scratch_path(spark, "device-registry")
    read_table(spark, root, "device_registry").write.parquet(path)
    new = _new_devices(spark, root)
    append_rows(new, path, keys=["deviceid"])
    return spark.read.parquet(path)


def cohort_retention_matrix(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Day-1 to day-7 retention of cohorts registered in the window."""
    return retention.cohort_matrix(_registry(spark, root), _window_active(spark, root),
                                   parse_day(start), parse_day(end), 7)


# ---------------------------------------------------------------- funnels and attribution

def load_funnel_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted funnels and their steps in step order."""
    return _funnel_defs(spark, root)


@keeps("funnel_progress", "funnel_starttime", "funnel_endtime")
def buy_funnel_progress(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Deepest ordered step per device and funnel over the range."""
    return _progress(spark, root, start, end)


def funnel_step_aggregation(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Devices reaching at least each step of each funnel."""
    return funnel.funnel_step_counts(_progress(spark, root, start, end), _funnel_defs(spark, root), start, end)


def funnel_rate_report(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Step-to-step and overall conversion percentages."""
    return funnel.funnel_rates(funnel_step_aggregation(spark, root, start, end))


@keeps("funnel_days", "dt")
def funnel_daily_all_definitions(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Per day, funnel and step: devices reaching at least that step that day."""
    return funnel.funnel_daily_counts(_clean(spark, root), _funnel_defs(spark, root), start, end)


@keeps("attribution", "model_name")
def first_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """First-touch credit of submit-order conversions over the narrow event trail."""
    return attribution.first_touch_attribution(read_table(spark, root, "event_trail"), ts_col="ts")


@keeps("detail_attribution", "model_name")
def first_touch_attribution_on_detail(spark: SparkSession, root: str) -> DataFrame:
    """First-touch credit of submit-order conversions over clean app events."""
    return attribution.first_touch_attribution(_clean(spark, root), ts_col="timestamp")


def attribution_touch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Conversions, devices and share credited to each touch type."""
    return attribution.touch_summary(first_touch_attribution(spark, root))


@keeps("attribution", "model_name")
def attribution_last_touch(spark: SparkSession, root: str) -> DataFrame:
    """Last-touch credit of submit-order conversions over the narrow event trail."""
    return attribution.last_touch_attribution(read_table(spark, root, "event_trail"), ts_col="ts")


def funnel_time_to_convert(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """How long devices took from each funnel step to the next."""
    return funnel.time_to_convert(_clean(spark, root), _funnel_defs(spark, root), start, end)


@keeps("rejected_funnels", "reason")
def quarantine_rejected_funnels(spark: SparkSession, root: str) -> DataFrame:
    """Every funnel-definition row that loading rejects, with the reason."""
    return funnel.rejected_definitions(read_table(spark, root, "funnel_steps"))


def frequent_event_paths(spark: SparkSession, root: str, percent: int = 5) -> DataFrame:
    """Ordered paths of two to four events that at least ``percent`` of all daily device journeys contain."""
    found = paths.frequent_paths(_clean(spark, root), percent)
    return found.select(*(F.get("path", i).alias(f"step{i + 1}") for i in range(4)), "journeys", "share")


# ---------------------------------------------------------------- approximate reports

def approx_daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active devices per day."""
    return approx.approx_daily_devices(_clean(spark, root))


def approx_visit_count_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Province visit report with estimated devices."""
    return approx.approx_visit_stats(_sessions(spark, root))


def approx_traffic_cube_devices(spark: SparkSession, root: str) -> DataFrame:
    """The traffic cube with estimated devices."""
    return approx.approx_traffic_cube(_sessions(spark, root))


def approx_session_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate session-time percentiles per day and device type."""
    return approx.session_time_quantiles(_sessions(spark, root))


def approx_cell_distinct_devices(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices per cell over the window, from daily sketches."""
    return approx.approx_cell_devices(approx.daily_cell_sketches(_cells(spark, root)))


# ---------------------------------------------------------------- warehouse chain

def daily_warehouse_run(spark: SparkSession, root: str, day="2026-04-15") -> DataFrame:
    """Run the daily chain for ``day`` into a fresh warehouse; rows written per table."""
    return warehouse.daily_run(spark, root, scratch_path(spark, "warehouse"), day)


def backfill_date_range(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END,
                        days_per_job: int = 31) -> DataFrame:
    """Backfill the chain over [start, end] into a fresh warehouse; rows per day and table."""
    return warehouse.backfill(spark, root, scratch_path(spark, "warehouse"), start, end, days_per_job)


def resume_backfill_after_stop(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END,
                               days_per_job: int = 31, stop_after_writes: int = 8) -> DataFrame:
    """Recovery drill: a backfill that stops with a day half written, then the same call again.

    The second call resumes at the first unfinished day; the tables end as if
    nothing had stopped.
    """
    class Stop(RuntimeError):
        pass

    tables, writes = scratch_path(spark, "warehouse-resume"), []

    def stop_midway(table, days):
        writes.append(table)
        if len(writes) == stop_after_writes:
            raise Stop(f"stopped after writing {table} for {days[0]} to {days[-1]}")

    try:
        warehouse.backfill(spark, root, tables, start, end, days_per_job, stop_midway)
    except Stop:
        pass
    return warehouse.backfill(spark, root, tables, start, end, days_per_job)


def restate_days_with_late_events(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END, tables: str | None = None) -> DataFrame:
    """File late and early events under their own day, rewrite the days that gain any, and return the days' figures."""
    tables = tables or scratch_path(spark, "tables")
    restate.restate_days(spark, root, tables, start, end)
    return restate.restated_figures(spark, root, tables, start, end)


def daily_report_run(spark: SparkSession, root: str, day=WINDOW_END, tables: str | None = None) -> DataFrame:
    """Store the nine reports of one day; rows that each report holds for it."""
    return reports.daily_reports(spark, root, tables or scratch_path(spark, "reports"), day)


def monthly_conversion_run(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Store the funnel and attribution results of March and of April, the latter twice; rows stored for each."""
    tables = tables or scratch_path(spark, "conversions")
    march = reports.conversion_results(spark, root, tables, "2026-03-01", "2026-03-31")
    for _ in range(2):
        april = reports.conversion_results(spark, root, tables, "2026-04-01", "2026-04-30")
    return march.unionByName(april)


# ---------------------------------------------------------------- devices and people

def resolve_user_identities(spark: SparkSession, root: str) -> DataFrame:
    """The user of every device, found through shared accounts."""
    return identity.users_of_devices(_clean(spark, root))


def device_attribute_history(spark: SparkSession, root: str, days_per_step: int = 31, tables: str | None = None) -> DataFrame:
    """Which app version, system and carrier each device had from when to when, advanced over all days of the log."""
    path = f"{tables or scratch_path(spark, 'tables')}/device_history"
    states = stored(history.daily_states(_clean(spark, root)), "device-states")
    days = sorted(row[0] for row in states.select("dt").distinct().collect())
    for i in range(0, len(days), days_per_step):
        history.advance_history(states, path, days[i:i + days_per_step])
    if not path_exists(spark, path):
        return spark.createDataFrame([], history.HISTORY)
    return spark.read.schema(history.HISTORY).parquet(path)


# ---------------------------------------------------------------- models

def device_behaviour_segments(spark: SparkSession, root: str) -> DataFrame:
    """Five segments of devices with similar activity."""
    from mobilog.operators import segments

    return segments.behaviour_segments(_split(spark, root))


def churn_risk_scoring(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Risk that each recently active device falls silent over the next two weeks."""
    from mobilog.operators import prediction

    clean = _clean(spark, root)
    daily = prediction.daily_device_activity(clean)
    snap = _snapshot(spark, root).groupBy("deviceid").agg(F.min("first_login").alias("_fl"))
    reg = read_table(spark, root, "device_registry").groupBy("deviceid").agg(F.min("create_date").alias("_cd"))
    seen = daily.groupBy("deviceid").agg(F.min("dt").alias("_fd"))
    first_seen = (seen.join(snap, "deviceid", "left").join(reg, "deviceid", "left")
                  .select("deviceid", F.least("_fd", "_fl", "_cd").alias("first_seen")))
    return prediction.churn_scores(daily, first_seen, start, end)


def new_device_return_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each newly registered device comes back the next day."""
    from mobilog.operators import prediction

    return prediction.return_predictions(_window_clean(spark, root), _registry(spark, root))


def _window_clean(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    return _clean(spark, root).where(F.col("dt").between(F.lit(parse_day(start)), F.lit(parse_day(end))))
