"""Physical plans stay in the JVM, never pair all rows, and push filters and pruning to the scan."""

import pytest

from mobilog.plans import jobs, tables
from mobilog.sources.sinks import replace_partitions
from tests.conftest import data_dir

# Jobs that only read and compute (no tables written while planning).
READ_ONLY = [
    "wash_event_log", "split_event_sessions", "scan_event_partitions", "wash_rejection_report",
    "late_event_report", "duplicate_event_audit", "event_type_daily_counts", "device_daily_activity_profile",
    "build_area_geo_dimension", "assign_geohash_cells", "enrich_event_detail", "resolve_geo_misses",
    "grow_geo_dimension", "geo_cell_name_conflicts", "geo_miss_daily_report", "province_daily_active_devices",
    "geohash_cell_activity", "session_aggregation_daily", "visit_count_by_province", "session_traffic_cube",
    "device_type_daily_visits", "entry_page_top_urls", "daily_kpi_summary", "daily_active_devices",
    "active_range_daily_update", "active_range_backfill", "max_active_streak_report", "active_streak_band_report",
    "silent_device_report", "dormant_device_list", "new_device_registration", "new_device_daily_count",
    "device_retention_detail", "retention_daily_rate", "cohort_retention_matrix", "load_funnel_definitions",
    "buy_funnel_progress", "funnel_rate_report", "funnel_daily_all_definitions", "first_touch_attribution",
    "first_touch_attribution_on_detail", "attribution_touch_summary", "approx_daily_active_devices",
    "approx_visit_count_by_province", "approx_traffic_cube_devices", "approx_session_time_quantiles",
    "approx_cell_distinct_devices",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_is_jvm_only_and_pairs_no_rows(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_day_range_reaches_the_scan(spark):
    plan = _plan(jobs.scan_event_partitions(spark, data_dir("sf0.001"), "2026-04-01", "2026-04-07"))
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt,2026-04-01), LessThanOrEqual(dt,2026-04-07)]" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.daily_active_devices(spark, data_dir("sf0.001")))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "latitude" not in schema and "account" not in schema and "deviceid" in schema


def test_top_pages_limit_runs_before_the_shuffle(spark):
    df = jobs.entry_page_top_urls(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan + final


@pytest.mark.parametrize("name", ["split_event_sessions", "enrich_event_detail", "enrich_event_detail_without_dimension"])
def test_whole_events_are_shuffled_once_before_they_are_written(spark, monkeypatch, capsys, tmp_path, name):
    plans = []

    def spy(df, path, by, together=False):
        (df if together else df.hint("rebalance", *by)).explain("formatted")
        plans.append(capsys.readouterr().out)
        return replace_partitions(df, path, by, together)

    monkeypatch.setattr(jobs, "replace_partitions", spy)
    monkeypatch.setattr(tables, "replace_partitions", spy)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # joins as on a large log
    try:
        getattr(jobs, name)(spark, data_dir("sf0.001"), tables=str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    steps = [step for step in plans[0].split("\n\n") if ") Exchange" in step]
    assert sum("properties" in step for step in steps) == 1


def test_restating_days_never_deals_whole_events_by_day(spark, monkeypatch, tmp_path):
    frame, hints = type(spark.range(1)), []
    plain = frame.hint
    monkeypatch.setattr(frame, "hint", lambda df, name, *more: hints.append((name, df.columns)) or plain(df, name, *more))
    jobs.restate_days_with_late_events(spark, data_dir("sf0.001"), tables=str(tmp_path)).collect()
    assert not [columns for name, columns in hints if "properties" in columns]
