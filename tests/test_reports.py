"""Runs that store reports, and days restated after late events."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mobilog.plans import jobs, reports, restate
from tests.compare import spark_rows
from tests.conftest import data_dir


def files(folder) -> set[str]:
    return {str(path) for path in Path(folder).rglob("*.parquet")}


def test_only_days_that_gain_events_are_rewritten(spark, tmp_path):
    root, tables = data_dir("sf0.001"), str(tmp_path)
    log = spark.read.parquet(f"{root}/app_event_log.parquet")
    days = restate.restate_days(spark, root, tables, "2026-03-01", "2026-04-30")
    moved = restate.by_own_day(log, "2026-03-01", "2026-04-30").where("moved")
    assert set(days) == {r.dt for r in moved.select("dt").distinct().collect()}
    before = files(tmp_path)
    assert restate.restate_days(spark, root, tables, "2026-03-01", "2026-04-30") == []
    assert files(tmp_path) == before


def test_daily_reports_equal_the_single_jobs(spark, tmp_path):
    root, day = data_dir("sf0.01"), "2026-04-30"
    for _ in range(2):
        found = {r.report_name: r.row_count for r in jobs.daily_report_run(spark, root, tables=str(tmp_path)).collect()}
    on = F.col("dt") == day
    single = {
        "visit_count": jobs.visit_count_by_province(spark, root).where(on),
        "traffic_cube": jobs.session_traffic_cube(spark, root).where(on),
        "max_streak": jobs.max_active_streak_report(spark, root),
        "streak_bands": jobs.active_streak_band_report(spark, root),
        "silent_devices": jobs.silent_device_report(spark, root),
        "new_devices": jobs.new_device_daily_count(spark, root).where(F.col("create_date") == day),
        "retention_count": jobs.retention_daily_count(spark, root).where(F.date_add("create_date", F.col("retention_day")) == day),
        "retention_rate": jobs.retention_daily_rate(spark, root).where(F.col("stat_date") == day),
        "funnel_rate": jobs.funnel_rate_report(spark, root),
    }
    for name, rows in single.items():
        stored = spark.read.parquet(f"{tmp_path}/{name}/report_day={day}").select(*rows.columns)
        assert spark_rows(stored) == spark_rows(rows), name
        assert found[name] == rows.count()


def test_ranges_are_stored_side_by_side(spark, tmp_path):
    counts = {(r.table_name, str(r.start_date)): r.row_count for r in jobs.monthly_conversion_run(spark, data_dir("sf0.001"), tables=str(tmp_path)).collect()}
    assert len(counts) == 8
    for name in ("funnel_progress", "funnel_steps", "funnel_rates", "attribution"):
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == counts[name, "2026-03-01"] + counts[name, "2026-04-01"]


@pytest.mark.parametrize("days", [[], ["2026-4-30"], ["yesterday"], ["2026-04-30", "2026-04-01"], ["2026-02-30"]])
def test_wrong_days_end_the_run_with_an_error(tmp_path, days):
    assert reports.main(["input", str(tmp_path), *days]) != 0
    assert not list(tmp_path.iterdir())
