"""Small hand-made inputs for cases that ordinary tables seldom hold."""

import datetime as dt

import pytest

from mobilog.operators.activity import active_range_snapshots
from mobilog.operators.events import clean_events, rejected_events
from mobilog.operators.geo import area_tree_issues
from mobilog.operators.quality import late_events
from mobilog.plans.daily import main
from mobilog.schemas import RAW_EVENT
from mobilog.sources.sinks import overwrite_days
from mobilog.sources.tables import parse_day

DAY = dt.date(2026, 4, 15)
NOON = 1776254400000


def events(spark, times):
    values = {"deviceid": "d", "eventid": "click", "sessionid": "s", "properties": {"slot": "1"}, "dt": DAY}
    schema = spark.createDataFrame([], RAW_EVENT).schema
    return spark.createDataFrame([tuple({**values, "timestamp": t}.get(f.name) for f in schema) for t in times], schema)


def test_timestamps_of_any_size_are_judged_not_fatal(spark):
    raw = events(spark, [NOON, NOON * 1_000_000, 2**63 - 1, -(2**63), None])
    assert [r.timestamp for r in clean_events(raw).collect()] == [NOON]
    assert [r.reason for r in rejected_events(raw).collect()] == ["bad_timestamp"] * 4
    assert [(r.event_day, r.lag_days, r.rows) for r in late_events(raw).collect()] == [(None, None, 3)]


def test_a_day_that_became_empty_keeps_no_old_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    days = [DAY, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2)]
    overwrite_days(spark.createDataFrame([(1, days[0]), (2, days[1]), (3, days[2])], "x int, dt date"), path, days)
    overwrite_days(spark.createDataFrame([(4, days[0])], "x int, dt date"), path, days[:2])
    assert {(r.x, r.dt) for r in spark.read.schema("x int, dt date").parquet(path).collect()} == {(4, days[0]), (3, days[2])}


def test_a_chain_of_any_depth_is_too_deep_to_its_end(spark):
    nodes = [(i, i - 1, 1.0, 1.0) for i in range(1, 71)]
    found = area_tree_issues(spark.createDataFrame(nodes, "id long, parentid long, bd09_lng double, bd09_lat double"))
    assert {(r.id, r.reason) for r in found.collect()} == {(i, "too_deep") for i in range(5, 71)}


def test_a_table_of_daily_snapshots_starts_from_one_day(spark):
    day = dt.date(2026, 2, 28)
    before, forever = day - dt.timedelta(days=1), dt.date(9999, 12, 31)
    rows = [("a", before, before, forever, before), ("a", before, before, before, day)]  # open the day before, closed on the day
    start = spark.createDataFrame(rows, "deviceid string, first_login date, start_dt date, end_dt date, dt date")
    active = spark.createDataFrame([], "deviceid string, dt date")
    after = day + dt.timedelta(days=1)
    found = active_range_snapshots(start, active, after, after).select("start_dt", "end_dt").collect()
    assert [tuple(r) for r in found] == [(before, before)]


@pytest.mark.parametrize("day", ["", "20260415", "2026-W16-3", "2026-4-15", "2026-02-30", " 2026-04-15", None, 20260415])
def test_only_a_full_date_is_a_processing_day(day):
    with pytest.raises(ValueError):
        parse_day(day)


@pytest.mark.parametrize("arguments", [["in", "out"], ["in", "out", "20260415"], ["in", "out", "yesterday"]])
def test_the_daily_job_exits_with_an_error_without_a_proper_day(arguments):
    with pytest.raises(SystemExit) as stopped:
        main(arguments)
    assert stopped.value.code not in (0, None)
