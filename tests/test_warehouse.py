"""The daily chain: chunked backfills equal daily runs, reruns change nothing, stops resume."""

import tempfile

from pyspark.sql import functions as F

from mobilog.plans import jobs, warehouse
from tests.conftest import data_dir

TABLES = ["washed", "split", "detail", "sessions", "active_day", "new_device"]


def _snapshot(spark, root):
    out = {}
    for t in TABLES:
        df = spark.read.parquet(f"{root}/{t}")
        cols = [c for c in df.columns if c != "properties"]
        out[t] = sorted(map(tuple, df.select(*cols).collect()), key=str)
    return out


def test_backfill_equals_daily_runs_and_reruns_are_idempotent(spark):
    src = data_dir("sf0.001")
    days = ["2026-03-01", "2026-03-02", "2026-03-03", "2026-03-04"]
    daily_root = tempfile.mkdtemp(prefix="wh-daily-")
    for d in days:
        warehouse.daily_run(spark, src, daily_root, d)
    chunked_root = tempfile.mkdtemp(prefix="wh-chunk-")
    counts = warehouse.backfill(spark, src, chunked_root, days[0], days[-1], days_per_job=3)
    assert _snapshot(spark, daily_root) == _snapshot(spark, chunked_root)
    before = _snapshot(spark, chunked_root)
    again = warehouse.backfill(spark, src, chunked_root, days[0], days[-1], days_per_job=3)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, again.collect()))
    warehouse.daily_run(spark, src, chunked_root, days[1])
    assert _snapshot(spark, chunked_root) == before
    washed = {r.dt.isoformat(): r.n for r in spark.read.parquet(f"{chunked_root}/washed")
              .groupBy("dt").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sorted(washed) == days


def test_stopped_backfill_resumes_to_the_same_tables(spark):
    src = data_dir("sf0.001")
    full_root = tempfile.mkdtemp(prefix="wh-full-")
    warehouse.backfill(spark, src, full_root, "2026-03-01", "2026-03-04", days_per_job=2)
    root = tempfile.mkdtemp(prefix="wh-stop-")
    calls = {"n": 0}

    class Stop(Exception):
        pass

    def stop(table, days):
        calls["n"] += 1
        if calls["n"] == 9:  # second job, after its split stage
            raise Stop()

    try:
        warehouse.backfill(spark, src, root, "2026-03-01", "2026-03-04", days_per_job=2, on_stage_written=stop)
    except Stop:
        pass
    warehouse.backfill(spark, src, root, "2026-03-01", "2026-03-04", days_per_job=2)
    assert _snapshot(spark, root) == _snapshot(spark, full_root)


def test_processing_day_is_validated(spark):
    import pytest
    with pytest.raises(ValueError):
        warehouse.daily_run(spark, data_dir("sf0.001"), tempfile.mkdtemp(), "2026-13-01")


def test_recovery_drill_counts_equal_an_uninterrupted_backfill(spark):
    src, span = data_dir("sf0.001"), ("2026-03-01", "2026-03-04")
    resumed = jobs.resume_backfill_after_stop(spark, src, *span, days_per_job=2)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, jobs.backfill_date_range(spark, src, *span).collect()))
