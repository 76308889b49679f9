"""Streaming jobs end equal to the batch jobs whatever the arrival order, batches and stops."""

import tempfile

import pytest
from pyspark.sql import functions as F

from mobilog.plans import jobs as batch
from mobilog.streaming import jobs as streaming
from mobilog.streaming.sources import folder_stream
from tests.compare import diff, spark_rows
from tests.conftest import data_dir

PAIRS = [
    ("streaming_event_wash", "wash_event_log", "app_event_log"),
    ("streaming_daily_active_devices", "daily_active_devices", "app_event_log"),
    ("streaming_event_type_counts", "event_type_daily_counts", "app_event_log"),
    ("streaming_session_split", "split_event_sessions", "app_event_log"),
    ("streaming_session_summary", "session_aggregation_daily", "app_event_log"),
    ("streaming_new_device_detection", "new_device_registration", "app_event_log"),
    ("streaming_funnel_progress", "buy_funnel_progress", "app_event_log"),
    ("streaming_first_touch_attribution", "first_touch_attribution", "event_trail"),
]


def _land(spark, root, table, landing, part, parts=4):
    """Land one shuffled slice of a table as new files in a landing folder."""
    df = spark.read.parquet(f"{root}/{table}.parquet").withColumn("_slice", F.pmod(F.xxhash64(F.rand(11)), F.lit(parts)))
    df.where(F.col("_slice") == part).drop("_slice").orderBy(F.rand(5)).repartition(2).write.mode("append").parquet(landing)


@pytest.mark.parametrize("stream_name,batch_name,table", PAIRS)
def test_stream_with_stop_equals_batch(spark, stream_name, batch_name, table):
    root = data_dir("sf0.001")
    landing = tempfile.mkdtemp(prefix="landing-")
    run = tempfile.mkdtemp(prefix="run-")
    job = getattr(streaming, stream_name)
    for part in range(2):
        _land(spark, root, table, landing, part)
    job(spark, root, run=run, stream=folder_stream(spark, landing, table, max_files_per_trigger=1))
    # The stream stops; more files land, and the same run resumes.
    for part in range(2, 4):
        _land(spark, root, table, landing, part)
    # Only now is the input complete, which closes the last days.
    last = {"final": True} if stream_name == "streaming_session_summary" else {}
    out = job(spark, root, run=run, stream=folder_stream(spark, landing, table, max_files_per_trigger=1), **last)
    got = spark_rows(out)
    want = spark_rows(getattr(batch, batch_name)(spark, root).select(*out.columns))
    assert got == want, diff(got, want)


def test_event_time_windows_close_after_lateness(spark):
    root = data_dir("sf0.001")
    out = {(r.window_start, r.events) for r in streaming.streaming_event_time_windows(spark, root).collect()}
    clean = batch.wash_event_log(spark, root).withColumn("event_time", F.timestamp_millis("timestamp"))
    newest = clean.agg(F.max("event_time")).first()[0]
    hourly = (clean.groupBy(F.window("event_time", "1 hour")).count()
              .where(F.col("window.end") <= F.lit(newest) - F.expr("INTERVAL 2 HOURS"))
              .select(F.col("window.start").alias("s"), "count").collect())
    assert out == {(r.s, r["count"]) for r in hourly}


@pytest.mark.parametrize("stream_name", ["streaming_geo_enrichment", "session_summary_of_complete_stream"])
def test_batches_are_staged_without_caching_them(spark, monkeypatch, stream_name):
    def persist(*_):
        raise AssertionError("cached blocks grow with the source's tasks")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    assert getattr(streaming, stream_name)(spark, data_dir("sf0.001")).count() > 0


def test_split_stages_events_without_sorting_them(spark, tmp_path):
    # Files by day would make every task sort all the events that it reads.
    streaming.streaming_session_split(spark, data_dir("sf0.001"), run=str(tmp_path))
    assert list(tmp_path.glob("rows/*.parquet")) and not list(tmp_path.glob("rows/dt=*"))
