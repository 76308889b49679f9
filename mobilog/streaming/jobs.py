"""Streaming jobs over the raw event log and the narrow event trail.

Each job reads its table as a stream (new files are new micro-batches), runs
until the available input is consumed, and returns its output table; every
run keeps its offsets, state and staged rows under a fresh folder beneath the
session's checkpoint root, so the same folder resumes a stopped run.  When
all input has been consumed the outputs equal the batch jobs of the same
name, whatever the arrival order and batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobilog.functions.columns import floor_div
from mobilog.operators.attribution import TARGET_EVENT, TOUCH_EVENTS, first_touch_attribution, journey_marks
from mobilog.operators.events import gap_bucket, is_clean, number_parts, rejection_reason, split_sessions
from mobilog.operators.funnel import FOLD_EVENTS, day_functions, deepest_steps, funnel_definitions, step_arrays
from mobilog.operators.joins import measured
from mobilog.operators.geo import build_geo_dimension, enrich_geo
from mobilog.operators.traffic import session_summary
from mobilog.schemas import RAW_COLUMNS, RAW_EVENT
from mobilog.session import checkpoint_root, scratch_path
from mobilog.sources.sinks import overwrite_partitions, path_exists
from mobilog.sources.tables import parse_day, read_table
from mobilog.streaming.sources import table_stream
from mobilog.streaming.staged import BATCH_COL, device_bucket, run_staged, stage_batch
from mobilog.streaming.summaries import run_summaries

STAGED_EVENT = T.StructType(RAW_EVENT.fields + [T.StructField(BATCH_COL, T.LongType())])

WINDOW_START = "2026-03-01"
WINDOW_END = "2026-04-30"


def _clean_stream(spark, root, stream=None) -> DataFrame:
    raw = stream if stream is not None else table_stream(spark, root, "app_event_log")
    return raw.where(is_clean()).select(*RAW_COLUMNS)


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def streaming_event_wash(spark: SparkSession, root: str, run: str | None = None, stream=None) -> DataFrame:
    """Clean rows continuously into a day-partitioned file sink; rejected rows go to a quarantine sink.

    The file sinks commit each micro-batch exactly once through their metadata
    logs, so a restart neither loses nor duplicates rows.
    """
    run = run or scratch_path(spark, "stream-wash")
    raw = stream if stream is not None else table_stream(spark, root, "app_event_log")
    washed = (raw.where(is_clean()).select(*RAW_COLUMNS).writeStream.format("parquet").partitionBy("dt")
              .option("path", f"{run}/washed").option("checkpointLocation", f"{run}/checkpoint-washed")
              .trigger(availableNow=True).start())
    quarantine = (raw.select(*RAW_COLUMNS, rejection_reason().alias("reason")).where(F.col("reason").isNotNull())
                  .writeStream.format("parquet").partitionBy("dt")
                  .option("path", f"{run}/quarantine").option("checkpointLocation", f"{run}/checkpoint-quarantine")
                  .trigger(availableNow=True).start())
    _await(washed, quarantine)
    return spark.read.schema(RAW_EVENT).parquet(f"{run}/washed").select(*RAW_COLUMNS)


def streaming_daily_active_devices(spark: SparkSession, root: str, run: str | None = None, stream=None) -> DataFrame:
    """Distinct (dt, deviceid) pairs of clean rows, each emitted once.

    Streaming deduplication keeps the seen pairs in the checkpointed state
    store, partitioned by the pair's hash across the cluster.
    """
    run = run or scratch_path(spark, "stream-active")
    pairs = _clean_stream(spark, root, stream).select("dt", "deviceid").dropDuplicates(["dt", "deviceid"])
    q = (pairs.writeStream.format("parquet").option("path", f"{run}/active")
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    _await(q)
    return spark.read.schema("dt date, deviceid string").parquet(f"{run}/active")


def streaming_event_type_counts(spark: SparkSession, root: str, run: str | None = None, stream=None) -> DataFrame:
    """Daily events and distinct devices per event id, updated in place per touched day."""
    run = run or scratch_path(spark, "stream-event-types")

    def prepare(batch):
        return (batch.where(is_clean()).groupBy("dt", "eventid", "deviceid")
                .agg(F.count(F.lit(1)).alias("n")))

    def recompute(staged):
        return (staged.groupBy("dt", "eventid")
                .agg(F.sum("n").cast("long").alias("events"), F.count_distinct("deviceid").alias("devices")))

    raw = stream if stream is not None else table_stream(spark, root, "app_event_log")
    return run_staged(spark, raw, run, "dt", prepare, recompute).select("dt", "eventid", "events", "devices")


def streaming_session_split(spark: SparkSession, root: str, run: str | None = None, stream=None, gap_ms: int = 15_000) -> DataFrame:
    """Clean rows with re-cut session ids.

    Rows are appended as they come, in no order and not by day, so a task holds none
    of them however much it reads.  The state holds the first and last time of
    every stretch of a session as long as the gap, and these say where parts begin.
    """
    run = run or scratch_path(spark, "stream-split")
    clean = _clean_stream(spark, root, stream)
    rows = (clean.writeStream.format("parquet").option("path", f"{run}/rows")
            .option("checkpointLocation", f"{run}/checkpoint-rows").trigger(availableNow=True).start())
    _await(rows)
    buckets = run_summaries(clean.withColumn("_bucket", gap_bucket("timestamp", gap_ms)), run, ["dt", "sessionid", "_bucket"],
                            {"_first": F.min("timestamp"), "_last": F.max("timestamp")})
    held = spark.read.schema(RAW_EVENT).parquet(f"{run}/rows").withColumn("_bucket", gap_bucket("timestamp", gap_ms))
    named = held.join(number_parts(buckets, gap_ms=gap_ms), ["dt", "sessionid", "_bucket"])
    return named.select(*RAW_COLUMNS, F.concat_ws("-", "sessionid", F.col("_part").cast("string")).alias("newsessionid"))


def streaming_geo_enrichment(spark: SparkSession, root: str, run: str | None = None, stream=None) -> DataFrame:
    """Split clean rows named from the geo dimension and stored replies (static tables)."""
    run = run or scratch_path(spark, "stream-geo")
    dim = build_geo_dimension(read_table(spark, root, "area_nodes"))
    replies = read_table(spark, root, "geo_replies")
    raw = stream if stream is not None else table_stream(spark, root, "app_event_log")
    out = run_staged(spark, raw, run, "dt", lambda b: b.where(is_clean()).select(*RAW_COLUMNS),
                     lambda staged: enrich_geo(split_sessions(staged), dim, replies))
    return out.select(*RAW_COLUMNS, "newsessionid", "province", "city", "district")


def streaming_session_summary(spark: SparkSession, root: str, run: str | None = None, stream=None,
                              lateness_days: int | None = None, final: bool = False) -> DataFrame:
    """Page-view session summaries, each day's emitted once, when the day has closed.

    Rows are staged per day as they arrive.  A day closes when the caller says
    that the input is complete (``final``) or, for feeds that arrive in day order, once rows
    ``lateness_days`` days later have been seen; its sessions are then computed
    from every staged row of the day and written once.  Closed days are
    recorded, so a restart never emits them again; rows that arrive for a
    closed day are kept in the run's ``late_rows`` table.  With arrival in any order
    only the end of the input can close a day without losing late rows, which
    is why early closing is opt-in.
    """
    run = run or scratch_path(spark, "stream-sessions")
    dim = build_geo_dimension(read_table(spark, root, "area_nodes"))
    replies = read_table(spark, root, "geo_replies")
    stage, out, closed_path = f"{run}/stage", f"{run}/sessions", f"{run}/closed_days"

    def closed_days() -> set:
        if not path_exists(spark, closed_path):
            return set()
        return {r[0] for r in spark.read.schema("dt date").parquet(closed_path).collect()}

    def emit(days) -> None:
        days = sorted(set(days) - closed_days())
        if not days:
            return
        rows = spark.read.schema(STAGED_EVENT).parquet(stage).where(F.col("dt").isin(days))
        sessions = session_summary(enrich_geo(split_sessions(rows.drop(BATCH_COL)), dim, replies))
        overwrite_partitions(sessions, out, days, "dt")
        spark.createDataFrame([(d,) for d in days], "dt date").write.mode("append").parquet(closed_path)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        staged = stage_batch(batch.where(is_clean()).select(*RAW_COLUMNS), stage, "dt", batch_id)
        days = [r[0] for r in staged.select("dt").distinct().collect()]
        if late := sorted(closed_days().intersection(days)):
            (staged.where(F.col("dt").isin(late)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(f"{run}/late_rows"))
        if lateness_days is not None:
            seen = spark.read.schema(RAW_EVENT).parquet(stage).select("dt").distinct().collect()
            horizon = max((r[0] for r in seen), default=None)
            emit([r[0] for r in seen if (horizon - r[0]).days >= lateness_days])

    raw = stream if stream is not None else table_stream(spark, root, "app_event_log")
    q = (raw.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{run}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if final and path_exists(spark, stage):
        emit([r[0] for r in spark.read.schema(RAW_EVENT).parquet(stage).select("dt").distinct().collect()])
    schema = ("dt date, deviceid string, newsessionid string, province string, city string, district string, "
              "devicetype string, enter_url string, session_time bigint")
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out)


def session_summary_of_complete_stream(spark: SparkSession, root: str) -> DataFrame:
    """Session summaries of a stream that is read to its end, which closes every day."""
    return streaming_session_summary(spark, root, final=True)


def streaming_funnel_progress(spark: SparkSession, root: str, run: str | None = None, stream=None,
                              start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Deepest ordered funnel step per device.

    The state holds the funnel events of each device and minute.  A batch stores the
    state functions of the minutes it changes, and these are composed over days
    and the range when they are read.
    """
    run = run or scratch_path(spark, "stream-funnel")
    defs = funnel_definitions(read_table(spark, root, "funnel_steps"))
    s, e = parse_day(start), parse_day(end)
    steps = defs.select("funnel_name", "eventid").distinct().join(step_arrays(defs), "funnel_name")
    events = (_clean_stream(spark, root, stream).where(F.col("dt").between(F.lit(s), F.lit(e)))
              .select("deviceid", "eventid", "timestamp", "dt", floor_div("timestamp", 60_000).alias("_minute"))
              .join(measured(steps)[0], "eventid"))
    keys = ["funnel_name", "deviceid", "dt", "_minute", "_steps", "_n"]
    listed = F.sort_array(F.collect_list(F.struct("timestamp", "eventid", F.lit(1).alias("c"))))
    minutes = run_summaries(events, run, keys, {"_evs": listed}, {"m": F.expr(FOLD_EVENTS)})
    return deepest_steps(day_functions(minutes), s, e)


def streaming_first_touch_attribution(spark: SparkSession, root: str, run: str | None = None,
                                      stream=None) -> DataFrame:
    """First-touch attribution of the event trail.

    The state holds the touches and conversions of each device and ten minutes.  A
    batch stores what credit depends on in those it changes, and journeys are put
    together from that when they are read.
    """
    run = run or scratch_path(spark, "stream-attribution")
    trail = stream if stream is not None else table_stream(spark, root, "event_trail")
    events = (trail.where(F.col("eventid").isin(TARGET_EVENT, *TOUCH_EVENTS))
              .select("deviceid", "ts", "eventid", floor_div("ts", 600_000).alias("_stretch")))
    seen = F.collect_set(F.struct("ts", (F.col("eventid") == TARGET_EVENT).alias("is_target"), "eventid"))
    marks = run_summaries(events, run, ["deviceid", "_stretch"], {"seen": seen}, {"marks": journey_marks(F.col("seen"))})
    return first_touch_attribution(marks.select("deviceid", F.inline("marks")), ts_col="ts")


def streaming_new_device_detection(spark: SparkSession, root: str, run: str | None = None, stream=None) -> DataFrame:
    """Devices absent from the registry, with their earliest clean day, upserted per device bucket.

    A streaming aggregation keeps each device's earliest day in the
    checkpointed state store and emits only changed devices (update mode);
    each batch merges them into the output by taking the earlier day, which is
    idempotent, so replays and late earlier days both end at the earliest day.
    """
    run = run or scratch_path(spark, "stream-new-devices")
    checkpoint_root(spark)  # the upsert cuts lineage with checkpoint()
    known = read_table(spark, root, "device_registry").select("deviceid").distinct()
    out = f"{run}/new_devices"
    schema = "deviceid string, create_date date, _bucket int"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("_bucket", device_bucket()).persist()
        try:
            buckets = [r[0] for r in changed.select("_bucket").distinct().collect()]
            if not buckets:
                return
            merged = changed
            if path_exists(spark, out):
                current = spark.read.schema(schema).parquet(out).where(F.col("_bucket").isin(buckets))
                merged = current.unionByName(changed)
            merged = merged.groupBy("deviceid", "_bucket").agg(F.min("create_date").alias("create_date"))
            # The merge reads the partitions it replaces, so cut the lineage first.
            merged = merged.checkpoint()
            overwrite_partitions(merged.select("deviceid", "create_date", "_bucket"), out, buckets, "_bucket")
        finally:
            changed.unpersist()

    first_days = (_clean_stream(spark, root, stream).select("deviceid", "dt")
                  .join(known, "deviceid", "left_anti")
                  .groupBy("deviceid").agg(F.min("dt").alias("create_date")))
    q = (first_days.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    if not path_exists(spark, out):  # no new device so far
        return spark.createDataFrame([], "deviceid string, create_date date")
    return spark.read.schema(schema).parquet(out).select("deviceid", "create_date")


def streaming_event_time_windows(spark: SparkSession, root: str, run: str | None = None, stream=None,
                                 lateness: str = "2 hours") -> DataFrame:
    """Hourly event-time counts of clean events, final once the watermark passes the hour.

    Rows arriving later than ``lateness`` behind the newest event time seen
    are dropped by the watermark; each hour is appended once, when it closes.
    """
    run = run or scratch_path(spark, "stream-windows")
    timed = _clean_stream(spark, root, stream).withColumn("event_time", F.timestamp_millis("timestamp"))
    counts = (timed.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour"))
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "events"))
    q = (counts.writeStream.outputMode("append").format("parquet").option("path", f"{run}/windows")
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema("window_start timestamp, window_end timestamp, events bigint").parquet(f"{run}/windows")
