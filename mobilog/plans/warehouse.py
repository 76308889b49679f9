"""The daily warehouse chain and its backfill.

For each processing day the chain writes six tables partitioned by day:

    washed -> split -> detail -> sessions
       \\-> active_day -> new_device

and grows the geo dimension with newly resolved points.  Every per-day
operator keeps ``dt`` in its keys, so a job over several consecutive days
writes exactly what one job per day would; new-device registration reads
the registry as of the day before the job's first day.  A backfill runs the
range in ascending chunks, records each finished chunk in a progress table,
and on restart resumes at the first unfinished day, replacing any partly
written day whole.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobilog.operators.activity import daily_active
from mobilog.operators.events import clean_events, split_sessions
from mobilog.operators.geo import build_geo_dimension, enrich_geo, new_dimension_rows, resolve_geo_misses
from mobilog.operators.retention import new_devices
from mobilog.operators.traffic import session_summary
from mobilog.schemas import DETAIL_EVENT, GEO_DIMENSION, RAW_EVENT, SPLIT_EVENT
from mobilog.sources.sinks import create_table, overwrite_days, path_exists
from mobilog.sources.tables import day_range, parse_day, read_table

TABLES = ["washed", "split", "detail", "sessions", "active_day", "new_device"]

SESSION_SCHEMA = T.StructType([
    T.StructField("deviceid", T.StringType()), T.StructField("newsessionid", T.StringType()),
    T.StructField("province", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("district", T.StringType()), T.StructField("devicetype", T.StringType()),
    T.StructField("enter_url", T.StringType()), T.StructField("session_time", T.LongType()),
    T.StructField("dt", T.DateType())])

# Schemas of the written tables, so an empty table still reads.
TABLE_SCHEMAS = {
    "washed": RAW_EVENT,
    "split": SPLIT_EVENT,
    "detail": DETAIL_EVENT,
    "sessions": SESSION_SCHEMA,
    "active_day": T.StructType([T.StructField("deviceid", T.StringType()), T.StructField("dt", T.DateType())]),
    "new_device": T.StructType([T.StructField("deviceid", T.StringType()), T.StructField("create_date", T.DateType()),
                                T.StructField("dt", T.DateType())]),
    "_progress": T.StructType([T.StructField("dt", T.DateType())]),
}


class Warehouse:
    """Locations of the input tables (``source``) and the written tables (``root``)."""

    def __init__(self, spark: SparkSession, source: str, root: str):
        self.spark = spark
        self.source = source.rstrip("/")
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read_input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    def read(self, table: str, days=None) -> DataFrame:
        df = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))
        if days is not None:
            df = df.where(F.col("dt").isin(sorted(days)))
        return df

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def areas(self) -> DataFrame:
        """The area tree's own cells, stored on first use and never added to."""
        if not self.exists("area_dimension"):
            create_table(build_geo_dimension(self.read_input("area_nodes")), self.path("area_dimension"))
        return self.spark.read.schema(GEO_DIMENSION).parquet(self.path("area_dimension"))

    def dimension(self) -> DataFrame:
        """The geo dimension table, created from the area tree on first use."""
        if not self.exists("geo_dimension"):
            create_table(build_geo_dimension(self.read_input("area_nodes")), self.path("geo_dimension"))
        return self.spark.read.schema(GEO_DIMENSION).parquet(self.path("geo_dimension"))

    def registered_days(self) -> set[_dt.date]:
        """Days whose new devices are stored, those without any included."""
        return self._recorded("_registered")

    def known_devices(self, before: _dt.date) -> DataFrame:
        """Devices registered before ``before``: the stored registry plus earlier new devices."""
        known = self.read_input("device_registry").select("deviceid")
        if self.exists("new_device"):
            known = known.unionByName(self.read("new_device").where(F.col("dt") < F.lit(before)).select("deviceid"))
        return known

    def finished_days(self) -> set[_dt.date]:
        return self._recorded("_progress")

    def record_finished(self, days) -> None:
        self._record("_progress", days)

    def record_registered(self, days) -> None:
        self._record("_registered", set(days) - self.registered_days())

    def _recorded(self, table: str) -> set[_dt.date]:
        if not self.exists(table):
            return set()
        return {r[0] for r in self.spark.read.schema("dt date").parquet(self.path(table)).distinct().collect()}

    def _record(self, table: str, days) -> None:
        if days:
            done = self.spark.createDataFrame([(d,) for d in sorted(days)], "dt date")
            done.coalesce(1).write.mode("append").parquet(self.path(table))


Hook = Callable[[str, list], None]


def run_days(wh: Warehouse, days, on_stage_written: Hook | None = None) -> None:
    """Run the six stages for consecutive ``days`` in one job per stage."""
    days = sorted({parse_day(d) for d in days})
    if not days:
        return
    hook = on_stage_written or (lambda table, ds: None)
    first, last = days[0], days[-1]
    raw = wh.read_input("app_event_log").where(F.col("dt").between(F.lit(first), F.lit(last)))
    overwrite_days(clean_events(raw), wh.path("washed"), days)
    hook("washed", days)
    overwrite_days(split_sessions(wh.read("washed", days)), wh.path("split"), days)
    hook("split", days)
    dim = wh.dimension()
    replies = wh.read_input("geo_replies")
    # Places are named from the area tree alone: what runs add to the dimension
    # must not change the names that a rerun or another chunk size gives.
    areas = wh.areas()
    overwrite_days(enrich_geo(wh.read("split", days), areas, replies), wh.path("detail"), days)
    # Store each newly resolved point once; failed lookups are never stored.
    added = new_dimension_rows(dim, resolve_geo_misses(wh.read("washed", days), dim, replies, resolved_only=True))
    added.write.mode("append").parquet(wh.path("geo_dimension"))
    hook("detail", days)
    overwrite_days(session_summary(wh.read("detail", days)), wh.path("sessions"), days)
    hook("sessions", days)
    overwrite_days(daily_active(wh.read("washed", days)), wh.path("active_day"), days)
    hook("active_day", days)
    new = new_devices(wh.read("active_day", days), wh.known_devices(first))
    overwrite_days(new.withColumn("dt", F.col("create_date")), wh.path("new_device"), days)
    wh.record_registered(days)
    hook("new_device", days)


def register_earlier_days(wh: Warehouse, day: _dt.date) -> None:
    """Register new devices of every logged day before ``day`` not yet registered.

    A daily run depends on the registry being complete up to the day before;
    missing days are caught up, in order, from the cleaned raw log.
    """
    raw = wh.read_input("app_event_log").where(F.col("dt") < F.lit(day))
    logged = sorted(r[0] for r in raw.select("dt").distinct().collect())
    done = wh.registered_days()
    missing = [d for d in logged if d not in done]
    if not missing:
        return
    first = missing[0]
    todo = [d for d in logged if d >= first]
    active = daily_active(clean_events(raw.where(F.col("dt") >= F.lit(first))))
    new = new_devices(active, wh.known_devices(first))
    overwrite_days(new.withColumn("dt", F.col("create_date")), wh.path("new_device"), todo)
    wh.record_registered(todo)


def table_row_counts(wh: Warehouse, days) -> DataFrame:
    """Rows each table holds per day, 0 for an empty or missing day."""
    spark = wh.spark
    days = sorted({parse_day(d) for d in days})
    grid = spark.createDataFrame([(d, t) for d in days for t in TABLES], "dt date, table_name string")
    parts = []
    for t in TABLES:
        if wh.exists(t):
            parts.append(wh.read(t, days).groupBy("dt").agg(F.count(F.lit(1)).alias("row_count"))
                         .withColumn("table_name", F.lit(t)))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return (grid.join(counts, ["dt", "table_name"], "left")
            .select("dt", "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def daily_run(spark: SparkSession, source: str, root: str, day, on_stage_written: Hook | None = None) -> DataFrame:
    """Run the chain for one processing day and report (table_name, row_count) for it."""
    d = parse_day(day)
    wh = Warehouse(spark, source, root)
    register_earlier_days(wh, d)
    run_days(wh, [d], on_stage_written)
    return table_row_counts(wh, [d]).select("table_name", "row_count")


def backfill(spark: SparkSession, source: str, root: str, start, end, days_per_job: int = 7,
             on_stage_written: Hook | None = None) -> DataFrame:
    """Run the chain for every day of [start, end] in ascending order, resumably.

    Days already recorded as finished are skipped up to the first unfinished
    day; from there every day is rerun in order (a half-written day is
    replaced whole).  Returns (dt, table_name, row_count) for the range.
    """
    wh = Warehouse(spark, source, root)
    days = day_range(start, end)
    finished = wh.finished_days()
    pending = [d for d in days if d not in finished]
    if pending:
        todo = [d for d in days if d >= pending[0]]
        register_earlier_days(wh, todo[0])
        for i in range(0, len(todo), days_per_job):
            chunk = todo[i:i + days_per_job]
            run_days(wh, chunk, on_stage_written)
            wh.record_finished(chunk)
    return table_row_counts(wh, days)
