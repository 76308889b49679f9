"""Corrects past days once late events have arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilog.functions.columns import utc_date
from mobilog.operators.events import clean_events, split_sessions, usable
from mobilog.operators.retention import new_devices
from mobilog.schemas import RAW_COLUMNS, RAW_EVENT
from mobilog.sources.sinks import overwrite_days, path_exists
from mobilog.sources.tables import parse_day, read_table


def by_own_day(raw: DataFrame, start, end) -> DataFrame:
    """Usable events filed under the day they happened, if it lies in [start, end]; ``moved`` if that was another one."""
    own = utc_date("timestamp")
    rows = raw.where(usable()).withColumns({"moved": ~own.eqNullSafe(F.col("dt")), "dt": own})
    return rows.where(F.col("dt").between(F.lit(parse_day(start)), F.lit(parse_day(end)))).select(*RAW_COLUMNS, "moved")


def _contents() -> list[Column]:
    """The number of a day's rows and a checksum of them in any order."""
    row = F.xxhash64(*(F.array_sort(F.map_entries(c)) if c == "properties" else F.col(c) for c in RAW_COLUMNS))
    return [F.count("*").alias("rows"), F.sum(row.cast("decimal(20)")).alias("check")]


def restate_days(spark: SparkSession, source: str, tables: str, start, end) -> list:
    """Bring the table of events by own day up to date, and return the days that were rewritten.

    The table begins as the cleaned log, where events that arrived on another day
    than their own are missing.  Each stored day is compared with what it should
    hold by its number of rows and their checksum.  Only days that differ are
    written again, so the others keep their files and a rerun writes nothing.
    """
    path, raw = f"{tables}/restated", read_table(spark, source, "app_event_log")
    within = F.col("dt").between(F.lit(parse_day(start)), F.lit(parse_day(end)))
    if not path_exists(spark, path):
        # Written as it is read: shuffling whole events by day costs many times what fewer files save.
        clean_events(raw).where(within).write.partitionBy("dt").parquet(path)
    restated = by_own_day(raw, start, end)
    wanted = restated.groupBy("dt").agg(*_contents())
    stored = spark.read.schema(RAW_EVENT).parquet(path).where(within).groupBy("dt").agg(*_contents())
    same = F.col("w.rows").eqNullSafe(F.col("s.rows")) & F.col("w.check").eqNullSafe(F.col("s.check"))
    days = sorted(r[0] for r in wanted.alias("w").join(stored.alias("s"), "dt", "full").where(~same).select("dt").collect())
    if days:
        overwrite_days(restated.drop("moved"), path, days)
    return days


def restated_figures(spark: SparkSession, source: str, tables: str, start, end) -> DataFrame:
    """Per day of the restated table: events, those moved there, active devices, re-cut sessions and new devices."""
    held = spark.read.schema(RAW_EVENT).parquet(f"{tables}/restated").where(F.col("dt").between(F.lit(parse_day(start)), F.lit(parse_day(end))))
    moved = by_own_day(read_table(spark, source, "app_event_log"), start, end).where("moved").groupBy("dt").agg(F.count("*").alias("moved_events"))
    totals = split_sessions(held.select("dt", "deviceid", "sessionid", "timestamp")).groupBy("dt").agg(
        F.count("*").alias("events"), F.count_distinct("deviceid").alias("active_devices"), F.count_distinct("newsessionid").alias("sessions"))
    new = new_devices(held.select("dt", "deviceid"), read_table(spark, source, "device_registry"))
    new = new.groupBy(F.col("create_date").alias("dt")).agg(F.count("*").alias("new_devices"))
    return (totals.join(moved, "dt", "left").join(new, "dt", "left").fillna(0)
            .select("dt", "events", "moved_events", "active_devices", "sessions", "new_devices"))
