"""Brings the tables that follow from daily activity up to date after part of the log came late."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilog.operators import retention
from mobilog.operators.activity import active_range_snapshots, daily_active
from mobilog.operators.events import clean_events
from mobilog.schemas import ACTIVE_RANGE_COLUMNS
from mobilog.session import stored
from mobilog.sources.sinks import overwrite_days, path_exists
from mobilog.sources.tables import parse_day


def replace_changed_days(wanted: DataFrame, path: str, first, last) -> DataFrame:
    """Make the days [first, last] of a table equal to ``wanted`` and return (dt, rows_added, rows_removed) of those that differ.

    Rows are compared with their number of copies, and an altered row counts as one
    removed and one added.  Only days that differ are written, so others keep
    their files and a rerun writes nothing.
    """
    spark, columns = wanted.sparkSession, wanted.columns
    wanted = stored(wanted, "wanted")
    copies = wanted.withColumn("copies", F.lit(1))
    if path_exists(spark, path):
        held = spark.read.schema(wanted.schema).parquet(path).where(F.col("dt").between(F.lit(parse_day(first)), F.lit(parse_day(last))))
        copies = copies.unionByName(held.withColumn("copies", F.lit(-1)))
    changes = copies.groupBy(*columns).agg(F.sum("copies").alias("n")).where("n <> 0")
    changes = stored(changes.groupBy("dt").agg(F.sum(F.greatest("n", F.lit(0))).alias("rows_added"),
                                               F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("rows_removed")), "changes")
    if days := [r[0] for r in changes.select("dt").collect()]:
        overwrite_days(wanted, path, days)
    return changes


def update_activity_tables(log: DataFrame, registry: DataFrame, snapshots: DataFrame, tables: str, first, last) -> DataFrame:
    """Bring active_day, active_range, new_device and retention up to date for the days [first, last].

    These tables are what ``log`` makes of them.  Days before ``first`` are taken as
    they are stored; where none are, ``registry`` and ``snapshots`` say what came
    before.  To repair a day whose log came late, start from that day: later
    ranges, registrations and returns depend on it.  Returns (dt, table_name,
    rows_added, rows_removed) for every stored day that changes.
    """
    spark, first, last = log.sparkSession, parse_day(first), parse_day(last)
    before = first - _dt.timedelta(days=1)
    within = F.col("dt").between(F.lit(first), F.lit(last))
    active = stored(daily_active(clean_events(log.where(within))), "active")
    changes = {"active_day": replace_changed_days(active, f"{tables}/active_day", first, last)}

    if path_exists(spark, f"{tables}/active_range"):
        earlier = spark.read.schema(snapshots.schema).parquet(f"{tables}/active_range").where(F.col("dt") == F.lit(before))
        snapshots = snapshots.where(F.col("dt") == F.lit(before)).unionByName(earlier)
    ranges = active_range_snapshots(snapshots, active, first, last, start_day=before)
    changes["active_range"] = replace_changed_days(ranges.select(*ACTIVE_RANGE_COLUMNS), f"{tables}/active_range", first, last)

    known = registry.select("deviceid", "create_date")
    if path_exists(spark, f"{tables}/new_device"):
        earlier = spark.read.schema("deviceid string, create_date date, dt date").parquet(f"{tables}/new_device")
        known = known.unionByName(earlier.where(F.col("dt") < F.lit(first)).drop("dt"))
    new = stored(retention.new_devices(active, known), "new-devices")
    changes["new_device"] = replace_changed_days(new.withColumn("dt", F.col("create_date")), f"{tables}/new_device", first, last)

    retained = retention.retained_devices(retention.registry(known, new), active)
    retained = retained.withColumn("dt", F.date_add("create_date", F.col("retention_day")))
    changes["retention"] = replace_changed_days(retained, f"{tables}/retention", first, last)

    named = [change.select("dt", F.lit(name).alias("table_name"), "rows_added", "rows_removed") for name, change in changes.items()]
    result = named[0]
    for more in named[1:]:
        result = result.unionByName(more)
    return result
