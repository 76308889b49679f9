"""Acquisition and retention: new-device registry, cohorts and retained devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_devices(active: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Register each device on its first active day unless it is already known.

    Equal to registering day by day in date order: a device is new on the
    first day it is active and neither known nor registered earlier.
    ``active`` holds (dt, deviceid); ``known`` any frame with deviceid.
    """
    first = active.groupBy("deviceid").agg(F.min("dt").alias("create_date"))
    if known is not None:
        first = first.join(known.select("deviceid").distinct(), "deviceid", "left_anti")
    return first.select("deviceid", "create_date")


def registry(known: DataFrame, new: DataFrame) -> DataFrame:
    """The device registry: distinct stored rows together with newly registered ones."""
    return known.select("deviceid", "create_date").unionByName(new.select("deviceid", "create_date")).distinct()


def new_device_counts(reg: DataFrame) -> DataFrame:
    """Distinct devices per registration day; days without a new device have no row."""
    return reg.groupBy("create_date").agg(F.count_distinct("deviceid").alias("new_mid_count"))


def retained_devices(reg: DataFrame, active: DataFrame, days=(1, 2, 3)) -> DataFrame:
    """Registry entries active exactly N days after their registration day.

    Each entry is expanded to its few target days and met with the active
    days by an equi-join on (deviceid, day), so no device pairs all of its
    active days with all of its offsets.
    """
    targets = (reg.select("deviceid", "create_date").distinct()
               .withColumn("retention_day", F.explode(F.array(*[F.lit(int(n)) for n in days])))
               .withColumn("dt", F.date_add(F.col("create_date"), F.col("retention_day"))))
    act = active.select("deviceid", "dt").distinct()
    return (targets.join(act, ["deviceid", "dt"])
            .select("deviceid", "create_date", F.col("retention_day").cast("int")))


def retention_counts(retained: DataFrame) -> DataFrame:
    """Distinct retained devices per cohort and offset."""
    return (retained.groupBy("create_date", "retention_day")
            .agg(F.count_distinct("deviceid").alias("retention_count")))


def retention_rates(counts: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Retained percentage of each cohort, unrounded, reported on create_date + N."""
    return (counts.join(cohorts, "create_date")
            .select(F.date_add("create_date", F.col("retention_day")).alias("stat_date"),
                    "create_date", "retention_day", "retention_count", "new_mid_count",
                    (F.col("retention_count") / F.col("new_mid_count") * F.lit(100.0)).alias("retention_ratio")))


def cohort_matrix(reg: DataFrame, active: DataFrame, first_day, last_day, max_offset: int = 7) -> DataFrame:
    """Day-1..N retention of cohorts registered from ``first_day``, zeros included.

    Only offsets whose day is on or before ``last_day`` appear.
    """
    cohorts = (reg.where(F.col("create_date") >= F.lit(first_day))
               .groupBy("create_date").agg(F.count_distinct("deviceid").alias("cohort_size")))
    grid = (cohorts.withColumn("retention_day", F.explode(F.sequence(F.lit(1), F.lit(max_offset))))
            .where(F.date_add("create_date", F.col("retention_day")) <= F.lit(last_day)))
    kept = retention_counts(retained_devices(reg.where(F.col("create_date") >= F.lit(first_day)),
                                             active, days=range(1, max_offset + 1)))
    out = grid.join(kept, ["create_date", "retention_day"], "left")
    retained = F.coalesce(F.col("retention_count"), F.lit(0)).cast("long")
    return out.select("create_date", F.col("retention_day").cast("int"), "cohort_size",
                      retained.alias("retained"),
                      (retained / F.col("cohort_size") * F.lit(100.0)).alias("retention_ratio"))
