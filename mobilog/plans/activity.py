"""Rolling the activity-range snapshot forward one day at a time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilog.operators.activity import active_range_step
from mobilog.schemas import ACTIVE_RANGE_COLUMNS
from mobilog.sources.sinks import overwrite_days
from mobilog.sources.tables import day_range, parse_day


def rolling_snapshots(spark: SparkSession, start: DataFrame, active: DataFrame, first_day, last_day,
                      root: str) -> DataFrame:
    """Write snapshot D for every D in [first_day, last_day], each from snapshot D-1.

    ``start`` is the snapshot of first_day - 1; ``active`` holds (dt, deviceid).
    The day's active devices are written once, partitioned by day, so each
    step reads one small partition of them and the previous snapshot
    partition; lineage is cut at every step by the written table.
    """
    first = parse_day(first_day)
    snaps, acts = f"{root}/active_range", f"{root}/active_day"
    seed = start.where(F.col("dt") == F.lit(first - _dt.timedelta(days=1))).select(*ACTIVE_RANGE_COLUMNS)
    overwrite_days(seed, snaps, [first - _dt.timedelta(days=1)])
    days = day_range(first, last_day)
    overwrite_days(active.select("deviceid", "dt").distinct(), acts, days)
    for d in days:
        prev = spark.read.parquet(snaps).where(F.col("dt") == F.lit(d - _dt.timedelta(days=1)))
        today = spark.read.parquet(acts).where(F.col("dt") == F.lit(d))
        overwrite_days(active_range_step(prev, today, d).select(*ACTIVE_RANGE_COLUMNS), snaps, [d])
    return (spark.read.parquet(snaps).where(F.col("dt").between(F.lit(first), F.lit(parse_day(last_day))))
            .select(*ACTIVE_RANGE_COLUMNS))
