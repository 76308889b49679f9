"""Approximate reports for dashboards where exact distinct counts cost too much.

Distinct devices are estimated with HyperLogLog sketches (Apache DataSketches,
built into Spark).  A sketch stays an exact list of hashed coupons for small
groups and switches to registers only as the group grows, so many small
groups stay cheap and small counts come out exact; with 2**14 registers the
relative standard error is under 1%.  Sketches merge, so a window total is a
union of stored daily sketches rather than a second pass over the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilog.functions.columns import ratio_half_up
from mobilog.operators.traffic import traffic_cube

LG_CONFIG_K = 14


def approx_distinct(col: str = "deviceid") -> Column:
    """Estimated distinct count of a column as an aggregate expression."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), LG_CONFIG_K))


def approx_daily_devices(events: DataFrame) -> DataFrame:
    """Estimated distinct devices per day."""
    return events.groupBy("dt").agg(approx_distinct().alias("approx_devices"))


def approx_visit_stats(sessions: DataFrame, by=("province",)) -> DataFrame:
    """Exact sessions, estimated devices and sessions per estimated device per group."""
    return (sessions.groupBy("dt", *by)
            .agg(F.count(F.lit(1)).alias("session_cnt"), approx_distinct().alias("device_cnt"))
            .withColumn("avg_session_cnt", ratio_half_up("session_cnt", "device_cnt")))


def approx_traffic_cube(sessions: DataFrame) -> DataFrame:
    """The six-grouping traffic cube with estimated distinct devices."""
    return traffic_cube(sessions, distinct_devices=approx_distinct())


def session_time_quantiles(sessions: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate session-time percentiles per day and device type.

    Rank error is at most sessions / ``accuracy``.
    """
    q = F.percentile_approx("session_time", list(quantiles), accuracy)
    out = sessions.groupBy("dt", "devicetype").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("dt", "devicetype", "sessions",
                      *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])


def daily_cell_sketches(cells: DataFrame) -> DataFrame:
    """Per (dt, geohash5): event count and a device sketch, the storable daily part."""
    return (cells.groupBy("dt", "geohash5")
            .agg(F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("deviceid", LG_CONFIG_K).alias("device_sketch")))


def approx_cell_devices(daily: DataFrame) -> DataFrame:
    """Window totals per cell by merging daily sketches."""
    return (daily.groupBy("geohash5")
            .agg(F.sum("events").cast("long").alias("events"),
                 F.hll_sketch_estimate(F.hll_union_agg("device_sketch")).alias("approx_devices")))
