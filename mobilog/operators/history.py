"""A dated history of what each device ran, advanced by days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from mobilog.session import stored
from mobilog.sources.sinks import overwrite_partitions, path_exists

ATTRIBUTES = ("appversion", "osname", "osversion", "carrier")
OPEN = _dt.date(9999, 12, 31)  # valid_to of the version that still applies
HISTORY = ", ".join(["deviceid string", *(f"{a} string" for a in ATTRIBUTES), "valid_from date", "valid_to date"])


def daily_states(clean: DataFrame) -> DataFrame:
    """(deviceid, dt, state): the attributes of each device's last event of each day, all from one event.

    Among events of one time the largest attributes count, null before any text.
    """
    last = F.max(F.struct("timestamp", F.struct(*ATTRIBUTES).alias("state"))).alias("last")
    return clean.groupBy("deviceid", "dt").agg(last).select("deviceid", "dt", "last.state")


def versions(states: DataFrame) -> DataFrame:
    """Runs of equal states as versions, each valid until the day before the next begins.

    A device has one row for each day at most, so no window holds its events.
    """
    by_day = W.partitionBy("deviceid").orderBy("dt")
    starts = (states.withColumns({"before": F.lag("state").over(by_day)})
              .where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before"))))
    until = F.coalesce(F.date_sub(F.lead("dt").over(by_day), 1), F.lit(OPEN))
    return starts.select("deviceid", "state.*", F.col("dt").alias("valid_from"), until.alias("valid_to"))


def advance_history(states: DataFrame, path: str, days: list[_dt.date]) -> None:
    """Bring the history table at ``path`` from the day before ``days`` to the last of them.

    The table is partitioned by valid_to.  Only the open versions and those that
    ``days`` close are written; versions closed earlier keep their files.  Running
    the latest days again changes nothing.  Running earlier ones again takes the
    history back to them, and the days after them are to follow again.
    """
    spark, first, last = states.sparkSession, min(days), max(days)
    closing = {day - _dt.timedelta(days=1) for day in days} | {OPEN}
    new = states.where(F.col("dt").between(F.lit(first), F.lit(last)))
    if path_exists(spark, path):
        held = spark.read.schema(HISTORY).parquet(path).where(F.col("valid_to") >= F.lit(first - _dt.timedelta(days=1)))
        closing |= {row[0] for row in held.select("valid_to").distinct().collect()}
        new = new.unionByName(held.where(F.col("valid_from") < F.lit(first))
                              .select("deviceid", F.col("valid_from").alias("dt"), F.struct(*ATTRIBUTES).alias("state")))
    # Written elsewhere first, since it is made from the partitions that it replaces.
    overwrite_partitions(stored(versions(new), "versions").hint("rebalance", "valid_to"), path, closing, "valid_to")
