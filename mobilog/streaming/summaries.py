"""Streaming state of small groups whose summaries are put together when they are read.

Some results depend on the order of all of a device's or session's events, and
events arrive in any order.  Time is therefore cut into buckets.  Spark keeps the
state of every bucket in its state store, so a micro-batch costs as much as its
own rows: it merges them into their buckets and stores a new summary of these
buckets alone.  Readers take the latest summary of each bucket and join them up in
the order of time, which gives the same whatever the arrival order and batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobilog.sources.sinks import path_exists
from mobilog.streaming.staged import BATCH_COL


def run_summaries(rows: DataFrame, run: str, keys: list[str], state: dict[str, Column],
                  summary: dict[str, Column] | None = None) -> DataFrame:
    """Read the stream ``rows`` to its end and return the latest summary of every group.

    ``state`` are the aggregates kept for each group of ``keys``; ``summary`` are columns
    computed from them that are stored in their place.  Each batch writes the
    groups that it changed to a folder of its own, which a replay after a failure
    replaces, so nothing is counted twice.
    """
    spark, path = rows.sparkSession, f"{run}/summaries"
    groups = rows.groupBy(*keys).agg(*(value.alias(name) for name, value in state.items()))
    if summary:
        groups = groups.select(*keys, *(value.alias(name) for name, value in summary.items()))

    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")

    (groups.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{run}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    if not path_exists(spark, path):
        return spark.createDataFrame([], groups.schema)
    stored = T.StructType([*groups.schema.fields, T.StructField(BATCH_COL, T.LongType())])
    versions = spark.read.schema(stored).parquet(path)
    values = [name for name in groups.columns if name not in keys]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("_latest"))
    return latest.select(*keys, "_latest.*")
