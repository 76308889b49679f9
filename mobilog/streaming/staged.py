"""Exactly-once, order-independent streaming outputs by staged recomputation.

Some results depend on the order of all earlier events of a key (session
parts, funnel progress, journeys); events may arrive in any order, so an
emitted value can change when an earlier event arrives late.  Each
micro-batch therefore

1. stages its prepared rows under (partition key, batch id) with a dynamic
   partition overwrite, so replaying a batch after a failure rewrites the
   same files instead of adding copies;
2. recomputes the output for exactly the partition keys the batch touched,
   from everything staged for those keys, with the batch operators; and
3. replaces those output partitions whole.

The staged rows and the stream's offsets both live under the run's folder
beneath the checkpoint root, so a stopped query resumes where it left off and
the final output never depends on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilog.sources.sinks import overwrite_partitions, path_exists

BATCH_COL = "_batch"


def device_bucket(col: str = "deviceid", buckets: int = 64):
    """Stable hash bucket of a key, used to partition per-device outputs."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def stage_batch(rows: DataFrame, path: str, key: str, batch_id: int) -> DataFrame:
    """Store a micro-batch under (``key``, batch id), where a replay replaces it, and return it as stored.

    Later steps read the files in tasks of bounded size; cached rows would come back
    in blocks as large as the tasks that read the source.
    """
    spark, rows = rows.sparkSession, rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key, BATCH_COL).parquet(path))
    return spark.read.schema(rows.schema).parquet(path).where(F.col(BATCH_COL) == batch_id).select(*rows.columns)


def run_staged(spark: SparkSession, stream: DataFrame, root: str, key: str,
               prepare: Callable[[DataFrame], DataFrame],
               recompute: Callable[[DataFrame], DataFrame],
               available_now: bool = True) -> DataFrame:
    """Drive ``stream`` to the end of its input and return the output table.

    ``prepare`` maps a micro-batch to the rows to stage (carrying ``key``);
    ``recompute`` maps all staged rows of some keys to their output rows
    (also carrying ``key``).
    """
    stage, out, checkpoint = f"{root}/stage", f"{root}/output", f"{root}/checkpoint"
    schemas = {}

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        staged = stage_batch(prepare(batch), stage, key, batch_id)
        keys = [r[0] for r in staged.select(key).distinct().collect()]
        if not keys:
            return
        touched = (spark.read.schema(staged.schema).parquet(stage)
                   .where(F.col(key).isin(keys)).drop(BATCH_COL))
        result = recompute(touched)
        schemas["out"] = result.schema
        overwrite_partitions(result, out, keys, key)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    if "out" in schemas:
        return spark.read.schema(schemas["out"]).parquet(out)
    if path_exists(spark, out):
        return spark.read.parquet(out)
    return recompute(prepare(spark.createDataFrame([], stream.schema)))  # nothing to stage so far
