"""Erases devices whose owners asked for deletion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilog.operators.joins import measured
from mobilog.plans.warehouse import TABLE_SCHEMAS, TABLES
from mobilog.session import stored
from mobilog.sources.sinks import overwrite_partitions, path_exists
from mobilog.sources.tables import parse_day, read_table

# Raw inputs that hold devices; ``dt`` says which of them are kept by day.
INPUTS = {"app_event_log": "dt", "event_trail": "dt", "device_registry": None, "active_range_snapshot": "dt"}


def erase_rows(table: DataFrame, path: str, devices: DataFrame, day: str | None = "dt") -> tuple[int, int]:
    """Keep ``table`` at ``path`` without the rows of ``devices``; returns the number of rows erased and kept.

    A table that is not at ``path`` yet is copied there without these rows, and its
    own files are never changed.  Otherwise the rows are erased from the stored
    copy, where days without any keep their files.  ``devices`` has a column
    deviceid; spaces around ids do not matter, and a missing id matches nothing.
    """
    spark = table.sparkSession
    held = path_exists(spark, path)
    if held:
        table = spark.read.schema(table.schema).parquet(path).select(*table.columns)
    wanted = devices.select(F.trim("deviceid").alias("_erased")).where(F.col("_erased").isNotNull()).distinct()
    marked = table.join(measured(wanted)[0], F.trim("deviceid") == F.col("_erased"), "left")
    gone = F.col("_erased").isNotNull()
    counts = marked.groupBy(F.col(day) if day else F.lit("")).agg(F.count_if(gone), F.count_if(~gone)).collect()
    kept = marked.where(~gone).select(*table.columns)
    days = [parse_day(value) if day else value for value, erased, _ in counts if erased]
    if not held:
        (kept.hint("rebalance", day).write.partitionBy(day) if day else kept.write).parquet(path)
    elif days and day:
        # Spark removes the old files of these days only once all rows that stay are written.
        overwrite_partitions(kept, path, days, day)
    elif days:
        # Without days the folder is emptied first, so the rows are written aside.
        stored(kept, "kept").write.mode("overwrite").parquet(path)
    return sum(row[1] for row in counts), sum(row[2] for row in counts)


def erase_devices(spark: SparkSession, source: str, tables: str, devices: DataFrame) -> DataFrame:
    """Erase devices from copies of the raw inputs and from the daily chain's tables, all in the folder ``tables``.

    Nothing is computed anew: rows that stay keep their values.  Returns (table_name,
    rows_erased, rows_kept).
    """
    counts = [(name, *erase_rows(read_table(spark, source, name), f"{tables}/{name}", devices, day)) for name, day in INPUTS.items()]
    for name in TABLES:
        if path_exists(spark, f"{tables}/{name}"):
            table = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{tables}/{name}")
            counts.append((name, *erase_rows(table, f"{tables}/{name}", devices)))
    return spark.createDataFrame(counts, "table_name string, rows_erased bigint, rows_kept bigint")
