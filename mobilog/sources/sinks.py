"""Writers with the warehouse's rerun guarantees.

* ``overwrite_days`` replaces exactly the processed days of a table partitioned
  by day, including days that now have no rows, and leaves other days alone.
* ``append_rows`` appends only keys not yet present, so a rerun adds nothing.
* ``replace_partitions`` replaces the partitions that a result has rows for, so a run
  that is repeated replaces its own rows, identical ones among them.
* ``create_table`` creates a table once and refuses to replace it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mobilog.sources.tables import parse_day


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def overwrite_partitions(df: DataFrame, path: str, values, column: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing exactly the partitions ``values``.

    Values with rows are replaced by a dynamic partition overwrite; a listed
    value that now has no rows is overwritten with an empty partition so stale
    rows from an earlier run cannot survive.  Other partitions are untouched.
    """
    spark = df.sparkSession
    values = sorted(set(values))
    if not values:
        return
    scoped = df.where(F.col(column).isin(values))
    # Collected while the rows are written, so the table's older rows do not count.
    found = Observation()
    scoped = scoped.observe(found, F.to_json(F.collect_set(column).cast("array<string>")).alias("values"))
    (scoped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    empty = spark.createDataFrame([], df.drop(column).schema)
    filled = set(json.loads(found.get["values"]))
    for value in values:
        text = value.isoformat() if hasattr(value, "isoformat") else str(value)
        if text not in filled:
            empty.write.mode("overwrite").parquet(f"{path}/{column}={text}")


def overwrite_days(df: DataFrame, path: str, days, column: str = "dt") -> None:
    """Replace exactly the processed ``days`` of a table partitioned by day.

    A single day is written straight to its partition folder, which Spark
    replaces whole whether or not the day has rows.
    """
    days = {parse_day(d) for d in days}
    if len(days) == 1:
        day = days.pop()
        (df.where(F.col(column) == F.lit(day)).drop(column)
         .write.mode("overwrite").parquet(f"{path}/{column}={day.isoformat()}"))
        return
    overwrite_partitions(df, path, days, column)


def overwrite_partition(df: DataFrame, path: str, day, column: str = "dt") -> None:
    """Replace one day of a table partitioned by ``column`` and keep the others."""
    overwrite_days(df, path, [day], column)


def append_rows(df: DataFrame, path: str, keys: list[str] | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Append rows to a table, skipping rows whose ``keys`` are already stored.

    Returns the rows actually appended.  Without ``keys`` whole rows are compared
    and repeats count: a row is appended as often as it occurs beyond its stored
    copies.  Runs whose rows may legitimately equal those of other runs store them
    with ``replace_partitions`` instead.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        existing = spark.read.parquet(path)
        if keys:
            new = df.join(existing.select(*keys).distinct(), keys, "left_anti")
        else:
            new = df.exceptAll(existing.select(*df.columns))
        # The file listing of ``existing`` is fixed when it is read, so the
        # files this append adds are never part of the anti join.
    else:
        new = df
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return new


def replace_partitions(df: DataFrame, path: str, by: list[str], together: bool = False) -> DataFrame:
    """Replace the partitions of a table that ``df`` has rows for, and return the whole table.

    Rows are dealt to files so that each partition has few of them and a large one
    is split.  Rows that already lie ``together`` by partition are written as they
    are, without another shuffle.  A partition that has lost all its rows stays;
    ``overwrite_days`` clears days that are named.
    """
    dealt = df if together else df.hint("rebalance", *by)
    (dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def create_table(df: DataFrame, path: str) -> None:
    """Create a table from a result, failing if it already exists."""
    df.write.mode("errorifexists").parquet(path)
