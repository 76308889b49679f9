"""Jobs that keep their results as tables of the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilog.session import scratch_path
from mobilog.sources.sinks import append_rows, create_table, path_exists, replace_partitions

Job = Callable[..., DataFrame]


def _keeping(store: Callable[[DataFrame, str], DataFrame], table: str) -> Callable[[Job], Job]:
    def wrap(job: Job) -> Job:
        @wraps(job)
        def run(spark: SparkSession, root: str, *args, tables: str | None = None, **options) -> DataFrame:
            folder = tables or scratch_path(spark, "tables")
            return store(job(spark, root, *args, **options), f"{folder.rstrip('/')}/{table}")
        return run
    return wrap


def keeps(table: str, *by: str, under: dict[str, str] | None = None, together: bool = False) -> Callable[[Job], Job]:
    """Make a job write its result to ``table``, partitioned by columns, and return the table as stored.

    The job takes the folder of the warehouse's tables as ``tables``, by default a
    new one.  A repeated run replaces its own partitions and leaves others alone.
    ``under`` are partition columns that the result itself does not have, by their SQL.
    ``together`` says that the job's rows already lie together by partition.
    """
    def store(df: DataFrame, path: str) -> DataFrame:
        more = {name: F.expr(sql) for name, sql in (under or {}).items()}
        return replace_partitions(df.withColumns(more), path, [*by, *more], together).select(*df.columns)
    return _keeping(store, table)


def appends(table: str, key: str) -> Callable[[Job], Job]:
    """Make a job append the rows whose ``key`` its table does not hold yet, and return the table as stored."""
    def store(df: DataFrame, path: str) -> DataFrame:
        append_rows(df, path, [key])
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return _keeping(store, table)


def creates(table: str) -> Callable[[Job], Job]:
    """Make a job create its table, which must not exist yet, and return it as stored."""
    def store(df: DataFrame, path: str) -> DataFrame:
        if path_exists(df.sparkSession, path):
            raise FileExistsError(f"{path} exists already and is never replaced")
        create_table(df, path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return _keeping(store, table)
