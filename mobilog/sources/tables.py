"""Readers for the warehouse's tables.

Every reader applies an explicit schema, so a file with drifting types fails
loudly instead of being inferred, and every day filter is a plain predicate
on ``dt`` that Spark prunes partitions and row groups with.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilog.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a warehouse folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an input table under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def parse_day(value) -> _dt.date:
    """Validate a processing day given as a date or a ``yyyy-MM-dd`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    # fromisoformat alone would also take 20260415 and 2026-W16-3.
    if not isinstance(value, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"processing day must be a yyyy-MM-dd string, got {value!r}")
    return _dt.date.fromisoformat(value)


def day_lit(value) -> Column:
    return F.lit(parse_day(value))


def day_range(start, end) -> list[_dt.date]:
    """Every day of an inclusive range, in ascending order."""
    first, last = parse_day(start), parse_day(end)
    if last < first:
        raise ValueError(f"range ends before it starts: {first} > {last}")
    return [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]


def scan_partitions(df: DataFrame, start=None, end=None, column: str = "dt") -> DataFrame:
    """Rows of a daily-partitioned table whose partition day lies in [start, end].

    With no bounds the whole table is returned; with only ``start`` the range is
    that single day.  Only the partition column selects rows.
    """
    if start is None and end is None:
        return df
    first = parse_day(start if start is not None else end)
    last = parse_day(end if end is not None else start)
    if last < first:
        raise ValueError(f"range ends before it starts: {first} > {last}")
    return df.where(F.col(column).between(F.lit(first), F.lit(last)))


def read_jdbc_table(spark: SparkSession, url: str, table: str, options: dict | None = None,
                    where: Column | str | None = None) -> DataFrame:
    """Load a table (an area tree or funnel definitions) from a database.

    ``options`` carries the caller's driver and credentials; a ``where``
    predicate is pushed down to the database by the JDBC source.
    """
    df = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(options or {})).load()
    df = df.toDF(*[c.lower() for c in df.columns])
    if where is not None:
        df = df.where(where)
    return df
