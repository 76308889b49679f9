"""Streaming sources over the warehouse's landing folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mobilog.schemas import TABLES


def _stream_glob(path: str) -> tuple[str, str]:
    """A (glob, basePath) pair matching exactly ``path`` when it names one file.

    The streaming file source watches folders; a single landed file is read
    through a glob that matches only that file.
    """
    path = path.rstrip("/")
    parent, name = os.path.split(path)
    if name.endswith(".parquet") and "[" not in name:
        return f"{parent}/{name[:-1]}[{name[-1]}]", parent
    return path, path


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read input table ``name`` under ``root`` as a stream with its declared schema.

    New files landing in the table's folder become new micro-batches; the
    schema is enforced, never inferred.
    """
    glob, base = _stream_glob(f"{root.rstrip('/')}/{name}.parquet")
    reader = spark.readStream.schema(TABLES[name]).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)


def folder_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of files of input table ``name`` as a stream."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
