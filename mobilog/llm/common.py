"""Helpers shared by the text and vector operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from mobilog.session import scratch_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under the folder ``root``, by any path that Spark can open."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder.

    Later steps read the table instead of repeating the work before it, also
    after an executor is lost, and Spark knows its size when it plans joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(column: pa.Array) -> Iterator[str]:
    """The column's texts one by one; a null is an empty text."""
    return (value.as_py() or "" for value in column)


def excerpt(text: Column, longest: int, pieces: int = 8) -> Column:
    """The text, or ``pieces`` equal parts spread over all of a text with more than ``longest`` characters."""
    size = longest // pieces
    gap = (F.char_length(text) - size) / (pieces - 1)
    parts = (text.substr((F.floor(gap * i) + 1).cast("int"), F.lit(size)) for i in range(pieces))
    return F.when(F.char_length(text) <= longest, text).otherwise(F.concat_ws(" ", *parts))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, zero: bool = True) -> DataFrame:
    """(id, vector) of the rows with an id and a vector of finite components only.

    Without ``zero`` vectors of zeros are left out as well.  Vectors of floats
    stay so; other numbers become doubles.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
    return rows if zero else rows.where(F.exists("vector", lambda x: x != 0))


def common_size(rows: DataFrame) -> tuple[int, int]:
    """(length, rows) of the most frequent vector length, the larger among equals; (0, 0) without rows."""
    found = (rows.groupBy(F.size("vector").alias("size")).count()
             .orderBy(F.desc("count"), F.desc("size")).head())
    return (found["size"], found["count"]) if found else (0, 0)


TILE_SCHEMA = "block long, tile long, ids binary, vectors binary"


def tiles(rows: DataFrame, order: str, tile_rows: int) -> DataFrame:
    """Pack (block, id, vector) rows into tiles of one block and at most ``tile_rows`` rows.

    Rows are range-partitioned by block and then by ``order``, so a block of any
    size spreads over as many tasks as it needs and no task holds more than one
    tile.  ``tile`` is the id of the tile's first row.  ids and vectors are
    packed row by row as int64 and as the numbers they are.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors, held = None, [], [], 0

        def tile() -> pa.RecordBatch:
            packed = np.concatenate(ids)
            return pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int64()), "tile": pa.array([packed[0]], pa.int64()),
                "ids": [packed.tobytes()], "vectors": [np.concatenate(vectors).tobytes()]})

        for batch in batches:
            blocks = batch.column("block").to_numpy()
            keys = batch.column("id").to_numpy()
            column = batch.column("vector")
            if pa.types.is_list(column.type):
                column = column.flatten()
            values = column.to_numpy().reshape(len(keys), -1)
            start = 0
            while start < len(keys):
                if held and (held == tile_rows or blocks[start] != block):
                    yield tile()
                    ids, vectors, held = [], [], 0
                block = blocks[start]
                stop = min(start + tile_rows - held, int(np.searchsorted(blocks, block, "right")))
                ids.append(keys[start:stop])
                vectors.append(values[start:stop])
                held += stop - start
                start = stop
        if held:
            yield tile()

    spread = rows.select("block", "id", "vector", F.expr(order).alias("place"))
    return (spread.repartitionByRange("block", "place", "id").sortWithinPartitions("block", "place", "id")
            .select("block", "id", "vector").mapInArrow(cut, TILE_SCHEMA))


def unpack(ids: bytes, vectors: bytes, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """A tile's ids and its vectors of numbers of one kind, one row each."""
    keys = np.frombuffer(ids, np.int64)
    return keys, np.frombuffer(vectors, kind).reshape(len(keys), -1)


def kind_of(rows: DataFrame) -> type:
    """The numbers in the column ``vector``."""
    return np.float32 if dict(rows.dtypes)["vector"] == "array<float>" else np.float64


def best(pairs: DataFrame, k: int, score: Column) -> DataFrame:
    """The ``k`` first (query_id, vec_id, score) rows of each query by ``score``, ties to the smaller vec_id."""
    order = W.partitionBy("query_id").orderBy(score, "vec_id")
    return (pairs.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
