"""Exact search for the largest inner products, with vectors in buckets by length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilog.llm.common import best, common_size, tiles, unpack, usable_vectors, written

HIGH_COSINE = 0.7


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, vector) with each component x turned into floor(scale * x)."""
    rows = usable_vectors(vectors.withColumn(vector_col, F.col(vector_col).cast("array<double>")), id_col, vector_col)
    return rows.select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest finite scores, ties to the smaller id."""
    if len(ids) > k:
        chosen = np.flatnonzero(scores >= np.partition(scores, len(ids) - k)[len(ids) - k])
    else:
        chosen = np.arange(len(ids))
    chosen = chosen[np.isfinite(scores[chosen])]
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))[:k]]


def bucket_top(own: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """(query, positions, scores) of the bucket's vectors that can be among each query's ``k`` best.

    ``vectors`` stand longest first; ``least`` is a score that each query's k-th
    best reaches.  A query needs the cosine ``least / (its length * bucket's
    length)`` at least.  Over 1, the bucket is passed over.  If high, only vectors
    whose component along the query's largest one allows that cosine are
    multiplied.  If low, all that are long enough for ``least`` are.  Scores below
    ``least`` are left out.
    """
    lengths = np.sqrt((vectors**2).sum(1))
    sizes = np.sqrt((queries**2).sum(1))
    reach = sizes * lengths[0]
    cosine = np.divide(least, reach, out=np.where(least > 0, np.inf, -np.inf), where=reach > 0)
    by_coordinate = np.flatnonzero((cosine > HIGH_COSINE) & (cosine <= 1 + 1e-9))
    by_length = np.flatnonzero(cosine <= HIGH_COSINE)

    for q in by_coordinate:
        axis = int(np.abs(queries[q]).argmax())
        angle = np.arccos(np.clip(queries[q, axis] / sizes[q], -1, 1))
        spread = np.arccos(min(cosine[q], 1.0))
        along = vectors[:, axis] / np.maximum(lengths, 1e-300)
        fit = np.flatnonzero((along >= np.cos(min(np.pi, angle + spread)) - 1e-9)
                             & (along <= np.cos(max(0.0, angle - spread)) + 1e-9))
        scores = vectors[fit] @ queries[q]
        scores[(ids[fit] == own[q]) | (scores < least[q])] = -np.inf
        chosen = top(scores, ids[fit], k)
        yield q, fit[chosen], scores[chosen]

    if len(by_length):
        needed = np.divide(least[by_length], sizes[by_length], out=np.full(len(by_length), -np.inf), where=sizes[by_length] > 0)
        long_enough = int((lengths >= needed.min() - 1e-6).sum())
        products = queries[by_length] @ vectors[:long_enough].T
        products[own[by_length][:, None] == ids[None, :long_enough]] = -np.inf
        reached = products >= least[by_length][:, None]
        for i in np.flatnonzero(reached.any(1)):
            fit = np.flatnonzero(reached[i])
            scores = products[i, fit]
            chosen = top(scores, ids[fit], k)
            yield by_length[i], fit[chosen], scores[chosen]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                     vector_col: str = "embedding", scale: int = 256, bucket_rows: int = 4096,
                     first_rows: int = 512, lanes: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` rows of ``vectors`` with the largest product with each of ``queries``.

    Components x count as floor(scale * x), and scores are their integer inner
    products, exact while sums stay below 2^53.  Ties go to the smaller id, and a
    row with the query's own id is no candidate.  A query with fewer than ``k``
    candidates gets them all.

    Vectors are sorted by length into buckets.  Scores against the ``first_rows``
    longest vectors give each query a score that its k-th best reaches; every bucket is then
    pruned by the cosine this needs there, and what remains is multiplied.
    Buckets are dealt to ``lanes``; blocks of queries go to every lane, where each
    bucket's scores raise what the next ones must reach.

    Rows without an id, and vectors that are null or hold null or non-finite
    components take no part, nor do those of another length than most have.
    Vectors of zeros score zero; no rows give an empty result.
    """
    rows = whole_numbers(vectors, id_col, vector_col, scale)
    size, _ = common_size(rows)
    rows = rows.where(F.size("vector") == size)
    length = "-aggregate(vector, 0D, (s, x) -> s + x * x)"
    buckets = written(tiles(rows.select(F.lit(0).cast("long").alias("block"), "id", "vector"),
                            length, bucket_rows), "length-buckets")

    first = rows.orderBy(F.expr(length), "id").limit(first_rows).collect()
    first_ids = np.array([r["id"] for r in first], np.int64)
    first_vectors = np.array([r["vector"] for r in first]).reshape(len(first), size)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = []
            for row in batch.to_pylist():
                own, q = unpack(row["ids"], row["vectors"], np.float64)
                products = q @ first_vectors.T
                products[own[:, None] == first_ids[None]] = -np.inf
                kth = np.partition(products, -k, axis=1)[:, -k] if len(first_ids) >= k else np.full(len(own), -np.inf)
                least.append(kth.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("ids"), batch.column("vectors"), pa.array(least, pa.binary())],
                                             ["q_ids", "q_vectors", "least"])

    asked = whole_numbers(queries, id_col, vector_col, scale).where(F.size("vector") == size)
    asked = tiles(asked.select(F.lit(0).cast("long").alias("block"), "id", "vector"), "id", 1024)
    asked = asked.mapInArrow(ask, "q_ids binary, q_vectors binary, least binary")
    asked = asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    # Spark takes the copies of the queries for much smaller than they are, and would collect them for a broadcast.
    pairs = asked.hint("merge").join(buckets.withColumn("lane", F.pmod(F.xxhash64("tile"), F.lit(lanes)).cast("int")), "lane")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["q_ids"] != asking:
                    asking = row["q_ids"]
                    own, q = unpack(asking, row["q_vectors"], np.float64)
                    least = np.frombuffer(row["least"]).copy()
                    highest = np.full((len(own), k), -np.inf)
                ids, v = unpack(row["ids"], row["vectors"], np.float64)
                found = []
                for i, at, scores in bucket_top(own, q, least, ids, v, k):
                    found.append((np.full(len(at), own[i]), ids[at], scores.astype(np.int64)))
                    highest[i] = np.sort(np.concatenate([highest[i], scores]))[-k:]
                least = np.maximum(least, highest[:, 0])
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                     ["query_id", "vec_id", "score"])

    found = pairs.select("q_ids", "q_vectors", "least", "ids", "vectors").mapInArrow(multiply, "query_id long, vec_id long, score long")
    return best(found, k, F.desc("score"))
