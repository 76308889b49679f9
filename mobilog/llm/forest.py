"""Approximate nearest neighbours by a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilog.llm.common import best, common_size, kind_of, tiles, unpack, usable_vectors

FOUND_SCHEMA = "query_id long, vec_id long, score double"


@dataclass
class Forest:
    """Trees of hyperplanes over one list of nodes.

    Node i keeps a vector on its lower or upper side, ``child[i]``; a negative
    child is leaf ``-child - 1``.  ``members`` holds each leaf's sample rows.
    """

    roots: list[int]
    normal: np.ndarray
    offset: np.ndarray
    child: np.ndarray
    members: list[np.ndarray]
    sampled: int

    def leaves(self, vectors: np.ndarray, root: int) -> np.ndarray:
        """The leaf of one tree that each vector falls into."""
        node = np.full(len(vectors), root)
        while (rows := np.flatnonzero(node >= 0)).size:
            at = node[rows]
            side = np.einsum("ij,ij->i", vectors[rows], self.normal[at]) > self.offset[at]
            node[rows] = self.child[at, side.astype(int)]
        return -node - 1

    def search(self, vector: np.ndarray, enough: int) -> list[int]:
        """Leaves of all trees, nearest first, until they hold ``enough`` different sample rows.

        One priority queue serves all trees: its entries are branches not taken,
        by the largest distance to a hyperplane that leads to them.
        """
        side = self.normal @ vector - self.offset
        queue = [(0.0, root) for root in self.roots]
        found, seen, held = [], np.zeros(self.sampled, bool), 0
        while queue and held < enough:
            far, node = heapq.heappop(queue)
            while node >= 0:
                upper = int(side[node] > 0)
                heapq.heappush(queue, (max(far, abs(side[node])), int(self.child[node, 1 - upper])))
                node = int(self.child[node, upper])
            found.append(-node - 1)
            seen[self.members[-node - 1]] = True
            held = int(seen.sum())
        return found


def grow_forest(sample: np.ndarray, trees: int, leaf_rows: int, seed: int = 0) -> Forest:
    """Split the sample by hyperplanes between two random rows, at the median, down to ``leaf_rows`` rows.

    Rows that no such plane divides, like repeated ones, stay in one leaf.
    """
    rng = np.random.default_rng(seed)
    normal, offset, child, members = [], [], [], []

    def grow(rows: np.ndarray) -> int:
        if len(rows) > leaf_rows:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            across = (a - b) / (np.linalg.norm(a - b) or 1.0)
            along = sample[rows] @ across
            middle = float(np.median(along))
            upper = along > middle
            if upper.any():
                node = len(normal)
                normal.append(across)
                offset.append(middle)
                child.append([0, 0])
                child[node] = [grow(rows[~upper]), grow(rows[upper])]
                return node
        members.append(rows)
        return -len(members)

    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    size = sample.shape[1]
    return Forest(roots, np.array(normal).reshape(-1, size), np.array(offset), np.array(child, int).reshape(-1, 2),
                  members, len(sample))


def nearest(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """(query, position, distance) of each query's ``k`` nearest vectors but its own, ties to the smaller id.

    Products find the candidates; their distances are then taken anew from the
    differences, so equal vectors get equal distances.
    """
    rough = (queries**2).sum(1)[:, None] + (vectors**2).sum(1)[None] - 2 * (queries @ vectors.T)
    rough[own[:, None] == ids[None]] = np.inf
    reach = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    slack = 1e-9 * (1 + (queries**2).sum(1) + (vectors**2).sum(1).max())
    for q in range(len(queries)):
        close = np.flatnonzero((rough[q] <= reach[q] + slack[q]) & np.isfinite(rough[q]))
        exact = np.sqrt(((vectors[close] - queries[q]) ** 2).sum(1))
        order = np.lexsort((ids[close], exact))[:k]
        yield q, close[order], exact[order]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", trees: int = 4, sample_rows: int = 16384, leaves: int = 128,
                       search_share: float = 0.7) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` rows of ``vectors`` found nearest to each of ``queries``.

    Both have an id and a vector column.  score is the Euclidean distance; ties go
    to the smaller id, and a row with the query's own id is no candidate.  The trees are fitted on at most about
    ``sample_rows`` rows; every row is indexed.  A query visits leaves until
    they hold ``search_share`` of the sample, and at least 20 rows for each wanted one: vectors without much structure need a large share for a recall
    over 0.9, clustered ones a small share.

    Rows without an id, and vectors that are null, zero, or hold null or
    non-finite components take no part, nor do those of another length than most
    have.  Repeated vectors are candidates each; no rows give an empty result.
    """
    rows = usable_vectors(vectors, id_col, vector_col, zero=False)
    size, count = common_size(rows)
    rows = rows.where(F.size("vector") == size)
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample_rows / max(count, 1)))
    sample = np.array([r["vector"] for r in rows.where(chosen).select("vector").limit(2 * sample_rows).collect()])
    sample = sample.reshape(-1, max(size, 1))
    forest = grow_forest(sample, trees, max(8, len(sample) // leaves))
    enough = min(len(sample), max(20 * k, int(search_share * len(sample))))
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch], search: bool) -> Iterator[pa.RecordBatch]:
        forest = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            if search:
                found = [forest.search(v, enough) for v in x]
                row = np.repeat(np.arange(len(x)), [len(f) for f in found])
                leaf = np.array([leaf for f in found for leaf in f], np.int64)
            else:
                row = np.tile(np.arange(len(x)), trees)
                leaf = np.concatenate([forest.leaves(x, root) for root in forest.roots])
            for start in range(0, len(row), 4096):
                part = pa.array(row[start:start + 4096])
                yield pa.RecordBatch.from_arrays([pa.array(leaf[start:start + 4096]), batch.column("id").take(part),
                                                  batch.column("vector").take(part)], ["block", "id", "vector"])

    kind = kind_of(rows)
    schema = f"block long, id long, vector {dict(rows.dtypes)['vector']}"
    asked = usable_vectors(queries, id_col, vector_col, zero=False).select("id", F.col("vector").cast(dict(rows.dtypes)["vector"]).alias("vector"))
    asked = asked.where(F.size("vector") == size)
    index = tiles(rows.mapInArrow(lambda b: place(b, False), schema), "id", 4096)
    asked = tiles(asked.mapInArrow(lambda b: place(b, True), schema), "id", 512)
    pairs = asked.select("block", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")).join(index, "block")

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, q = unpack(row["q_ids"], row["q_vectors"], kind)
                ids, v = unpack(row["ids"], row["vectors"], kind)
                found = [(np.full(len(at), own[i]), ids[at], score) for i, at, score in nearest(q.astype(float), own, ids, v.astype(float), k)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                 ["query_id", "vec_id", "score"])

    found = pairs.select("q_ids", "q_vectors", "ids", "vectors").mapInArrow(rerank, FOUND_SCHEMA)
    return best(found, k, F.col("score"))
