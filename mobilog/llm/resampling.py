"""Importance resampling: documents drawn so that their words are spread like those of target texts."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilog.llm.common import texts, written

#: Bytes of words stay: letters, digits and all that is not ASCII. A-Z become small letters, other bytes spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
KEPT_FEATURES = 500_000
LONGEST_KEPT = 64
Key = tuple[int, int, int]


class Buckets(dict):
    """Hash buckets of features, remembered for the short ones."""

    def __init__(self, buckets: int) -> None:
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.buckets
        if len(feature) <= LONGEST_KEPT:
            if len(self) >= KEPT_FEATURES:
                self.clear()
            self[feature] = bucket
        return bucket

    def of(self, text: str, longest: int) -> tuple[np.ndarray, int]:
        """The buckets of all runs of 1 to ``longest`` words of the text, and its number of words."""
        words = text.encode().translate(WORD_BYTES).split()
        features = list(words)
        for n in range(2, longest + 1):
            features += map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
        return np.fromiter(map(self.__getitem__, features), np.int64, len(features)), len(words)


def bucket_counts(rows: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in texts(batch.column(0)):
                total += np.bincount(known.of(text, longest)[0], minlength=buckets) if text else 0
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    summed = rows.select(F.col(text_col).cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in summed.collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """1,000 times the logarithm of how much likelier each bucket is in the target, rounded down; one feature is added to each bucket."""
    buckets = len(target)
    odds = (target + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def luck(doc_id: int | None, seed: int) -> int:
    """1,000 times a Gumbel number that only the id and the seed decide, rounded down."""
    known = "" if doc_id is None else doc_id
    drawn = int(hashlib.sha256(f"{seed}:{known}".encode()).hexdigest()[:8], 16)
    return int(np.floor(-1000 * np.log(-np.log((drawn + 0.5) / 4294967296))))


def scored(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str, longest: int, seed: int) -> DataFrame:
    """(row, doc_id, n_features, words, weight, score) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        known = Buckets(len(gains))
        for batch in batches:
            out = np.zeros((4, batch.num_rows), np.int64)
            for i, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")), strict=True)):
                found, words = known.of(text, longest)
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                out[:, i] = len(found), words, weight, weight + luck(doc_id, seed)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *map(pa.array, out)],
                                             ["row", "doc_id", "n_features", "words", "weight", "score"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "row long, doc_id long, n_features long, words long, weight long, score long")


def _side(keys: np.ndarray, pivot: Key) -> np.ndarray:
    """-1, 0 or 1 for each column of ``keys`` that comes before, at or after the pivot."""
    side = np.zeros(keys.shape[1], np.int64)
    for part, at in zip(keys, pivot, strict=True):
        side = np.where(side == 0, np.sign(part - at), side)
    return side


def _median(keys: np.ndarray) -> Key | tuple[None, None, None]:
    """The lower median column of ``keys``."""
    if not keys.shape[1]:
        return None, None, None
    order = np.lexsort(keys[::-1])
    return tuple(keys[:, order[(len(order) - 1) // 2]].tolist())


def cutoff(keys: DataFrame, wanted: int) -> Key | None:
    """The ``wanted``-th smallest of the (a, b, c) rows, all different; None if there are fewer or none is wanted.

    Every round each partition reports, for its rows on either side of a pivot, how
    many are left and their median.  The next pivot is the median of the medians
    on the side that holds the wanted row, each weighted by its rows.  At least a
    quarter of the rows left lies beyond it on either side, so the rounds grow
    with the logarithm of the rows, and no task or driver holds more than its
    partition's keys or one row a partition.
    """
    def halves(low: Key | None, pivot: Key | None, high: Key | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            left: list[np.ndarray] = []
            for batch in batches:
                part = np.array([c.to_numpy() for c in batch.columns], np.int64).reshape(3, -1)
                inside = np.ones(part.shape[1], bool)
                if low is not None:
                    inside &= _side(part, low) > 0
                if high is not None:
                    inside &= _side(part, high) < 0
                left.append(part[:, inside])
            rest = np.concatenate(left, axis=1) if left else np.zeros((3, 0), np.int64)
            side = _side(rest, pivot) if pivot is not None else np.ones(rest.shape[1], np.int64)
            rows = [(where, int((side == where).sum()), *_median(rest[:, side == where])) for where in (-1, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["side", "n", "a", "b", "c"])
        return run

    low = pivot = high = None
    passed = 0  # rows up to and including ``low``
    while True:
        found = keys.select("a", "b", "c").mapInArrow(halves(low, pivot, high), "side long, n long, a long, b long, c long").where("n > 0").collect()
        below = sum(r["n"] for r in found if r["side"] < 0)
        if pivot is not None and passed + below + 1 == wanted:
            return pivot
        upper = pivot is None or passed + below + 1 < wanted
        if upper and pivot is not None:
            low, passed = pivot, passed + below + 1
        elif not upper:
            high = pivot
        medians = sorted((r["a"], r["b"], r["c"], r["n"]) for r in found if (r["side"] > 0) == upper)
        total = sum(m[3] for m in medians)
        if not 0 < wanted - passed <= total:
            return None
        reached = np.cumsum([m[3] for m in medians])
        pivot = medians[int(np.searchsorted(2 * reached, total))][:3]


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with their ``rank`` from 1 in the order of the columns, sorted in ranges and not in one task."""
    places = written(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "sorted-winners")
    sizes = places.groupBy(F.shiftright("place", 33).alias("part")).count().orderBy("part").collect()
    before, starts = 0, []
    for part, n in sizes:
        starts.append((part, before))
        before += n
    starts = places.sparkSession.createDataFrame(starts, "part long, before long")
    # One row for each sorted range, so it is small enough for every task.
    joined = places.withColumn("part", F.shiftright("place", 33)).join(F.broadcast(starts), "part")
    return joined.withColumn("rank", F.col("before") + F.col("place") - F.shiftleft("part", 33) + 1).drop("place", "part", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, fewest_words: int = 20, longest: int = 1, buckets: int = 10_000,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_features, weight, score, rank): documents drawn to resemble the texts of ``target``.

    Features are runs of 1 to ``longest`` words, hashed to ``buckets``.  A
    document's weight is the mean of its features' gains, how much likelier their
    buckets are in the target than in all documents, in thousandths of a natural
    logarithm.  With a random number that follows from its id and ``seed`` it
    makes the score, so the highest scores are a draw without replacement in
    proportion to the weights.  ``percent`` of the documents with at least
    ``fewest_words`` words are drawn; rank numbers them from the highest score,
    ties by smaller id, and is null for all others.

    The cut between drawn and other documents is found by a selection over the
    partitions, and only drawn documents are sorted.

    Null and empty texts have no features and weight 0.  Rows without an id come
    after all others of their score.  Rows that repeat an id are drawn each; no rows
    give an empty result, and no target texts leave all weight to frequency.
    """
    gains = bucket_gains(bucket_counts(target, text_col, buckets, longest), bucket_counts(docs, text_col, buckets, longest))
    rows = written(scored(docs, gains, id_col, text_col, longest, seed), "scored-texts")
    last = (1 << 63) - 1
    keys = rows.withColumns({"a": -F.col("score"), "b": F.coalesce("doc_id", F.lit(last)), "c": F.col("row")})
    able = F.col("words") >= fewest_words
    wanted = percent * rows.where(able).count() // 100
    cut = cutoff(keys.where(able), wanted)
    out = ["doc_id", "n_features", "weight", "score"]
    if cut is None:
        return rows.select(*out, F.lit(None).cast("long").alias("rank"))
    drawn = able & (F.struct("a", "b", "c") <= F.struct(*(F.lit(v).cast("long").alias(c) for v, c in zip(cut, "abc", strict=True))))
    ranked = numbered(keys.where(drawn), "a", "b", "c").select(*out, F.col("rank").cast("long"))
    return ranked.unionByName(keys.where(~drawn).select(*out, F.lit(None).cast("long").alias("rank")))
