"""Language-model scores of documents from n-gram counts of the whole corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words' hashes, text after text, and the number of the text that each is in."""
    place: dict[str, int] = {}
    codes = [np.fromiter((place.setdefault(w, len(place)) for w in text.lower().split()), np.int64) for text in texts]
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in place), np.uint64, len(place))
    return hashes[np.concatenate([np.zeros(0, np.int64), *codes])], np.repeat(np.arange(len(texts)), [len(c) for c in codes])


def packed(counts: np.ndarray) -> bytes:
    """Counts as the narrowest numbers that hold them, after a byte with their width."""
    kind = np.min_scalar_type(int(counts.max()))
    return bytes([kind.itemsize]) + counts.astype(kind).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1)


class Counted:
    """The n-grams of some texts for every length from none to ``order`` words.

    ``grams[n]`` are the different n-grams' hashes by bucket, ``at[n]`` is the n-gram
    that ends at each word, or -1 where the text has too few words before.
    """

    def __init__(self, texts: list[str], order: int, buckets: int) -> None:
        hashes, self.text = words_of(texts)
        self.buckets = buckets
        self.grams, self.at, self.counts = [], [], []
        code, inside = np.zeros(len(hashes), np.uint64), np.ones(len(hashes), bool)
        for n in range(order + 1):
            if n:  # one more word in front
                inside = np.arange(len(hashes)) >= n - 1
                inside[n - 1:] &= self.text[n - 1:] == self.text[:len(self.text) - n + 1]
                code = code * MIX ^ np.concatenate([np.zeros(min(n - 1, len(hashes)), np.uint64), hashes[:max(0, len(hashes) - n + 1)]])
                code ^= code >> np.uint64(29)
            grams, at, counts = np.unique(code[inside], return_inverse=True, return_counts=True)
            order_ = np.argsort(grams % np.uint64(buckets), kind="stable")
            rank = np.empty_like(order_)
            rank[order_] = np.arange(len(order_))
            ends = np.full(len(hashes), -1)
            ends[inside] = rank[at]
            self.grams.append(grams[order_])
            self.counts.append(counts[order_])
            self.at.append(ends)

    def others(self, n: int, totals: np.ndarray) -> np.ndarray:
        """At each word, how often its n-gram occurs in other texts than its own; 0 where it has none."""
        at = self.at[n]
        key = self.text * (len(self.grams[n]) + 1) + at
        _, back, own = np.unique(key, return_inverse=True, return_counts=True)
        return np.where(at >= 0, totals[at] - own[back], 0) if len(totals) else np.zeros(len(at))


def backoff_scores(docs: DataFrame, order: int = 2, discount: float = 0.4, id_col: str = "doc_id", text_col: str = "text",
                   chunk_chars: int = 4_000_000) -> DataFrame:
    """(doc_id, n_words, score, perplexity): how well all other documents foretell each one.

    score is the mean natural logarithm of the words' stupid-backoff scores: the
    longest n-gram of at most ``order`` words that also occurs in another document
    decides, as its count over that of its words but the last, times ``discount``
    for every word that it is short of ``order``.  A word that no other document has
    counts as a part of one occurrence, with one more discount.

    Documents are dealt to chunks by a hash of id and text.  Every chunk counts its
    n-grams; the counts are summed in tables partitioned by n-gram hash and joined
    back to the chunks that have the n-gram, so a frequent one is a single row for
    each chunk.  The tables hold the n-grams of all documents, rare ones included.

    Texts without words, null ones too, have no score; rows that repeat an id are
    documents each; no rows give an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    chunks = -(-(rows.agg(F.sum(F.char_length("text") + 1)).head()[0] or 0) // chunk_chars) or 1
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))

    def read(chunk: pa.Table) -> tuple[pa.Table, Counted]:
        chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return chunk, Counted(chunk["text"].to_pylist(), order, chunks)

    def count(chunk: pa.Table) -> pa.Table:
        _, counted = read(chunk)
        parts = []
        for n, (grams, counts) in enumerate(zip(counted.grams, counted.counts, strict=True)):
            found, starts = np.unique(grams % np.uint64(chunks), return_index=True)
            for bucket, start, stop in zip(found.tolist(), starts, [*starts[1:], len(grams)], strict=False):
                parts.append((bucket, chunk["chunk"][0].as_py(), n, grams[start:stop].tobytes(), packed(counts[start:stop])))
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
        return pa.table([pa.array([p[i] for p in parts], kind) for i, kind in enumerate(kinds)], ["bucket", "asked_by", "n", "grams", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        totals = [b""] * len(parts)
        lengths = np.asarray(parts["n"])
        for n in np.unique(lengths):
            own = np.flatnonzero(lengths == n)
            grams = [np.frombuffer(parts["grams"][int(i)].as_py(), np.uint64) for i in own]
            counts = np.concatenate([unpacked(parts["counts"][int(i)].as_py()) for i in own])
            _, at = np.unique(np.concatenate(grams), return_inverse=True)
            summed = np.bincount(at, counts)[at]
            for i, total in zip(own, np.split(summed, np.cumsum([len(g) for g in grams])[:-1]), strict=True):
                totals[i] = packed(total)
        return pa.table([parts["asked_by"], parts["n"], parts["bucket"], pa.array(totals, pa.binary())], ["asked_by", "n", "bucket", "totals"])

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, counted = read(chunk)
        answers = answers.sort_by([("n", "ascending"), ("bucket", "ascending")])
        lengths = np.asarray(answers["n"])
        others = []
        for n in range(order + 1):
            totals = [unpacked(answers["totals"][int(i)].as_py()) for i in np.flatnonzero(lengths == n)]
            others.append(counted.others(n, np.concatenate([np.zeros(0, np.int64), *totals]).astype(np.int64)))
        value = np.log(discount**order / np.maximum(others[0], 1)) if len(others[0]) else np.zeros(0)
        for n in range(1, order + 1):
            context = others[n - 1] if n == 1 else np.concatenate([[0], others[n - 1][:-1]])
            seen = (others[n] > 0) & (context > 0)
            value[seen] = np.log(discount ** (order - n) * others[n][seen] / context[seen])
        words = np.bincount(counted.text, minlength=len(chunk))
        mean = np.divide(np.bincount(counted.text, value, minlength=len(chunk)), words, out=np.zeros(len(chunk)), where=words > 0)
        scores = pa.array(mean, pa.float64(), mask=words == 0)
        return pa.table([chunk["doc_id"], pa.array(words, pa.int64()), scores, pa.array(np.exp(-mean), pa.float64(), mask=words == 0)],
                        ["doc_id", "n_words", "score", "perplexity"])

    asked = rows.groupBy("chunk").applyInArrow(count, "bucket long, asked_by long, n int, grams binary, counts binary")
    answers = asked.groupBy("bucket").applyInArrow(add, "asked_by long, n int, bucket long, totals binary")
    return rows.groupBy("chunk").cogroup(answers.groupBy("asked_by")).applyInArrow(
        score, "doc_id long, n_words long, score double, perplexity double")
