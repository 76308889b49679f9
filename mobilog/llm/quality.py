"""Text quality learned from heuristic labellers, without labelled rows."""

from __future__ import annotations

import operator
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilog.llm.common import excerpt, texts

GOOD, NONE, BAD = 0, 1, 2
FEWEST_WORDS = 12
CUT = 0.3
SYMBOL_RUN = re.compile(r"[^\w\s]{2,}")
SYMBOL = re.compile(r"[^\w\s]")
LINE = re.compile(r"\S\s*(?:\n|$)")
OPEN_LINE = re.compile(r"""[^\s.!?:;"'»”)]\s*(?:\n|$)""")
SYMBOL_WORD = re.compile(r"(?<!\S)[^\w\s]+(?!\S)")
#: For each labeller the share up to which it calls a text good, and from which it calls it bad.
LABELLERS = {
    "symbol_runs": (0.05, 0.3),      # words with two or more symbols in a row
    "symbol_words": (0.05, 0.2),     # words of symbols only, as in the borders of tables
    "capitals": (0.1, 0.5),          # words in capitals
    "repeats": (0.05, 0.3),          # words equal to the one before
    "monotony": (0.6, 0.85),         # words that occurred before
    "punctuation": (0.05, 0.08),     # characters other than letters, digits and spaces
    "open_lines": (0.2, 0.6),        # lines that do not end like a sentence
}


def votes(text: str) -> int:
    """Each labeller's vote on the text, as the digits of a number to base 3; short texts get no votes."""
    words = text.split()
    n = len(words)
    if n < FEWEST_WORDS:
        return sum(NONE * 3**i for i in range(len(LABELLERS)))
    shares = (
        len(SYMBOL_RUN.findall(text)) / n,
        len(SYMBOL_WORD.findall(text)) / n,
        sum(map(str.isupper, words)) / n,
        sum(map(operator.eq, words, islice(words, 1, None))) / n,
        1 - len(set(words)) / n,
        len(SYMBOL.findall(text)) / sum(map(len, words)),
        len(OPEN_LINE.findall(text)) / len(LINE.findall(text)),
    )
    levels = ((GOOD if share <= low else BAD if share >= high else NONE) for share, (low, high) in zip(shares, LABELLERS.values(), strict=True))
    return sum(level * 3**i for i, level in enumerate(levels))


def label_model(patterns: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """The probability that a text with each pattern of votes is good, from how often each pattern occurs.

    Expectation-maximisation over two classes: labellers err independently, each
    at rates of its own in either class.  Texts that any labeller calls bad start
    as bad.  Pseudo-counts keep the rates off 0 and 1.
    """
    keys = np.array(sorted(patterns), np.int64)
    weight = np.array([patterns[k] for k in keys.tolist()], float)
    vote = keys[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = np.where((vote == BAD).any(axis=1), 0.01, 0.99)
    for _ in range(rounds):
        share = np.array([((1 - good) * weight).sum() + 1, (good * weight).sum() + 9])
        chance = np.log(share / share.sum()) + np.zeros((len(keys), 2))
        for labeller in vote.T:
            for side, part in enumerate((1 - good, good)):
                bad = (part * weight)[labeller == BAD].sum() + (1.0 if side == 0 else 0.1)
                fine = (part * weight)[labeller == GOOD].sum() + (1.0 if side == 0 else 9.9)
                chance[:, side] += np.select([labeller == BAD, labeller == GOOD], [np.log(bad / (bad + fine)), np.log(fine / (bad + fine))])
        good = 1 / (1 + np.exp(np.clip(chance[:, 0] - chance[:, 1], -50, 50)))
    return dict(zip(keys.tolist(), good.tolist(), strict=True))


class Shapes(dict):
    """Buckets of words by their shape: runs of small letters, capitals and digits count as one each."""

    def __init__(self, buckets: int) -> None:
        super().__init__()
        self.buckets = buckets

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        shape = "".join("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "w" if c.isalnum() else c for c in word)
        bucket = self[word] = zlib.crc32(re.sub(r"([aA0w])\1+", r"\1", shape).encode()) % (self.buckets - 1) + 1
        return bucket

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's buckets and the share of its words in each; bucket 0 is for words equal to the one before."""
        words = text.split()
        counts = Counter(map(self.__getitem__, words))
        counts[0] = sum(map(operator.eq, words, islice(words, 1, None)))
        return np.fromiter(counts.keys(), np.int64), np.fromiter(counts.values(), float) / max(1, len(words))


@dataclass
class LinearScorer:
    """Logistic regression over hashed word shapes."""

    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray, shares: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[found] @ shares + self.bias, -30, 30))))


def fit_scorer(rows: list[tuple[str, float]], buckets: int = 1 << 16, epochs: int = 20, rate: float = 0.5) -> LinearScorer:
    """Train on texts with the probability that each is good, by gradient steps scaled to each weight's history."""
    shapes = Shapes(buckets)
    data = [(*shapes.of(text), good) for text, good in rows]
    model, history, order = LinearScorer(np.zeros(buckets), 2.0), np.full(buckets, 1e-2), np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(data)):
            found, shares, good = data[i]
            error = model.score(found, shares) - good
            history[found] += (error * shares) ** 2
            model.weights[found] -= rate * error * shares / np.sqrt(history[found])
    return model


def fit_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 8000,
                longest: int = 32768) -> LinearScorer:
    """A scorer fitted to what the labellers agree on.

    Votes are counted over all documents, and the labellers' accuracies follow
    from these counts.  The scorer is fitted on about ``sample_rows`` documents at
    most, chosen by a hash of their ids, or of their texts where they have none; of a
    text with more than ``longest`` characters it sees parts from its beginning to
    its end.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([votes(t) for t in texts(batch.column(0))], pa.int32())], ["votes"])

    patterns = dict(docs.select(F.col(text_col).cast("string")).mapInArrow(vote, "votes int").groupBy("votes").count().collect())
    good = label_model(patterns)
    place = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    share = F.pmod(place, F.lit(1 << 30)) / (1 << 30)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sample = docs.where(share < sample_rows / max(1, sum(patterns.values()))).select(excerpt(text, longest))
    rows = sorted(r[0] for r in sample.limit(2 * sample_rows).collect())
    return fit_scorer([(text, good.get(votes(text), 0.5)) for text in rows])


def quality(docs: DataFrame, model: LinearScorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every document; CUT and more is good.

    A text without words gets the score of no evidence.  Null texts are empty;
    every row gives a row; no rows give an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        shapes = Shapes(len(model.weights))
        for batch in batches:
            scores = [model.score(*shapes.of(t)) for t in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, "doc_id long, score double")
