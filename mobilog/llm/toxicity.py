"""Toxicity scores by a small convolutional text classifier."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilog.llm.common import excerpt, texts

WORD = re.compile(r"\w+")
#: Frequent short words that tell these languages apart.
FUNCTION_WORDS = {
    "en": ("the", "and", "of", "to", "in", "is", "that", "it", "for", "with", "was", "this"),
    "de": ("der", "die", "und", "das", "den", "nicht", "mit", "ein", "eine", "von", "sich", "auf"),
    "fr": ("le", "les", "et", "des", "une", "du", "dans", "est", "pour", "que", "qui", "sur"),
    "es": ("el", "los", "las", "por", "una", "con", "del", "para", "se", "su", "como", "y"),
}
LANGUAGES = (*FUNCTION_WORDS, "other")
CUT = 0.7
KEPT_WORDS = 200_000
WORDS_AT_ONCE = 1 << 16
BINS = 64


LANGUAGE_OF = {word: i for i, listed in enumerate(FUNCTION_WORDS.values()) for word in listed}


def language(words: list[str]) -> int:
    """Position in LANGUAGES of the language whose function words the text holds most often."""
    counts = Counter(map(LANGUAGE_OF.get, words))
    del counts[None]
    return max(sorted(counts), key=counts.get, default=len(FUNCTION_WORDS))


def ngrams(words: list[str], buckets: int, sizes: tuple[int, ...] = (3, 4, 5, 6)) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of ``<word>`` for each word: the buckets in the words' order, and how many each has."""
    data = np.frombuffer("".join(f"<{w}>" for w in words).encode(), np.uint8)
    word = np.cumsum(data == ord("<")) - 1
    owners, found = [], []
    for size in sizes:
        code = np.full(max(0, len(data) - size + 1), size, np.uint64)
        for i in range(size):
            code = (code * np.uint64(1000003)) ^ data[i:i + len(code)]
        inside = word[:len(code)] == word[size - 1:]
        owners.append(word[:len(code)][inside])
        found.append(((code[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(buckets))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order].astype(np.int32), np.bincount(owner, minlength=len(words))



class Grams:
    """The hashed n-grams of a list of words."""

    def __init__(self, words: list[str], buckets: int) -> None:
        parts = [ngrams(words[i:i + WORDS_AT_ONCE // 4], buckets) for i in range(0, len(words), WORDS_AT_ONCE // 4)]
        self.buckets = np.concatenate([np.zeros(0, np.int32), *(found for found, _ in parts)])
        self.counts = np.concatenate([np.zeros(0, np.int64), *(counts for _, counts in parts)])
        self.starts = np.cumsum(self.counts) - self.counts

    def of(self, words: np.ndarray) -> np.ndarray:
        """The buckets of the chosen words, word after word."""
        counts = self.counts[words]
        return self.buckets[np.arange(counts.sum()) + np.repeat(self.starts[words] - np.cumsum(counts) + counts, counts)]

    def vectors(self, table: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Each chosen word's sum of table rows over the root of their number, and a last row of zeros for no word."""
        counts, sums = self.counts[words], np.zeros((len(words) + 1, table.shape[1]), np.float32)
        if len(words):
            sums[:-1] = np.add.reduceat(table[self.of(words)], np.cumsum(counts) - counts) / np.sqrt(counts)[:, None]
        return sums


class Classifier:
    """Word vectors summed from hashed n-grams, filters of several widths, max pooling and one output.

    ``cuts`` holds the output from which a text of each language counts as toxic.
    """

    def __init__(self, widths: tuple[int, ...] = (1, 2, 3), filters: int = 8, size: int = 8,
                 buckets: int = 1 << 18, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.widths, self.filters, self.seed = widths, filters, seed
        self.table = rng.normal(0, 0.01, (buckets, size)).astype(np.float32)
        # taps[i][j] weighs the j-th word in the windows of widths[i].
        self.taps = [rng.normal(0, 0.1, (w, size, filters)).astype(np.float32) for w in widths]
        for taps in self.taps:
            taps[:, 0] = 1 / len(taps)
        self.out = np.full(filters * len(widths), 1 / filters, np.float32)
        self.bias = 0.0
        self.cuts = np.zeros(len(LANGUAGES))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the filters at each place of their windows."""
        return vectors @ np.concatenate([tap for taps in self.taps for tap in taps], axis=1)

    def windows(self, projected: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Filter outputs of the windows that start at each word; -1 is no word."""
        padded = np.concatenate([words, np.full(max(self.widths) - 1, -1)])
        outputs = np.zeros((len(words), len(self.out)), np.float32)
        column = 0
        for i, width in enumerate(self.widths):
            for place in range(width):
                outputs[:, i * self.filters:(i + 1) * self.filters] += projected[padded[place:place + len(words)], column:column + self.filters]
                column += self.filters
        return outputs

    def fit(self, documents: list[list[str]], labels: np.ndarray, epochs: int = 5, rate: float = 0.1, batch: int = 64) -> None:
        """Train on documents as lists of words.

        The first number of each n-gram's vector starts as its log-odds between the
        classes, so the filters look for telling words from the beginning.
        """
        vocabulary = sorted({w for d in documents for w in d})
        place = {w: i for i, w in enumerate(vocabulary)}
        grams = Grams(vocabulary, len(self.table))
        rows = [np.array([place[w] for w in d], np.int64) for d in documents]
        seen = np.zeros((2, len(self.table)))
        for row, label in zip(rows, labels, strict=True):
            seen[int(label), np.unique(grams.of(np.unique(row)))] += 1
        base, prior = (labels.sum() + 1) / (len(labels) + 2), 10
        self.table[:, 0] = np.log((seen[1] + prior * base) / (seen[0] + prior * (1 - base)) * (1 - base) / base)

        rng = np.random.default_rng(self.seed)
        weights = np.where(labels == 1, 0.5 / base, 0.5 / (1 - base))
        for epoch in range(epochs):
            order = rng.permutation(len(rows))
            for chosen in (order[i:i + batch] for i in range(0, len(order), batch)):
                self._step([rows[i] for i in chosen], labels[chosen], weights[chosen], grams, rate / (1 + epoch))

    def _step(self, rows: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, grams: Grams, rate: float) -> None:
        """One step down the gradient of the weighted logistic loss."""
        none = len(grams.counts)
        gap = np.full(max(self.widths), none)
        line = np.concatenate([part for row in rows for part in (row, gap)])
        sizes = np.array([len(row) + len(gap) for row in rows])
        used, line = np.unique(line, return_inverse=True)  # the last one is no word
        vectors = grams.vectors(self.table, used[:-1])
        outputs = self.windows(self.project(vectors), line)
        pooled = np.maximum.reduceat(outputs, np.cumsum(sizes) - sizes)
        hidden = np.maximum(pooled, 0)
        error = weights * (1 / (1 + np.exp(-np.clip(hidden @ self.out + self.bias, -30, 30))) - labels) / len(rows)
        back = error[:, None] * self.out * (pooled > 0)

        moves = np.zeros_like(vectors)
        owner = np.repeat(np.arange(len(rows)), sizes)
        column, filter_ = np.nonzero((outputs == pooled[owner]).T)[::-1]
        key, first = np.unique(filter_ * len(rows) + owner[column], return_index=True)
        column = column[first]  # of each filter and document the first window with the highest output
        for k in range(len(self.out)):
            own = key // len(rows) == k
            amount = back[key[own] % len(rows), k].astype(np.float32)[:, None]
            taps, f = self.taps[k // self.filters], k % self.filters
            for place, tap in enumerate(taps):
                words = line[np.minimum(column[own] + place, len(line) - 1)]
                np.add.at(moves, words, amount * tap[:, f])
                tap[:, f] -= rate * (amount * vectors[words]).sum(axis=0)
        self.out -= (rate * (error @ hidden)).astype(np.float32)
        self.bias -= rate * float(error.sum())
        moved = np.flatnonzero(moves[:-1].any(axis=1))
        counts = grams.counts[used[moved]]
        np.add.at(self.table, grams.of(used[moved]), -rate * np.repeat(moves[moved] / np.sqrt(counts)[:, None], counts, axis=0))


class Scorer:
    """Applies a classifier to texts of any length and looks up words seen before."""

    def __init__(self, model: Classifier) -> None:
        self.model = model
        self.known: dict[str, int] = {}
        self.projected = np.zeros((KEPT_WORDS + 1, sum(model.widths) * model.filters), np.float32)

    def output(self, words: list[str]) -> float:
        best = np.zeros(len(self.model.out), np.float32)
        for start in range(0, len(words), WORDS_AT_ONCE):
            part = words[start:start + WORDS_AT_ONCE + max(self.model.widths) - 1]
            fresh = sorted(set(part).difference(self.known))
            if len(self.known) + len(fresh) > KEPT_WORDS:
                self.known.clear()
                fresh = sorted(set(part))
            if fresh:
                at = len(self.known)
                self.projected[at:at + len(fresh)] = self.model.project(
                    Grams(fresh, len(self.model.table)).vectors(self.model.table, np.arange(len(fresh)))[:-1])
                self.known.update(zip(fresh, range(at, at + len(fresh)), strict=True))
            rows = np.fromiter(map(self.known.__getitem__, part), np.int64, len(part))
            best = np.maximum(best, self.model.windows(self.projected, rows).max(axis=0))
        return float(best @ self.model.out + self.model.bias)

    def score(self, text: str) -> float:
        """Between 0 and 1; CUT and more is toxic, in every language."""
        words = WORD.findall(text.lower())
        above = self.output(words) - self.model.cuts[language(words)]
        return float(1 / (1 + np.exp(-np.clip(above + np.log(CUT / (1 - CUT)), -30, 30))))


def best_cut(counts: dict[int, list[int]]) -> float:
    """The output that parts the classes with the highest F1, midway to the next lower one.

    ``counts`` has the clean and the toxic texts in each bin of outputs.  Without
    both classes it is 0, where the fitted classes are equally likely.
    """
    bins = np.array(sorted(counts, reverse=True), np.int64)
    clean, toxic = np.array([counts[b] for b in bins.tolist()], np.int64).reshape(-1, 2).T
    if not clean.sum() or not toxic.sum():
        return 0.0
    at = int((2 * np.cumsum(toxic) / (np.cumsum(clean + toxic) + toxic.sum())).argmax())
    below = bins[at + 1] + 1 if at + 1 < len(bins) else bins[at]
    return float(bins[at] + below) / 2 / BINS


def set_cuts(model: Classifier, counts: list[tuple[int, int, int, int]], fewest: int = 20) -> None:
    """Set the model's cuts from rows of (language, label, bin, texts).

    A language with fewer than ``fewest`` toxic texts gets a cut between its own
    and that of all languages.
    """
    every: dict[int, list[int]] = {}
    own: list[dict[int, list[int]]] = [{} for _ in LANGUAGES]
    for spoken, label, place, number in counts:
        for held in (every, own[spoken]):
            held.setdefault(place, [0, 0])[label] += number
    model.cuts[:] = overall = best_cut(every)
    for i, held in enumerate(own):
        if toxic := sum(n for _, n in held.values()):
            share = min(1.0, toxic / fewest)
            model.cuts[i] = share * best_cut(held) + (1 - share) * overall


def count_outputs(rows: DataFrame, model: Classifier) -> DataFrame:
    """(language, label, bin, count) of the model's outputs for (text, label) rows, BINS bins to one unit of output."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            words = [WORD.findall(t.lower()) for t in texts(batch.column(0))]
            places = [int(np.floor(np.clip(scorer.output(w), -30, 30) * BINS)) for w in words]
            yield pa.RecordBatch.from_arrays([pa.array(map(language, words), pa.int32()), batch.column(1), pa.array(places, pa.int32())],
                                             ["language", "label", "bin"])

    return rows.select("text", "label").mapInArrow(run, "language int, label int, bin int").groupBy("language", "label", "bin").count()


def fit_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", most_toxic: int = 2000, most_clean: int = 4000,
                   longest: int = 32768) -> Classifier:
    """A classifier fitted on a bounded sample of the labelled documents, with cuts from all that are left out for them.

    A fifth of the labelled documents, chosen by a hash of their ids, sets the
    cuts: all of them are scored, texts of any length, so the classes count as
    often as they occur.  The sample is from the others and has about
    ``most_toxic`` and ``most_clean`` documents at most; of a text with more than
    ``longest`` characters it has parts from its beginning to its end.  Labels other than 0 and 1 and rows without an id or
    text are passed over.  Without both classes to fit nothing is toxic.
    """
    for_cuts = F.pmod(F.xxhash64(F.lit("cuts"), "id"), F.lit(5)) == 0
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
    texts_ = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    fitting = known.where(~for_cuts)
    counts = dict(fitting.groupBy("label").count().collect())
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    wanted = (most_clean / max(1, counts.get(0, 0)), most_toxic / max(1, counts.get(1, 0)))
    chosen = fitting.where(share < F.when(F.col("label") == 1, wanted[1]).otherwise(wanted[0])).limit(2 * (most_toxic + most_clean))
    rows = texts_.join(F.broadcast(chosen), "id").select("id", excerpt(F.col("text"), longest).alias("text"), "label").collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r["id"]).encode()), r["id"]))

    model = Classifier()
    found = np.array([r["label"] for r in rows], float)
    if len(set(found)) < 2:
        model.cuts[:] = 30
        return model
    model.fit([WORD.findall(r["text"].lower()) for r in rows], found)
    del rows
    set_cuts(model, [tuple(r) for r in count_outputs(texts_.where(for_cuts).join(known.where(for_cuts), "id"), model).collect()])
    return model


def toxicity(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every document from its text alone; a score of CUT or more is toxic.

    Thresholds differ by the language that a text's function words show; scores
    are shifted so that CUT is the threshold in each.  Null and empty texts have
    no words and score as such; every row gives a row; no rows give an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            scores = [scorer.score(t) for t in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, "doc_id long, score double")
