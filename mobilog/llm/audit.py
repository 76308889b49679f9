"""How text filters overlap: what each removes alone, after others and in every order."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilog.llm.common import texts, written

#: Short texts, repetitive ones, many capitals, code-like symbols, repeated texts.
FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
#: A posting list covers at most so many (a power of two) rows of the table.
RANGE_BITS = 16
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def own_failures(text: str) -> list[str]:
    """Which of the filters A to D, which look at one text alone, the text fails."""
    data = text.encode()
    words = data.split()
    fails = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * (len(data) - len(data.translate(None, CAPITALS))) > 5 * len(text),
        "D": len(data) > len(data.translate(None, SYMBOLS)),
    }
    return [name for name, failed in fails.items() if failed]


def overlaps(lists: Mapping[int, Sequence[int]]) -> Counter[int]:
    """How many ids are in exactly which of the sorted lists, by the sum of these lists' keys.

    Keys are different powers of two.  The lists are merged from their lowest ids
    on.  Where one list alone is next, the merge gallops in it to the next id of
    the others, in steps that double, and counts all that it passes at once.
    """
    found: Counter[int] = Counter()
    at = dict.fromkeys(lists, 0)
    while heads := sorted((ids[at[key]], key) for key, ids in lists.items() if at[key] < len(ids)):
        low, first = heads[0]
        if len(heads) > 1 and heads[1][0] == low:
            together = [key for head, key in heads if head == low]
            found[sum(together)] += 1
            for key in together:
                at[key] += 1
            continue
        ids, start, step = lists[first], at[first], 1
        end = len(ids)
        if len(heads) > 1:
            until = heads[1][0]
            while start + step < end and ids[start + step] < until:
                step *= 2
            end = bisect_left(ids, until, start + step // 2, min(end, start + step))
        found[first] += end - start
        at[first] = end
    return found


def orders(filters: str = FILTERS) -> list[tuple[str, int, int, int]]:
    """(order, step, filter, filters before it) of every step of every order; filters are bits by their place."""
    bit = {name: 1 << i for i, name in enumerate(filters)}
    return [("".join(order), i + 1, bit[name], sum(bit[n] for n in order[:i]))
            for order in permutations(filters) for i, name in enumerate(order)]


def step_counts(found: dict[int, int], documents: int, filters: str = FILTERS) -> dict[str, np.ndarray]:
    """COUNTS for every row of ``orders`` from the sizes of a part's overlaps.

    The two bits above those of the filters mark good and toxic documents.
    """
    mask, size = (np.array(c, np.int64) for c in (list(found), list(found.values())))
    _, _, own, before = zip(*orders(filters), strict=True)
    own, before = np.array(own)[:, None], np.array(before)[:, None]
    failing, gone = (mask & own) > 0, (mask & before) > 0
    good, toxic = 1 << len(filters), 2 << len(filters)
    removed = (failing & ~gone) @ size
    return {
        "kept": documents - (failing | gone) @ size,
        "removed": removed,
        "redundant": (failing & gone) @ size,
        "unique_fails": ((mask & (good - 1)) == own) @ size,
        "good_lost": (failing & ~gone & ((mask & good) > 0)) @ size,
        "toxic_lost": (failing & ~gone & ((mask & toxic) > 0)) @ size,
        "shapley": (own == own.T) @ removed,
    }


def checked(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """(row, doc_id, part, print, fails): a number for every row, its text's checksum and the filters it fails alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails, prints = [], []
            for text in texts(batch.column("text")):
                fails.append(own_failures(text))
                prints.append(xxhash.xxh3_128_digest(text.encode()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "part")), pa.array(prints, pa.binary()), pa.array(fails, pa.list_(pa.string()))],
                ["row", "doc_id", "part", "print", "fails"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "row long, doc_id long, part string, print binary, fails array<string>")


def posting_lists(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(part, span, list, ids): sorted row numbers of each part, in spans of the table.

    There is a list for each filter that rows fail, one for good and one for
    toxic documents, and one named 'all' that holds no ids but their number.
    """
    rows = written(checked(docs, id_col, text_col, part_col), "checked-texts")
    alone = rows.select("part", "row", F.explode("fails").alias("list"))
    # Only texts that occur more than once are looked up again.
    first = rows.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1 and first is not null")
    repeated = rows.join(first.select("print", "first"), "print").where("doc_id is null or doc_id > first").select("part", "row", F.lit("E").alias("list"))
    marks = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.explode(F.array_compact(F.array(
        F.when(F.col("quality") == 1, F.lit("good")), F.when(F.col("toxic") == 1, F.lit("toxic"))))).alias("list")).distinct()
    marked = rows.join(marks, "doc_id").select("part", "row", "list")
    lists = (alone.unionByName(repeated).unionByName(marked)
             .groupBy("part", F.shiftright("row", RANGE_BITS).alias("span"), "list").agg(F.sort_array(F.collect_list("row")).alias("ids")))
    every = rows.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.lit(-1).cast("long").alias("span"), F.lit("all").alias("list"), F.array("n").alias("ids"))
    return lists.unionByName(every)


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley).

    Five filters reject texts with fewer than 50 words (A), with fewer than 65
    different words in 100 (B), with over 5 capitals A-Z in 100 characters (C),
    with any of ``#$%&*|`` (D), and texts that a document with a smaller id has
    too, in any part (E).  Each part, a value of ``part_col``, gets a row for
    every step of every order of the filters:

    - kept, removed: documents left after this step, and rejected by it
    - redundant: documents that fail this filter but were gone before
    - unique_fails: documents that fail this filter alone
    - good_lost, toxic_lost: removed ones that ``labels`` call good or toxic
    - shapley: what the filter removes, summed over all orders

    Failing rows are kept as sorted lists of row numbers for each part, filter
    and span of the table.  Lists of the same span are merged, and the sizes
    of their overlaps add up to all counts.

    Every row is a document, repeated rows too.  A null text is empty, a null
    part is the part ''.  A row without an id comes after all others, has no
    labels and repeats a text only if a row with an id has it.  Labels other than
    1 do not count and repeated ones count once.  No rows give an empty result.
    """
    keys = {name: 1 << i for i, name in enumerate([*FILTERS, "good", "toxic"])}
    kept = written(posting_lists(docs, labels, id_col, text_col, part_col), "posting-lists")

    def merge(span: pa.Table) -> pa.Table:
        found = overlaps({keys[name]: ids for name, ids in zip(span["list"].to_pylist(), span["ids"].to_pylist(), strict=True)})
        part = span["part"][0].as_py() if len(span) else ""
        return pa.table({"part": pa.array([part] * len(found), pa.string()), "mask": pa.array(found.keys(), pa.int32()),
                         "n": pa.array(found.values(), pa.int64())})

    sizes = kept.where("list != 'all'").groupBy("part", "span").applyInArrow(merge, "part string, mask int, n long")
    # Overlaps have at least one list; the number 0 is free for all documents of a part.
    every = kept.where("list = 'all'").select("part", F.lit(0).alias("mask"), F.col("ids")[0].alias("n"))
    parts = (sizes.unionByName(every).groupBy("part", "mask").agg(F.sum("n").alias("n"))
             .groupBy("part").agg(F.collect_list(F.struct("mask", "n")).alias("found")))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = orders()
        for batch in batches:
            for part in batch.to_pylist():
                found = {o["mask"]: o["n"] for o in part["found"]}
                counts = step_counts(found, found.pop(0))
                yield pa.RecordBatch.from_pydict({
                    "part": [part["part"]] * len(steps), "filter_order": [s[0] for s in steps],
                    "step": pa.array([s[1] for s in steps], pa.int32()), **{name: counts[name].astype(np.int64) for name in COUNTS}})

    return parts.mapInArrow(audit, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS))
