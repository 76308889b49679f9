"""Near-duplicate documents by the word shingles that they share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilog.llm.common import texts, written
from mobilog.operators.components import connected_components

#: A signature has HASHES minima, of which one byte each is kept. Bands are BAND_ROWS minima in full.
HASHES, BAND_ROWS = 128, 5
BANDS = HASHES // BAND_ROWS
#: Signatures are compared so many bytes at a time.
BATCH = 32
KEPT_WORDS, LONGEST_KEPT = 500_000, 64
AT_ONCE = 1 << 14
TILE_ROWS, TILE_VALUES = 1024, 1 << 16

_numbers = np.random.default_rng(7)
FACTORS = _numbers.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
OFFSETS = _numbers.integers(0, 1 << 32, HASHES, np.uint32)
PLACES = _numbers.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


class Words(dict):
    """64-bit hashes of words, remembered for the short ones."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = found
        return found

    def shingles(self, text: str, length: int) -> np.ndarray:
        """Sorted 64-bit hashes of the text's different shingles of ``length`` words.

        A-Z count as small letters and words end at ASCII white space.  Fewer words
        are one shingle, and no words none.
        """
        words = text.encode().lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        length = min(length, len(words))
        known = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        found = np.full(len(words) - length + 1, length, np.uint64)
        for i in range(length):
            found = (found ^ (found >> np.uint64(29))) * PLACES[i % len(PLACES)] + known[i:len(words) - length + 1 + i]
        return np.unique(found ^ (found >> np.uint64(32)))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value that each of HASHES hash functions takes over the shingles."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    for start in range(0, len(short), AT_ONCE):
        low = np.minimum(low, (FACTORS[:, None] * short[None, start:start + AT_ONCE] + OFFSETS[:, None]).min(axis=1))
    return low


def signatures(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, print, bands, signature) of each document with an id; equal sets have equal prints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            sizes, prints, bands, packed = [], [], [], []
            for text in texts(batch.column(1)):
                found = words.shingles(text, shingle_words)
                low = minima(found)
                sizes.append(len(found))
                prints.append(xxhash.xxh3_128_digest(found.tobytes()))
                bands.append([xxhash.xxh3_64_intdigest(low[i * BAND_ROWS:(i + 1) * BAND_ROWS].tobytes(), i) - (1 << 63) for i in range(BANDS)])
                packed.append((low & 0xFF).astype(np.uint8).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(packed, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "print", "bands", "signature"])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, print binary, bands array<long>, signature array<long>")


def fewest_matches(least: float, miss: float) -> list[int]:
    """How many of the first BATCH, 2 * BATCH, ... signature bytes must match for a pair to stay.

    Before any comparison all similarities are equally likely.  A pair goes once
    the probability that its similarity is ``least`` or more, given its matches,
    falls below ``miss``.  Different minima share their byte once in 256 times.
    """
    chance = least + (1 - least) / 256
    fewest = []
    for n in range(BATCH, HASHES + 1, BATCH):
        likely, matches = 0.0, -1
        while likely < miss:
            matches += 1
            likely += comb(n + 1, matches) * chance**matches * (1 - chance) ** (n + 1 - matches)
        fewest.append(matches)
    return fewest


def probable(fewest: list[int]) -> Callable[[list[np.ndarray], list[np.ndarray]], np.ndarray]:
    """Which pairs of two lists of signatures may be similar enough, judged batch by batch."""
    def compare(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        x, y = (np.array(side).view(np.uint8) for side in (left, right))
        matches = np.zeros((len(x), len(y)), np.uint8)
        for i in range(BATCH):
            matches += x[:, i, None] == y[None, :, i]
        near = matches >= fewest[0]
        for n, least in enumerate(fewest[1:], 1):
            i, j = np.nonzero(near)
            for start in range(0, len(i), AT_ONCE):
                a, b = i[start:start + AT_ONCE], j[start:start + AT_ONCE]
                part = slice(n * BATCH, (n + 1) * BATCH)
                matches[a, b] += (x[a, part] == y[b, part]).sum(axis=1, dtype=np.uint8)
            near &= matches >= least
        return near
    return compare


def confirmed(percent: int) -> Callable[[list[np.ndarray], list[np.ndarray]], np.ndarray]:
    """Which pairs of two lists of shingle sets share at least ``percent`` of all their shingles, counted in full."""
    def compare(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        sizes = [np.array([len(s) for s in side], np.int64) for side in (left, right)]
        used, place = np.unique(np.concatenate([*left, *right]), return_inverse=True)
        row = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
        shared = np.zeros((len(left), len(right)), np.int64)
        order = np.argsort(place, kind="stable")
        row, place = row[order], place[order]
        width = max(1, (1 << 22) // (len(left) + len(right)))
        for start in range(0, len(used), width):
            part = slice(*np.searchsorted(place, [start, start + width]))
            held = np.zeros((len(left) + len(right), min(width, len(used) - start)), np.float32)
            held[row[part], place[part] - start] = 1
            shared += (held[:len(left)] @ held[len(left):].T).astype(np.int64)
        return 100 * shared >= percent * (sizes[0][:, None] + sizes[1][None] - shared)
    return compare


def spanning(near: np.ndarray) -> list[tuple[int, int]]:
    """As few of the true places (row, column) as tie together all rows and columns that they tie together."""
    rows, columns = near.any(axis=1), near.any(axis=0)
    links = []
    for first in np.flatnonzero(rows).tolist():
        waiting = [first] if rows[first] else []
        rows[first] = False
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(near[row] & columns).tolist():
                columns[column] = False
                links.append((row, column))
                fresh = np.flatnonzero(near[:, column] & rows).tolist()
                rows[fresh] = False
                links += [(other, column) for other in fresh]
                waiting += fresh
    return links


def packed(rows: DataFrame) -> DataFrame:
    """(block, tile, low, high, ids, sizes, vectors): (block, id, part, vector) rows packed into tiles of one block.

    ``part`` is the row's group so far; low and high are the smallest and largest
    in the tile.  A tile has at most TILE_ROWS rows and about TILE_VALUES values,
    so a block of any size spreads over many tiles and tasks.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, np.ndarray]] = []
        values = 0

        def tile() -> pa.RecordBatch:
            blocks, ids, parts, vectors = zip(*held, strict=True)
            return pa.RecordBatch.from_pydict({
                "block": blocks[:1], "tile": ids[:1], "low": [min(parts)], "high": [max(parts)], "ids": [np.array(ids, np.int64).tobytes()],
                "sizes": [np.array([len(v) for v in vectors], np.int64).tobytes()], "vectors": [np.concatenate(vectors).tobytes()]})

        for batch in batches:
            ends, flat = batch.column("vector").offsets.to_numpy(), batch.column("vector").values.to_numpy()
            keys = zip(*(batch.column(c).to_pylist() for c in ("block", "id", "part")), strict=True)
            for i, (block, node, part) in enumerate(keys):
                if held and (held[0][0] != block or len(held) == TILE_ROWS or values >= TILE_VALUES):
                    yield tile()
                    held, values = [], 0
                held.append((block, node, part, flat[ends[i]:ends[i + 1]]))
                values += int(ends[i + 1] - ends[i])
        if held:
            yield tile()

    keys = ["block", "part", "id"]
    return (rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(*keys, "vector")
            .mapInArrow(cut, "block long, tile long, low long, high long, ids binary, sizes binary, vectors binary"))


def _unpack(ids: bytes, sizes: bytes, vectors: bytes) -> tuple[np.ndarray, list[np.ndarray]]:
    ends = np.cumsum(np.frombuffer(sizes, np.int64))
    return np.frombuffer(ids, np.int64), np.split(np.frombuffer(vectors, np.uint64), ends[:-1])


def groups_in_blocks(rows: DataFrame, compare: Callable[[list[np.ndarray], list[np.ndarray]], np.ndarray]) -> DataFrame:
    """(id, component) of all rows that ``compare`` finds near another of their block; rows are (block, id, vector).

    Each tile first meets one tile of its block.  That ties most of a large group
    of near copies together.  Only blocks with several tiles go on: there all tiles
    meet each other, save those whose rows are one group by then.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for row in batch.to_pylist():
                a, x = _unpack(row["l_ids"], row["l_sizes"], row["l_vectors"])
                b, y = _unpack(row["ids"], row["sizes"], row["vectors"])
                found += [(int(a[i]), int(b[j])) for i, j in spanning(compare(x, y)) if a[i] != b[j]]
            yield pa.RecordBatch.from_arrays([pa.array([p[s] for p in found], pa.int64()) for s in (0, 1)], ["a", "b"])

    def meet(left: DataFrame, right: DataFrame, where: str) -> DataFrame:
        left = left.select("block", *(F.col(c).alias(f"l_{c}") for c in left.columns if c != "block"))
        pairs = left.join(right, "block").where(where)
        return pairs.select("l_ids", "l_sizes", "l_vectors", "ids", "sizes", "vectors").mapInArrow(run, "a long, b long")

    rows = written(rows, "rows-in-blocks")
    tiles = written(packed(rows.withColumn("part", F.lit(0).cast("long"))), "tiles")
    blocks = written(tiles.groupBy("block").agg(F.count("*").alias("tiles"), F.min("tile").alias("first")), "blocks")
    found = groups(meet(tiles.join(blocks, "block").where("tile = first").drop("tiles", "first"), tiles, "true"))
    large = blocks.where("tiles > 1").select("block")
    if large.isEmpty():
        return found
    rest = rows.join(large, "block").join(found, "id", "left").withColumn("part", F.coalesce("component", "id"))
    mixed = written(rest.groupBy("block").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("block"), "mixed-blocks")
    if mixed.isEmpty():
        return found
    tiles = written(packed(rest.join(mixed, "block").select("block", "id", "part", "vector")), "tiles")
    others = meet(tiles, tiles, "l_tile <= tile AND NOT (l_low = l_high AND low = high AND l_low = low)")
    return groups(others.unionByName(found.select(F.col("id").alias("a"), F.col("component").alias("b"))))


def groups(links: DataFrame) -> DataFrame:
    """(id, component) of all ids with a link to another, the smallest of each component included."""
    found = connected_components(links)
    return found.unionByName(found.select(F.col("component").alias("id"), "component").distinct())


def candidates(firsts: DataFrame) -> DataFrame:
    """(block, id, vector): the signatures of sets that share a band, in one block a band value.

    Bands with the same members, as close copies have many, make one block.
    """
    members = firsts.select("id", F.explode("bands").alias("block"))
    check = F.xxhash64("id")
    blocks = members.groupBy("block").agg(F.count("*").alias("n"), F.min("id").alias("first"), F.bit_xor(check).alias("check")).where("n > 1")
    blocks = written(blocks.groupBy("n", "first", "check").agg(F.min("block").alias("block")).select("block"), "bands")
    return members.join(blocks, "block").join(firsts.select("id", F.col("signature").alias("vector")), "id").select("block", "id", "vector")


def shared_shingle_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80,
                          miss: float = 1e-6) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked if they share at least ``percent`` of all their different
    shingles of ``shingle_words`` words; component_id is the smallest doc_id
    reachable over links, the document's own included, and kept says whether it
    is the document's own.

    Documents with a band of MinHash values in common are candidates.  Their
    signatures are compared batch by batch, and a pair goes once the probability
    that it is similar enough falls below ``miss``.  What is left is confirmed on
    the full sets of shingles.  A pair at the limit has no band in common once in
    two million times.

    Documents with the same set are compared once.  Null, empty and blank texts
    have no shingles and are linked with nothing; a text with fewer words than a
    shingle is one shingle.  Rows without an id are left out; rows that repeat an
    id each get a row, by their own text; no rows give an empty result.
    """
    found = written(signatures(docs, id_col, text_col, shingle_words), "signatures")
    firsts = found.where("n_shingles > 0").groupBy("print").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    firsts = written(firsts.withColumn("id", F.monotonically_increasing_id()), "distinct-sets")

    near = groups_in_blocks(candidates(firsts), probable(fewest_matches(percent / 100, miss)))
    families = near.join(firsts, "id").select("id", F.col("component").alias("block"), "doc_id", "print")
    families = written(families, "families")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                made = [words.shingles(text, shingle_words) for text in texts(part.column("text"))]
                # Another text may have the same id.
                own = [i for i, (s, p) in enumerate(zip(made, part.column("print").to_pylist(), strict=True)) if xxhash.xxh3_128_digest(s.tobytes()) == p]
                yield pa.RecordBatch.from_arrays([part.column("block").take(pa.array(own, pa.int64())), part.column("id").take(pa.array(own, pa.int64())),
                                                  pa.array([made[i].view(np.int64) for i in own], pa.list_(pa.int64()))], ["block", "id", "vector"])

    whole = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # Texts go to their families and not the other way round, so the cost grows evenly with the table.
    whole = whole.join(families.hint("merge"), "doc_id").select("block", "id", "print", "text").mapInArrow(sets, "block long, id long, vector array<long>")
    linked = written(groups_in_blocks(whole, confirmed(percent)).join(firsts.select("id", "doc_id", "print"), "id"), "linked-sets")
    lowest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = linked.join(lowest, "component").select("print", "component_id")
    classes = firsts.select("print", "doc_id").join(linked, "print", "left").select("print", F.coalesce("component_id", "doc_id").alias("component_id"))
    own = F.coalesce("component_id", "doc_id")
    return found.join(classes, "print", "left").select("doc_id", "n_shingles", own.alias("component_id"), (own == F.col("doc_id")).alias("kept"))
