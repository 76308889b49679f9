"""Near-duplicate documents by SimHash fingerprints of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilog.llm.common import texts, tiles, unpack, written
from mobilog.operators.components import connected_components

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words than a shingle has is one shingle.  A bit is set if it is set in over
    half of the shingles' XXH64 hashes.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.dtype("<u8"), count)
    set_in = np.zeros(64, np.int64)
    for start in range(0, count, HASHES_AT_ONCE):
        part = hashes[start:start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of each document with an id; a null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t, shingle_words) for t in texts(batch.column(1))), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def spanning_links(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links (left[i], right[i]) as tie together all that they tie together."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = above.get(up, up)
            x = up
        return x

    kept = []
    for a, b in zip(left.tolist(), right.tolist(), strict=True):
        x, y = top(a), top(b)
        if x != y:
            above[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def close_pairs(prints: DataFrame, radius: int, tile_rows: int = 2048) -> DataFrame:
    """Links (a, b) that tie together all ids whose fingerprints differ in at most ``radius`` bits.

    ``prints`` has distinct fingerprints with one id each.  Fingerprints are
    grouped by the bit counts of their four 16-bit words and cut into tiles.
    Two fingerprints within the radius have bit counts that differ by no more
    than the radius in sum over the four words, so only tiles of such groups
    are compared; within a pair of tiles every fingerprint meets every other.
    """
    word_bits = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    block = sum(bits.cast("long") * 32**i for i, bits in enumerate(word_bits))
    rows = prints.select(block.alias("block"), F.col("doc_id").alias("id"), F.col("fingerprint").alias("vector"))
    packed = written(tiles(rows, "vector", tile_rows), "fingerprint-tiles")

    if not 0 <= radius < 16:
        raise ValueError(f"radius must be 0 to 15 bits, got {radius}")
    # Each pair of groups once: steps from the lower group to itself and to the higher ones.
    steps = sorted(step for moves in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, moves)) <= radius
                   and (step := sum(m * 32**i for i, m in enumerate(moves))) >= 0)
    left = packed.select("*", F.explode(F.array(*map(F.lit, steps)).cast("array<long>")).alias("step"))
    left = left.select(*(F.col(c).alias(f"l_{c}") for c in left.columns), (F.col("block") + F.col("step")).alias("meets"))
    pairs = left.join(packed, F.col("meets") == F.col("block")).where("l_step > 0 or l_tile <= tile")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for row in batch.to_pylist():
                a, x = unpack(row["l_ids"], row["l_vectors"], np.uint64)
                b, y = unpack(row["ids"], row["vectors"], np.uint64)
                i, j = np.nonzero(np.bitwise_count(x ^ y.T) <= radius)
                found += spanning_links(a[i], b[j])
            yield pa.RecordBatch.from_arrays([pa.array([p[s] for p in found], pa.int64()) for s in (0, 1)], ["a", "b"])

    return pairs.select("l_ids", "l_vectors", "ids", "vectors").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    component_id is the smallest doc_id reachable over links, the document's own
    included.  fingerprint is 16 lower-case hex digits.  Equal texts share a
    fingerprint and are compared once.  Null, empty and blank texts have
    fingerprint zero and link like any other; rows without an id are left out;
    rows that repeat an id each get a result row; no rows give an empty result.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    firsts = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    groups = connected_components(close_pairs(firsts, radius))
    classes = firsts.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
