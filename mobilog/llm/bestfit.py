"""Packing of documents into full-length rows of token ids with as little padding as possible."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilog.llm.common import texts
from mobilog.llm.tokens import document_ids

Piece = tuple[int, int, int]
PACKED_SCHEMA = ("sequence_id long, n_tokens int, ids binary, positions binary, segment_ends array<int>, "
                 "doc_ids array<long>, doc_starts array<long>")


class Rooms:
    """The open rows by their free tokens, in a segment tree that finds the fullest one with enough room."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = defaultdict(list)

    def _add(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._add(free, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """(free tokens, row) of the row with the least room of at least ``needed``, which is then no longer open."""
        node = needed + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        free = node - self.leaves
        self._add(free, -1)
        return free, self.rows[free].pop()


def best_fit(sizes: list[int], length: int) -> list[list[Piece]]:
    """Rows of (document, start, tokens) that hold every token of every document once.

    Documents longer than ``length`` are cut into whole rows and a rest.  Longest
    first, each piece goes to the fullest row that still has room for it.
    """
    pieces = [(i, start, min(length, size - start)) for i, size in enumerate(sizes) for start in range(0, size, length)]
    rows: list[list[Piece]] = []
    rooms = Rooms(length)
    for piece in sorted(pieces, key=lambda p: (-p[2], p[0], p[1])):
        free, row = rooms.take(piece[2]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if free > piece[2]:
            rooms.put(free - piece[2], row)
    return rows


def pack_best_fit(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048,
                  block_tokens: int = 4_000_000, end: int = 50256) -> DataFrame:
    """Rows of ``length`` token ids, ready for training.

    ids and positions are little-endian unsigned 16-bit numbers, ``length`` of
    each: the row's n_tokens ids and then padding with ``end``; positions start
    again from 0 with every segment and with the padding.  segment_ends are the
    segments' cumulative lengths from 0, and doc_ids and doc_starts say which
    document each segment comes from and how many of its ids came before.

    A document is its text's ids and then ``end``.  Each task packs its documents
    in blocks of about ``block_tokens`` tokens, so nothing is shuffled and at most
    one document over a block is in memory.  Null texts are empty and hold only
    ``end``; null and repeated ids are packed like others; no rows give an empty
    result.  Vocabularies must have fewer than 65,536 ids.
    """
    def matrix(names: list, ids: list[np.ndarray], first: int) -> Iterator[pa.RecordBatch]:
        rows = best_fit([len(i) for i in ids], length)
        for at in range(0, len(rows), 256):
            part = rows[at:at + 256]
            tokens = np.full((len(part), length), end, "<u2")
            positions = np.zeros((len(part), length), "<u2")
            ends = []
            for r, row in enumerate(part):
                ends.append(np.cumsum([0, *(n for _, _, n in row)]).tolist())
                for (document, start, n), offset in zip(row, ends[-1], strict=False):
                    tokens[r, offset:offset + n] = ids[document][start:start + n]
                    positions[r, offset:offset + n] = np.arange(n)
                positions[r, ends[-1][-1]:] = np.arange(length - ends[-1][-1])
            yield pa.RecordBatch.from_arrays([
                pa.array(range(first + at, first + at + len(part)), pa.int64()), pa.array([e[-1] for e in ends], pa.int32()),
                pa.array([t.tobytes() for t in tokens], pa.binary()), pa.array([p.tobytes() for p in positions], pa.binary()),
                pa.array(ends, pa.list_(pa.int32())), pa.array([[names[p[0]] for p in row] for row in part], pa.list_(pa.int64())),
                pa.array([[p[1] for p in row] for row in part], pa.list_(pa.int64()))],
                ["sequence_id", "n_tokens", "ids", "positions", "segment_ends", "doc_ids", "doc_starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        names, ids, held = [], [], 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
                names.append(name)
                ids.append(document_ids(text, ranks_path, end).astype("<u2"))
                held += len(ids[-1])
                if held >= block_tokens:
                    for packed in matrix(names, ids, first):
                        first += packed.num_rows
                        yield packed
                    names, ids, held = [], [], 0
        yield from matrix(names, ids, first)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, PACKED_SCHEMA)
