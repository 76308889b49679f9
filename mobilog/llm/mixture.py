"""Packing of documents into windows that keep the sources' proportions."""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from mobilog.llm.common import written
from mobilog.llm.tokens import document_ids

Piece = tuple[int, int, int, int, int]
#: Up to so many rows the chunk borders are sent to every task, about 100 bytes each; more are joined by a shuffle of the texts.
MOST_SENT = 1_000_000


def fill_windows(queues: dict[str, list[tuple[int, int]]], shares: dict[str, float], window: int, turn: int) -> Iterator[Piece]:
    """Deal all documents out to windows: (document, start, length, sequence, offset).

    ``queues`` holds the documents of each source in order, as (number, tokens).
    At every window each source is credited its share of it.  The source with the
    most credit is served, at most ``turn`` tokens of one document at a time, and
    pays for them; what it is owed or owes goes on to the next window.  Sources
    whose queue is empty are passed over.  What is left for the last window is
    cut into sequences whose lengths are powers of two, so nothing is padded.
    """
    waiting = {source: deque(documents) for source, documents in queues.items() if documents}
    left = sum(tokens for documents in waiting.values() for _, tokens in documents)
    owed = [(0.0, source) for source in sorted(waiting)]
    taken = {source: 0 for source in waiting}
    sequence = 0
    while left:
        size = window if left >= window else 1 << (left.bit_length() - 1)
        owed = [(minus - shares.get(source, 0.0) * size, source) for minus, source in owed]
        heapq.heapify(owed)
        offset, last = 0, None
        while offset < size:
            minus, source = owed[0]
            document, tokens = waiting[source][0]
            start = taken[source]
            length = min(turn, tokens - start, size - offset)
            if last and last[0] == document and last[1] + last[2] == start:
                last = (document, last[1], last[2] + length, sequence, last[4])
            else:
                if last:
                    yield last
                last = (document, start, length, sequence, offset)
            offset += length
            taken[source] = start + length
            if taken[source] == tokens:
                waiting[source].popleft()
                taken[source] = 0
            if waiting[source]:
                heapq.heapreplace(owed, (minus + length, source))
            else:
                heapq.heappop(owed)
        yield last
        left -= size
        sequence += 1


def deal(rows: DataFrame, chunk_chars: int) -> DataFrame:
    """The (doc_id, source, text) rows with the ``chunk`` of about ``chunk_chars`` characters that each goes to.

    Each source's documents are lined up by a hash of id and text, and the line is
    cut into equal lengths of text, one a chunk.  So after any number of chunks a
    source is at most about one document away from its part of all text.  Lines
    are added up in parts, and only lengths are sorted, not texts.
    """
    rows = rows.withColumn("place", F.xxhash64("doc_id", "text"))
    lengths = written(rows.select("source", "place", (F.char_length("text") + 1).alias("size")), "text-lengths")
    chunks = -(-(lengths.agg(F.sum("size")).head()[0] or 0) // chunk_chars) or 1
    part = F.pmod("place", F.lit(chunks)).alias("part")

    line = W.partitionBy("source")
    parts = lengths.groupBy("source", part).agg(F.sum("size").alias("held")).select(
        "source", "part", (F.sum("held").over(line.orderBy("part")) - F.col("held")).alias("before"), F.sum("held").over(line).alias("whole"))
    end = F.col("before") + F.sum("size").over(W.partitionBy("source", "part").orderBy("place"))
    chunk = F.least(F.floor((end - 1) / F.col("whole") * chunks), F.lit(chunks - 1)).cast("long")
    firsts = (lengths.select("*", part).join(parts, ["source", "part"]).withColumn("chunk", chunk)
              .groupBy("source", "part", "chunk").agg(F.min("place").alias("place")))
    cuts = written(firsts.groupBy("source", "part").agg(F.sort_array(F.collect_list(F.struct("place", "chunk"))).alias("cuts")), "chunk-cuts")
    if cuts.count() <= MOST_SENT:
        cuts = F.broadcast(cuts)
    passed = F.filter("cuts", lambda cut: cut["place"] <= F.col("place"))
    return rows.select("*", part).join(cuts, ["source", "part"]).select("doc_id", "source", "text", F.element_at(passed, -1)["chunk"].alias("chunk"))


def pack_mixture(docs: DataFrame, ranks_path: str, shares: dict[str, float] | None = None, id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source", window: int = 2048, turn: int = 256,
                 chunk_chars: int = 1_000_000, end: int = 1) -> DataFrame:
    """(doc_id, source, start, length, ids, doc_tokens, sequence_id, offset): every document in pieces, packed.

    A document is its text's token ids and then ``end``; ids are little-endian
    unsigned 32-bit numbers.  Each id lies in exactly one piece, and the pieces of
    a sequence follow each other without a gap from offset 0.  Sequences hold
    ``window`` tokens, or a smaller power of two.

    Documents are dealt to chunks of about ``chunk_chars`` characters, which hold
    each source's part of all text to within about one document and are packed on
    their own.  By default the windows of a chunk have the chunk's proportions, so
    no source runs out before its end.  ``shares`` are other token proportions
    wanted; a source with too little text for them lasts for a part of each chunk.

    Null texts are empty and hold only ``end``; a null source is a source of its
    own; rows that repeat an id are packed each; no rows give an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def pack(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids = [document_ids(t.as_py(), ranks_path, end) for t in chunk["text"]]
        sources = chunk["source"].to_pylist()
        queues: dict[str, list[tuple[int, int]]] = {}
        for i, source in enumerate(sources):
            queues.setdefault(source, []).append((i, len(ids[i])))
        wanted = shares or {source: sum(tokens for _, tokens in documents) for source, documents in queues.items()}
        pieces = list(fill_windows(queues, {s: v / sum(wanted.values()) for s, v in wanted.items()}, window, turn))
        document, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*pieces, strict=True)) if pieces else [np.zeros(0, np.int64)] * 5
        first = (chunk["chunk"][0].as_py() if len(chunk) else 0) << 32
        return pa.table({
            "doc_id": chunk["doc_id"].take(pa.array(document)), "source": chunk["source"].take(pa.array(document)),
            "start": start, "length": length,
            "ids": pa.array([ids[d][s:s + n].astype("<u4").tobytes() for d, s, n, _, _ in pieces], pa.binary()),
            "doc_tokens": np.array([len(ids[d]) for d in document], np.int64), "sequence_id": first + sequence, "offset": offset})

    return deal(rows, chunk_chars).groupBy("chunk").applyInArrow(
        pack, "doc_id long, source string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
