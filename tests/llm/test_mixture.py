"""Packing that keeps the sources' proportions."""

from collections import Counter, defaultdict

from mobilog.llm.bpe import vocabulary
from mobilog.llm.mixture import pack_mixture

WANTED = {"a": 0.4, "b": 0.3, "c": 0.2, "d": 0.1}


def test_windows_keep_the_sources_shares_over_many_chunks(spark):
    # Made-up texts: every source has as many documents, of lengths in the wanted proportions on average.
    rows = [(4 * i + j, source, "word " * int(share * (20 + 160 * (i % 10 == 0) + i % 7)))
            for i in range(1500) for j, (source, share) in enumerate(WANTED.items())]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    pieces = pack_mixture(docs, vocabulary("byte_bpe_50k.tiktoken"), window=256, turn=16, chunk_chars=4000).collect()

    windows, tokens = defaultdict(Counter), Counter()
    for piece in pieces:
        windows[piece["sequence_id"]][piece["source"]] += piece["length"]
        tokens[piece["doc_id"]] += piece["length"]
    assert tokens == {p["doc_id"]: p["doc_tokens"] for p in pieces} and len(tokens) == len(rows)
    full = [w for w in windows.values() if w.total() == 256]
    assert len({s >> 32 for s in windows}) > 40
    everything = sum(windows.values(), Counter())
    off = [sum(abs(w[s] / 256 - everything[s] / everything.total()) for s in WANTED) / 2 for w in full]
    assert sum(off) / len(off) < 0.12
    assert sum(len(w) == len(WANTED) for w in full) > 0.95 * len(full)


def test_rows_without_id_source_or_text_are_packed(spark):
    docs = spark.createDataFrame([(None, None, None), (None, "a", "some text"), (1, "a", "some text"), (1, "a", "some text")],
                                 "doc_id long, source string, text string")
    pieces = pack_mixture(docs, vocabulary("byte_bpe_50k.tiktoken"), chunk_chars=5).collect()
    assert sum(p["start"] == 0 for p in pieces) == 4
    assert pack_mixture(docs.limit(0), vocabulary("byte_bpe_50k.tiktoken")).count() == 0
