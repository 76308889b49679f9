"""Byte-level BPE encoding and decoding in time linear in the text."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilog.llm.common import texts

# Unicode white space, as a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The vocabularies' split pattern.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                        rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Runs without white space inside; the split pattern never reaches over their ends.
CHUNKS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
KEPT_CHUNKS = 600_000
KEPT_CHARACTERS = 12_000_000
KEPT_PAIRS = 600_000


class Encoder:
    """Encodes and decodes by a table of byte strings and their merge ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            # Every byte is one Latin-1 character, so the automaton sees bytes.
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.held = 0  # characters of the keys of ``known``

    def merge(self, data: bytes) -> list[int]:
        """The definition: merge the adjacent pair of lowest rank, leftmost first, until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while pairs := [(rank, i) for i, pair in enumerate(zip(parts, parts[1:], strict=False))
                        if (rank := self.ranks.get(b"".join(pair))) is not None]:
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens gives these two tokens again."""
        pair = left << 32 | right
        if (known := self.pairs.get(pair)) is None:
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            known = self.pairs[pair] = self.merge(self.token[left] + self.token[right]) == [left, right]
        return known

    def piece(self, data: bytes) -> list[int]:
        """Tokens of one match of the split pattern.

        A sequence of tokens is the merged one exactly if every two neighbours
        fit.  From each place the longest token that fits is taken; where none
        does, the last token gives way to the next shorter one.  A place that
        was given up is never entered again, which keeps the work linear.
        """
        if (whole := self.ranks.get(data)) is not None:
            return [whole]
        starting: list[list[tuple[int, int]]] = [[] for _ in range(len(data) + 1)]
        for end, match in self.automaton.iter(data.decode("latin-1")):
            starting[end + 1 - match[0]].append(match)  # shorter ones come first
        tokens, places, at = [-1], [0], 0
        given_up = bytearray(len(data) + 1)
        while at < len(data):
            last, longer = tokens[-1], starting[at]
            while longer:
                size, rank = longer.pop()
                if not given_up[at + size] and (last < 0 or self.fits(last, rank)):
                    tokens.append(rank)
                    at += size
                    places.append(at)
                    break
            else:
                given_up[at] = 1
                tokens.pop()
                places.pop()
                at = places[-1]
        return tokens[1:]

    def packed(self, piece: str) -> bytes:
        """A piece's tokens as little-endian 32-bit numbers, looked up if seen before."""
        if (known := self.known.get(piece)) is None:
            known = self.known[piece] = np.array(self.piece(piece.encode()), "<i4").tobytes()
            self.held += len(piece)
        return known

    def encode(self, text: str) -> np.ndarray:
        """The text's ids."""
        known = self.known
        if len(known) >= KEPT_CHUNKS or self.held >= KEPT_CHARACTERS:
            known.clear()
            self.held = 0
        found = CHUNKS.findall(text)
        for chunk in set(found).difference(known):
            known[chunk] = b"".join(map(self.packed, PATTERN.findall(chunk)))
            self.held += len(chunk)
        return np.frombuffer(b"".join(map(known.__getitem__, found)), "<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token.__getitem__, ids.tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per vocabulary and Python worker."""
    return Encoder(read_ranks(path))


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of every document, the ids that repeated merging of each split match gives.

    ``ranks_path`` must be readable on the executors.  Special tokens in a text are
    ordinary text.  Null and empty texts have no ids; every row gives a row; no
    rows give an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            for start in range(0, batch.num_rows, 512):
                ids = [encoder(ranks_path).encode(t) for t in texts(column.slice(start, 512))]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, 512), lists], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, bytes): the bytes that the ids stand for.  Null ids count as none; an unknown id is an error."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data = [encoder(ranks_path).decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else b"" for row in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(data, pa.binary())], ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")
