"""Token ids of whole texts, for the packers."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import tiktoken

from mobilog.llm.bpe import encoder, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def tokenizer(ranks_path: str) -> tiktoken.Encoding:
    """One tokenizer per vocabulary and Python worker; the end-of-text mark in a text has the id after the last rank."""
    ranks = read_ranks(ranks_path)
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def document_ids(text: str, ranks_path: str, end: int) -> np.ndarray:
    """The text's ids, then ``end``."""
    try:
        ids = tokenizer(ranks_path).encode(text, allowed_special="all")
    except ValueError:  # tiktoken's pattern search gives up on very long runs of white space
        own = encoder(ranks_path)
        first, *others = (own.encode(part).tolist() for part in text.split(END_OF_TEXT))
        ids = first + [i for part in others for i in (len(own.ranks), *part)]
    return np.array([*ids, end], np.uint32)
