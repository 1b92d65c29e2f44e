"""Token ids of whole texts inside Spark tasks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: The id that closes every document in packed and stored sequences.
DOCUMENT_END = 0


@lru_cache(maxsize=2)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank per line), once per Python worker."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=2)
def tokenizer(ranks_file: str) -> Tokenizer:
    """The same vocabulary from the JSON file beside a rank file, once per Python worker."""
    return Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")


def document_ids(text: str | None, ranks_file: str) -> np.ndarray:
    """The text's ids, then `DOCUMENT_END`; a NULL text is empty.

    Both encoders give the same ids. The faster one refuses texts with about a million
    white-space characters in a row, which the other then encodes.
    """
    try:
        ids = encoding(ranks_file).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:
        ids = np.array(tokenizer(ranks_file).encode(text).ids, np.uint32)
    return np.append(ids, np.uint32(DOCUMENT_END)).astype("<u4", copy=False)
