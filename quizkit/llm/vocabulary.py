"""Ranked byte-pair vocabularies read from a tokenizer folder."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Where the ranked vocabulary may split a text, as published with it.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=4)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id; a lower id merges first."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path),
                             special_tokens={})
