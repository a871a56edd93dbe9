"""Byte-pair vocabularies: rank files, per-process encoders and their split pattern."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

# The published split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_file(name: str, folder: str | None = None) -> bytes:
    """The content of a ``.tiktoken`` rank file (under 1 MB), to be sent to the workers.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoder(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """One encoder per worker process; it has no special tokens."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> list[bytes]:
    """The bytes of each token id."""
    table = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines()))
    return [token for _, token in table]
