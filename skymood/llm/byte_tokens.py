"""Token ids of a byte-level byte-pair vocabulary, from its rank file."""

from __future__ import annotations

import base64
import functools
from array import array

import tiktoken

# How such vocabularies split a text before merging bytes; possessive
# quantifiers, as no part is ever given back.
SPLIT_PATTERN = (r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
                 r"|\s++$|\s+(?!\S)|\s")


class ByteEncoder:
    """Encode texts into 32-bit ids; names of special tokens are ordinary text."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> array:
        return array("I", self._encoding.encode_ordinary(text))


@functools.lru_cache(maxsize=2)
def byte_encoder(rank_file: str) -> ByteEncoder:
    """One encoder per Python worker, kept between tasks."""
    return ByteEncoder(rank_file)
