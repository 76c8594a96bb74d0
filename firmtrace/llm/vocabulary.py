"""A byte-level BPE vocabulary and an encoder that returns each token's character offsets."""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"

# The GPT-2 split pattern. Consuming long whitespace runs in 256-character chunks produces the same matches
# and prevents a regex stack overflow on runs of millions of characters.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a BPE rank file, serialized with the job so executors do not need access to the file."""

    rank_lines: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a ``.tiktoken`` file, defaulting to the multilingual vocabulary in ``TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
            ).read_bytes(),
            pattern,
        )


class Tokens(NamedTuple):
    """Token ids and their spans in code points. A character split across tokens is included in each token's span."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class OffsetEncoder:
    """Encodes full texts with offsets. Each of the ``special_tokens`` gets one id, numbered after the vocabulary."""

    def __init__(self, vocabulary: Vocabulary, special_tokens: Sequence[str] = ()):
        fields = vocabulary.rank_lines.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        special_ids = {
            token: rank
            for rank, token in enumerate(special_tokens, start=max(ranks.values()) + 1)
        }
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=vocabulary.pattern,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )
        self._byte_lengths = np.zeros(self._encoding.n_vocab, np.int64)
        self._byte_lengths[[*ranks.values(), *special_ids.values()]] = [
            len(token) for token in (*ranks, *map(str.encode, special_tokens))
        ]

    def encode(self, text: str) -> Tokens:
        ids = self._encoding.encode_to_numpy(text, allowed_special="all")
        lengths = self._byte_lengths[ids]
        ends = np.cumsum(lengths)
        if text.isascii():
            return Tokens(ids, ends - lengths, ends)
        is_leading_byte = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        cumulative_chars = np.cumsum(is_leading_byte, dtype=np.int32)
        return Tokens(
            ids, cumulative_chars[ends - lengths] - 1, cumulative_chars[ends - 1]
        )

    def decode(self, ids: Sequence[int]) -> str:
        return self._encoding.decode(ids, errors="strict")
