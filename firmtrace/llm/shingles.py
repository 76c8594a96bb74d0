"""Word shingling, with each shingle represented as a 64-bit hash."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from firmtrace.llm.batches import map_text_batches

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: Column | str, width: int, sample_fraction: float = 1.0) -> Column:
    """Return a struct with a text's distinct shingle count (``size``) and its sampled shingle hashes (``tokens``).

    Words are split on ASCII whitespace, and only A to Z are lowercased. A shingle is ``width`` consecutive words,
    or all words of a shorter text. ``tokens`` holds the hashes in the lowest ``sample_fraction`` of the hash range,
    so sampling is consistent: a shingle is included for every text that contains it or for none.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batch(texts: pa.Array) -> list[tuple]:
        return [
            (len(tokens), tokens[tokens <= max_hash].view(np.int64))
            for tokens in _token_sets(texts, width)
        ]

    return map_text_batches(
        lambda: shingle_batch, "struct<size: long, tokens: array<long>>", text
    )


def _token_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(split_texts.flatten(), "")
    words = split_texts.flatten().filter(is_word).dictionary_encode()
    distinct_words = words.dictionary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)[
        words.indices.to_numpy()
    ]

    shingles = _chain(word_hashes, width)
    text_indices = pc.list_parent_indices(split_texts).filter(is_word).to_numpy()
    for start, end in pairwise(
        np.searchsorted(text_indices, np.arange(len(texts) + 1))
    ):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]
        else:
            yield _chain(word_hashes[start:end], max(end - start, 1))


def _chain(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash for each sliding window of ``width`` word hashes."""
    window_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes += word_hashes[offset : offset + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes
