"""Synthetic test corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmtrace.sources.tables import table_location
from tests.support import make_df, sample_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row key size count score spans found hash kept keep_id node class lot repeats words verdict set tokens "
    "present label site layout part offset name length sections counts weight _salt"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, with extra columns to test name collisions."""
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))


def read_sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(table_location(sample_dir(scale), name)).to_pylist()


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def prose(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def brute_force_exact_duplicates(texts: dict[int, str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (doc_id, min(ids), len(ids), doc_id == min(ids), digest(text))
        for text, ids in groups.items()
        for doc_id in ids
    )


def shingles(text: str | None, width: int) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(
    texts: dict[int, str | None], width: int = 5, percent: int = 75
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    pairs = []
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        union = len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        if overlap and 100 * overlap >= percent * union:
            pairs.append((left_id, right_id, overlap / union))
    return pairs


def brute_force_clusters(
    texts: dict[int, str | None], width: int = 5, percent: int = 75
) -> list[tuple]:
    labels = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id, _ in brute_force_similar_pairs(texts, width, percent):
        low, high = sorted((labels[left_id], labels[right_id]))
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return sorted(
        (doc_id, len(shingles(text, width)), labels[doc_id])
        for doc_id, text in texts.items()
    )


def brute_force_overlaps(
    texts: dict[int, str | None], items: list[tuple], window_size: int = 10
) -> list[tuple]:
    """Return ``(doc_id, word count, matched word count, sorted matching item ids)`` for each document."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - window_size + 1, bool(words))):
            ngram_index[words[i : i + window_size]].add(item_id)
    widths, results = set(map(len, ngram_index)), []
    for doc_id, text in sorted(texts.items()):
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in widths:
            for i in range(len(words) - width + 1):
                if words[i : i + width] in ngram_index:
                    matched_positions.update(range(i, i + width))
                    matched_item_ids |= ngram_index[words[i : i + width]]
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return results
