"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter maps to a
random bipolar vector. A trigram vector is the element-wise product of its letter vectors, each rotated by its
position. A text vector is the weighted sum of its trigram vectors, and a language prototype is the sum of its
text vectors. Texts are compared with prototypes by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    floor,
    greatest,
    lit,
    log,
    md5,
    percentile,
    posexplode,
    sort_array,
    struct,
    unhex,
    when,
)

from firmtrace.llm.batches import BatchFunction, map_text_batches
from firmtrace.llm.corpus import null_to_empty
from firmtrace.llm.shuffles import materialize_join_keys, stored

UNDETERMINED = "und"
# Limits the size of the prototype matrix, which every task holds in memory.
MAX_LANGUAGES = 2_000

_LETTER_BITS = 21
_LETTER_BATCH_SIZE = 1 << 20
_TEXT_BATCH_SIZE = 128
_TRIGRAM_BATCH_SIZE = 1_024

# Log base used to bucket texts into length bands by their distinct trigram count.
_LENGTH_BAND_WIDTH = 2**0.5
# A text must reach half the 10th percentile score of labelled texts. The margin allows for mixed-language texts.
_BASELINE_QUANTILE = 0.1
_MIN_BASELINE_RATIO = 0.5

Trigrams = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """One L2-normalized prototype per language, plus the seed used to generate the letter vectors."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int


def fit_language_profiles(
    documents: DataFrame, dimensions: int = 2_048, seed: int = 0
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` by summing the vectors of its ``text`` values.

    Rows with a null language or no letters are ignored, and duplicate rows each count. Each task pre-aggregates
    its texts, so a dominant language does not become a hot key. All sums are integers, so results are deterministic.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TrigramEncoder(dimensions, seed)
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            for code, language in enumerate(languages.dictionary.to_pylist()):
                vector = np.zeros(dimensions, np.int64)
                for texts in batched(
                    batch["text"].filter(languages.indices.to_numpy() == code),
                    4 * _TEXT_BATCH_SIZE,
                ):
                    merged = map(
                        np.concatenate,
                        zip(*[weighted_trigrams(text.as_py()) for text in texts]),
                    )
                    vector += encoder.bundle([tuple(merged)])[0].astype(np.int64)
                yield pa.record_batch({"lang": [language], "vector": [vector]})

    language_sums = (
        documents.select("lang", "text")
        .dropna()
        .mapInArrow(compute_partial_sums, "lang string, vector array<long>")
        .select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "value")))["value"].alias("vector"))
        .filter(exists("vector", lambda value: value != 0))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_sums) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    vectors = np.array([row.vector for row in language_sums], np.float64).reshape(
        -1, dimensions
    )
    return LanguageProfiles(
        tuple(row.lang for row in language_sums), _l2_normalize(vectors), seed
    )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict the language of each row.

    Returns ``doc_id``, ``lang_pred``, ``score`` (cosine similarity clipped to [0, 1]) and ``n_trigrams`` (distinct
    trigram count).

    Each text is scored independently and in full, so duplicate rows and null ids are preserved. Ties go to the
    language that sorts first. Null texts and texts with no letters get ``und`` with score 0, as do all texts if
    ``profiles`` is empty. Empty input returns an empty result. Other columns are ignored, regardless of name.
    """
    return documents.select(
        "doc_id", _predict_language(profiles).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_unidentified(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.1,
    min_trigrams: int = 50,
) -> DataFrame:
    """Drop documents that contain no letters or match no language profile.

    Scores increase with text length, so the threshold is half the baseline score of similar-length documents
    whose ``lang`` is the predicted language, and never below ``min_score``. Short texts score low for every language,
    so the threshold applies only to texts with at least ``min_trigrams`` distinct trigrams. It is not applied if
    ``profiles`` is empty.
    """
    digest = unhex(md5(null_to_empty(documents["text"])))
    lang = col("lang") if "lang" in documents.columns else lit(None).cast("string")
    scored = documents.select(
        digest.alias("digest"),
        lang.alias("lang"),
        _predict_language(profiles).alias("verdict"),
    )
    length_band = floor(log(_LENGTH_BAND_WIDTH, greatest("verdict.n_trigrams", lit(1))))
    scored = stored(
        scored.select(
            "digest", "lang", "verdict.*", length_band.alias("band")
        ).distinct()
    )

    n_trigrams = col("n_trigrams")
    threshold = greatest(_MIN_BASELINE_RATIO * col("usual"), lit(min_score))
    is_unidentified = (
        (n_trigrams >= min_trigrams)
        & (col("score") < threshold)
        & lit(bool(profiles.languages))
    )
    with_baselines = scored.join(
        broadcast(_baseline_scores(scored)), ["lang_pred", "band"]
    )
    rejected_keys = materialize_join_keys(
        with_baselines.filter((n_trigrams == 0) | is_unidentified).select("digest")
    )
    return documents.join(rejected_keys, digest == rejected_keys["digest"], "left_anti")


def _baseline_scores(scored: DataFrame) -> DataFrame:
    """Return the baseline score (``usual``) per ``lang_pred`` and length ``band``.

    The baseline uses texts whose label matches the prediction, and is null if a language has none. Scores do not
    decrease with length and grow at most with its square root, so each band gives a lower bound for the others.
    This covers bands that have no labelled texts, or mostly low-quality ones.
    """
    matched_score = when(col("lang") == col("lang_pred"), F.round("score", 3))
    bands = scored.groupBy("lang_pred", "band").agg(
        percentile(matched_score, _BASELINE_QUANTILE).alias("seen")
    )
    lang_window = Window.partitionBy("lang_pred")
    sqrt_length = F.pow(lit(_LENGTH_BAND_WIDTH), col("band") / 2)
    bound_from_shorter = F.max("seen").over(lang_window.orderBy("band"))
    bound_from_longer = sqrt_length * F.max(col("seen") / sqrt_length).over(
        lang_window.orderBy(desc("band"))
    )
    return bands.select(
        "lang_pred",
        "band",
        greatest(bound_from_shorter, bound_from_longer).alias("usual"),
    )


def weighted_trigrams(text: str) -> Trigrams:
    """Return a text's distinct letter trigrams, packed into integers, and their integer-valued weights.

    Each run of non-letters collapses to one space. Weights scale with the square root of the count, so that
    stop words and repeated lines do not dominate.
    """
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.char.isalpha(characters)
    letters = np.where(is_letter, characters.view("<u4"), ord(" "))[
        is_letter | np.append(True, is_letter[:-1])
    ]

    partial_counts = []
    for start in range(0, len(letters), _LETTER_BATCH_SIZE):
        chunk = letters[start : start + _LETTER_BATCH_SIZE + 2].astype(np.int64)
        packed = (
            chunk[:-2] | chunk[1:-1] << _LETTER_BITS | chunk[2:] << 2 * _LETTER_BITS
        )
        partial_counts.append(np.unique(packed, return_counts=True))
    trigrams, counts = map(np.concatenate, zip(*partial_counts))
    if len(partial_counts) > 1:
        trigrams, inverse_indices = np.unique(trigrams, return_inverse=True)
        counts = np.bincount(inverse_indices, counts)
    return trigrams, np.rint(2 * np.sqrt(counts))


class TrigramEncoder:
    """Encodes trigrams using random letter vectors.

    Letter vectors are derived from the seed and the code point, so they are identical across tasks.
    """

    def __init__(self, dimensions: int, seed: int):
        self._dimensions, self._seed = dimensions, seed
        self._rotations: dict[int, np.ndarray] = {}

    def bundle(self, texts: Sequence[Trigrams]) -> np.ndarray:
        """Return one row per text, holding the weighted sum of its trigram vectors."""
        trigrams, weights = map(np.concatenate, zip(*texts))
        encoded = pa.array(trigrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        rows = np.repeat(
            np.arange(len(texts)), [len(text_trigrams) for text_trigrams, _ in texts]
        )
        matrix = np.zeros((len(texts), len(distinct)), np.float32)
        np.add.at(
            matrix.reshape(-1),
            rows * len(distinct) + encoded.indices.to_numpy(),
            weights.astype(np.float32),
        )

        vectors = np.zeros((len(texts), self._dimensions))
        for start in range(0, len(distinct), _TRIGRAM_BATCH_SIZE):
            block = slice(start, start + _TRIGRAM_BATCH_SIZE)
            vectors += matrix[:, block] @ self.bind(distinct[block])
        return vectors

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return one bipolar vector per trigram. Signs are stored as bits, so multiplication is XOR."""
        bits = 0
        for pos in range(3):
            letters, indices = np.unique(
                (trigrams >> pos * _LETTER_BITS) % (1 << _LETTER_BITS),
                return_inverse=True,
            )
            bits ^= np.stack(
                [self._rotated(letter)[pos] for letter in letters.tolist()]
            )[indices]
        return (
            1 - 2 * np.unpackbits(bits, axis=1, count=self._dimensions).view(np.int8)
        ).astype(np.float32)

    def _rotated(self, letter: int) -> np.ndarray:
        if letter not in self._rotations:
            bits = np.random.default_rng([self._seed, letter]).integers(
                2, size=self._dimensions
            )
            self._rotations[letter] = np.packbits(
                [np.roll(bits, 2 - pos) for pos in range(3)], axis=1
            )
        return self._rotations[letter]


def _predict_language(profiles: LanguageProfiles) -> Column:
    def select_best_match(
        similarities: np.ndarray, n_trigrams: int
    ) -> tuple[str, float, int]:
        if not n_trigrams or not profiles.languages:
            return UNDETERMINED, 0.0, n_trigrams
        return (
            profiles.languages[similarities.argmax()],
            min(max(similarities.max(), 0.0), 1.0),
            n_trigrams,
        )

    def make_batch_function() -> BatchFunction:
        encoder = TrigramEncoder(profiles.prototypes.shape[1], profiles.seed)

        def predict_batch(texts: pa.Array) -> list[tuple]:
            results = []
            for chunk in batched(
                map(weighted_trigrams, texts.to_pylist()), _TEXT_BATCH_SIZE
            ):
                similarities = (
                    _l2_normalize(encoder.bundle(chunk)) @ profiles.prototypes.T
                ).round(9)
                results += [
                    select_best_match(row, len(trigrams))
                    for row, (trigrams, _) in zip(similarities, chunk)
                ]
            return results

        return predict_batch

    return map_text_batches(
        make_batch_function,
        "struct<lang_pred: string, score: double, n_trigrams: long>",
        "text",
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
