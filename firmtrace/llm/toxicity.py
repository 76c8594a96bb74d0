"""A positive-unlabelled (PU) toxicity classifier trained on confirmed toxic documents and unlabelled text.

Based on Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator"
(2017). Unlabelled text is a mixture of both classes, so the loss on clean text is estimated as the loss on
unlabelled text minus the toxic contribution. A negative estimate indicates overfitting and is corrected by
gradient ascent.

The model is linear over binary term features: whole words and word prefixes. A single insult makes a text
of any length toxic, so features are not normalized by length and weights are constrained to be non-negative.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    avg,
    broadcast,
    col,
    count_if,
    exp,
    get,
    greatest,
    inline_outer,
    lit,
    log,
    make_valid_utf8,
    md5,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from firmtrace.llm.batches import BatchFunction, map_text_batches
from firmtrace.llm.corpus import select_id_and_text
from firmtrace.llm.shuffles import materialize_join_keys, stored
from firmtrace.operators.keyed import union_all
from firmtrace.scratch import materialize_with_metrics

_LABELS = {"toxic": 1, "clean": 0}
_WORD = re.compile(r"\w+")
_STEM_LENGTHS = range(3, 9)
# Minimum G statistic for selecting a term. About one term in 30,000 reaches it by chance.
_SIGNIFICANT = 16.0

_STEPS = 400
_STEP_SIZE = 0.05
# L2 regularization strength, in units of toxic examples. All selected terms are predictive, so weights start at 1
# and are regularized toward 1. Otherwise a rare insult that always co-occurs with a common one would get no weight.
_PULL_TO_START = 0.1
# Above this many total entries, term sets stay on the executors and each training step runs as a Spark job.
_LOCAL_ENTRIES = 5_000_000
# Each task emits its term counts as this many vectors, which shuffles far less data than one row per term.
_COUNT_BLOCKS = 64

# Maps the weights and bias to the gradient of the mean score over a set of texts, with the mean score appended.
MeanScoreFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per term. Terms have a leading space; whole words also have a trailing one."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float


_UNTAUGHT = ToxicityModel((), (), -_STEPS * _STEP_SIZE)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_examples: int = 10_000,
) -> ToxicityModel:
    """Fit a model using documents labelled ``toxic`` = 1 as positives and all documents as unlabelled data.

    ``prior`` is the fraction of distinct texts that are toxic. It defaults to the fraction among labelled texts,
    capped at 0.5, so set it explicitly if all labels are toxic. Documents labelled 0 are optional: they help
    with feature selection but are never used as negatives in the risk estimate. At most ``max_examples``
    texts per label are sampled by hash. The unlabelled data is never sampled, and the model includes every
    term that passes feature selection.

    Null labels, labels for unknown documents and rows with null ids are ignored. Texts are deduplicated and
    treated as toxic if any of their ids has a toxic label. With no toxic examples or no predictive terms, every
    text gets the same low score.
    """
    texts = select_id_and_text(documents).dropna(subset="doc_id")
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("label")
    )
    labelled = texts.join(
        materialize_join_keys(doc_labels.dropna()), "doc_id"
    ).withColumn("digest", unhex(md5("text")))
    text_labels = stored(labelled.groupBy("digest").agg(F.max("label").alias("label")))
    toxic_fraction = text_labels.agg(avg("label")).first()[0]
    if not toxic_fraction:
        return _UNTAUGHT
    prior = min(toxic_fraction, 0.5) if prior is None else prior

    sampled_labels = union_all(
        text_labels.filter(col("label") == label)
        .orderBy("digest")
        .limit(max_examples)
        .withColumn("kind", lit(kind))
        for kind, label in _LABELS.items()
    )
    examples = stored(
        labelled.join(broadcast(sampled_labels), "digest")
        .select("kind", "text")
        .distinct()
    )
    unlabelled = _distinct_texts(texts)

    terms = _select_predictive_terms(examples, unlabelled, prior)
    if not terms:
        return _UNTAUGHT
    toxic = examples.filter(col("kind") == "toxic")
    score_fns = _mean_score(toxic, terms), _mean_score(unlabelled, terms)
    weights, bias = _minimize_risk(*score_fns, toxic.count(), len(terms), prior)
    return ToxicityModel(tuple(terms), tuple(weights.tolist()), bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1 (toxic at 0.5 or above) and matched ``terms``.

    Each text is scored independently and in full, so duplicate rows and null ids are preserved. Null or empty
    text gets the model's minimum score. Empty input returns an empty result. Other columns are ignored,
    regardless of their names.
    """
    weights = lit(np.array(model.weights, np.float64))
    terms = split(lit("|".join(term.strip() for term in model.terms)), r"\|")
    margin = aggregate(
        "present", lit(model.bias), lambda acc, index: acc + get(weights, index)
    )
    return documents.select(
        "doc_id", _matched_term_indices(model.terms).alias("present")
    ).select(
        "doc_id",
        (1 / (1 + exp(-margin))).alias("score"),
        array_distinct(transform("present", lambda index: get(terms, index))).alias(
            "terms"
        ),
    )


def fit_non_negative_pu(
    term_indices: pa.ListArray, is_toxic: np.ndarray, n_terms: int, prior: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Adam, minimizing the non-negative PU risk under the sigmoid loss.

    ``term_indices`` lists the terms in each example. Examples where ``is_toxic`` is false are unlabelled.
    """
    toxic, unlabelled = (
        _weighted_score(term_indices, mask / mask.sum())
        for mask in (is_toxic, ~is_toxic)
    )
    return _minimize_risk(toxic, unlabelled, is_toxic.sum(), n_terms, prior)


def _minimize_risk(
    toxic: MeanScoreFunction,
    unlabelled: MeanScoreFunction,
    examples: int,
    n_terms: int,
    prior: float,
) -> tuple[np.ndarray, float]:
    parameters = np.append(np.ones(n_terms), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, n_terms + 1))
    for step in range(1, _STEPS + 1):
        toxic_component = prior * toxic(parameters)
        clean_component = unlabelled(parameters) - toxic_component
        is_overfitting = clean_component[-1] < 0
        gradient = (
            -clean_component if is_overfitting else clean_component - toxic_component
        )[:-1]
        gradient[:-1] += _PULL_TO_START * prior / examples * (parameters[:-1] - 1)

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        parameters -= (
            _STEP_SIZE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-9)
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters[:-1], float(parameters[-1])


def _weighted_score(
    term_indices: pa.ListArray, sample_weights: np.ndarray
) -> MeanScoreFunction:
    """Build a function for these term sets' contribution to the mean score, each weighted by its fraction of texts."""
    rows = pc.list_parent_indices(term_indices).to_numpy()
    columns = term_indices.flatten().to_numpy()

    def evaluate(parameters: np.ndarray) -> np.ndarray:
        margins = (
            np.bincount(rows, parameters[columns], minlength=len(sample_weights))
            + parameters[-1]
        )
        scores = (1 + np.tanh(margins / 2)) / 2
        margin_gradients = scores * (1 - scores) * sample_weights
        term_gradients = np.bincount(
            columns, margin_gradients[rows], minlength=len(parameters) - 1
        )
        return np.append(
            term_gradients, [margin_gradients.sum(), (scores * sample_weights).sum()]
        )

    return evaluate


def _mean_score(texts: DataFrame, terms: Sequence[str]) -> MeanScoreFunction:
    """Build the mean score function for ``texts``, grouping texts with identical terms since they score the same."""
    term_sets, totals = materialize_with_metrics(
        texts.select(_matched_term_indices(terms).alias("present"))
        .groupBy("present")
        .count(),
        texts=F.sum("count"),
        entries=F.sum(size("present") + 1),
    )
    term_sets = term_sets.select(
        "present", (col("count") / totals["texts"]).alias("share")
    )
    if totals["entries"] <= _LOCAL_ENTRIES:
        table = (
            term_sets.withColumn("order", xxhash64("present"))
            .toArrow()
            .sort_by("order")
        )
        return _weighted_score(
            table["present"].combine_chunks(), table["share"].to_numpy()
        )

    def evaluate(parameters: np.ndarray) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_sums = (
                _weighted_score(batch["present"], batch["share"].to_numpy())(parameters)
                for batch in batches
            )
            yield pa.record_batch(
                {"part": [sum(batch_sums, np.zeros(len(parameters) + 1))]}
            )

        partial_sums = term_sets.mapInArrow(
            sum_partition, "part array<double>"
        ).toArrow()["part"]
        return sum(part.values.to_numpy() for part in partial_sums)

    return evaluate


def _distinct_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate on ``text``, shuffling only the texts whose hash occurs more than once."""
    hashed_df = texts.select("text", xxhash64("text").alias("hash"))
    duplicate_hashes = materialize_join_keys(
        hashed_df.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    deduplicated_df = stored(
        hashed_df.join(duplicate_hashes, "hash", "left_semi").select("text").distinct()
    )
    return (
        hashed_df.join(duplicate_hashes, "hash", "left_anti")
        .select("text")
        .union(deduplicated_df)
    )


def _extract_words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def _extract_terms(word: str) -> list[str]:
    return [f" {word[:length]}" for length in _STEM_LENGTHS if len(word) > length] + [
        f" {word} "
    ]


def _select_predictive_terms(
    examples: DataFrame, unlabelled: DataFrame, prior: float
) -> list[str]:
    """Select terms estimated to occur mostly in toxic texts given the prior, most significant first.

    Significance is tested on document frequency and, for terms in at least two toxic texts, on distinct word
    counts. This lets a language with few toxic examples still contribute stems that appear in many word forms.
    """

    def count_terms(texts: pa.Array) -> list[tuple]:
        counters = (
            Counter(chain.from_iterable(map(_extract_terms, _extract_words(text))))
            for text in texts.to_pylist()
        )
        return [(list(counter), list(counter.values())) for counter in counters]

    doc_term_counts = map_text_batches(
        lambda: count_terms, "struct<term: array<string>, words: array<int>>", "text"
    )
    counts, totals = materialize_with_metrics(
        examples.select("kind", doc_term_counts.alias("found"))
        .select("kind", inline_outer(arrays_zip("found.term", "found.words")))
        .dropna()
        .groupBy("term")
        .agg(
            *[count_if(col("kind") == kind).alias(kind) for kind in _LABELS],
            *[
                F.sum((col("kind") == kind).cast("int") * col("words")).alias(
                    f"{kind}_words"
                )
                for kind in _LABELS
            ],
        ),
        **{f"{kind}_words": zeroifnull(F.sum(f"{kind}_words")) for kind in _LABELS},
    )
    totals = (
        totals
        | dict.fromkeys(_LABELS, 0)
        | dict(examples.groupBy("kind").count().take(len(_LABELS)))
    )
    totals["unlabelled"] = unlabelled.count()

    def log_likelihood(hits: Column, total: int) -> Column:
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0.0)
            for count in (hits, total - hits)
        )

    def g_statistic(left: str, right: str) -> Column:
        unpooled = log_likelihood(col(left), totals[left]) + log_likelihood(
            col(right), totals[right]
        )
        return 2 * (
            unpooled
            - log_likelihood(col(left) + col(right), totals[left] + totals[right])
        )

    doc_significance = greatest(
        g_statistic("toxic", "unlabelled"), g_statistic("toxic", "clean")
    )
    is_mostly_toxic = (
        prior * col("toxic") / totals["toxic"]
        > 0.5 * col("unlabelled") / totals["unlabelled"]
    )

    # The examples are a subset of the unlabelled texts, so their counts are a lower bound. Prune terms that fail
    # even at that bound before counting over the full corpus.
    lower_bounds = counts.withColumn("unlabelled", col("toxic") + col("clean"))
    candidates = lower_bounds.filter(
        is_mostly_toxic & ((col("toxic") > 1) | (doc_significance >= _SIGNIFICANT))
    )
    frequencies, word_totals = materialize_with_metrics(
        _document_frequencies(unlabelled, candidates.select("term").toArrow()["term"]),
        unlabelled_words=zeroifnull(F.sum("unlabelled_words")),
    )
    totals |= word_totals

    word_significance = greatest(
        g_statistic("toxic_words", "unlabelled_words"),
        g_statistic("toxic_words", "clean_words"),
    )
    significance = greatest(doc_significance, when(col("toxic") > 1, word_significance))
    predictive_terms = counts.join(frequencies, "term").filter(
        is_mostly_toxic & (significance >= _SIGNIFICANT)
    )
    return (
        predictive_terms.orderBy(significance.desc(), "term")
        .select("term")
        .toArrow()["term"]
        .to_pylist()
    )


def _document_frequencies(texts: DataFrame, terms: pa.ChunkedArray) -> DataFrame:
    """Count the texts containing each ``term`` and the distinct matching words, summed over texts.

    The row with a null ``term`` aggregates all other terms.
    """
    vocabulary = pa.concat_arrays([pa.nulls(1, terms.type), *terms.chunks])
    bounds = np.linspace(
        0, len(vocabulary), min(_COUNT_BLOCKS, len(vocabulary)) + 1
    ).astype(int)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_to_index = {
            term: index for index, term in enumerate(vocabulary.to_pylist())
        }

        @lru_cache(1 << 17)
        def pack_term_indices(word: str) -> bytes:
            return array(
                "q", [term_to_index.get(term, 0) for term in _extract_terms(word)]
            ).tobytes()

        doc_counts, word_counts = np.zeros((2, len(vocabulary)), np.int64)
        for batch in batches:
            for text in batch["text"]:
                indices = np.frombuffer(
                    b"".join(map(pack_term_indices, _extract_words(text.as_py()))),
                    np.int64,
                )
                # Indexed += increments a duplicate index once, while np.add.at counts every occurrence.
                doc_counts[indices] += 1
                np.add.at(word_counts, indices, 1)
        doc_counts = np.split(doc_counts, bounds[1:-1])
        word_counts = np.split(word_counts, bounds[1:-1])
        yield pa.record_batch(
            {
                "block": np.arange(len(doc_counts)),
                "texts": doc_counts,
                "words": word_counts,
            }
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        block = partial_counts["block"][0].as_py()
        doc_counts, word_counts = (
            sum(part.values.to_numpy() for part in partial_counts[name])
            for name in ("texts", "words")
        )
        block_terms = vocabulary[bounds[block] : bounds[block + 1]]
        return pa.table(
            {
                "term": block_terms,
                "unlabelled": doc_counts,
                "unlabelled_words": word_counts,
            }
        )

    return (
        texts.select(make_valid_utf8("text").alias("text"))
        .mapInArrow(count_partition, "block long, texts array<long>, words array<long>")
        .groupBy("block")
        .applyInArrow(
            merge_counts, "term string, unlabelled long, unlabelled_words long"
        )
    )


def _matched_term_indices(terms: Sequence[str]) -> Column:
    """Return the sorted indices of the ``terms`` that occur in the ``text`` column."""
    if not terms:
        return F.array().cast("array<int>")

    def make_batch_matcher() -> BatchFunction:
        automaton = ahocorasick.Automaton()
        for index, term in enumerate(terms):
            automaton.add_word(term, index)
        automaton.make_automaton()

        def match_terms(text: str) -> list[int]:
            normalized = f" {' '.join(_WORD.findall(text.lower()))} "
            return sorted(
                {
                    index
                    for end, index in automaton.iter(normalized)
                    if not normalized.startswith(" ", end + 1)
                }
            )

        return lambda texts: list(map(match_terms, texts.to_pylist()))

    return map_text_batches(make_batch_matcher, "array<int>", "text")
