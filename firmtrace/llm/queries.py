"""Predefined corpus reports. Each takes a SparkSession and a directory of input tables, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from firmtrace.llm.corpus import in_fold, read_corpus
from firmtrace.llm.decontamination import find_contamination
from firmtrace.llm.exact_dedup import find_exact_duplicates
from firmtrace.llm.html_extraction import extract_main_text
from firmtrace.llm.jaccard_join import JaccardJoin
from firmtrace.llm.language_id import identify_languages, fit_language_profiles
from firmtrace.llm.mixing import MixtureSpec
from firmtrace.llm.secret_scan import (
    CREDENTIAL,
    SECRET_FORMATS,
    find_common_words,
    scan_secrets,
)
from firmtrace.llm.token_counts import count_tokens, split_paragraphs
from firmtrace.llm.toxicity import fit_toxicity_model, score_toxicity
from firmtrace.llm.vocabulary import Vocabulary

TRAINING_MIX = MixtureSpec(weights=(3, 1, 2), volume=1.5, max_epochs=2)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of the fixed-format spans, and all spans.

    Fixed-format spans cover the full match, so an assignment runs from its key to the end of its value.
    """
    documents = read_corpus(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_sortable_span(span: Column) -> Column:
        rank = array_position(lit([*SECRET_FORMATS, CREDENTIAL]), span["kind"])
        fields = {
            "start": span["match_start"],
            "rank": rank,
            "end": span["end"],
            "kind": span["kind"],
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def format_spans(spans: Column | str) -> Column:
        sorted_spans = sort_array(transform(spans, to_sortable_span))
        return concat_ws(
            ",",
            transform(
                sorted_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return scan_secrets(documents, find_common_words(documents)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_FORMATS
        ],
        sha2(format_spans(filter_spans(*SECRET_FORMATS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        size(filter_spans(CREDENTIAL)).cast("long").alias("n_credential"),
        array_max("spans.guess_bits").alias("max_guess_bits"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication on whitespace-normalized text."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return JaccardJoin().classes(read_corpus(spark, data_dir))


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and attribute them to its paragraphs."""
    return count_tokens(
        read_corpus(spark, data_dir), split_paragraphs(), Vocabulary.load()
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_corpus(spark, data_dir)
    held_out = in_fold(2, folds=4)
    predictions = identify_languages(
        documents, fit_language_profiles(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return TRAINING_MIX.plan(read_corpus(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which items they match."""
    overlaps = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(concat_ws(",", item_ids), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the documents from training."""
    documents = read_corpus(spark, data_dir)
    held_out = in_fold(0, folds=5)
    model = fit_toxicity_model(
        documents.filter(~held_out),
        read_corpus(spark, data_dir, "labels").filter(~held_out),
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with site boilerplate removed."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))
