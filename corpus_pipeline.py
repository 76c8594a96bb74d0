"""Build a training mix from raw documents: language filter, exact and near dedup, decontamination, mixing.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All but the last only filter rows and preserve the input schema. Texts are never truncated, and empty input
produces empty output. See the operators' docstrings for tie-breaking and id edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmtrace.llm.corpus import read_corpus
from firmtrace.llm.decontamination import drop_contaminated
from firmtrace.llm.exact_dedup import drop_exact_duplicates
from firmtrace.llm.jaccard_join import JaccardJoin
from firmtrace.llm.language_id import drop_unidentified, fit_language_profiles
from firmtrace.llm.queries import TRAINING_MIX
from firmtrace.scratch import new_scratch_location, workspace


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters or match no labelled language. A null ``lang`` is allowed."""
    return drop_unidentified(docs, fit_language_profiles(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text (null as empty), keeping one row with the lowest id. Rows with a null id are kept."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id rows of each near-duplicate cluster. Rows with no words or a null id are kept."""
    return JaccardJoin().drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a passage with the benchmark, regardless of id. Rows with no words are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the source weights, numbering copies in ``epoch``. Null counts as its own source."""
    return TRAINING_MIX.apply(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared scratch directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        location = new_scratch_location(spark, name)
        with workspace(spark):
            stage(spark, docs, sf_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
