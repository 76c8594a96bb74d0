"""Shared helpers for the corpus operators: input tables, text expressions and row filters."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, translate

from firmtrace.llm.shuffles import materialize_join_keys
from firmtrace.sources.tables import table_location


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_location(data_dir, name))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that results do not depend on the locale or Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def exclude_doc_ids(documents: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded_docs`` on ``doc_id``. Rows with a null id are kept."""
    excluded_ids = materialize_join_keys(excluded_docs.select("doc_id"))
    return documents.join(
        excluded_ids, documents["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
