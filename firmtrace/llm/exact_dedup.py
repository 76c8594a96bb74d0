"""Exact duplicates, by content hash and a comparison of bytes, in built-in functions only.

Documents are grouped by a 128-bit hash, so the first shuffles carry no text. Only members of groups are
then compared with their group's first document. Every join on a group is salted, because one text may be
a large part of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    md5,
    nullif,
    regexp_replace,
    sha2,
    unhex,
)

from firmtrace.llm.corpus import select_id_and_text, exclude_doc_ids
from firmtrace.llm.shuffles import materialize_join_keys, salted_join, stored
from firmtrace.operators.keyed import keep_first

# Every run of ASCII white space but a lone space, which needs no replacing.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalize_whitespace(text: Column | str) -> Column:
    """``text`` with each run of ASCII white space as one space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def md5_bytes(text: Column) -> Column:
    return unhex(md5(text))


def find_exact_duplicates(
    documents: DataFrame, content_hash: Callable[[Column], Column] = md5_bytes
) -> DataFrame:
    """Per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if their ``normalized`` bytes are, whatever ``content_hash`` says, and of equal texts
    the smallest id is kept. The digest is that of the normalized text.

    Texts are compared whole, and a null text equals an empty one. Rows that share an id are one document, with
    the text of least digest. Rows without an id are left out. An empty table gives an empty result. Other
    columns are ignored, whatever they are called.
    """
    texts = select_id_and_text(documents).dropna(subset="doc_id")
    digests = texts.withColumn("text", normalize_whitespace("text")).select(
        "doc_id",
        content_hash(col("text")).alias("hash"),
        sha2("text", 256).alias("text_sha256"),
    )
    digests = stored(keep_first(digests, ["doc_id"], ["text_sha256"]))

    copies = stored(
        _resolve_hash_collisions(_find_duplicate_candidates(texts, digests))
    )
    sizes = copies.groupBy("keep_id").agg(count("*").alias("group_size"))
    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(
        salted_join(copies, sizes, "keep_id", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that ``find_copies`` keeps, and rows without an id. A repeated row stays once."""
    originals = exclude_doc_ids(
        documents, find_exact_duplicates(documents).filter(~col("kept"))
    )
    ids_are_unique = (
        documents.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()
    )
    return originals if ids_are_unique else originals.dropDuplicates(["doc_id", "text"])


def _find_duplicate_candidates(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """The documents whose hash is not theirs alone, with their normalized ``text`` and the group's ``first_id``."""
    groups = digests.groupBy("hash").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("members")
    )
    members = salted_join(digests, groups.filter(col("members") > 1), "hash", "doc_id")
    with_texts = texts.join(
        materialize_join_keys(members.select("doc_id", "first_id")), "doc_id"
    )
    return stored(
        keep_first(
            with_texts.withColumn("text", normalize_whitespace("text")),
            ["doc_id"],
            [sha2("text", 256)],
        )
    )


def _resolve_hash_collisions(members: DataFrame) -> DataFrame:
    """Each member's ``keep_id``. Those that only collide with their group's first text are grouped by text."""
    firsts = members.filter(col("doc_id") == col("first_id")).select(
        "first_id", col("text").alias("first_text")
    )
    compared = stored(
        salted_join(members, firsts, "first_id", "doc_id").select(
            "doc_id", "first_id", nullif("text", "first_text").alias("other_text")
        )
    )
    equal = compared.filter(isnull("other_text")).select(
        "doc_id", col("first_id").alias("keep_id")
    )
    collided = compared.dropna(subset="other_text")
    keepers = collided.groupBy("other_text").agg(F.min("doc_id").alias("keep_id"))
    return equal.unionByName(
        salted_join(collided, keepers, "other_text", "doc_id").select(*equal.columns)
    )
