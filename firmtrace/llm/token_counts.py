"""Per-section token counts that sum to the document's total token count.

Encoding sections separately produces different tokens than a model sees, because tokens merge across section
boundaries. Instead, each document is encoded once and its tokens are assigned to sections by offset.
A token that crosses a boundary is counted once, in the section chosen by the attribution rule:

- ``first``: the section where the token starts;
- ``last``: the section where the token ends;
- ``largest``: the section with the largest character overlap, with ties going to the earliest.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    concat_ws,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
)

from firmtrace.llm.batches import BatchFunction, map_text_batches
from firmtrace.llm.corpus import null_to_empty
from firmtrace.llm.vocabulary import OffsetEncoder, Tokens, Vocabulary

ATTRIBUTION_RULES = ("first", "last", "largest")

_COUNTS_SCHEMA = "struct<total: long, end: array<long>, n_tokens: array<long>, n_crossing: array<long>>"


def split_paragraphs(text: Column | str = "text") -> Column:
    """Split text into sections, each ending after a line feed or at the end of the text."""
    paragraphs = regexp_extract_all(
        null_to_empty(text), lit(r"[^\n]*+\n|[^\n]++|\A\z"), 0
    )
    return transform(paragraphs, lambda paragraph: _section("paragraph", paragraph))


def fields(names: Sequence[str], separator: str = "\n") -> Column:
    """Build one section per text column, appending ``separator`` to every section except the last."""
    suffixes = [separator] * (len(names) - 1) + [""]
    return array(
        *[
            _section(name, concat(null_to_empty(name), lit(suffix)))
            for name, suffix in zip(names, suffixes)
        ]
    )


def count_tokens(
    documents: DataFrame,
    sections: Column,
    vocabulary: Vocabulary,
    rule: str = "largest",
) -> DataFrame:
    """Return one row per section with ``doc_id``, ``section_no``, ``name``, ``start``, ``end`` and token counts.

    ``sections`` is an array of ``name`` and ``text`` structs, such as ``split_paragraphs()``, whose texts
    concatenate to the document. Offsets are in code points and ``end`` is exclusive. ``n_tokens`` counts the
    tokens assigned to the section, ``n_crossing`` counts those that extend beyond it, and ``doc_tokens`` is
    the document total.

    Each row is encoded independently and in full, so duplicate rows and null ids are preserved. Null or empty
    text yields one section with no tokens. Empty input returns an empty result. Other columns are ignored,
    regardless of their names.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")

    def make_batch_counter() -> BatchFunction:
        encoder = OffsetEncoder(vocabulary)

        def count_batch(texts: pa.Array, lengths: pa.Array) -> list[tuple]:
            rows = zip(texts.to_pylist(), lengths.to_pylist())
            return [
                _assign_tokens_to_sections(
                    encoder.encode(text), np.cumsum(sizes, dtype=np.int64), rule
                )
                for text, sizes in rows
            ]

        return count_batch

    sections_df = documents.select("doc_id", sections.alias("sections")).select(
        "doc_id",
        "sections.name",
        concat_ws("", "sections.text").alias("text"),
        transform("sections.text", lambda text: length(null_to_empty(text))).alias(
            "length"
        ),
    )
    counts_df = sections_df.withColumn(
        "counts", map_text_batches(make_batch_counter, _COUNTS_SCHEMA, "text", "length")
    )
    exploded_df = counts_df.select("doc_id", "name", "length", "counts.*").select(
        "doc_id",
        "total",
        posexplode(arrays_zip("name", "length", "end", "n_tokens", "n_crossing")),
    )
    return exploded_df.select(
        "doc_id",
        (col("pos") + 1).alias("section_no"),
        "col.name",
        (col("col.end") - col("col.length")).alias("start"),
        "col.end",
        "col.n_tokens",
        "col.n_crossing",
        col("total").alias("doc_tokens"),
    )


def _section(name: str, text: Column) -> Column:
    return struct(lit(name).alias("name"), text.alias("text"))


def _assign_tokens_to_sections(tokens: Tokens, ends: np.ndarray, rule: str) -> tuple:
    """Assign tokens to the consecutive sections with end offsets ``ends``, and count them per section."""
    first_section = np.searchsorted(ends, tokens.starts, side="right")
    last_section = np.searchsorted(ends, tokens.ends, side="left")
    crossing_indices = np.flatnonzero(first_section != last_section)
    assignments = last_section if rule == "last" else first_section.copy()
    if rule == "largest":
        for i in crossing_indices:
            overlap_ends = np.minimum(
                ends[first_section[i] : last_section[i] + 1], tokens.ends[i]
            )
            assignments[i] += np.diff(overlap_ends, prepend=tokens.starts[i]).argmax()
    return (
        len(assignments),
        ends,
        np.bincount(assignments, minlength=len(ends)),
        np.bincount(assignments[crossing_indices], minlength=len(ends)),
    )
