import random
from dataclasses import replace

import pytest

from firmtrace.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens,
    fields,
    split_paragraphs,
)
from firmtrace.llm.vocabulary import OffsetEncoder
from tests.llm.support import documents
from tests.support import make_df, collect_sorted

GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def test_offsets_are_character_based_when_tokens_split_multibyte_characters(vocabulary):
    text = "the 𝔘 end"
    tokens = OffsetEncoder(vocabulary).encode(text)
    token_texts = [text[start:end] for start, end in zip(tokens.starts, tokens.ends)]
    assert (token_texts[0], token_texts[-1]) == ("the", " end")
    assert len(token_texts) > 3
    assert {token_text.strip() for token_text in token_texts[1:-1]} <= {"", "𝔘"}


def test_long_whitespace_tokenization_matches_gpt2_pattern(vocabulary):
    encoder = OffsetEncoder(vocabulary)
    reference_encoder = OffsetEncoder(replace(vocabulary, pattern=GPT2_PATTERN))
    for length in (1, 2, 255, 256, 257, 258, 259, 513, 514):
        for text in (
            "a" + "\n" * length,
            "a" + "\n" * length + " b",
            " " * length + "b",
        ):
            assert (
                encoder.encode(text).ids.tolist()
                == reference_encoder.encode(text).ids.tolist()
            )
    assert encoder.encode(" " * 2_000_000 + "x").ends[-1] == 2_000_001


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_assigns_tokens_to_fields_by_attribution_rule(spark, vocabulary, rule):
    rng = random.Random(2)
    encoder = OffsetEncoder(vocabulary)
    text = "international understanding größer 😀 information"
    split_points = [sorted(rng.choices(range(len(text) + 1), k=2)) for _ in range(80)]
    rows = [
        (doc_id, text[:lo] or None, text[lo:hi], text[hi:])
        for doc_id, (lo, hi) in enumerate(split_points)
    ]

    expected, tokens = [], encoder.encode(text)
    for doc_id, (lo, hi) in enumerate(split_points):
        field_ids_by_token = [
            [1 + (i >= lo) + (i >= hi) for i in range(*span)]
            for span in zip(tokens.starts, tokens.ends)
        ]
        assigned_fields = [
            {"first": ids[0], "last": ids[-1], "largest": max(ids, key=ids.count)}[rule]
            for ids in field_ids_by_token
        ]
        crossing = [
            field
            for field, ids in zip(assigned_fields, field_ids_by_token)
            if ids[0] != ids[-1]
        ]
        expected += [
            (
                doc_id,
                field,
                assigned_fields.count(field),
                crossing.count(field),
                len(assigned_fields),
            )
            for field in (1, 2, 3)
        ]

    docs_df = make_df(spark, "doc_id long, a string, b string, c string", rows)
    counts_df = count_tokens(
        docs_df, fields(["a", "b", "c"], separator=""), vocabulary, rule
    )
    assert any(row[3] for row in expected)
    assert (
        collect_sorted(
            counts_df, "doc_id", "section_no", "n_tokens", "n_crossing", "doc_tokens"
        )
        == expected
    )


def test_handles_edge_case_rows(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "the\nend"),
        (3, "the"),
        (3, "the"),
        (4, " the" * 500_000),
    ]
    counts_df = count_tokens(documents(spark, rows), split_paragraphs(), vocabulary)
    assert collect_sorted(counts_df, "doc_id", "start", "end", "n_tokens") == [
        (None, 0, 4, 2),
        (None, 4, 7, 1),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 0, 3, 1),
        (3, 0, 3, 1),
        (4, 0, 2_000_000, 500_000),
    ]
    assert count_tokens(documents(spark, []), split_paragraphs(), vocabulary).isEmpty()
