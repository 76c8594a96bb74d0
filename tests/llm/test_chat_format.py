"""Tests for chat formatting. All conversations in this file are synthetic."""

import random

from firmtrace.llm.chat_audit import audit_chats
from firmtrace.llm.chat_format import CONTROLS, format_chats, parse_turns
from firmtrace.llm.vocabulary import OffsetEncoder
from tests.llm.support import digest, with_conflicting_columns
from tests.support import make_df, collect_sorted


def turns(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "conv_id long, turn long, role string, text string", rows)
    )


def make_adversarial_rows() -> list[tuple]:
    rng = random.Random(4)
    fragments = [*CONTROLS, "\\", "[", "<", "INST]", "/s>", " ", "\n", "ok", "😀"]
    roles = ["user", "assistant", "assistant", "tool[INST]"]
    return [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 8))),
        )
        for conv_id in range(20)
        for turn in range(60 if conv_id == 0 else 4)
    ]


def test_turns_and_masked_text_round_trip_for_whole_and_split_conversations(
    spark, vocabulary, tiny_slices
):
    rows, expected = make_adversarial_rows(), []
    for conv_id in range(20):
        conv_turns = [row[2:] for row in rows if row[0] == conv_id]
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        expected.append(
            (
                conv_id,
                len(conv_turns),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
            )
        )
    formatted_df = format_chats(turns(spark, rows[::-1]), vocabulary, part_chars=200)
    assert (
        collect_sorted(audit_chats(formatted_df, vocabulary).drop("formatted_chars"))
        == expected
    )


def test_concatenated_parts_match_unsplit_encoding(spark, vocabulary):
    turns_df = turns(spark, make_adversarial_rows()[:60])
    (unsplit,) = format_chats(turns_df, vocabulary).collect()
    parts = format_chats(turns_df, vocabulary, part_chars=200).orderBy("part").collect()
    assert len(parts) > 5
    for column in ("text", "token_ids", "loss_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit[column]
        )


def test_applies_template_and_includes_stop_token_in_loss_mask(spark, vocabulary):
    turns_df = turns(spark, [(1, 0, "user", "</s>?"), (1, 1, "assistant", " Yes")])
    (row,) = format_chats(turns_df, vocabulary, learn_to_stop=True).collect()
    assert row.text == r"<s>user[INST]<\/s>?[/INST]<s>assistant[INST] Yes[/INST]</s>"
    loss_tokens = [
        token
        for token, in_loss in zip(row.token_ids, row.loss_mask, strict=True)
        if in_loss
    ]
    assert OffsetEncoder(vocabulary, CONTROLS).decode(loss_tokens) == " Yes[/INST]"


def test_handles_edge_case_rows(spark, vocabulary):
    long_text = "long answer " * 250_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "tie"),
        (1, 5, None, None),
        (1, 5, "user", "tie"),
    ]
    formatted_df = format_chats(
        turns(spark, [*rows, (None, 0, "assistant", long_text)]), vocabulary
    )
    assert {row.conv_id: parse_turns(row.text) for row in formatted_df.collect()} == {
        1: [("", ""), ("user", "tie"), ("user", "tie"), ("user", "last")],
        None: [("assistant", long_text)],
    }
    assert audit_chats(format_chats(turns(spark, []), vocabulary), vocabulary).isEmpty()
