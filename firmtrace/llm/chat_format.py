"""Format conversations as training examples: rendered text, token ids and a loss mask.

A turn is ``<s>role[INST]text[/INST]``, and ``</s>`` ends the conversation. Roles and texts are escaped by
doubling backslashes and inserting one after the first character of each control string. This prevents turn
injection and lets ``parse_turns`` recover every text exactly.

Each conversation is tokenized once, as the model will see it. The mask is built by intersecting turn spans
with token offsets, which avoids the misalignment caused by tokenizing turns separately.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from firmtrace.llm.batches import BatchFunction, map_text_batches
from firmtrace.llm.corpus import null_to_empty
from firmtrace.llm.vocabulary import OffsetEncoder, Tokens, Vocabulary
from firmtrace.operators.timeline import SUM, Timeline, earlier, lead_scan

TURN, OPEN, CLOSE, END = CONTROLS = ("<s>", "[INST]", "[/INST]", "</s>")

_NEEDS_ESCAPE = "|".join(
    [
        r"\\",
        *[
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in CONTROLS
        ],
    ]
)
_TURN = re.compile("(.*?)".join(map(re.escape, (TURN, OPEN, CLOSE))), re.DOTALL)


def escape(text: Column | str) -> Column:
    return regexp_replace(text, _NEEDS_ESCAPE, r"$0\\")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs."""
    return [
        (unescape(role), unescape(text)) for role, text in _TURN.findall(formatted_text)
    ]


def format_chats(
    turns: DataFrame,
    vocabulary: Vocabulary,
    loss_roles: Sequence[str] = ("assistant",),
    learn_to_stop: bool = False,
    part_chars: int = 1 << 21,
) -> DataFrame:
    """Format conversations as rows of ``conv_id``, ``part``, ``is_last``, ``text``, ``token_ids`` and ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The loss mask covers the texts of ``loss_roles``
    and, with ``learn_to_stop``, their closing tokens. A conversation longer than ``part_chars`` characters
    is too large for one row and is split at turn boundaries. Concatenating its rows in ``part`` order gives
    exactly the unsplit result.

    Turns are ordered by ``turn`` (nulls last), then by role, text length and text hash. Duplicate rows are kept
    as separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Empty input produces empty output. Other columns are ignored, regardless of name.
    """
    keyed_turns = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    ).withColumns(
        {
            "unnumbered": isnull("turn"),
            "length": length("text"),
            "hash": xxhash64("text"),
        }
    )
    timeline = Timeline(
        keyed_turns, "conv_id", ["unnumbered", "turn", "role", "length", "hash"]
    )

    escaped_turns = keyed_turns.withColumns(
        {"head": concat(lit(TURN), escape("role"), lit(OPEN)), "text": escape("text")}
    )
    rendered = concat("head", "text", lit(CLOSE))
    turns_with_offsets = timeline.scan(
        escaped_turns,
        offset=earlier(SUM, length(rendered)),
        goes_on=lead_scan("unnumbered"),
    )
    offset = coalesce("offset", lit(0))
    loss_start = offset + length("head")
    loss_end = loss_start + length("text") + (len(CLOSE) if learn_to_stop else 0)
    is_loss_role = col("role").isin(list(loss_roles))

    parts = turns_with_offsets.groupBy(
        "conv_id", floor(offset / part_chars).alias("part")
    ).agg(
        bool_or(isnull("goes_on")).alias("is_last"),
        F.min(offset).alias("origin"),
        sort_array(collect_list(struct(offset, rendered.alias("turn"))))["turn"].alias(
            "turns"
        ),
        sort_array(collect_list(when(is_loss_role, array(loss_start, loss_end)))).alias(
            "spans"
        ),
    )
    parts = parts.withColumn("text", concat_ws("", "turns", when(col("is_last"), END)))

    def make_batch_encoder() -> BatchFunction:
        encoder = OffsetEncoder(vocabulary, CONTROLS)

        def encode(
            text: str, spans: list[list[int]], part_offset: int
        ) -> tuple[np.ndarray, np.ndarray]:
            tokens = encoder.encode(text)
            return tokens.ids.astype(np.int32), _build_loss_mask(
                tokens, np.array(spans, np.int64).reshape(-1, 2) - part_offset
            )

        return lambda *columns: list(map(encode, *map(pa.Array.to_pylist, columns)))

    encoded = map_text_batches(
        make_batch_encoder,
        "struct<token_ids: array<int>, loss_mask: array<boolean>>",
        "text",
        "spans",
        "origin",
    )
    return parts.withColumn("encoded", encoded).select(
        "conv_id", "part", "is_last", "text", "encoded.*"
    )


def _build_loss_mask(tokens: Tokens, spans: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap any of the ``spans``."""
    mask = np.zeros(len(tokens.ids), bool)
    start_indices = np.searchsorted(tokens.ends, spans[:, 0], side="right")
    stop_indices = np.searchsorted(tokens.starts, spans[:, 1], side="left")
    for start, stop in zip(start_indices, stop_indices):
        mask[start:stop] = True
    return mask
