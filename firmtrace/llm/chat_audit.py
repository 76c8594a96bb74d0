"""Round-trip audit of formatted conversations, to verify that turns are unchanged and the loss mask is correct."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmtrace.llm.chat_format import CONTROLS, parse_turns, unescape
from firmtrace.llm.vocabulary import OffsetEncoder, Vocabulary

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def audit_chats(formatted_chats: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute counts and digests for each ``conv_id`` in the output of ``format_chats``.

    ``n_turns`` and ``turns_sha256`` cover the turns parsed from the text, with each role and text followed by
    a newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text of the tokens selected by the loss mask.
    ``formatted_chars`` is the length of the text. Digests must be computed sequentially, so the parts of an
    oversized conversation are streamed through a single task, one at a time.
    """
    schema = StructType(
        [formatted_chats.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = OffsetEncoder(vocabulary, CONTROLS)
        parts = (part for batch in batches for part in batch.to_struct_array())
        conversations = groupby(parts, lambda part: part["conv_id"].as_py())
        digests = (
            {"conv_id": conv_id} | _compute_digests(conv_parts, encoder)
            for conv_id, conv_parts in conversations
        )
        for digest_batch in batched(digests, 1_000):
            yield pa.RecordBatch.from_pylist(digest_batch, arrow_schema)

    is_single_part = (col("part") == 0) & col("is_last")
    multipart_chats = (
        formatted_chats.where(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted_chats.where(is_single_part)
        .mapInArrow(audit_partition, schema)
        .unionByName(multipart_chats.mapInArrow(audit_partition, schema))
    )


def _compute_digests(parts: Iterable[pa.StructScalar], encoder: OffsetEncoder) -> dict:
    turns_digest, loss_digest = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_text = part["text"].as_py()
        formatted_chars += len(formatted_text)
        for role, text in parse_turns(formatted_text):
            n_turns += 1
            turns_digest.update(f"{role}\n{text}\n".encode())
        loss_text = unescape(
            encoder.decode(
                part["token_ids"].values.filter(part["loss_mask"].values).to_pylist()
            )
        )
        loss_chars += len(loss_text)
        loss_digest.update(loss_text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_digest.hexdigest(),
        "formatted_chars": formatted_chars,
    }
