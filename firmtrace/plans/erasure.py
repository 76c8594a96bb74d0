"""Erasure job: redact entities that the register has removed for legal reasons.

A store retains superseded data, so erasing in place would leave copies behind. The redacted tables are
written to a new store instead, which then replaces the old one.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, lit, when

from firmtrace.concurrency import run_concurrently
from firmtrace.functions.times import timestamp_literal
from firmtrace.operators.keyed import union_all
from firmtrace.operators.responses import (
    find_tombstoned_entities,
    with_resolved_entity_id,
)
from firmtrace.scratch import materialize
from firmtrace.sources.schemas import (
    ATTRIBUTES,
    HISTORY,
    INPUT_SCHEMAS,
    STAGING,
    TRACKED_ATTRIBUTES,
    TableSpec,
)
from firmtrace.sources.store import Store

RESPONSES = TableSpec(
    "responses", INPUT_SCHEMAS["entity_responses"], key=("response_id",)
)


def erase_removed_entities(
    target: Store,
    staging: DataFrame,
    history: DataFrame,
    responses: DataFrame,
    erased_at: datetime,
) -> DataFrame:
    """Write the three tables to ``target`` with removed entities redacted; return an audit row per erased entity.

    An erased entity's staging row becomes a tombstone, its current version is closed at ``erased_at``, and
    its tracked history columns and response bodies are set to null. No rows are added or dropped.
    """
    written_tables = [
        spec.name
        for spec in (STAGING, HISTORY, RESPONSES)
        if not target.table(spec).is_untouched()
    ]
    if written_tables:
        raise FileExistsError(
            f"erasure needs a new store, but {target.location} has written {', '.join(written_tables)}"
        )

    erased_entities = materialize(find_tombstoned_entities(responses))
    response_entities = with_resolved_entity_id(responses.dropna(subset="body")).select(
        "response_id", "entity_id"
    )
    responses_to_redact = materialize(
        response_entities.join(erased_entities, "entity_id")
    )
    staging_rows = staging.join(erased_entities, "entity_id", "left")
    versions = history.join(erased_entities, "entity_id", "left")

    is_erased = isnotnull("gone_at")
    should_close = is_erased & col("is_current")
    staging_updates = _nullify_columns([*ATTRIBUTES, "deleted_on"], is_erased) | {
        "is_deleted": is_erased | col("is_deleted")
    }
    history_updates = _nullify_columns(TRACKED_ATTRIBUTES, is_erased) | {
        "valid_to": when(should_close, timestamp_literal(erased_at)).otherwise(
            col("valid_to")
        ),
        "is_current": col("is_current") & ~is_erased,
    }
    redacted_responses = responses.join(
        responses_to_redact, "response_id", "left"
    ).withColumns(_nullify_columns(["body"], is_erased))
    run_concurrently(
        target.spark,
        lambda: target.staging.replace(staging_rows.withColumns(staging_updates)),
        lambda: target.history.replace(versions.withColumns(history_updates)),
        lambda: target.table(RESPONSES).replace(redacted_responses),
    )

    def build_audit_rows(df: DataFrame, kind: Column | str) -> DataFrame:
        return df.filter(is_erased).select(
            "entity_id", "gone_at", lit(kind).alias("kind")
        )

    audit_rows = [
        build_audit_rows(erased_entities, "entity"),
        build_audit_rows(staging_rows, "row"),
        build_audit_rows(versions, when(should_close, "closed").otherwise("version")),
        build_audit_rows(responses_to_redact, "body"),
    ]
    kind = col("kind")
    return (
        union_all(audit_rows)
        .groupBy("entity_id", "gone_at")
        .agg(
            bool_or(kind == "row").alias("staged"),
            count_if(kind.isin("version", "closed")).alias("versions"),
            count_if(kind == "closed").alias("closed_versions"),
            count_if(kind == "body").alias("bodies"),
        )
    )


def _nullify_columns(columns: Iterable[str], condition: Column) -> dict[str, Column]:
    return {column: when(~condition, col(column)) for column in columns}
