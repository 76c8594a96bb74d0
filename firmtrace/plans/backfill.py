"""Backfill job: rebuild in one batch the tables that hourly runs over a long feed range would produce."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from firmtrace.concurrency import run_concurrently
from firmtrace.operators import scd2
from firmtrace.operators.feed import hourly_cursors, is_pending, with_hourly_run
from firmtrace.operators.keyed import keep_last
from firmtrace.operators.responses import FAIL, yields_staging_row, parse_responses
from firmtrace.operators.temporal import AsOfStrategy, TimeSeries, asof_join
from firmtrace.plans.ingest import commit_cursors
from firmtrace.plans.versioning import replace_history
from firmtrace.scratch import materialize
from firmtrace.sources.store import Store


def backfill(
    store: Store, feed: DataFrame, responses: DataFrame, source: str, start: datetime
) -> DataFrame:
    """Overwrite staging and history by replaying hourly runs from ``start``, and return the history.

    Each run is timestamped at the end of its hour. It reads that hour's notices above the cursor and each
    entity's latest valid response fetched before the run timestamp. The cursor is committed last, so the
    incremental job can resume from it.
    """
    deliveries = feed.filter((col("source") == source) & is_pending(None, start))

    def compute_keys_per_run() -> DataFrame:
        consumed = with_hourly_run(deliveries, hourly_cursors(deliveries)).filter(
            "taken"
        )
        return materialize(
            consumed.groupBy("entity_id", "run_at").agg(
                F.max("change_id").alias("change_id")
            )
        )

    keys, valid_responses = run_concurrently(
        store.spark,
        compute_keys_per_run,
        lambda: materialize(parse_responses(responses).filter(col("route") != FAIL)),
    )
    loads = materialize(_build_loads_per_run(keys, valid_responses))
    staging_rows = keep_last(loads, ["entity_id"], ["batch_ts"]).withColumn(
        "fetched_at", col("batch_ts")
    )
    history, _ = run_concurrently(
        store.spark,
        lambda: replace_history(store.history, scd2.replay(loads)),
        lambda: store.staging.replace(staging_rows),
    )
    cursor = keys.agg(
        F.max("run_at").alias("committed_at"), F.max("change_id").alias("last_id")
    )
    commit_cursors(store, cursor.withColumn("source", lit(source)))
    return history


def _build_loads_per_run(keys: DataFrame, valid_responses: DataFrame) -> DataFrame:
    """Return one staging row per entity and run, with the run timestamp as ``batch_ts``."""
    lookups = asof_join(
        TimeSeries(keys, "entity_id", "run_at", "change_id"),
        TimeSeries(valid_responses, "request_id", "fetched_at", "response_id"),
        AsOfStrategy.BEFORE,
        "response",
    )
    staging_rows = lookups.select(col("run_at").alias("batch_ts"), "response.*").filter(
        yields_staging_row()
    )
    return keep_last(staging_rows, ["entity_id", "batch_ts"], ["request_id"])
