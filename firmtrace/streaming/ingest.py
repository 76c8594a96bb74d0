"""Streaming incremental ingest: each change feed micro-batch updates the staging, history and cursor tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from firmtrace.concurrency import run_concurrently
from firmtrace.functions.times import timestamp_literal
from firmtrace.operators.feed import pending_deliveries
from firmtrace.operators.keyed import keep_last
from firmtrace.operators.lookups import LookupResults, look_up_with_fallback
from firmtrace.operators.responses import FAIL, RESPONSE_ORDER, staging_rows
from firmtrace.plans.ingest import (
    QUARANTINED_KEYS,
    commit_cursors,
    build_quarantine_rows,
)
from firmtrace.plans.versioning import HistoryUpdate, update_history
from firmtrace.scratch import counted
from firmtrace.sources.schemas import (
    BIGINT,
    CURSORS,
    STRING,
    TIMESTAMP,
    TableSpec,
    layout,
)
from firmtrace.sources.store import Store
from firmtrace.streaming.job import StreamJob, filter_stale_rows

log = logging.getLogger(__name__)

START_CURSORS = TableSpec("start_cursors", CURSORS.schema, key=CURSORS.key)
LOADED_RESPONSES = TableSpec(
    "loaded_responses",
    layout(entity_id=STRING, fetched_at=TIMESTAMP, response_id=BIGINT),
    key=("entity_id",),
)


class IngestStream(StreamJob):
    """Ingests all sources continuously. Keys without a usable response are quarantined and do not block the job.

    Files may arrive out of id order, so the Spark checkpoint determines what is new, and rows are filtered
    only against a snapshot of the cursors taken when the job was first initialized. ``responses`` is called
    for each batch and returns the lookup responses available at that point. ``clock`` provides the
    timestamps for versions and cursors.
    """

    name = "ingest"
    inputs = ("change_feed",)

    def __init__(
        self,
        store: Store,
        responses: Callable[[], DataFrame],
        start: datetime,
        clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
    ):
        super().__init__(store)
        self.responses = responses
        self.bootstrap_from = start
        self.clock = clock
        if not store.table(START_CURSORS).exists():
            # Sync history with the full staging table once, so each batch only has to compare its own rows.
            update_history(store.history, store.staging.read(), clock())
            store.table(START_CURSORS).replace(store.cursors.read())

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return pending_deliveries(
            feed_df, self.store.table(START_CURSORS).read(), self.bootstrap_from
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keys_df, key_count = counted(
            batch_df.groupBy("source", "entity_id").agg(
                F.max("change_id").alias("last_id")
            )
        )
        if not key_count:
            return
        now = self.clock()
        lookups = look_up_with_fallback(
            keys_df.select("entity_id").distinct(), key_count, self.responses()
        )
        run_concurrently(
            self.store.spark,
            lambda: self._load(lookups, now),
            lambda: self._quarantine(lookups, now),
        )
        self._advance_cursors(keys_df, now)
        log.info(
            "batch %d: %d keys, %d without a usable response",
            batch_id,
            lookups.keys,
            lookups.failed,
        )

    def result(self) -> DataFrame:
        """Return the staging table with a ``has_current`` flag for entities with a current version in history."""
        current_df = (
            self.store.history.read()
            .filter("is_current")
            .select("entity_id")
            .distinct()
        )
        flagged_df = self.store.staging.read().join(
            current_df.withColumn("has_current", lit(True)), "entity_id", "left"
        )
        return flagged_df.fillna({"has_current": False})

    def _load(self, lookups: LookupResults, now: datetime) -> None:
        """Write each entity's latest response to staging and history, unless an earlier batch loaded a newer one."""
        loaded_table = self.store.table(LOADED_RESPONSES)
        latest_df = keep_last(staging_rows(lookups.rows), ["entity_id"], RESPONSE_ORDER)
        updates_df, row_count = counted(
            filter_stale_rows(loaded_table, latest_df, lookups.loaded, RESPONSE_ORDER)
        )
        if row_count:
            history_update, _, _ = run_concurrently(
                self.store.spark,
                lambda: HistoryUpdate(self.store.history, updates_df, now, row_count),
                lambda: self.store.staging.upsert(updates_df),
                lambda: loaded_table.upsert(updates_df),
            )
            history_update.commit()

    def _quarantine(self, lookups: LookupResults, now: datetime) -> None:
        """Quarantine the batch's failed keys and release those that now have a usable response."""
        table = self.store.table(QUARANTINED_KEYS)
        released_df = table.read().join(
            lookups.rows.filter(col("route") != FAIL), "request_id", "left_semi"
        )
        if lookups.failed or not released_df.isEmpty():
            table.upsert(build_quarantine_rows(lookups, now), removed=released_df)

    def _advance_cursors(self, keys_df: DataFrame, now: datetime) -> None:
        max_ids_df = keys_df.groupBy("source").agg(F.max("last_id").alias("newest_id"))
        updated_cursors_df = max_ids_df.join(
            self.store.cursors.read(), "source", "left"
        ).withColumns(
            {
                "last_id": greatest("newest_id", "last_id"),
                "committed_at": timestamp_literal(now),
            }
        )
        commit_cursors(self.store, updated_cursors_df)
