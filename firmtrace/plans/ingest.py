"""Incremental job: load a source's change feed into staging and history, then advance its cursor.

The write order makes the job safe to interrupt at any point. Staging and history are written first,
and those writes are idempotent. The cursor is committed last, so the input of an interrupted run is
simply reprocessed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
    zeroifnull,
)

from firmtrace.concurrency import run_concurrently
from firmtrace.functions.attributes import is_true
from firmtrace.functions.times import timestamp_literal
from firmtrace.operators.feed import (
    notices_to_feed,
    is_pending,
    pending_deliveries,
    get_stored_cursor,
)
from firmtrace.operators.keyed import keep_last, aggregate_after_skewed_join
from firmtrace.operators.lookups import LookupResults, RowSelector, look_up
from firmtrace.operators.responses import FAIL, SKIP, yields_staging_row
from firmtrace.plans.loading import FeedPageLoad
from firmtrace.plans.setup import create_tables
from firmtrace.plans.versioning import HistoryReport, update_history
from firmtrace.scratch import counted, materialize, materialize_with_metrics
from firmtrace.sources.schemas import (
    BIGINT,
    CURSORS,
    HISTORY,
    INT,
    STAGING,
    STRING,
    TIMESTAMP,
    TableSpec,
    layout,
)
from firmtrace.sources.store import Store
from firmtrace.sources.tables import literal_rows

log = logging.getLogger(__name__)

QUARANTINED_KEYS = TableSpec(
    "quarantined_keys",
    layout(
        request_id=STRING,
        response_id=BIGINT,
        status=INT,
        reason=STRING,
        quarantined_at=TIMESTAMP,
    ),
    key=("request_id",),
)


@dataclass(frozen=True)
class IngestBatch:
    """Input for one run: the lookup results for its changed keys, its notice count and the next cursor."""

    lookups: LookupResults
    changes: int
    last_id: int | None


@dataclass(frozen=True)
class RunReport:
    """Read and load counts for one run, with the resulting history size and cursor."""

    changes: int
    changed_keys: int
    loaded: int
    versions: int
    current_versions: int
    cursor_id: int | None


class LookupsFailedError(RuntimeError):
    """Raised when failed lookups abort a run before its first write. ``bad_keys`` lists every failure."""

    def __init__(self, message: str, batch: IngestBatch):
        super().__init__(message)
        self.batch = batch
        self.bad_keys = batch.lookups.failures()


@dataclass(frozen=True)
class IngestJob:
    """One incremental run for one source. A single failed lookup aborts the whole run before any write.

    A source without a cursor is read from ``start``. ``page_size`` limits a run to that many change
    ids, oldest first; by default it processes the whole backlog. ``first_cursor``, unless None, is the
    lower bound for a source's initial cursor.
    """

    store: Store
    source: str
    run_time: datetime
    start: datetime
    page_size: int | None = None
    first_cursor: int | None = 0

    def run(self, feed: DataFrame, responses: DataFrame) -> RunReport:
        return self.apply(self.prepare(feed, responses))

    def run_on_pages(self, pages: DataFrame, responses: DataFrame) -> RunReport:
        """Ingest raw feed pages, creating missing tables. Notices are also stored, but only if validation passes."""
        page_load = FeedPageLoad(self.store, pages)
        batch = self.prepare(notices_to_feed(page_load.notices, self.source), responses)
        create_missing_tables = partial(
            create_tables, self.store, self.run_time, specs=(STAGING, HISTORY, CURSORS)
        )
        run_concurrently(self.store.spark, page_load.commit, create_missing_tables)
        return self.apply(batch)

    def prepare(
        self, feed: DataFrame, responses: DataFrame, selector: RowSelector = keep_last
    ) -> IngestBatch:
        """Read and validate without writing. ``selector`` chooses each key's response, by default the latest."""
        cursor = get_stored_cursor(self.store.cursors.read(), self.source)
        pending = feed.filter(
            (col("source") == self.source) & is_pending(cursor, self.start)
        )
        if self.page_size is not None:
            page = (
                pending.select("change_id")
                .distinct()
                .orderBy("change_id")
                .limit(self.page_size)
            )
            pending = pending.filter(
                col("change_id") <= page.select(F.max("change_id")).scalar()
            )
        min_cursor = self.first_cursor if cursor is None else cursor
        keys, metrics = materialize_with_metrics(
            pending.groupBy("entity_id").agg(
                count("*").alias("changes"), F.max("change_id").alias("last_id")
            ),
            changes=zeroifnull(F.sum("changes")),
            changed_keys=count("*"),
            last_id=coalesce(F.max(greatest("last_id", lit(min_cursor))), lit(cursor)),
        )
        batch = IngestBatch(
            look_up(keys, metrics["changed_keys"], responses, selector),
            metrics["changes"],
            metrics["last_id"],
        )
        if batch.lookups.failed:
            raise LookupsFailedError(batch.lookups.describe_failures(), batch)
        return batch

    def apply(self, batch: IngestBatch) -> RunReport:
        self.load_staging(batch)
        history_report = self.update_history()
        self.commit_cursor(batch)
        report = RunReport(
            changes=batch.changes,
            changed_keys=batch.lookups.keys,
            loaded=batch.lookups.loaded,
            versions=history_report.versions,
            current_versions=history_report.current_versions,
            cursor_id=batch.last_id,
        )
        log.info("ingested source %s: %s", self.source, report)
        return report

    def load_staging(self, batch: IngestBatch) -> None:
        _load_staging(self.store, batch.lookups, self.run_time)

    def update_history(self) -> HistoryReport:
        """Update history from the full staging table, so manual edits and interrupted runs are picked up too."""
        return update_history(
            self.store.history, self.store.staging.read(), self.run_time
        )

    def commit_cursor(self, batch: IngestBatch) -> None:
        """Commit the cursor with the run time, even if it did not advance. Does nothing if ``last_id`` is None."""
        if batch.last_id is not None:
            cursor = (self.source, self.run_time, batch.last_id)
            commit_cursors(
                self.store, literal_rows(self.store.spark, CURSORS.schema, [cursor])
            )


def commit_cursors(store: Store, cursors: DataFrame) -> None:
    """Upsert all cursors with a non-null ``last_id`` in a single write."""
    store.cursors.upsert(cursors.filter(col("last_id").isNotNull()))


def build_quarantine_rows(
    lookups: LookupResults, quarantined_at: datetime
) -> DataFrame:
    return lookups.failures().withColumn(
        "quarantined_at", timestamp_literal(quarantined_at)
    )


def ingest_with_quarantine(
    store: Store,
    feed: DataFrame,
    responses: DataFrame,
    run_time: datetime,
    start: datetime,
) -> DataFrame:
    """Ingest all sources in one run, tolerating failed lookups, and return one summary row per source.

    Failed keys go to the quarantine table. Each cursor stops before its source's first change to a failed
    key, so the next run retries those keys and no changes are lost.
    """
    pending = pending_deliveries(feed, store.cursors.read(), start)
    source_keys, source_key_count = counted(
        pending.groupBy("source", "previous_id", "entity_id").agg(
            F.min("change_id").alias("first_id")
        )
    )
    lookups = look_up(
        source_keys.select("entity_id").distinct(), source_key_count, responses
    )

    def write_tables() -> HistoryReport:
        _load_staging(store, lookups, run_time)
        return update_history(store.history, store.staging.read(), run_time)

    history_report, source_summaries, _ = run_concurrently(
        store.spark,
        write_tables,
        lambda: _compute_safe_cursors(pending, source_keys, lookups.rows),
        lambda: store.table(QUARANTINED_KEYS).replace(
            build_quarantine_rows(lookups, run_time)
        ),
    )
    commit_cursors(
        store, source_summaries.withColumn("committed_at", timestamp_literal(run_time))
    )
    log.info(
        "ingested all sources: %d keys loaded, %d quarantined",
        lookups.loaded,
        lookups.failed,
    )
    totals = {
        "versions": history_report.versions,
        "current_versions": history_report.current_versions,
    }
    return source_summaries.withColumns(
        {name: lit(total).cast(BIGINT) for name, total in totals.items()}
    )


def _compute_safe_cursors(
    pending: DataFrame, source_keys: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return each source's key counts by outcome and its highest change id before any quarantined change."""
    is_failed = col("route") == FAIL
    outcomes = materialize(
        source_keys.join(
            lookups.select(col("request_id").alias("entity_id"), "route"), "entity_id"
        )
        .groupBy("source", "previous_id")
        .agg(
            count_if(yields_staging_row()).alias("loaded"),
            count_if(col("route") == SKIP).alias("skipped"),
            count_if(is_failed).alias("quarantined"),
            F.min(when(is_failed, col("first_id"))).alias("held_at"),
        )
    )
    committable_id = when(
        ~is_true(col("change_id") >= col("held_at")), col("change_id")
    )
    changes = pending.select("source", "change_id").join(outcomes, "source")
    group_columns = ["source", "loaded", "skipped", "quarantined", "previous_id"]
    source_summaries = aggregate_after_skewed_join(
        changes, group_columns, F.max(committable_id).alias("last_id")
    )
    return materialize(
        source_summaries.withColumn("last_id", coalesce("last_id", "previous_id"))
    )


def _load_staging(store: Store, lookups: LookupResults, run_time: datetime) -> None:
    """Upsert a run's rows into staging, deduplicating by entity and keeping the highest ``request_id``."""
    if lookups.loaded:
        staging_rows = keep_last(
            lookups.rows.filter(yields_staging_row()), ["entity_id"], ["request_id"]
        )
        store.staging.upsert(
            staging_rows.withColumn("fetched_at", timestamp_literal(run_time))
        )
