"""Process a backlog as hourly runs of one page each, computing all runs together.

Results go to a write-ahead journal first, then to staging, history and the cursor. On startup, a journal that
is ahead of the cursor is replayed, so a crash between writes neither loses nor duplicates a version, and
every version keeps the timestamp of its own run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from firmtrace.concurrency import run_concurrently
from firmtrace.functions.times import HOUR, timestamp_literal, to_micros
from firmtrace.operators import scd2
from firmtrace.operators.feed import is_pending, get_stored_cursor
from firmtrace.operators.keyed import keep_last, upsert
from firmtrace.operators.lookups import look_up
from firmtrace.operators.responses import yields_staging_row
from firmtrace.operators.timeline import (
    MAX,
    SUM,
    Timeline,
    cumulative,
    with_global_row_number,
)
from firmtrace.plans.ingest import (
    QUARANTINED_KEYS,
    commit_cursors,
    build_quarantine_rows,
)
from firmtrace.plans.versioning import HistoryTotals, get_history_totals, update_history
from firmtrace.scratch import counted, materialize_with_metrics
from firmtrace.sources.schemas import (
    BIGINT,
    CURSORS,
    HISTORY,
    STAGING,
    TableSpec,
    get_column_types,
    layout,
)
from firmtrace.sources.store import Store

log = logging.getLogger(__name__)

JOURNAL_ROWS = replace(STAGING, name="journal_rows")
JOURNAL_VERSIONS = replace(HISTORY, name="journal_versions", partition_by=())
JOURNAL = TableSpec(
    "journal",
    layout(
        **get_column_types(CURSORS.schema), previous_id=BIGINT, history_revision=BIGINT
    ),
    key=CURSORS.key,
)

# Each run loads one row per entity, with fetched_at set to the run's timestamp.
_LOAD_KEY = ("entity_id", "fetched_at")


@dataclass(frozen=True)
class PagedIngest:
    """The equivalent of running ``IngestJob`` hourly from ``first_run`` until ``source`` has no pending notices.

    Processing stops at the first run with a failed lookup. That run only writes its bad keys to the quarantine table.
    """

    store: Store
    source: str
    page_size: int
    first_run: datetime
    start: datetime

    def run(self, feed: DataFrame, responses: DataFrame) -> DataFrame:
        """Commit the successful runs, and return each run's counts and the resulting state of the store."""
        self._finish_journal()
        cursor = get_stored_cursor(self.store.cursors.read(), self.source)
        notices = self._paged(feed.filter(col("source") == self.source), cursor)
        requests, request_metrics = materialize_with_metrics(
            _build_requests(notices), notices=zeroifnull(F.sum("notices"))
        )
        keys = requests.select(col("request_id").alias("entity_id")).distinct()
        lookups = look_up(keys, request_metrics["notices"], responses)
        request_results = requests.join(lookups.rows, "request_id", "left")

        runs, run_metrics = materialize_with_metrics(
            _compute_run_counts(request_results).withColumn(
                "last_id", greatest("last_id", lit(cursor or 0))
            ),
            runs=count("*"),
            failed=F.min(when(col("bad_keys") > 0, col("run_no"))),
        )
        successful_runs = (
            run_metrics["failed"] - 1 if run_metrics["failed"] else run_metrics["runs"]
        )
        loads = request_results.filter(
            yields_staging_row() & (col("run_no") <= successful_runs)
        ).withColumn("fetched_at", self._run_at())
        loads = keep_last(
            loads.select("request_id", *STAGING.columns), _LOAD_KEY, ["request_id"]
        )
        loads, load_count = counted(loads.drop("request_id"))

        totals_before = get_history_totals(self.store.history)
        versions, opened_metrics = materialize_with_metrics(
            self._versions(loads, load_count, successful_runs),
            count=count_if(_is_new_version()),
        )
        if successful_runs:
            last_run = runs.filter(col("run_no") == successful_runs).withColumn(
                "previous_id", lit(cursor)
            )
            self._write_journal(
                loads, versions, opened_metrics["count"], totals_before, last_run
            )
            self._finish_journal()
        if run_metrics["failed"]:
            bad_keys = build_quarantine_rows(
                lookups, self.first_run + successful_runs * HOUR
            )
            failed_run_requests = requests.filter(
                col("run_no") == run_metrics["failed"]
            )
            self.store.table(QUARANTINED_KEYS).upsert(
                bad_keys.join(failed_run_requests, "request_id", "left_semi")
            )
            log.warning(
                "run %d stored nothing; its bad keys are in %s",
                run_metrics["failed"],
                QUARANTINED_KEYS.name,
            )
        return self._report(
            runs.filter(col("run_no") <= successful_runs + 1),
            versions,
            totals_before,
            cursor,
        )

    def _run_at(self) -> Column:
        return timestamp_micros(
            unix_micros(timestamp_literal(self.first_run))
            + (col("run_no") - 1) * to_micros(HOUR)
        )

    def _paged(
        self, feed: DataFrame, cursor: int | None, first_run_no: int = 1
    ) -> DataFrame:
        """Return the distinct pending notices, each with the ``run_no`` of its page.

        The maximum ``changes`` on a page equals its number of distinct change ids.
        """
        pending = (
            feed.filter(is_pending(cursor, self.start))
            .select("change_id", "entity_id")
            .distinct()
        )
        change_ids = pending.select("change_id").distinct()
        if cursor is None:
            # Only the first run filters by start time. Later runs continue from the cursor it sets.
            page = change_ids.orderBy("change_id").limit(self.page_size)
            last_id, changes = page.agg(F.max("change_id"), count("change_id")).first()
            first_run_notices = pending.filter(col("change_id") <= last_id).withColumns(
                {"run_no": lit(1).cast(BIGINT), "changes": lit(changes).cast(BIGINT)}
            )
            return (
                first_run_notices
                if last_id is None
                else first_run_notices.unionByName(
                    self._paged(feed, max(last_id, 0), 2)
                )
            )
        numbered_ids = with_global_row_number(
            *counted(change_ids), ["change_id"], "place", after=-1
        )
        run_no = first_run_no + call_function("div", col("place"), lit(self.page_size))
        changes = col("place") % self.page_size + 1
        return (
            pending.join(numbered_ids, "change_id")
            .withColumns({"run_no": run_no, "changes": changes})
            .drop("place")
        )

    def _versions(
        self, loads: DataFrame, load_count: int, successful_runs: int
    ) -> DataFrame:
        """Return the versions that the runs close and open. The first run compares all of staging with history."""
        staged = (
            self.store.staging.read()
            .filter(lit(successful_runs > 0))
            .withColumn("fetched_at", timestamp_literal(self.first_run))
        )
        states = upsert(staged, loads, _LOAD_KEY).withColumnRenamed(
            "fetched_at", "batch_ts"
        )
        # Staging adds only one state per entity, so the loads alone are enough to detect skewed keys.
        timeline = scd2.batch_timeline(
            loads.withColumnRenamed("fetched_at", "batch_ts"), load_count
        )
        return scd2.multi_batch_history_changes(
            self.store.history.read(), states, line=timeline
        )

    def _write_journal(
        self,
        loads: DataFrame,
        versions: DataFrame,
        opened_count: int,
        totals_before: HistoryTotals,
        last_run: DataFrame,
    ) -> None:
        opened = versions.filter(_is_new_version())
        opened = with_global_row_number(
            opened,
            opened_count,
            ["valid_from", "entity_id"],
            "version_id",
            after=totals_before.last_id,
        )
        run_concurrently(
            self.store.spark,
            lambda: self.store.table(JOURNAL_ROWS).replace(
                keep_last(loads, STAGING.key, ["fetched_at"])
            ),
            lambda: self.store.table(JOURNAL_VERSIONS).replace(
                versions.dropna(subset="version_id").union(opened)
            ),
        )
        entry = {
            "source": lit(self.source),
            "committed_at": self._run_at(),
            "history_revision": lit(self.store.history.revision()),
        }
        self.store.table(JOURNAL).replace(last_run.withColumns(entry))

    def _finish_journal(self) -> None:
        """Apply and clear the journal. Discard it if another job has since moved the source's cursor."""
        store = self.store
        journal = self.store.table(JOURNAL)
        if not (entry := journal.read().first()):
            return
        if entry.previous_id == get_stored_cursor(store.cursors.read(), entry.source):
            store.staging.upsert(store.table(JOURNAL_ROWS).read())
            if entry.history_revision == store.history.revision():
                store.history.upsert(store.table(JOURNAL_VERSIONS).read())
            else:
                # Either these versions are already stored, or another job has used their ids.
                update_history(
                    store.history,
                    store.staging.read(),
                    entry.committed_at.astimezone(timezone.utc),
                )
            commit_cursors(store, journal.read())
        journal.replace(journal.read().limit(0))

    def _report(
        self,
        runs: DataFrame,
        versions: DataFrame,
        totals_before: HistoryTotals,
        cursor: int | None,
    ) -> DataFrame:
        opened = (
            versions.filter(_is_new_version())
            .groupBy("valid_from")
            .count()
            .toDF("run_at", "opened")
        )
        closed = (
            versions.filter(~col("is_current"))
            .groupBy("valid_to")
            .count()
            .toDF("run_at", "closed")
        )
        run_counts = (
            runs.withColumn("run_at", self._run_at())
            .join(opened, "run_at", "left")
            .join(closed, "run_at", "left")
        )
        is_successful = col("bad_keys") == 0
        running_totals = Timeline(runs, None, ["run_no"]).scan(
            run_counts,
            all_opened=cumulative(SUM, zeroifnull("opened")),
            all_closed=cumulative(SUM, zeroifnull("closed")),
            moved_to=cumulative(MAX, when(is_successful, col("last_id"))),
        )
        return running_totals.select(
            "run_no",
            "run_at",
            "changes",
            "changed_keys",
            "bad_keys",
            when(is_successful, col("loaded")).otherwise(0).alias("loaded"),
            coalesce("moved_to", lit(cursor)).alias("cursor_id"),
            (totals_before.versions + col("all_opened")).alias("versions"),
            (
                totals_before.current_versions + col("all_opened") - col("all_closed")
            ).alias("current_versions"),
        )


def _is_new_version() -> Column:
    """Return whether a changed version is new, meaning it has no id yet."""
    return isnull("version_id")


def _build_requests(notices: DataFrame) -> DataFrame:
    """Return one row per run and changed key, with the feed aggregates needed downstream."""
    # A key has at most one page of notices per run, spread across tasks, so map-side aggregation gains little.
    grouped = notices.repartition("run_no", "entity_id").groupBy(
        "run_no", col("entity_id").alias("request_id")
    )
    return grouped.agg(
        count("*").alias("notices"),
        F.max("changes").alias("changes"),
        F.max("change_id").alias("last_id"),
    )


def _compute_run_counts(request_results: DataFrame) -> DataFrame:
    """Aggregate the request results into per-run counts.

    A notice with a null key has no ``route`` and counts only as a change. A page of only such notices produces no run.
    """
    runs = request_results.groupBy("run_no").agg(
        F.max("changes").alias("changes"),
        F.max("last_id").alias("last_id"),
        count("route").alias("changed_keys"),
        count("reason").alias("bad_keys"),
        count_if(yields_staging_row()).alias("loaded"),
    )
    return runs.filter(col("changed_keys") > 0)
