"""Jobs that write the SCD2 history table. Each uses a single write, so versions are closed and opened atomically."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from firmtrace.concurrency import run_concurrently
from firmtrace.operators import scd2
from firmtrace.operators.keyed import filter_by_keys
from firmtrace.operators.timeline import with_global_row_number
from firmtrace.scratch import counted, materialize, materialize_with_metrics
from firmtrace.sources.store import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HistoryReport:
    """Counts of the versions an update closed and opened, and the resulting table size."""

    closed: int
    opened: int
    versions: int
    current_versions: int


@dataclass(frozen=True)
class HistoryTotals:
    """The history table's version counts and maximum version id (0 if empty)."""

    versions: int
    current_versions: int
    last_id: int


def get_history_totals(table: Table) -> HistoryTotals:
    """Return the totals cached in table metadata by the last update, or recompute them after any other write."""
    if cached_totals := table.note():
        return HistoryTotals(**cached_totals)
    totals = table.read().agg(
        count("*"), count_if("is_current"), zeroifnull(F.max("version_id"))
    )
    return HistoryTotals(*totals.first())


class HistoryUpdate:
    """Computed but uncommitted changes that sync history with the ``staged`` rows as of ``effective_at``.

    Pass ``staged_count`` when the rows are a batch rather than all of staging. The table is then read
    only once, for the current versions of the batch's entities, and the rows are compared with these.
    """

    def __init__(
        self,
        table: Table,
        staged: DataFrame,
        effective_at: datetime,
        staged_count: int | None = None,
    ):
        def filter_current(versions: DataFrame) -> DataFrame:
            current = versions.filter("is_current")
            return (
                current
                if staged_count is None
                else filter_by_keys(current, staged.select("entity_id"), staged_count)
            )

        stored = (
            table.read(filter_current)
            if staged_count is None
            else materialize(table.read(filter_current))
        )
        changes = scd2.history_changes(stored, staged, effective_at)
        is_current = col("is_current")
        self._table = table
        (self._changes, self._counts), self._before = run_concurrently(
            table.spark,
            lambda: materialize_with_metrics(
                changes, opened=count_if(is_current), closed=count_if(~is_current)
            ),
            lambda: get_history_totals(table),
        )

    def commit(self) -> HistoryReport:
        table = self._table
        changes = self._changes
        totals_before = self._before
        opened = self._counts["opened"]
        closed = self._counts["closed"]
        if opened or closed:
            new_versions = with_global_row_number(
                changes.filter("is_current"),
                opened,
                ["entity_id"],
                "version_id",
                after=totals_before.last_id,
            )
            table.upsert(changes.filter(~col("is_current")).unionByName(new_versions))
        report = HistoryReport(
            closed,
            opened,
            totals_before.versions + opened,
            totals_before.current_versions + opened - closed,
        )
        if report.versions and not table.note():
            table.leave_note(
                asdict(
                    HistoryTotals(
                        report.versions,
                        report.current_versions,
                        totals_before.last_id + opened,
                    )
                )
            )
        log.info("history updated: %s", report)
        return report


def update_history(
    table: Table,
    staged: DataFrame,
    effective_at: datetime,
    staged_count: int | None = None,
) -> HistoryReport:
    """Compute and commit a ``HistoryUpdate``. Only current versions are read, and only the changes are written."""
    return HistoryUpdate(table, staged, effective_at, staged_count).commit()


def replace_history(table: Table, numbered_versions: DataFrame) -> DataFrame:
    """Overwrite history with the replayed versions under new version ids, and return the input versions."""
    versions, version_count = counted(numbered_versions)
    table.replace(
        with_global_row_number(
            versions, version_count, ["entity_id", "version_no"], "version_id"
        )
    )
    log.info("history replaced: %d versions", version_count)
    return versions


def rebuild_history(table: Table, loads: DataFrame) -> DataFrame:
    """Rebuild history from scratch by replaying batch loads in order."""
    return replace_history(
        table, scd2.replay(scd2.batch_states(loads), scd2.batch_timeline(loads))
    )


def merge_late_loads(table: Table, loads: DataFrame) -> DataFrame:
    """Rewrite history with late-arriving and backdated loads merged in at their effective times."""
    return replace_history(table, scd2.merge_late_arrivals(table.read(), loads))
