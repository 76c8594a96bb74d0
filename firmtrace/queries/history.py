"""Queries that build and read the SCD Type 2 history table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtrace.defaults import RUN_TIME
from firmtrace.operators import history, scd2, trends
from firmtrace.operators.temporal import TimeSeries
from firmtrace.plans import versioning
from firmtrace.queries.trial import round_trip_table, create_scratch_store
from firmtrace.sources.schemas import HISTORY, TRACKED_ATTRIBUTES
from firmtrace.sources.tables import read_table

START_OF_2025 = datetime(2025, 1, 1, tzinfo=timezone.utc)
START_OF_2026 = datetime(2026, 1, 1, tzinfo=timezone.utc)
LAST_HISTORY_RUN = datetime(2026, 8, 13, tzinfo=timezone.utc)


def scd2_apply(
    spark: SparkSession, data_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Merge staging into history in a single write, and return all versions, numbered per entity."""
    table = create_scratch_store(spark, data_dir, HISTORY).history
    versioning.update_history(table, read_table(spark, data_dir, "entity_staging"), at)
    return scd2.number_versions(table.read(), like=_read_history(spark, data_dir))


def scd2_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a history update: return the action for each entity without writing anything."""
    return scd2.classify_changes(
        _read_history(spark, data_dir), read_table(spark, data_dir, "entity_staging")
    )


def scd2_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the history by replaying a series of batch loads in a single job."""
    return versioning.rebuild_history(
        create_scratch_store(spark).history, read_table(spark, data_dir, "entity_loads")
    )


def scd2_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving and backdated loads into stored history, splitting versions at the load timestamps."""
    table = create_scratch_store(spark, data_dir, HISTORY).history
    return versioning.merge_late_loads(
        table, read_table(spark, data_dir, "entity_loads")
    )


def scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a snapshot of the register with one current version per entity."""
    return round_trip_table(
        scd2.current_snapshot(_read_history(spark, data_dir)),
        "current_snapshot",
        "entity_id",
    )


def scd2_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version and entity counts used to validate a history run."""
    return scd2.summarize_history(_read_history(spark, data_dir))


def scd2_retrack(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("legal_form", "industry_code"),
) -> DataFrame:
    """Store a compacted history that tracks only ``columns``, merging contiguous versions with equal values."""
    compacted = scd2.compact_history(
        _read_history(spark, data_dir),
        {column: TRACKED_ATTRIBUTES[column] for column in columns},
    )
    return round_trip_table(compacted, "retracked_history", "entity_id", "version_no")


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored versions that violate an SCD2 integrity rule, one row per violated rule."""
    return history.audit_history(_read_history(spark, data_dir))


def history_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level change log with the entity, timestamp, old value and new value of each change."""
    return history.field_changes(_read_history(spark, data_dir))


def history_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's continuous registration periods, which show its deletions and reactivations."""
    return history.lifespans(_read_history(spark, data_dir))


def history_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = START_OF_2025
) -> DataFrame:
    """Return a point-in-time snapshot of the register as of ``moment``."""
    return history.as_of(_read_history(spark, data_dir), moment)


def changes_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each change event to the entity version that was valid at the time of the change."""
    feed = read_table(spark, data_dir, "change_feed")
    change_events = feed.groupBy("change_id", "entity_id").agg(
        F.min("changed_at").alias("changed_at")
    )
    return history.with_version_as_of(
        TimeSeries(change_events, "entity_id", "changed_at", "change_id", like=feed),
        _read_history(spark, data_dir),
        ["version_id", "name", "legal_form", "industry_code", "bankrupt"],
    )


def history_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    before: datetime = START_OF_2025,
    after: datetime = START_OF_2026,
) -> DataFrame:
    """Return the net differences between the register snapshots at two timestamps."""
    return history.snapshot_diff(_read_history(spark, data_dir), before, after)


def history_monthly_stock(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2021, 1, 1),
    last_month: date = date(2026, 9, 1),
) -> DataFrame:
    """Count registered, bankrupt and liquidating entities per industry division at the start of each month."""
    return trends.count_entities_by_month(
        _read_history(spark, data_dir), first_month, last_month
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly transitions between the active, liquidating, bankrupt and unregistered statuses."""
    return trends.status_transitions(_read_history(spark, data_dir))


def relocation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gross and net company relocations between cities per year."""
    return trends.relocation_flows(_read_history(spark, data_dir))


def cohort_survival(
    spark: SparkSession, data_dir: str, observed_until: datetime = LAST_HISTORY_RUN
) -> DataFrame:
    """Estimate the bankruptcy-free survival rate per legal form in 30-day periods."""
    return trends.survival(_read_history(spark, data_dir), observed_until)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_history")
