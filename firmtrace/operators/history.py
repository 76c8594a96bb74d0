"""Queries over SCD Type 2 history: point-in-time snapshots, diffs, change logs and audits.

An entity's *effective* version at a timestamp is the latest one that started at or before it, provided
that it has not expired by then. There is no fallback to an earlier, overlapping version, so even invalid
history yields at most one match. ``is_current`` is ignored when selecting the version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    size,
    struct,
    unix_micros,
    when,
)

from firmtrace.functions.attributes import (
    TrackedColumns,
    field_change_flags,
    is_true,
    matching_labels,
    change_signature,
)
from firmtrace.functions.times import timestamp_literal
from firmtrace.operators.keyed import keep_last
from firmtrace.operators.scd2 import (
    VERSION_ORDER,
    drop_zero_length_versions,
    version_timeline,
)
from firmtrace.operators.temporal import (
    AsOfStrategy,
    TimeSeries,
    asof_join,
    end_micros,
    assign_spans,
)
from firmtrace.operators.timeline import MAX, earlier, later, lag_scan
from firmtrace.sources.schemas import TRACKED_ATTRIBUTES


def _null_if_expired(version: Column, timestamp: Column) -> Column:
    return when(~is_true(version["valid_to"] <= timestamp), version)


def as_of(
    history: DataFrame,
    timestamp: datetime,
    tracked: TrackedColumns = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Return each entity's effective version at ``timestamp``."""
    candidates = history.filter(col("valid_from") <= timestamp_literal(timestamp))
    columns = ["entity_id", "version_id", *tracked, "valid_from", "valid_to"]
    latest = keep_last(candidates.select(*columns), ["entity_id"], VERSION_ORDER)
    return latest.filter(~is_true(col("valid_to") <= timestamp_literal(timestamp)))


def with_version_as_of(
    series: TimeSeries, history: DataFrame, columns: list[str]
) -> DataFrame:
    """Add ``columns`` from the version effective at each row's timestamp, or nulls if there is none."""
    versions = history.select(
        *dict.fromkeys(["entity_id", *VERSION_ORDER, "valid_to", *columns])
    )
    matched = asof_join(
        series,
        TimeSeries(versions, "entity_id", *VERSION_ORDER),
        AsOfStrategy.AT_OR_BEFORE,
        "_version",
    )
    effective = matched.withColumn(
        "_version", _null_if_expired(col("_version"), col(series.time))
    )
    return effective.select(
        *series.rows.columns, *[f"_version.{column}" for column in columns]
    )


def snapshot_diff(
    history: DataFrame,
    before: datetime,
    after: datetime,
    tracked: TrackedColumns = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Return the entities 'added', 'removed' or 'changed' between two timestamps, in one pass over history."""

    def get_version_at(timestamp: datetime) -> Column:
        sort_key = when(
            col("valid_from") <= timestamp_literal(timestamp), struct(*VERSION_ORDER)
        )
        return _null_if_expired(
            max_by(struct("version_id", *tracked, "valid_to"), sort_key),
            timestamp_literal(timestamp),
        )

    candidates = history.filter(
        col("valid_from") <= timestamp_literal(max(before, after))
    )
    version_pairs = candidates.groupBy("entity_id").agg(
        get_version_at(before).alias("old"), get_version_at(after).alias("new")
    )
    old, new = col("old"), col("new")
    changed_fields = when(
        old.isNotNull() & new.isNotNull(),
        matching_labels(field_change_flags(old, new, tracked)),
    )
    change_type = (
        when(old.isNull() & new.isNotNull(), "added")
        .when(old.isNotNull() & new.isNull(), "removed")
        .when(size(changed_fields) > 0, "changed")
    )
    return version_pairs.select(
        "entity_id",
        change_type.alias("change"),
        old["version_id"].alias("old_version_id"),
        new["version_id"].alias("new_version_id"),
        array_join(changed_fields, ",").alias("changed_fields"),
    ).filter(col("change").isNotNull())


def field_changes(
    history: DataFrame, tracked: TrackedColumns = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Return one row per version and changed tracked field, with the previous and new values as strings."""
    old, new = col("before"), struct(*tracked)
    field_diffs = [
        struct(
            lit(name).alias("field"),
            is_changed.alias("differs"),
            old[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name, is_changed in field_change_flags(old, new, tracked).items()
    ]
    return (
        version_timeline(history)
        .scan(history, before=lag_scan(new))
        .filter(old.isNotNull())
        .select(
            "version_id",
            "entity_id",
            col("valid_from").alias("changed_at"),
            inline(array(*field_diffs)),
        )
        .filter("differs")
        .select(
            "version_id", "field", "entity_id", "changed_at", "old_value", "new_value"
        )
    )


def lifespans(history: DataFrame) -> DataFrame:
    """Return each entity's contiguous periods in the register. A ``span_no`` above 1 marks a reactivation."""
    intervals = drop_zero_length_versions(history).select(
        "entity_id", *VERSION_ORDER, "valid_to"
    )
    return (
        assign_spans(version_timeline(history), intervals, "valid_from", "valid_to")
        .groupBy("entity_id", "span_no")
        .agg(
            F.min("valid_from").alias("started_at"),
            when(count("valid_to") == count("*"), F.max("valid_to")).alias("ended_at"),
            count("*").alias("versions"),
            F.max("gap_us").alias("gap_us"),
        )
        .withColumn("span_no", col("span_no").cast("int"))
    )


def audit_history(
    history: DataFrame, tracked: TrackedColumns = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Return one row per version and SCD Type 2 rule it violates. Valid history yields no rows."""
    scanned = version_timeline(history).scan(
        history,
        covered_to=earlier(MAX, end_micros("valid_to")),
        previous_to=lag_scan("valid_to"),
        before=lag_scan(change_signature(tracked)),
        current_later=later(MAX, col("is_current")),
    )
    issues = {
        "empty": col("valid_to") <= col("valid_from"),
        "flag": col("is_current") != col("valid_to").isNull(),
        "overlap": col("covered_to") > unix_micros("valid_from"),
        "extra_current": col("is_current") & col("current_later"),
        "needless": (col("previous_to") == col("valid_from"))
        & (col("before") == change_signature(tracked)),
    }
    return scanned.select(
        "version_id", explode(matching_labels(issues)).alias("issue"), "entity_id"
    )
