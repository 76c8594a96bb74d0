"""Build version history (slowly changing dimension, type 2).

A version holds an entity's tracked columns from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A
change closes one version and opens the next at the same timestamp. A deletion closes a version without opening
another, so a reactivation leaves a gap. An entity that is only absent from a batch is left unchanged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from firmtrace.functions.attributes import TrackedColumns, is_true, change_signature
from firmtrace.functions.times import timestamp_literal
from firmtrace.operators.keyed import keep_last
from firmtrace.operators.timeline import (
    Timeline,
    cumulative_count,
    lead_scan,
    position,
    lag_scan,
)
from firmtrace.scratch import counted, materialize
from firmtrace.sources.schemas import TRACKED_ATTRIBUTES, VALIDITY_FIELDS

# The order in which an entity's versions took effect.
VERSION_ORDER = ("valid_from", "version_id")


def version_timeline(history: DataFrame) -> Timeline:
    return Timeline(history, "entity_id", VERSION_ORDER)


def batch_timeline(states: DataFrame, row_count: int | None = None) -> Timeline:
    return Timeline(states, "entity_id", ["batch_ts"], row_count)


def history_changes(
    history: DataFrame,
    staging: DataFrame,
    effective_at: datetime,
    tracked: TrackedColumns = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Compute the SCD2 changes that sync ``history`` with ``staging`` as of ``effective_at``.

    Returns the versions to close, with their updated values, and the versions to open, with a null
    ``version_id``. Only current versions are read. If an entity has several, each is compared independently,
    and a new one opens only if none remains. Idempotent: rerunning after applying the result yields no changes.
    """
    current = history.filter("is_current")
    staged = staging.select(
        "entity_id", "is_deleted", change_signature(tracked).alias("staged")
    )
    closed = (
        current.join(staged.filter(col("is_deleted").isNotNull()), "entity_id")
        .filter(col("is_deleted") | (col("staged") != change_signature(tracked)))
        .withColumns(
            {"valid_to": timestamp_literal(effective_at), "is_current": lit(False)}
        )
        .select(*history.columns)
    )
    current_states = current.select(
        "entity_id", change_signature(tracked).alias("state")
    ).distinct()
    opened = (
        staging.filter(~col("is_deleted"))
        .withColumn("state", change_signature(tracked))
        .join(current_states, ["entity_id", "state"], "left_anti")
        .select(
            "entity_id",
            *tracked,
            timestamp_literal(effective_at).alias("valid_from"),
            lit(True).alias("is_current"),
        )
    )
    return closed.unionByName(opened, allowMissingColumns=True)


def multi_batch_history_changes(
    history: DataFrame,
    states: DataFrame,
    tracked: TrackedColumns = TRACKED_ATTRIBUTES,
    line: Timeline | None = None,
) -> DataFrame:
    """Compute ``history_changes`` for multiple batches at once, returning versions as of the last batch.

    ``states`` has one row per ``entity_id`` and ``batch_ts``. Only an entity's first state is compared with its
    stored versions. The resulting current versions stay open until the next state change. If ``states`` is
    expensive to sample, pass a ``batch_timeline`` of a cheaper table as ``line``.
    """
    line = line or batch_timeline(states)
    known_states = states.dropna(subset="is_deleted").select(
        "entity_id", "batch_ts", *tracked, "is_deleted"
    )
    active_signature = when(~col("is_deleted"), change_signature(tracked))
    transitions = line.scan(
        known_states, before=lag_scan(active_signature), step=position()
    ).withColumn("is_first", col("step") == 1)
    transitions = transitions.filter(
        col("is_first") | ~active_signature.eqNullSafe(col("before"))
    )
    transitions = materialize(
        line.scan(transitions, until=lead_scan("batch_ts")).select(
            *known_states.columns, "is_first", "until"
        )
    )
    transitions = transitions.withColumn("state", active_signature)

    current = history.filter("is_current")
    valid_to = when(col("state") == change_signature(tracked), col("until")).otherwise(
        col("batch_ts")
    )
    closed = (
        current.join(transitions.filter("is_first").drop(*tracked), "entity_id")
        .filter(valid_to.isNotNull())
        .withColumns({"valid_to": valid_to, "is_current": lit(False)})
        .select(*history.columns)
    )
    current_states = current.select(
        "entity_id",
        change_signature(tracked).alias("state"),
        lit(True).alias("is_first"),
    )
    opened = transitions.dropna(subset="state").join(
        current_states, current_states.columns, "left_anti"
    )
    validity = {
        "valid_from": col("batch_ts"),
        "valid_to": col("until"),
        "is_current": isnull("until"),
    }
    opened = opened.withColumns(validity).select("entity_id", *tracked, *validity)
    return closed.unionByName(opened, allowMissingColumns=True)


def classify_changes(
    history: DataFrame, staging: DataFrame, tracked: TrackedColumns = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Preview the effect of ``history_changes`` on each entity as ``action``, ``closes`` and ``opens``."""
    # An entity's non-current versions are grouped into a single row with a null state.
    states = history.groupBy(
        "entity_id", when(col("is_current"), change_signature(tracked)).alias("state")
    ).count()
    staged = staging.select(
        "entity_id",
        change_signature(tracked).alias("state"),
        "is_deleted",
        lit(True).alias("staged"),
    )
    count_if_current = when(col("state").isNotNull(), col("count"))
    entities = (
        states.join(staged, ["entity_id", "state"], "full")
        .groupBy("entity_id")
        .agg(
            (count("staged") > 0).alias("staged"),
            F.max("is_deleted").alias("is_deleted"),
            (count("count") > 0).alias("has_versions"),
            zeroifnull(F.sum(count_if_current)).alias("current"),
            zeroifnull(F.sum(when(col("staged").isNull(), count_if_current))).alias(
                "differing"
            ),
        )
    )
    is_deleted = col("is_deleted")
    current_count = col("current")
    changed_count = col("differing")
    action = (
        when(~col("staged"), "absent")
        .when(is_deleted.isNull(), "unknown")
        .when(is_deleted, when(current_count > 0, "deleted").otherwise("ignored"))
        .when(current_count == 0, when(col("has_versions"), "revived").otherwise("new"))
        .when(changed_count > 0, "changed")
        .otherwise("unchanged")
    )
    return entities.filter(col("staged") | (current_count > 0)).select(
        "entity_id",
        action.alias("action"),
        when(is_deleted, current_count)
        .when(~is_deleted, changed_count)
        .otherwise(0)
        .alias("closes"),
        is_true(~is_deleted & (changed_count == current_count)).alias("opens"),
    )


def number_versions(
    history: DataFrame,
    like: DataFrame | None = None,
    tracked: TrackedColumns = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Return history with ``version_no``, numbering each entity's versions from 1 in write order."""
    timeline = Timeline(history if like is None else like, "entity_id", ["version_id"])
    return timeline.scan(history, version_no=position()).select(
        "entity_id", "version_no", *tracked, *VALIDITY_FIELDS
    )


def batch_states(
    loads: DataFrame, tracked: TrackedColumns = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Deduplicate to the latest load per entity and batch, dropping loads with a null key."""
    keyed_loads = loads.filter(col("entity_id").isNotNull())
    states = keyed_loads.select(
        "entity_id", "batch_ts", "load_id", *tracked, "is_deleted"
    )
    return keep_last(states, ["entity_id", "batch_ts"], ["load_id"])


def replay(
    states: DataFrame,
    line: Timeline | None = None,
    tracked: TrackedColumns = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Rebuild the numbered history in one shuffle, as if ``states`` were applied batch by batch.

    ``states`` has one row per ``entity_id`` and ``batch_ts``; rows with a null ``is_deleted`` are ignored.
    If ``states`` is expensive to sample, pass a ``batch_timeline`` of a cheaper table as ``line``.
    """
    line = line or batch_timeline(states)
    known_states = states.filter(col("is_deleted").isNotNull()).select(
        "entity_id", "batch_ts", *tracked, "is_deleted"
    )
    active_signature = when(~col("is_deleted"), change_signature(tracked))
    transitions = line.scan(known_states, before=lag_scan(active_signature)).filter(
        ~active_signature.eqNullSafe(col("before"))
    )
    intervals = line.scan(
        transitions,
        valid_to=lead_scan("batch_ts"),
        version_no=cumulative_count(~col("is_deleted")),
    )
    return intervals.filter(~col("is_deleted")).select(
        "entity_id",
        "version_no",
        *tracked,
        col("batch_ts").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def drop_zero_length_versions(history: DataFrame) -> DataFrame:
    """Keep only versions whose validity interval is open-ended or has a positive duration."""
    return history.filter(
        col("valid_to").isNull() | (col("valid_to") > col("valid_from"))
    )


def merge_late_arrivals(
    history: DataFrame, loads: DataFrame, tracked: TrackedColumns = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Rebuild the numbered history with late-arriving ``loads`` applied at their batch times, however old.

    Stored versions are converted back into their source states and replayed together with the loads.
    A load takes precedence over a stored state with the same timestamp.
    """
    versions = version_timeline(history).scan(
        drop_zero_length_versions(history), next_from=lead_scan("valid_from")
    )
    ends_in_deletion = col("valid_to").isNotNull() & ~is_true(
        col("next_from") <= col("valid_to")
    )
    open_event = struct(
        col("valid_from").alias("batch_ts"), lit(False).alias("is_deleted")
    )
    delete_event = struct(
        col("valid_to").alias("batch_ts"), lit(True).alias("is_deleted")
    )
    stored_states = versions.select(
        "entity_id",
        *tracked,
        "version_id",
        inline(
            when(ends_in_deletion, array(open_event, delete_event)).otherwise(
                array(open_event)
            )
        ),
    )
    late_states = loads.dropna(subset=["entity_id", "is_deleted"])
    late_states = late_states.select(
        "entity_id", *tracked, "load_id", "batch_ts", "is_deleted"
    )
    all_states = stored_states.unionByName(late_states, allowMissingColumns=True)
    states, state_count = counted(
        keep_last(all_states, ["entity_id", "batch_ts"], ["load_id", "version_id"])
    )
    return replay(states, batch_timeline(states, state_count), tracked)


def compact_history(history: DataFrame, tracked: TrackedColumns) -> DataFrame:
    """Compact history to a subset of tracked columns, merging contiguous versions with equal values."""
    timeline = version_timeline(history)
    with_previous = timeline.scan(
        history,
        previous_to=lag_scan("valid_to"),
        before=lag_scan(change_signature(tracked)),
    )
    is_continuation = is_true(
        (col("previous_to") == col("valid_from"))
        & (col("before") == change_signature(tracked))
    )
    sort_key = struct(*VERSION_ORDER)
    merged_versions = (
        timeline.scan(with_previous, version_no=cumulative_count(~is_continuation))
        .groupBy("entity_id", "version_no")
        .agg(
            min_by(struct(*tracked, "valid_from"), sort_key).alias("first"),
            max_by(struct("valid_to", "is_current"), sort_key).alias("last"),
            count("*").alias("merged"),
        )
    )
    return merged_versions.select(
        "entity_id", "version_no", "first.*", "last.*", "merged"
    )


def current_snapshot(
    history: DataFrame, tracked: TrackedColumns = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Return each entity's current version, or the latest if an error left several; ``current_rows`` counts them."""
    latest_version = max_by(
        struct("version_id", *tracked, "valid_from"), struct(*VERSION_ORDER)
    )
    return (
        history.filter("is_current")
        .groupBy("entity_id")
        .agg(latest_version.alias("version"), count("*").alias("current_rows"))
        .select("entity_id", "version.*", "current_rows")
    )


def count_versions_per_entity(history: DataFrame) -> DataFrame:
    return history.groupBy("entity_id").agg(
        count("*").alias("versions"), count_if("is_current").alias("current_versions")
    )


def summarize_history(history: DataFrame) -> DataFrame:
    """Return a single row of summary metrics for validating a history run."""
    return count_versions_per_entity(history).agg(
        zeroifnull(F.sum("versions")).alias("versions"),
        zeroifnull(F.sum("current_versions")).alias("current_versions"),
        count("*").alias("entities"),
        count_if(col("current_versions") == 0).alias("closed_entities"),
        zeroifnull(F.max("versions")).alias("max_versions"),
    )
