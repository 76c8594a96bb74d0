"""Maintenance and validation of the ownership edge table.

*Observations* are the edges that ``extract_tree_edges`` extracts from landed trees, including duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    call_function,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    substring_index,
    when,
)

from firmtrace.functions.attributes import is_true, matching_labels
from firmtrace.functions.shares import (
    basis_parse_status,
    fractional_digits,
    fraction,
    extract_percent_text,
)
from firmtrace.functions.times import utc_day
from firmtrace.scratch import materialize

EDGE_KEY = ["parent_id", "child_id"]

# Sorts an edge's observations from oldest to newest.
OBSERVATION_ORDER = ("fetched_at", "tree_id", "position")

# Stakes are summed in blocks of this many decimal digits, so totals are exact at any precision.
_BLOCK_DIGITS = 6


def with_shares(edges: DataFrame) -> DataFrame:
    """Parse each basis into a ``fraction`` and add its parse status as ``reading``."""
    return edges.withColumns(
        {"fraction": fraction("basis"), "reading": basis_parse_status(col("basis"))}
    )


def latest_edges(
    observations: DataFrame, order_by: Sequence[str] = OBSERVATION_ORDER
) -> DataFrame:
    """Return one row per edge with its latest basis, even if null, and its observation count as ``sightings``."""
    return observations.groupBy(*EDGE_KEY).agg(
        max_by("basis", struct(*order_by)).alias("basis"), count("*").alias("sightings")
    )


def with_upsert_action(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Add each edge's upsert ``action`` against the stored table: 'inserted', 'changed' or 'same'."""
    existing = col("before")
    action = (
        when(existing.isNull(), "inserted")
        .when(existing["basis"].eqNullSafe(col("basis")), "same")
        .otherwise("changed")
    )
    joined = updates.join(
        stored.select(*EDGE_KEY, struct("basis").alias("before")), EDGE_KEY, "left"
    )
    return joined.withColumn("action", action).drop("before")


def daily_edges(observations: DataFrame) -> DataFrame:
    """Return each edge's latest basis for every UTC ``day`` on which it was observed."""
    by_edge_and_day = observations.groupBy(
        *EDGE_KEY, utc_day("fetched_at").alias("day")
    )
    return materialize(
        by_edge_and_day.agg(max_by("basis", struct(*OBSERVATION_ORDER)).alias("basis"))
    )


def stale_edges(stored: DataFrame, observations: DataFrame) -> DataFrame:
    """Return stored edges whose child had only other parents on the last day it was observed."""
    observed_edges = materialize(
        observations.groupBy(*EDGE_KEY).agg(
            utc_day(F.max("fetched_at")).alias("seen_on")
        )
    )
    current_parents = (
        observed_edges.groupBy("child_id", "seen_on")
        .agg(
            count("*").alias("present_parents"),
            F.min("parent_id").alias("new_parent_id"),
        )
        .groupBy("child_id")
        .agg(
            F.max(struct("seen_on", "present_parents", "new_parent_id")).alias(
                "last_day"
            )
        )
        .select("child_id", "last_day.*")
    )
    stale = stored.join(current_parents, "child_id").join(
        observed_edges, [*EDGE_KEY, "seen_on"], "left_anti"
    )
    return stale.select(
        *EDGE_KEY, "basis", "seen_on", "present_parents", "new_parent_id"
    )


def reconcile_edges(stored: DataFrame, observations: DataFrame) -> DataFrame:
    """Label current edges with their upsert ``action`` and other stored edges as 'kept' or 'removed'.

    A child's current parents are those listed on the last day it was observed. Its other edges are stale:
    stored ones are marked 'removed', and those that appear only in older trees are omitted.
    """
    observed_edges = materialize(
        observations.groupBy(*EDGE_KEY).agg(
            max_by("basis", struct(*OBSERVATION_ORDER)).alias("basis"),
            utc_day(F.max("fetched_at")).alias("seen_on"),
        )
    )
    child_last_seen = materialize(
        observed_edges.groupBy("child_id").agg(F.max("seen_on").alias("seen_on"))
    )
    current_edges = observed_edges.join(
        child_last_seen, ["child_id", "seen_on"]
    ).select(*stored.columns)
    unmatched = stored.join(current_edges, EDGE_KEY, "left_anti").join(
        child_last_seen, "child_id", "left"
    )
    action = when(isnull("seen_on"), "kept").otherwise("removed").alias("action")
    return with_upsert_action(current_edges, stored).unionByName(
        unmatched.select(*stored.columns, action)
    )


def edges_as_of(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return the edges valid on ``as_of_date``, given the output of ``edge_versions``."""
    is_effective = (col("valid_from") <= lit(as_of_date)) & ~is_true(
        col("valid_to") <= lit(as_of_date)
    )
    return versions.filter(is_effective).select(*EDGE_KEY, "basis")


def edge_versions(observations: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each edge and its basis at daily granularity.

    A version ends on the first later day on which its child is observed without the edge or with another basis.
    Days without an observation of the child are ignored. Windows run over daily rows, never raw observations.
    """
    daily = daily_edges(observations)
    next_seen = lead("day").over(Window.partitionBy("child_id").orderBy("day"))
    child_days = (
        daily.select("child_id", "day").distinct().withColumn("next_seen", next_seen)
    )

    edge_window = Window.partitionBy(*EDGE_KEY).orderBy("day")
    previous = lag(struct("next_seen", "basis")).over(edge_window)
    is_same_version = is_true(previous["next_seen"] == col("day")) & previous[
        "basis"
    ].eqNullSafe(col("basis"))
    return (
        daily.join(child_days, ["child_id", "day"])
        .withColumn("opens_on", when(~is_same_version, col("day")))
        .withColumn("valid_from", F.max("opens_on").over(edge_window))
        .groupBy(*EDGE_KEY, "valid_from", "basis")
        .agg(max_by("next_seen", "day").alias("valid_to"))
        .select(
            *EDGE_KEY,
            "valid_from",
            "valid_to",
            "basis",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def over_owned(edges: DataFrame) -> DataFrame:
    """Return the ``child_id`` values whose parseable stakes sum to more than 100%, using exact arithmetic.

    The integer part and each block of decimal digits are summed separately, then the carries are propagated.
    """
    percent = col("percent")
    # A single stake above 100% already exceeds the limit, so cap its integer part to avoid 64-bit overflow.
    integer_part = least(
        concat(lit("0"), substring_index(percent, ".", 1)).cast("double"), lit(101.0)
    )
    padded = concat(fractional_digits(percent), lit("0" * (_BLOCK_DIGITS - 1)))
    blocks = regexp_extract_all(padded, lit(f"[0-9]{{{_BLOCK_DIGITS}}}"), 0).cast(
        "array<bigint>"
    )
    block_sums = (
        edges.select("child_id", extract_percent_text("basis").alias("percent"))
        .filter(percent.isNotNull())
        .select(
            "child_id",
            posexplode(array_prepend(blocks, integer_part.cast("bigint"))).alias(
                "place", "block"
            ),
        )
        .groupBy("child_id", "place")
        .agg(F.sum("block").alias("total"))
        .groupBy("child_id")
        .agg(
            sort_array(collect_list(struct("place", "total")), asc=False).alias(
                "columns"
            )
        )
    )

    def add_carry(acc: Column, block: Column) -> Column:
        # Rounding every carry up gives the sum rounded up to a whole percent.
        base = 10**_BLOCK_DIGITS
        return block["total"] + call_function("div", acc + (base - 1), lit(base))

    return block_sums.filter(
        aggregate("columns", lit(0).cast("bigint"), add_carry) > 100
    ).select("child_id")


def audit_edges(edges: DataFrame, staging: DataFrame) -> DataFrame:
    """Return one row per edge and issue: a self-loop, an unknown or deleted endpoint, or an over-owned child."""

    def get_endpoint_status(role: str) -> DataFrame:
        return staging.select(
            col("entity_id").alias(f"{role}_id"),
            is_true("is_deleted").alias(f"{role}_deleted"),
        )

    children = get_endpoint_status("child").join(
        over_owned(edges).withColumn("over_owned", lit(True)), "child_id", "full"
    )
    enriched = edges.join(get_endpoint_status("parent"), "parent_id", "left").join(
        children, "child_id", "left"
    )
    issues = {
        "self_loop": col("parent_id") == col("child_id"),
        "unknown_parent": col("parent_deleted").isNull(),
        "unknown_child": col("child_deleted").isNull(),
        "deleted_parent": col("parent_deleted"),
        "deleted_child": col("child_deleted"),
        "over_owned": col("over_owned"),
    }
    return enriched.select(*EDGE_KEY, explode(matching_labels(issues)).alias("issue"))
