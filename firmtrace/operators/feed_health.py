"""Reports on the latency and completeness of change feed ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from firmtrace.functions.attributes import is_true
from firmtrace.functions.times import hour_end, micros_between
from firmtrace.operators.feed import first_arrivals, hourly_cursors, with_hourly_run
from firmtrace.operators.keyed import aggregate_after_skewed_join
from firmtrace.operators.responses import (
    FAIL,
    SKIP,
    yields_staging_row,
    parse_responses,
    is_answer,
)
from firmtrace.operators.temporal import AsOfStrategy, TimeSeries, asof_join
from firmtrace.scratch import materialize


def find_skipped_notices(feed: DataFrame) -> DataFrame:
    """Find late-arriving notices that an hourly cursor skips because higher ids arrived in an earlier hour.

    ``covered`` is true if another notice triggers a lookup of the entity in the same run or a later one.
    """
    cursors = hourly_cursors(feed)
    skipped = with_hourly_run(first_arrivals(feed, "source"), cursors).filter(
        ~col("taken")
    )
    # A redelivery in a later hour is never consumed, so this side needs no deduplication.
    consumed = with_hourly_run(feed, cursors).filter("taken")
    last_lookups = consumed.groupBy("source", "entity_id").agg(
        F.max("run_at").alias("last_lookup")
    )
    return skipped.join(
        materialize(last_lookups), ["source", "entity_id"], "left"
    ).select(
        "source",
        "change_id",
        "entity_id",
        "received_at",
        "cursor_id",
        is_true(col("last_lookup") >= col("run_at")).alias("covered"),
    )


def fetch_latency(feed: DataFrame, responses: DataFrame) -> DataFrame:
    """Match each notice to the first answered lookup at or after its arrival, with the latency in microseconds."""
    answered_lookups = responses.filter(is_answer()).select(
        "request_id", "fetched_at", "response_id", "status"
    )
    matched = asof_join(
        TimeSeries(
            first_arrivals(feed), "entity_id", "received_at", "change_id", like=feed
        ),
        TimeSeries(answered_lookups, "request_id", "fetched_at", "response_id"),
        AsOfStrategy.AT_OR_AFTER,
        "answer",
    )
    return matched.select(
        "change_id",
        "entity_id",
        "received_at",
        "answer.response_id",
        "answer.status",
        micros_between("received_at", "answer.fetched_at").alias("wait_us"),
    )


def hourly_run_counts(feed: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the volume, simulated lookup outcomes and high-water mark for each source and hourly run."""
    deliveries = feed.withColumn("run_at", hour_end("received_at"))
    volumes = deliveries.groupBy("source", "run_at").agg(
        count("*").alias("deliveries"),
        count_distinct("change_id").alias("changes"),
        F.max("change_id").alias("newest_id"),
    )
    keys = deliveries.groupBy("source", "run_at", "entity_id").agg(
        F.max("change_id").alias("change_id")
    )
    routes = parse_responses(responses).select(
        "request_id", "fetched_at", "response_id", "route"
    )
    lookups = asof_join(
        TimeSeries(keys, "entity_id", "run_at", "change_id", like=deliveries),
        TimeSeries(routes, "request_id", "fetched_at", "response_id", like=responses),
        AsOfStrategy.BEFORE,
        "response",
    )
    outcomes = (
        lookups.select("source", "run_at", "response.route")
        .groupBy("source", "run_at")
        .agg(
            count("*").alias("changed_keys"),
            count_if(yields_staging_row()).alias("loaded"),
            count_if(col("route") == SKIP).alias("skipped"),
            count_if(col("route") == FAIL).alias("failed"),
            count_if(col("route").isNull()).alias("unanswered"),
        )
    )
    high_water_mark = F.max("newest_id").over(
        Window.partitionBy("source").orderBy("run_at")
    )
    return (
        volumes.join(outcomes, ["source", "run_at"])
        .withColumn("high_water", high_water_mark)
        .drop("newest_id")
    )


def find_entities_to_refetch(feed: DataFrame, staging: DataFrame) -> DataFrame:
    """Find entities with notices not reflected in staging, with a ``reason``: 'missing', 'undated' or 'stale'."""
    staged = staging.select("entity_id", "fetched_at", lit(True).alias("staged"))
    reason = (
        when(col("staged").isNull(), "missing")
        .when(col("fetched_at").isNull(), "undated")
        .when(col("fetched_at") < col("received_at"), "stale")
    )
    unapplied_notices = (
        first_arrivals(feed)
        .join(staged, "entity_id", "left")
        .filter(reason.isNotNull())
    )
    return aggregate_after_skewed_join(
        unapplied_notices,
        ["entity_id", reason.alias("reason"), "fetched_at"],
        count("*").alias("notices"),
        F.min("received_at").alias("waiting_since"),
    )
