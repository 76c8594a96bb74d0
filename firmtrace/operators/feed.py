"""Incremental reads of the change feed: pending notices, pages, changed keys and cursors.

A notice only signals that an entity changed. Each source has a cursor, the highest ``change_id`` processed
so far. Deliveries may be duplicated or arrive late.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    row_number,
    when,
)

from firmtrace.functions.documents import parse_iso_timestamp
from firmtrace.functions.times import hour_end, timestamp_literal
from firmtrace.operators.calls import explode_page_items
from firmtrace.operators.timeline import with_global_row_number
from firmtrace.scratch import counted, materialize

# Maximum number of cursors to push down into the feed scan as a filter.
MAX_PUSHED_CURSORS = 64


def page_notices(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed feed pages into one typed row per notice. Unparseable fields become null; the row is kept."""
    return explode_page_items(parsed_pages).select(
        "page_id",
        "position",
        col("item.oppdateringsid").try_cast("bigint").alias("change_id"),
        col("item.organisasjonsnummer").alias("entity_id"),
        parse_iso_timestamp(col("item.dato")).alias("changed_at"),
    )


def notices_to_feed(notices: DataFrame, source: str) -> DataFrame:
    """Drop notices with a null change or entity id and tag the rest with ``source``."""
    return notices.dropna(subset=["change_id", "entity_id"]).withColumn(
        "source", lit(source)
    )


def get_stored_cursor(cursors: DataFrame, source: str) -> int | None:
    """Return the source's last processed change id, or None if its row is missing or the id is null."""
    row = cursors.filter(col("source") == source).first()
    return row.last_id if row else None


def is_pending(cursor: int | None, start: datetime) -> Column:
    """Check whether a notice is past the cursor or, without a cursor, has ``changed_at`` at or after ``start``."""
    return (
        col("changed_at") >= timestamp_literal(start)
        if cursor is None
        else col("change_id") > cursor
    )


def pending_deliveries(
    feed: DataFrame, cursors: DataFrame, start: datetime
) -> DataFrame:
    """Return the pending rows of all sources, including duplicates, with the source's cursor as ``previous_id``.

    ``feed`` may be a stream. Up to ``MAX_PUSHED_CURSORS`` cursors are inlined as literals, so Parquet
    predicate pushdown skips data that was already processed. Above that limit, the cursors are joined.
    """
    stored_cursors = cursors.filter(col("last_id").isNotNull()).select(
        "source", col("last_id").alias("previous_id")
    )
    cursor_map = dict(stored_cursors.take(MAX_PUSHED_CURSORS + 1))
    if len(cursor_map) > MAX_PUSHED_CURSORS:
        after_cursor = col("change_id") > col("previous_id")
        return feed.join(stored_cursors, "source", "left").filter(
            coalesce(after_cursor, is_pending(None, start))
        )

    source = col("source")
    filters = [
        (source == name) & is_pending(cursor, start)
        for name, cursor in cursor_map.items()
    ]
    bootstrap_filter = ~source.isin(list(cursor_map)) & is_pending(None, start)
    previous_id = coalesce(
        *[when(source == name, cursor) for name, cursor in cursor_map.items()],
        lit(None),
    )
    return feed.filter(reduce(or_, filters, bootstrap_filter)).withColumn(
        "previous_id", previous_id.cast("bigint")
    )


def deduplicate_notices(deliveries: DataFrame, *kept: str) -> DataFrame:
    """Deduplicate by source, change and entity, keeping the earliest timestamps.

    ``kept`` names extra columns to retain, which must be constant within a source.
    """
    return deliveries.groupBy("source", "change_id", "entity_id", *kept).agg(
        F.min("changed_at").alias("changed_at"),
        F.min("received_at").alias("received_at"),
    )


def pending_notices(pending: DataFrame) -> DataFrame:
    """Deduplicate pending deliveries and add the ``mode`` that selected them: 'cursor' or 'bootstrap'."""
    mode = when(col("previous_id").isNull(), "bootstrap").otherwise("cursor")
    return (
        deduplicate_notices(pending, "previous_id")
        .withColumn("mode", mode)
        .drop("previous_id")
    )


def next_page(pending: DataFrame, size: int) -> DataFrame:
    """Return each source's ``size`` oldest pending notices, with the next cursor and remaining backlog.

    For page sizes up to 1,000 (``spark.sql.optimizer.windowGroupLimitThreshold``), Spark applies the limit
    within each task first, so a large source is never sorted in a single partition.
    """
    notices = pending.select("source", "change_id", "entity_id").distinct()
    source_window = Window.partitionBy("source")
    ranked = notices.withColumn(
        "position", row_number().over(source_window.orderBy("change_id", "entity_id"))
    )
    return (
        ranked.filter(col("position") <= size)
        .join(notices.groupBy("source").count(), "source")
        .select(
            "source",
            "position",
            "change_id",
            "entity_id",
            F.max("change_id").over(source_window).alias("next_cursor"),
            greatest(col("count") - size, lit(0)).alias("backlog"),
        )
    )


def changed_keys(pending: DataFrame) -> DataFrame:
    """Return the entities to look up, numbered in key order, with their change counts."""
    keys, key_count = counted(
        pending.groupBy("entity_id").agg(
            count_distinct("change_id").alias("changes"),
            F.max("change_id").alias("last_change_id"),
        )
    )
    numbered = with_global_row_number(keys, key_count, ["entity_id"], "position")
    return numbered.select("entity_id", "position", "changes", "last_change_id")


def advance_cursors(
    cursors: DataFrame, pending: DataFrame, committed_at: datetime
) -> DataFrame:
    """Advance each source's cursor to its highest pending change id. A cursor never moves backwards."""
    pending_stats = pending.groupBy("source").agg(
        count_distinct("change_id").alias("changes"),
        F.max("change_id").alias("newest_id"),
    )
    previous_id = col("last_id")
    advanced_id = when(
        col("newest_id").isNotNull(),
        greatest("newest_id", coalesce(previous_id, lit(0))),
    )
    last_id = coalesce(advanced_id, previous_id)
    return cursors.join(pending_stats, "source", "full").select(
        "source",
        previous_id.alias("previous_id"),
        coalesce("changes", lit(0)).alias("changes"),
        last_id.alias("last_id"),
        when(last_id.isNotNull(), timestamp_literal(committed_at))
        .otherwise(col("committed_at"))
        .alias("committed_at"),
    )


def first_arrivals(feed: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per distinct notice, with the earliest ``received_at`` of its deliveries."""
    return feed.groupBy(*extra_keys, "change_id", "entity_id").agg(
        F.min("received_at").alias("received_at")
    )


def hourly_cursors(feed: DataFrame) -> DataFrame:
    """Return the starting ``cursor_id`` of each source's hourly run ending at ``run_at``; null for its first run.

    The result has one row per source and hour, regardless of feed size.
    """
    hourly_max_ids = feed.groupBy(
        "source", hour_end("received_at").alias("run_at")
    ).agg(F.max("change_id").alias("newest_id"))
    earlier_runs = (
        Window.partitionBy("source")
        .orderBy("run_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        hourly_max_ids.select(
            "source", "run_at", F.max("newest_id").over(earlier_runs).alias("cursor_id")
        )
    )


def with_hourly_run(deliveries: DataFrame, cursors_by_hour: DataFrame) -> DataFrame:
    """Add the ``run_at`` and ``cursor_id`` of each row's hourly run, and flag rows it consumes as ``taken``."""
    joined = deliveries.withColumn("run_at", hour_end("received_at")).join(
        cursors_by_hour, ["source", "run_at"]
    )
    return joined.withColumn(
        "taken", col("cursor_id").isNull() | (col("change_id") > col("cursor_id"))
    )
