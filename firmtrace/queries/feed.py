"""Queries on the change feed: pending notices, cursor advancement and feed health."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmtrace.defaults import FEED_PAGE_SIZE, FEED_START, RUN_TIME
from firmtrace.operators import feed, feed_health, sketches
from firmtrace.plans.ingest import commit_cursors
from firmtrace.plans.loading import load_feed_pages
from firmtrace.queries.trial import round_trip_table, create_scratch_store
from firmtrace.scratch import materialize
from firmtrace.sources.schemas import CURSORS
from firmtrace.sources.tables import read_calls, read_table


def feed_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode landed feed pages into a table with one typed row per notice, quarantining unreadable pages."""
    return load_feed_pages(
        create_scratch_store(spark), read_calls(spark, data_dir, "feed_pages")
    )


def feed_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's pending notices: those after its cursor, or from the start time if it has none."""
    return feed.pending_notices(_read_pending_deliveries(spark, data_dir))


def feed_bootstrap(
    spark: SparkSession, data_dir: str, start: datetime = FEED_START
) -> DataFrame:
    """Return all notices from ``start`` onward, as read on the first run or after the cursors are lost."""
    return feed.deduplicate_notices(
        _read_feed(spark, data_dir).filter(feed.is_pending(None, start))
    )


def feed_next_page(
    spark: SparkSession, data_dir: str, size: int = FEED_PAGE_SIZE
) -> DataFrame:
    """Return each source's next page of pending notices, with the next cursor and remaining backlog."""
    return feed.next_page(_read_pending_deliveries(spark, data_dir), size)


def feed_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of the entities to look up for the pending notices of all sources."""
    return feed.changed_keys(_read_pending_deliveries(spark, data_dir))


def cursor_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each source's cursor past its pending notices, commit it, and return the old and new values."""
    store = create_scratch_store(spark, data_dir, CURSORS)
    advanced_cursors = materialize(
        feed.advance_cursors(
            store.cursors.read(), _read_pending_deliveries(spark, data_dir), RUN_TIME
        )
    )
    commit_cursors(store, advanced_cursors)
    return advanced_cursors


def feed_skipped_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving notices that an hourly cursor skipped, and whether another notice covered each."""
    return feed_health.find_skipped_notices(_read_feed(spark, data_dir))


def feed_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency from each notice's arrival to the first answered lookup of its entity."""
    return feed_health.fetch_latency(
        _read_feed(spark, data_dir), read_table(spark, data_dir, "entity_responses")
    )


def ingest_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes, distinct keys, lookup outcomes and the high-water mark per source and hourly run."""
    return feed_health.hourly_run_counts(
        _read_feed(spark, data_dir), read_calls(spark, data_dir, "entity_responses")
    )


def staging_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities to refetch, because a notice arrived after their last load or they were never loaded."""
    return feed_health.find_entities_to_refetch(
        _read_feed(spark, data_dir), read_table(spark, data_dir, "entity_staging")
    )


def approx_changed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct entities per source by day, trailing week and all time, from stored daily sketches."""
    summaries = round_trip_table(
        sketches.daily_summaries(_read_feed(spark, data_dir)),
        "daily_summaries",
        "source",
        "day",
    )
    return sketches.estimate_changed_entities(summaries)


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay between a change and its delivery, per source and day."""
    return sketches.estimate_delay_percentiles(_read_feed(spark, data_dir))


def approx_busiest_entities(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return each source's heavy-hitter entities, with their estimated delivery counts."""
    return sketches.find_heavy_hitters(_read_feed(spark, data_dir), min_share)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_feed")


def _read_pending_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.pending_deliveries(
        _read_feed(spark, data_dir),
        read_table(spark, data_dir, "feed_cursors"),
        FEED_START,
    )
