"""Queries that replay whole input tables through the streaming jobs in batches, restarting between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmtrace.defaults import FEED_START
from firmtrace.queries.trial import create_scratch_store
from firmtrace.sources.schemas import CURSORS, EDGES, HISTORY, STAGING
from firmtrace.sources.tables import read_table
from firmtrace.streaming.entities import DistressAlerts, HistoryStream, StagingUpsert
from firmtrace.streaming.feed import (
    ChangeBursts,
    FeedDedup,
    HourlyChanges,
    UnansweredChanges,
)
from firmtrace.streaming.groups import EdgeUpsert, GroupActivity
from firmtrace.streaming.ingest import IngestStream
from firmtrace.streaming.job import StreamJob
from firmtrace.streaming.replay import replay


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the change feed as a stream and return staging, flagging the entities that have a current version."""
    store = create_scratch_store(spark, data_dir, STAGING, HISTORY, CURSORS)
    return _replay_stream(
        IngestStream(
            store, lambda: read_table(spark, data_dir, "entity_responses"), FEED_START
        ),
        data_dir,
    )


def stream_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once change stream into a table with one row per change event."""
    return _replay_stream(FeedDedup(create_scratch_store(spark)), data_dir)


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the delivery count, late delivery count and maximum change id per source and event-time hour."""
    return _replay_stream(HourlyChanges(create_scratch_store(spark)), data_dir)


def stream_change_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each entity's change events into bursts, so that one lookup can cover a whole burst."""
    return _replay_stream(ChangeBursts(create_scratch_store(spark)), data_dir)


def stream_unanswered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the change and lookup streams, and return the change events with no response within an hour."""
    return _replay_stream(
        UnansweredChanges(create_scratch_store(spark), FEED_START), data_dir
    )


def stream_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each entity from a stream of raw lookup responses."""
    return _replay_stream(StagingUpsert(create_scratch_store(spark)), data_dir)


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD2 history from a stream of loads, correcting it for late-arriving rows."""
    return _replay_stream(HistoryStream(create_scratch_store(spark)), data_dir)


def stream_distress_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of alerts for companies that go bankrupt or enter liquidation."""
    return _replay_stream(DistressAlerts(create_scratch_store(spark)), data_dir)


def stream_edge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the edge table from a stream of ownership trees."""
    return _replay_stream(
        EdgeUpsert(create_scratch_store(spark, data_dir, EDGES)), data_dir
    )


def stream_group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the change stream by root entity into daily activity per corporate group."""
    return _replay_stream(
        GroupActivity(create_scratch_store(spark, data_dir, EDGES)), data_dir
    )


def _replay_stream(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(
        job, {name: read_table(job.store.spark, data_dir, name) for name in job.inputs}
    )
