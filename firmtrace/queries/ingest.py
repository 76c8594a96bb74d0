"""End-to-end ingestion runs, recovery from interruptions and failures, and store setup."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from firmtrace.concurrency import run_concurrently
from firmtrace.defaults import (
    FEED_PAGE_SIZE,
    FEED_START,
    GROUP_INDUSTRY,
    MAIN_SOURCE,
    RUN_TIME,
)
from firmtrace.operators import scd2
from firmtrace.operators.feed import get_stored_cursor
from firmtrace.operators.keyed import keep_first, keep_last, union_all
from firmtrace.plans import setup
from firmtrace.plans.backfill import backfill
from firmtrace.plans.groups import GroupRefreshJob, publish_overview
from firmtrace.plans.ingest import IngestJob, LookupsFailedError, ingest_with_quarantine
from firmtrace.plans.paging import PagedIngest
from firmtrace.plans.publishing import publish
from firmtrace.queries.trial import create_scratch_store
from firmtrace.scratch import new_scratch_location
from firmtrace.sources.database import Database, in_memory_database
from firmtrace.sources.schemas import (
    BIGINT,
    CORE_TABLE_INPUTS,
    CORE_TABLES,
    CURSORS,
    HISTORY,
    INPUT_SCHEMAS,
    STAGING,
)
from firmtrace.sources.store import Store
from firmtrace.sources.tables import (
    read_calls,
    read_json_lines,
    read_table,
    write_json_lines,
)

log = logging.getLogger(__name__)

# Spark config key for the database URL used by ``publish_to_database``.
DATABASE_URL_SETTING = "spark.firmtrace.databaseUrl"


def ingest_run(
    spark: SparkSession,
    data_dir: str,
    source: str = MAIN_SOURCE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the incremental job once and return the resulting history. A failed run leaves the store unchanged."""
    store = _create_ingest_store(spark, data_dir)
    with _log_and_suppress_lookup_failure():
        IngestJob(store, source, run_time, FEED_START).run(
            *_read_feed_and_responses(spark, data_dir)
        )
    return scd2.number_versions(
        store.history.read(), like=read_table(spark, data_dir, "entity_history")
    )


def ingest_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw feed pages into an empty store, and return staging with version counts and the cursor."""
    store = create_scratch_store(spark)
    landing_location = new_scratch_location(spark, "pages")
    write_json_lines(read_table(spark, data_dir, "feed_pages"), landing_location)
    pages = read_json_lines(spark, landing_location, "feed_pages")
    responses = read_table(spark, data_dir, "entity_responses")
    with _log_and_suppress_lookup_failure():
        replace(_create_ingest_job(store), first_cursor=None).run_on_pages(
            pages, responses
        )
    return _build_staging_overview(store).drop("current_versions")


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the job after the staging load, then after the history update, then run it fully; return staging.

    Each restart relies only on persisted state. The result matches that of a single uninterrupted run.
    """
    store_location = _create_ingest_store(spark, data_dir).location
    inputs = _read_feed_and_responses(spark, data_dir)
    with _log_and_suppress_lookup_failure():
        first_job = _create_ingest_job(Store(spark, store_location))
        first_job.load_staging(first_job.prepare(*inputs))

        second_job = _create_ingest_job(Store(spark, store_location))
        second_job.load_staging(second_job.prepare(*inputs))
        second_job.update_history()

        _create_ingest_job(Store(spark, store_location)).run(*inputs)
    return _build_staging_overview(Store(spark, store_location))


def ingest_rollback_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a run with each key's first response, then retry with its latest; return store metrics per attempt."""
    store = _create_ingest_store(spark, data_dir)
    attempt_summaries = []
    for attempt, deduplicate in enumerate((keep_first, keep_last), start=1):
        job = _create_ingest_job(store)
        try:
            batch = job.prepare(*_read_feed_and_responses(spark, data_dir), deduplicate)
            job.apply(batch)
        except LookupsFailedError as error:
            log.warning("attempt %d changed nothing: %s", attempt, error)
            batch = error.batch
        attempt_summaries.append(
            _snapshot_store_counts(store).select(
                lit(attempt).alias("attempt"),
                lit(batch.lookups.keys).cast(BIGINT).alias("changed_keys"),
                lit(batch.lookups.failed).cast(BIGINT).alias("bad_keys"),
                lit(not batch.lookups.failed).alias("committed"),
                "*",
            )
        )
    return union_all(attempt_summaries)


def ingest_hourly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty store as if the feed had been ingested hourly, and return its history."""
    return backfill(
        create_scratch_store(spark),
        *_read_feed_and_responses(spark, data_dir),
        MAIN_SOURCE,
        FEED_START,
    )


def ingest_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every source in one run that quarantines bad keys; return each source's outcome and cursor."""
    store = _create_ingest_store(spark, data_dir)
    return ingest_with_quarantine(
        store, *_read_feed_and_responses(spark, data_dir), RUN_TIME, FEED_START
    )


def ingest_paged_runs(
    spark: SparkSession, data_dir: str, page_size: int = FEED_PAGE_SIZE
) -> DataFrame:
    """Process the backlog in hourly runs of one page each, and return each run's counts and cursor."""
    job = PagedIngest(
        _create_ingest_store(spark, data_dir),
        MAIN_SOURCE,
        page_size,
        RUN_TIME,
        FEED_START,
    )
    return job.run(*_read_feed_and_responses(spark, data_dir))


def company_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest and group jobs on one store; publish each current company with its primary ultimate parent."""
    store = create_scratch_store(spark, data_dir, *CORE_TABLES)
    pages = read_calls(spark, data_dir, "search_pages")
    trees = read_table(spark, data_dir, "group_trees")

    def ingest() -> None:
        with _log_and_suppress_lookup_failure():
            _create_ingest_job(store).run(*_read_feed_and_responses(spark, data_dir))

    run_concurrently(
        spark,
        ingest,
        lambda: GroupRefreshJob(store, GROUP_INDUSTRY).load_edges(pages, trees),
    )
    return publish_overview(store)


def store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four core tables from existing data, rerun to exercise idempotency, and describe their schemas."""
    store = create_scratch_store(spark)
    input_names = CORE_TABLE_INPUTS | {STAGING.name: "legacy_staging"}
    initial_data = {
        table: read_table(spark, data_dir, name) for table, name in input_names.items()
    }
    for _ in range(2):
        setup.create_tables(store, RUN_TIME, initial_data)
    return setup.describe_tables(store)


def staging_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a staging table that predates soft deletes, rerun to exercise idempotency, and upsert newer rows."""
    store = create_scratch_store(spark)
    legacy_spec = replace(STAGING, schema=INPUT_SCHEMAS["legacy_staging"])
    store.table(legacy_spec).replace(read_table(spark, data_dir, "legacy_staging"))
    for _ in range(2):
        setup.add_missing_columns(store.staging, RUN_TIME)
    updates = read_table(spark, data_dir, "entity_staging")
    store.staging.upsert(updates)
    origins = updates.select("entity_id", lit("new").alias("origin"))
    return (
        store.staging.read()
        .join(origins, "entity_id", "left")
        .fillna({"origin": "legacy"})
    )


def publish_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the four core tables into a database, and return the sent and stored row counts per table.

    The target is configured by ``spark.firmtrace.databaseUrl``. If unset, a new in-memory Derby database
    is used, which exists only within one process and therefore works only in local mode.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    with (
        nullcontext(Database(spark, url)) if url else in_memory_database(spark)
    ) as database:
        return publish(create_scratch_store(spark, data_dir, *CORE_TABLES), database)


def _create_ingest_store(spark: SparkSession, data_dir: str) -> Store:
    return create_scratch_store(spark, data_dir, STAGING, HISTORY, CURSORS)


def _read_feed_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "change_feed"), read_table(
        spark, data_dir, "entity_responses"
    )


def _create_ingest_job(store: Store) -> IngestJob:
    return IngestJob(store, MAIN_SOURCE, RUN_TIME, FEED_START)


@contextmanager
def _log_and_suppress_lookup_failure() -> Iterator[None]:
    try:
        yield
    except LookupsFailedError as error:
        log.warning("the run changed nothing: %s", error)


def _build_staging_overview(store: Store) -> DataFrame:
    """Return the staging table with per-entity version counts and the main source's cursor."""
    cursor_id = lit(get_stored_cursor(store.cursors.read(), MAIN_SOURCE)).cast(BIGINT)
    staging_with_counts = store.staging.read().join(
        scd2.count_versions_per_entity(store.history.read()), "entity_id", "left"
    )
    return staging_with_counts.fillna(0, ["versions", "current_versions"]).withColumn(
        "cursor_id", cursor_id
    )


def _snapshot_store_counts(store: Store) -> DataFrame:
    """Return a single-row snapshot of the store's row counts and cursor, unaffected by later writes."""
    cursor = (
        store.cursors.read()
        .filter(col("source") == MAIN_SOURCE)
        .select(F.max("last_id"))
    )
    version_counts = store.history.read().select(
        count("*").alias("versions"), count_if("is_current").alias("current_versions")
    )
    staging_count = store.staging.read().select(count("*"))
    return version_counts.select(
        staging_count.scalar().alias("staged_rows"),
        "*",
        cursor.scalar().alias("cursor_id"),
    )
