"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from firmtrace import defaults
from firmtrace.operators.keyed import ConstraintError
from firmtrace.plans import setup
from firmtrace.plans.backfill import backfill
from firmtrace.plans.erasure import erase_removed_entities
from firmtrace.plans.groups import GroupRefreshJob, prune_edges, publish_overview
from firmtrace.plans.ingest import IngestJob, LookupsFailedError, ingest_with_quarantine
from firmtrace.plans.landing import LandingJob
from firmtrace.plans.loading import load_extract, reconcile_with_listing
from firmtrace.plans.paging import PagedIngest
from firmtrace.plans.publishing import publish
from firmtrace.plans.versioning import update_history
from firmtrace.queries import catalog
from firmtrace.session import build_session
from firmtrace.sources.api import RegisterApi
from firmtrace.sources.database import Database
from firmtrace.sources.schemas import CORE_TABLE_INPUTS, CORE_TABLES, INPUT_SCHEMAS
from firmtrace.sources.store import Store
from firmtrace.sources.tables import has_table, literal_rows, read_calls, read_table
from firmtrace.streaming.entities import DistressAlerts, HistoryStream, StagingUpsert
from firmtrace.streaming.feed import (
    ChangeBursts,
    FeedDedup,
    HourlyChanges,
    UnansweredChanges,
)
from firmtrace.streaming.groups import EdgeUpsert, GroupActivity
from firmtrace.streaming.ingest import IngestStream

log = logging.getLogger(__name__)

STREAM_JOBS = {
    job.name: job
    for job in (
        IngestStream,
        StagingUpsert,
        HistoryStream,
        EdgeUpsert,
        FeedDedup,
        HourlyChanges,
        ChangeBursts,
        UnansweredChanges,
        DistressAlerts,
        GroupActivity,
    )
}

# Database credentials are read from these environment variables to keep them off the command line.
CREDENTIAL_VARIABLES = {
    "user": "FIRMTRACE_DB_USER",
    "password": "FIRMTRACE_DB_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. Return exit code 1 on failed lookups or a constraint violation."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firmtrace").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except (LookupsFailedError, ConstraintError) as error:
        log.error("%s", error)
        return 1
    return 0


def run_setup(spark: SparkSession, args: Namespace) -> None:
    """Create the store's missing tables and migrate outdated schemas."""
    store = Store(spark, args.state)
    imports = {
        table: read_table(spark, args.import_from, name)
        for table, name in CORE_TABLE_INPUTS.items()
        if args.import_from and has_table(spark, args.import_from, name)
    }
    setup.create_tables(store, args.run_time, imports)
    for spec in CORE_TABLES:
        setup.add_missing_columns(store.table(spec), args.run_time)


def run_land_changes(spark: SparkSession, args: Namespace) -> None:
    """Fetch the changes since the cursor, the changed entities and their group trees from the web API."""
    if has_table(spark, args.data, "change_feed"):
        landed_feed = read_table(spark, args.data, "change_feed")
    else:
        landed_feed = literal_rows(spark, INPUT_SCHEMAS["change_feed"])
    cursors = Store(spark, args.state).cursors.read()
    page_size = args.page_size or defaults.FEED_PAGE_SIZE
    _landing(args).catch_up(
        landed_feed, cursors, args.source, args.start, page_size
    ).show()


def run_land_groups(spark: SparkSession, args: Namespace) -> None:
    """Fetch an industry's search pages and the trees of its group members from the web API."""
    _landing(args).search_groups(
        spark, args.industry, args.page_size or defaults.TRIAL_HITS, args.pages
    ).show()


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest one source's pending changes, all or nothing."""
    job = IngestJob(
        Store(spark, args.state), args.source, args.run_time, args.start, args.page_size
    )
    if args.from_pages:
        job.run_on_pages(
            read_calls(spark, args.data, "feed_pages"),
            read_table(spark, args.data, "entity_responses"),
        )
    else:
        job.run(*_read_feed_and_responses(spark, args))


def run_ingest_paged(spark: SparkSession, args: Namespace) -> None:
    """Process one source's backlog as simulated hourly runs of one page each, and report every run."""
    page_size = args.page_size or defaults.FEED_PAGE_SIZE
    job = PagedIngest(
        Store(spark, args.state), args.source, page_size, args.run_time, args.start
    )
    _write_or_show(job.run(*_read_feed_and_responses(spark, args)), args)


def run_ingest_all(spark: SparkSession, args: Namespace) -> None:
    """Ingest the pending changes of all sources, quarantining the keys whose lookup failed."""
    store = Store(spark, args.state)
    ingest_with_quarantine(
        store, *_read_feed_and_responses(spark, args), args.run_time, args.start
    ).show()


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild staging and history as if the whole feed had been ingested in hourly runs."""
    backfill(
        Store(spark, args.state),
        *_read_feed_and_responses(spark, args),
        args.source,
        args.start,
    )


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Upsert a bulk extract into staging and update history to match."""
    store = Store(spark, args.state)
    load_extract(store, read_table(spark, args.data, "entity_loads"))
    update_history(store.history, store.staging.read(), args.run_time)


def run_groups(spark: SparkSession, args: Namespace) -> None:
    """Refresh the ownership edges of an industry's groups and report every ownership path."""
    limits = (defaults.TRIAL_HITS, defaults.TRIAL_SEEDS) if args.trial else None
    job = GroupRefreshJob(Store(spark, args.state), args.industry, limits)
    _write_or_show(
        job.run(
            read_calls(spark, args.data, "search_pages"),
            read_table(spark, args.data, "group_trees"),
        ),
        args,
    )


def run_prune(spark: SparkSession, args: Namespace) -> None:
    """Upsert the edges of all landed trees, and remove the stored edges that they contradict."""
    _write_or_show(
        prune_edges(
            Store(spark, args.state), read_calls(spark, args.data, "group_trees")
        ),
        args,
    )


def run_overview(spark: SparkSession, args: Namespace) -> None:
    """Publish one row per current company, with its main ultimate parent and ownership share."""
    _write_or_show(publish_overview(Store(spark, args.state)), args)


def run_reconcile(spark: SparkSession, args: Namespace) -> None:
    """List the entities that differ between staging and the landed listing."""
    _write_or_show(
        reconcile_with_listing(
            Store(spark, args.state), read_calls(spark, args.data, "search_pages")
        ),
        args,
    )


def run_erase(spark: SparkSession, args: Namespace) -> None:
    """Copy the core tables and the landed lookups to a new store, without the details of removed entities."""
    old_store = Store(spark, args.state)
    new_store = Store(spark, args.new_state)
    responses = read_calls(spark, args.data, "entity_responses")
    receipts = erase_removed_entities(
        new_store,
        old_store.staging.read(),
        old_store.history.read(),
        responses,
        args.run_time,
    )
    new_store.edges.replace(old_store.edges.read())
    new_store.cursors.replace(old_store.cursors.read())
    _write_or_show(receipts, args)


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in the data folder."""
    options = {
        IngestStream: {
            "start": args.start,
            "responses": lambda: read_table(spark, args.data, "entity_responses"),
        },
        UnansweredChanges: {"start": args.start},
    }
    job_class = STREAM_JOBS[args.job]
    job = job_class(Store(spark, args.state), **options.get(job_class, {}))
    job.start(args.data, args.every, args.max_files).awaitTermination()


def run_publish(spark: SparkSession, args: Namespace) -> None:
    """Upsert the store's four core tables into a relational database."""
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_VARIABLES.items()
        if name in os.environ
    }
    publish(Store(spark, args.state), Database(spark, args.url, credentials))


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_or_show(catalog()[args.query](spark, args.data), args)


def _read_feed_and_responses(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, args.data, "change_feed"), read_table(
        spark, args.data, "entity_responses"
    )


def _landing(args: Namespace) -> LandingJob:
    return LandingJob(RegisterApi(args.base_url, args.calls_per_second), args.data)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(defaults.REPORT_HEAD_ROWS, truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "job": {"choices": STREAM_JOBS},
        "query": {
            "choices": catalog(),
            "metavar": "QUERY",
            "help": "one of: %(choices)s",
        },
        "--data": {
            "required": True,
            "help": "folder of input tables, each named <table>.parquet",
        },
        "--state": {"required": True, "help": "folder of the store"},
        "--new-state": {"required": True, "help": "unused folder for the new store"},
        "--import-from": {"help": "folder of input tables that new tables start from"},
        "--run-time": {
            "type": _parse_timestamp,
            "default": datetime.now(timezone.utc),
            "help": "ISO time; default now",
        },
        "--source": {
            "default": defaults.MAIN_SOURCE,
            "help": "name of the change feed",
        },
        "--start": {
            "type": _parse_timestamp,
            "default": defaults.FEED_START,
            "help": "where a source without a cursor begins",
        },
        "--page-size": {"type": int, "help": "most changes or search hits in a page"},
        "--pages": {"type": int, "help": "most search pages to fetch; default all"},
        "--from-pages": {
            "action": "store_true",
            "help": "take the notices from raw feed pages",
        },
        "--base-url": {"required": True, "help": "address of the register's API"},
        "--calls-per-second": {
            "type": float,
            "default": RegisterApi.calls_per_second,
            "help": "for the whole cluster",
        },
        "--industry": {
            "default": defaults.GROUP_INDUSTRY,
            "help": "beginning of the industry code",
        },
        "--trial": {"action": "store_true", "help": "use only the first few seeds"},
        "--every": {
            "type": _parse_seconds,
            "help": "seconds between batches; without it, stop when caught up",
        },
        "--max-files": {"type": int, "help": "most files of each input in a batch"},
        "--url": {"required": True, "help": "JDBC URL of the database"},
        "--output": {
            "help": "new folder for the whole result; without it, the first rows are shown"
        },
    }
    parser = argparse.ArgumentParser(prog="firmtrace")
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *flags: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **options[flag])

    path_flags = ("--data", "--state")
    api_flags = ("--base-url", "--calls-per-second", "--page-size")
    add_command("setup", run_setup, "--state", "--import-from", "--run-time")
    add_command(
        "land-changes", run_land_changes, *path_flags, *api_flags, "--source", "--start"
    )
    add_command(
        "land-groups", run_land_groups, "--data", *api_flags, "--industry", "--pages"
    )
    add_command(
        "ingest",
        run_ingest,
        *path_flags,
        "--source",
        "--run-time",
        "--start",
        "--page-size",
        "--from-pages",
    )
    add_command(
        "ingest-paged",
        run_ingest_paged,
        *path_flags,
        "--source",
        "--run-time",
        "--start",
        "--page-size",
        "--output",
    )
    add_command("ingest-all", run_ingest_all, *path_flags, "--run-time", "--start")
    add_command("backfill", run_backfill, *path_flags, "--source", "--start")
    add_command("load", run_load, *path_flags, "--run-time")
    add_command("groups", run_groups, *path_flags, "--industry", "--trial", "--output")
    add_command("prune", run_prune, *path_flags, "--output")
    add_command("overview", run_overview, "--state", "--output")
    add_command("reconcile", run_reconcile, *path_flags, "--output")
    add_command(
        "erase", run_erase, *path_flags, "--new-state", "--run-time", "--output"
    )
    add_command(
        "stream", run_stream, "job", *path_flags, "--start", "--every", "--max-files"
    )
    add_command("publish", run_publish, "--state", "--url")
    add_command("query", run_query, "query", "--data", "--output")
    return parser
