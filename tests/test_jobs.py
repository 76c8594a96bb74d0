"""Test batch job outputs, write order, and table state after an interruption or failure."""

import json

import pytest

from firmtrace.defaults import FEED_START, MAIN_SOURCE, RUN_TIME
from firmtrace.operators import scd2
from firmtrace.operators.hierarchy import REPORT_ORDER, ownership_paths
from firmtrace.operators.trees import extract_tree_edges
from firmtrace.plans import groups
from firmtrace.plans.backfill import backfill
from firmtrace.plans.erasure import RESPONSES, erase_removed_entities
from firmtrace.plans.ingest import (
    QUARANTINED_KEYS,
    IngestJob,
    LookupsFailedError,
    RunReport,
    ingest_with_quarantine,
)
from firmtrace.plans.loading import KEYLESS_LOADS, load_extract
from firmtrace.sources.files import Folder
from firmtrace.sources.schemas import HISTORY, STAGING
from firmtrace.sources.store import Store
from firmtrace.sources.tables import read_table
from tests.support import Stopped, at, make_df, fail_before_write_to, collect_sorted


def make_feed_df(spark, *keys):
    """Build a change feed for source 'main' with one notice per key and change IDs starting at 10."""
    return make_df(
        spark,
        "change_feed",
        [(10 + index, "main", key, at(), at()) for index, key in enumerate(keys)],
    )


def make_responses_df(spark, **statuses):
    rows = [
        (
            index,
            key,
            at(),
            status,
            json.dumps({"organisasjonsnummer": key, "navn": key.upper()}),
        )
        for index, (key, status) in enumerate(statuses.items())
    ]
    return make_df(spark, "entity_responses", rows)


def make_ingest_job(store, hour=1, **options):
    return IngestJob(store, "main", at(hour), at(), **options)


def test_run_reports_counts_and_idle_run_only_updates_cursor_timestamp(spark, store):
    inputs = make_feed_df(spark, "a", "b", "a", "c"), make_responses_df(
        spark, a=200, b=410, c=404, unasked=500
    )
    assert make_ingest_job(store).run(*inputs) == RunReport(
        4, 3, 2, versions=1, current_versions=1, cursor_id=13
    )
    assert make_ingest_job(store, hour=2).run(*inputs) == RunReport(
        0, 0, 0, versions=1, current_versions=1, cursor_id=13
    )
    assert collect_sorted(store.staging.read(), "entity_id", "name", "fetched_at") == [
        ("a", "A", at(1)),
        ("b", None, at(1)),
    ]
    assert collect_sorted(store.cursors.read()) == [("main", at(2), 13)]


def test_no_cursor_is_written_before_first_change(spark, store):
    assert (
        make_ingest_job(store)
        .run(make_feed_df(spark), make_responses_df(spark))
        .cursor_id
        is None
    )
    assert not store.cursors.exists()


def test_paged_runs_drain_backlog(spark, store):
    inputs = make_feed_df(spark, "b", "a", "b"), make_responses_df(spark, a=200, b=200)
    reports = [make_ingest_job(store, page_size=2).run(*inputs) for _ in range(3)]
    assert [(report.changed_keys, report.cursor_id) for report in reports] == [
        (2, 11),
        (1, 12),
        (0, 12),
    ]


def test_failed_lookup_aborts_run_before_any_write(spark, store):
    with pytest.raises(
        LookupsFailedError,
        match=r"2 of 3 lookups failed: 1 http \(such as b\), 1 no_response",
    ) as exc_info:
        make_ingest_job(store).run(
            make_feed_df(spark, "a", "b", "c"), make_responses_df(spark, a=200, b=429)
        )
    assert collect_sorted(exc_info.value.bad_keys, "request_id", "reason") == [
        ("b", "http"),
        ("c", "no_response"),
    ]
    assert not (
        store.staging.exists() or store.history.exists() or store.cursors.exists()
    )


def test_failed_run_on_raw_pages_writes_no_tables(spark, store):
    notice = {
        "oppdateringsid": 1,
        "organisasjonsnummer": "a",
        "dato": "2026-08-20T02:00Z",
    }
    pages = [
        (1, at(), 200, json.dumps({"_embedded": {"oppdaterteEnheter": [notice]}})),
        (2, at(), 500, None),
    ]
    with pytest.raises(LookupsFailedError):
        make_ingest_job(store).run_on_pages(
            make_df(spark, "feed_pages", pages), make_responses_df(spark, a=503)
        )
    assert Folder(spark, store.location).names() == []


def test_initial_cursor_is_never_negative(spark, store):
    feed = make_df(spark, "change_feed", [(-5, "main", "a", at(), at())])
    assert (
        make_ingest_job(store).run(feed, make_responses_df(spark, a=200)).cursor_id == 0
    )


def test_erasure_clears_entity_details_and_is_idempotent(spark, tmp_path):
    def make_entity_row(key, **overrides):
        return {"entity_id": key, "name": key.upper(), "bankrupt": True} | overrides

    tables = [
        make_df(
            spark,
            "entity_staging",
            [make_entity_row("gone", fetched_at=at()), make_entity_row("kept")],
        ),
        make_df(
            spark,
            "entity_history",
            [make_entity_row("gone", version_id=1, valid_from=at(), is_current=True)],
        ),
        make_responses_df(spark, kept=200, gone=410).union(
            make_df(
                spark,
                "entity_responses",
                [(7, "alias", at(-1), 500, '{"organisasjonsnummer": "gone"}')],
            )
        ),
    ]
    for name in ("first", "second"):
        target = Store(spark, str(tmp_path / name))
        erase_removed_entities(target, *tables, at(5 if name == "first" else 6))
        staging, history, responses = tables = [
            target.table(spec).read() for spec in (STAGING, HISTORY, RESPONSES)
        ]
        assert collect_sorted(
            staging, "name", "bankrupt", "fetched_at", "is_deleted"
        ) == [
            (None, None, at(), True),
            ("KEPT", True, None, None),
        ]
        assert collect_sorted(history, "name", "valid_to", "is_current") == [
            (None, at(5), False)
        ]
        assert responses.count() == 3 and collect_sorted(
            responses.dropna(subset="body"), "request_id"
        ) == [("kept",)]
    with pytest.raises(FileExistsError):
        erase_removed_entities(target, *tables, at(7))


def test_pruning_keeps_exactly_the_edges_not_marked_removed(spark, store, odd_dir):
    store.edges.replace(read_table(spark, odd_dir, "group_edges"))
    trees = read_table(spark, odd_dir, "group_trees")
    retained_edges = collect_sorted(
        groups.prune_edges(store, trees).filter("action <> 'removed'").drop("action")
    )
    assert set(collect_sorted(groups.prune_edges(store, trees), "action")) <= {
        ("same",),
        ("kept",),
    }
    assert collect_sorted(store.edges.read()) == retained_edges


@pytest.mark.parametrize("table", ["staging", "history", "cursors"])
def test_retry_completes_interrupted_run(spark, store, table):
    inputs = make_feed_df(spark, "a", "b"), make_responses_df(spark, a=200, b=200)
    with fail_before_write_to(table), pytest.raises(Stopped):
        make_ingest_job(store).run(*inputs)
    assert not store.cursors.exists()
    assert make_ingest_job(store, hour=2).run(*inputs) == RunReport(
        2, 2, 2, versions=2, current_versions=2, cursor_id=11
    )


def test_quarantined_key_blocks_cursor_until_resolved(spark, store):
    feed = make_feed_df(spark, "a", "b", "c")
    ingest_with_quarantine(
        store, feed, make_responses_df(spark, a=200, b=500, c=200), at(1), at()
    )
    assert collect_sorted(
        store.table(QUARANTINED_KEYS).read(), "request_id", "reason"
    ) == [("b", "http")]
    assert collect_sorted(store.history.read(), "entity_id") == [("a",), ("c",)]
    assert collect_sorted(store.cursors.read(), "last_id") == [(10,)]

    ingest_with_quarantine(
        store, feed, make_responses_df(spark, a=200, b=200, c=200), at(2), at()
    )
    assert collect_sorted(store.table(QUARANTINED_KEYS).read()) == []
    assert collect_sorted(store.history.read(), "entity_id") == [("a",), ("b",), ("c",)]
    assert collect_sorted(store.cursors.read(), "last_id") == [(12,)]


def test_backfill_leaves_staging_history_and_cursor_consistent(spark, store, odd_dir):
    feed = read_table(spark, odd_dir, "change_feed")
    versions = backfill(
        store,
        feed,
        read_table(spark, odd_dir, "entity_responses"),
        MAIN_SOURCE,
        FEED_START,
    )
    processed_notices = feed.filter(
        (feed.source == MAIN_SOURCE) & (feed.changed_at >= FEED_START)
    )
    assert collect_sorted(scd2.number_versions(store.history.read())) == collect_sorted(
        versions
    )
    assert store.staging.read().count() >= versions.filter("is_current").count() > 0
    assert scd2.history_changes(
        store.history.read(), store.staging.read(), RUN_TIME
    ).isEmpty()
    assert (
        collect_sorted(store.cursors.read(), "last_id")
        == collect_sorted(processed_notices, "change_id")[-1:]
    )


def test_loads_with_null_keys_are_stored_separately(spark, store):
    load_extract(
        store,
        make_df(
            spark, "entity_loads", [(1, at(), None, "No key"), (2, at(), "a", "Keyed")]
        ),
    )
    assert collect_sorted(store.table(KEYLESS_LOADS).read(), "name") == [("No key",)]
    assert collect_sorted(store.staging.read(), "name") == [("Keyed",)]


def test_group_job_accounts_for_every_seed_and_sorts_report(spark, store, odd_dir):
    job = groups.GroupRefreshJob(store, "68")
    stats = job.load_edges(
        read_table(spark, odd_dir, "search_pages"),
        read_table(spark, odd_dir, "group_trees"),
    )
    skipped = collect_sorted(store.table(groups.SKIPPED_SEEDS).read(), "reason")
    assert stats.seeds == stats.trees + len(skipped) and stats.unreadable_pages > 0
    assert set(skipped) == {("http",), ("malformed",), ("no_response",)}
    assert stats.inserted == stats.unique_edges == store.edges.read().count()
    paths, path_count = job.traverse()
    sort_keys = [
        tuple(row[column] for column in REPORT_ORDER) for row in paths.collect()
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == path_count > 0


@pytest.mark.parametrize("table", ["ownership_report", "edges"])
def test_incremental_report_matches_full_recompute_after_interruption(
    spark, store, odd_dir, table
):
    store.edges.replace(read_table(spark, odd_dir, "group_edges"))
    groups.write_ownership_report(store)
    tree_edges = extract_tree_edges(read_table(spark, odd_dir, "group_trees"))
    with fail_before_write_to(table), pytest.raises(Stopped):
        groups.upsert_edges_and_report(store, tree_edges)
    groups.upsert_edges_and_report(store, tree_edges)
    assert collect_sorted(
        store.table(groups.OWNERSHIP_REPORT).read()
    ) == collect_sorted(ownership_paths(store.edges.read()))
