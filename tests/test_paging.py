"""Test that ingesting all pages in one batch matches running the incremental job once per page."""

import json
import re

import pytest

from firmtrace.operators import scd2
from firmtrace.plans.ingest import QUARANTINED_KEYS, IngestJob, LookupsFailedError
from firmtrace.plans.paging import PagedIngest
from firmtrace.sources.store import Store
from tests.support import (
    Stopped,
    at,
    make_df,
    scans_of_writes,
    fail_before_write_to,
    collect_sorted,
)

# The synthetic key "alias" resolves to entity "a" with a different name, so "a" changes between runs.
RESPONSES = {
    "a": (200, "a"),
    "alias": (200, "a"),
    "b": (200, "b"),
    "c": (200, "c"),
    "d": (410, "d"),
    "e": (404, "e"),
}
KEYS = ["a", "e", "alias", "b", "c", "a", "d", "d", "b", "unanswered", "c"]


@pytest.fixture(scope="module")
def inputs(spark):
    # Only the first page is filtered by change time, and the feed's first notice predates the cutoff.
    notices = [
        (10 + 2 * n, "main", key, at() if n < 3 else None, at())
        for n, key in enumerate(KEYS)
    ]
    responses = [
        (n, key, at(), status, json.dumps({"organisasjonsnummer": entity, "navn": key}))
        for n, (key, (status, entity)) in enumerate(RESPONSES.items())
    ]
    feed = make_df(
        spark,
        "change_feed",
        [(9, "main", "too old", at(-1), at()), *notices, *notices[:3]],
    )
    return feed, make_df(spark, "entity_responses", responses)


def filled(store: Store) -> Store:
    def make_version(version_id, key, name):
        return {
            "version_id": version_id,
            "entity_id": key,
            "name": name,
            "valid_from": at(-5),
            "is_current": True,
        }

    deleted_flags = {"b": False, "c": None, "d": False, "f": False}
    staging_rows = [
        {"entity_id": key, "name": "staged", "is_deleted": flag}
        for key, flag in deleted_flags.items()
    ]
    versions = [
        make_version(1, "b", "staged"),
        make_version(2, "c", "c"),
        make_version(3, "c", "other"),
        make_version(4, "d", "older"),
    ]
    store.staging.replace(make_df(store.spark, "entity_staging", staging_rows))
    store.history.replace(make_df(store.spark, "entity_history", versions))
    return store


def content(store: Store) -> list:
    history = scd2.number_versions(store.history.read())
    return [
        collect_sorted(df)
        for df in (store.staging.read(), history, store.cursors.read())
    ]


@pytest.fixture(scope="module")
def page_by_page(spark, inputs, tmp_path_factory):
    store = filled(Store(spark, str(tmp_path_factory.mktemp("paged"))))
    reports = []
    with pytest.raises(LookupsFailedError):
        while True:
            reports.append(
                IngestJob(store, "main", at(1 + len(reports)), at(), page_size=2).run(
                    *inputs
                )
            )
    return reports, content(store)


def test_batched_runs_match_sequential_runs(store, inputs, page_by_page, tiny_slices):
    reports, expected_content = page_by_page
    runs = PagedIngest(filled(store), "main", 2, at(1), at()).run(*inputs)
    successful_runs = [
        (
            n,
            at(n),
            2,
            run.changed_keys,
            0,
            run.loaded,
            run.cursor_id,
            run.versions,
            run.current_versions,
        )
        for n, run in enumerate(reports, start=1)
    ]
    assert collect_sorted(runs) == [
        *successful_runs,
        (5, at(5), 2, 2, 1, 0, *successful_runs[-1][-3:]),
    ]
    assert content(store) == expected_content
    assert collect_sorted(
        store.table(QUARANTINED_KEYS).read(), "request_id", "reason"
    ) == [("unanswered", "no_response")]


def test_interruptions_between_writes_do_not_lose_or_duplicate_versions(
    store, inputs, page_by_page
):
    job = PagedIngest(filled(store), "main", 2, at(1), at())
    for table in ("staging", "history", "cursors"):
        with fail_before_write_to(table), pytest.raises(Stopped):
            job.run(*inputs)
    assert collect_sorted(job.run(*inputs), "run_no", "bad_keys") == [(1, 1)]
    assert content(store) == page_by_page[1]


def test_does_not_scan_full_copies_of_notices_or_states(spark, store, inputs):
    job = PagedIngest(filled(store), "main", 2, at(1), at())
    with scans_of_writes(spark) as scans:
        job.run(*inputs)
    scanned_columns = [
        set(re.findall(r"(\w+)#", scan.partition("]")[0])) for scan in scans
    ]
    assert not [names for names in scanned_columns if {"run_no", "change_id"} <= names]
    assert sum("batch_ts" in names for names in scanned_columns) == 2


def test_handles_shared_change_ids_duplicates_and_null_keys(spark, store, inputs):
    notices = [
        (1, "a"),
        (1, "b"),
        (2, None),
        (3, "b"),
        (3, "b"),
        (7, "b"),
        (8, "e"),
        (9, None),
        (10, None),
    ]
    feed = make_df(
        spark,
        "change_feed",
        [(change_id, "main", key, at(), at()) for change_id, key in notices],
    )
    job = PagedIngest(store, "main", 2, at(1), at())
    assert collect_sorted(job.run(feed.limit(0), inputs[1])) == []
    expected = [
        (1, at(1), 2, 2, 0, 2, 2, 2, 2),
        (2, at(2), 2, 1, 0, 1, 7, 2, 2),
        (3, at(3), 2, 1, 0, 0, 9, 2, 2),
    ]
    assert collect_sorted(job.run(feed, inputs[1])) == expected


def test_last_page_counts_only_remaining_change_ids(spark, store, inputs):
    feed = make_df(
        spark,
        "change_feed",
        [
            (change_id, "main", "a", at(), at())
            for change_id in (1, 5, 5, 6, 20, 30, 30)
        ],
    )
    runs = PagedIngest(store, "main", 3, at(1), at()).run(feed, inputs[1])
    assert collect_sorted(runs, "run_no", "changes", "cursor_id") == [
        (1, 3, 6),
        (2, 2, 30),
    ]
