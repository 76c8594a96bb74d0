"""Test queries on a small synthetic company register against hand-computed expected rows."""

import json
from datetime import date, datetime, timezone

import pytest

from firmtrace.defaults import RUN_TIME
from firmtrace.queries import catalog
from tests.odd_tables import write_tables
from tests.support import at, sort_rows, collect_sorted

MINUTE_US = 60 * 10**6
DAY_US = 24 * 60 * MINUTE_US


def utc_datetime(year, month=1, day=1):
    return datetime(year, month, day, tzinfo=timezone.utc)


def version(version_id, entity_id, valid_from, valid_to, is_current, **overrides):
    defaults = {"name": entity_id.upper(), "legal_form": "AS", "industry_code": "68.2"}
    validity = {
        "valid_from": valid_from,
        "valid_to": valid_to,
        "is_current": is_current,
    }
    return (
        {"version_id": version_id, "entity_id": entity_id}
        | defaults
        | validity
        | overrides
    )


def staged(entity_id, is_deleted, **overrides):
    defaults = {
        "name": entity_id.upper(),
        "legal_form": "AS",
        "industry_code": "68.2",
        "fetched_at": at(1),
    }
    return {"entity_id": entity_id, "is_deleted": is_deleted} | defaults | overrides


def body(entity_id, **overrides):
    return json.dumps(
        {"organisasjonsnummer": entity_id, "navn": entity_id.upper()} | overrides
    )


def hit(entity_id, **overrides):
    defaults = {
        "navn": entity_id.upper(),
        "naeringskode1": {"kode": "68.2"},
        "konkurs": False,
        "erIKonsern": True,
    }
    return {"organisasjonsnummer": entity_id} | defaults | overrides


def tree(*edges):
    fields = ("parentOrganisasjonsnummer", "organisasjonsnummer", "grunnlag")
    return json.dumps({"children": [dict(zip(fields, edge)) for edge in edges]})


SEARCH_HITS = [
    hit("a", erIKonsern="true"),
    hit("b"),
    hit("c", konkurs=None),
    hit("n"),
    hit("b", navn=7),
]

TABLES = {
    # a relocates and goes bankrupt; b is deleted and reinstated; c has two current versions; d was deleted.
    "entity_history": [
        version(
            1, "a", utc_datetime(2024, 6), utc_datetime(2025, 3), False, city="Oslo"
        ),
        version(2, "a", utc_datetime(2025, 3), None, True, city="Moss", bankrupt=True),
        version(
            3, "b", utc_datetime(2025, 6), utc_datetime(2025, 7), False, city="Moss"
        ),
        version(4, "b", utc_datetime(2025, 7, 11), None, True, city="Oslo"),
        version(5, "c", utc_datetime(2026, 7), None, True, legal_form="DA"),
        version(6, "c", utc_datetime(2026, 8), None, True, legal_form="DA", name=""),
        version(
            7,
            "d",
            utc_datetime(2024, 12),
            utc_datetime(2025, 2),
            False,
            legal_form="DA",
            industry_code=None,
        ),
    ],
    "entity_staging": [
        staged("a", False, city="Moss", bankrupt=True, address=""),
        staged("b", False, city="Bodø", municipality="1804", fetched_at=None),
        staged("c", True),
        staged("d", False, industry_code="41.1"),
        staged("e", None),
    ],
    "entity_loads": [(1, at(), None), (2, at(), "a"), (3, at(1), "a"), (4, at(), "")],
    "feed_cursors": [
        ("enheter", at(-9), 10),
        ("idle", at(-9), 3),
        ("manual", at(-9), None),
    ],
    # Change 12 is delivered twice; change 11 arrives out of order, about an hour after the first delivery of 12.
    "change_feed": [
        (10, "enheter", "d", utc_datetime(2025), at(minutes=5)),
        (12, "enheter", "a", at(), at(minutes=10)),
        (12, "enheter", "a", None, at(2)),
        (11, "enheter", "b", utc_datetime(2025, 7, 5), at(1)),
        (20, "manual", "n", at(), at(minutes=20)),
        (21, "manual", "a", None, at(minutes=40)),
    ],
    "entity_responses": [
        (1, "a", at(minutes=30), 200, body("a")),
        (2, "b", at(minutes=70), 503, None),
        (3, "b", at(3), 200, body("e", slettedato="2026-08-01")),
        (4, "c", at(), 200, body("c")),
        (5, "c", at(1), 410, None),
        (6, "c", at(2), 410, "gone"),
        (7, "d", at(minutes=6), 404, None),
        (8, "x", at(24), 200, "<html>"),
    ],
    "search_pages": [
        (1, at(), 200, json.dumps({"_embedded": {"enheter": SEARCH_HITS}})),
        (2, at(), 429, None),
    ],
    "group_edges": [
        ("a", "b", "60%"),
        ("a", "c", "n/a"),
        ("b", "d", "50%"),
        ("c", "d", "51%"),
        ("s", "s", None),
    ],
    # b is sold to n on the second day and reacquired by a on 31 August.
    "group_trees": [
        (
            1,
            "b",
            at(),
            200,
            tree(("a", "b", "60%"), ("b", "d", "50%"), ("c", "d", "51%")),
        ),
        (2, "b", at(24), 200, tree(("n", "b", "80%"), ("b", "d", "25%"))),
        (3, "b", at(11 * 24), 200, tree(("a", "b", "60%"))),
    ],
}

AUG_20, AUG_21, AUG_31 = (date(2026, 8, day) for day in (20, 21, 31))

# Expected rows, keyed by the query name followed by the columns to compare (all columns if none are listed).
EXPECTED = {
    "scd2_classify": [
        ("a", "unchanged", 0, False),
        ("b", "changed", 1, True),
        ("c", "deleted", 2, False),
        ("d", "revived", 0, True),
        ("e", "unknown", 0, False),
    ],
    "scd2_retrack entity_id version_no valid_from valid_to merged": [
        ("a", 1, utc_datetime(2024, 6), None, 2),
        ("b", 1, utc_datetime(2025, 6), utc_datetime(2025, 7), 1),
        ("b", 2, utc_datetime(2025, 7, 11), None, 1),
        ("c", 1, utc_datetime(2026, 7), None, 1),
        ("c", 2, utc_datetime(2026, 8), None, 1),
        ("d", 1, utc_datetime(2024, 12), utc_datetime(2025, 2), 1),
    ],
    "scd2_current entity_id version_id name current_rows": [
        ("a", 2, "A", 1),
        ("b", 4, "B", 1),
        ("c", 6, "", 2),
    ],
    "scd2_counts": [(7, 4, 4, 1, 2)],
    "history_audit": [(5, "extra_current", "c"), (6, "overlap", "c")],
    "history_field_changes": [
        (2, "city", "a", utc_datetime(2025, 3), "Oslo", "Moss"),
        (2, "bankrupt", "a", utc_datetime(2025, 3), None, "true"),
        (4, "city", "b", utc_datetime(2025, 7, 11), "Moss", "Oslo"),
        (6, "name", "c", utc_datetime(2026, 8), "C", ""),
    ],
    "history_lifespans": [
        ("a", 1, utc_datetime(2024, 6), None, 2, None),
        ("b", 1, utc_datetime(2025, 6), utc_datetime(2025, 7), 1, None),
        ("b", 2, utc_datetime(2025, 7, 11), None, 1, 10 * DAY_US),
        ("c", 1, utc_datetime(2026, 7), None, 2, None),
        ("d", 1, utc_datetime(2024, 12), utc_datetime(2025, 2), 1, None),
    ],
    "history_as_of entity_id version_id city": [("a", 1, "Oslo"), ("d", 7, None)],
    "history_snapshot_diff": [
        ("a", "changed", 1, 2, "city,bankrupt"),
        ("b", "added", None, 4, None),
        ("d", "removed", 7, None, None),
    ],
    "history_monthly_stock": [
        *[(date(2024, month, 1), "68", 1, 0, 0) for month in range(6, 13)],
        *[(date(2025, month, 1), "68", 1, 0, 0) for month in (1, 2)],
        *[(date(2025, month, 1), "68", 1, 1, 0) for month in (3, 4, 5, 7)],
        *[(date(2025, month, 1), "68", 2, 1, 0) for month in (6, 8, 9, 10, 11, 12)],
        *[
            (date(2026, month, 1), "68", 2 if month < 7 else 3, 1, 0)
            for month in range(1, 10)
        ],
        *[(month, "", 1, 0, 0) for month in (date(2024, 12, 1), date(2025, 1, 1))],
    ],
    "changes_point_in_time change_id version_id": [
        (10, 7),
        (11, None),
        (12, 2),
        (20, None),
        (21, None),
    ],
    "status_transitions": [
        (date(2024, 6, 1), "none", "active", 1),
        (date(2024, 12, 1), "none", "active", 1),
        (date(2025, 2, 1), "active", "none", 1),
        (date(2025, 3, 1), "active", "bankrupt", 1),
        (date(2025, 6, 1), "none", "active", 1),
        (date(2025, 7, 1), "active", "none", 1),
        (date(2025, 7, 1), "none", "active", 1),
        (date(2026, 7, 1), "none", "active", 1),
    ],
    "relocation_flows": [
        (2025, "Oslo", "Moss", 1, 1, 0),
        (2025, "Moss", "Oslo", 1, 1, 0),
    ],
    "cohort_survival": [
        ("AS", 9, 2, 1, 0, 0.5),
        ("AS", 14, 1, 0, 1, 0.5),
        ("DA", 1, 2, 0, 1, 1.0),
        ("DA", 2, 1, 0, 1, 1.0),
    ],
    "feed_incremental": [
        ("enheter", 11, "b", utc_datetime(2025, 7, 5), at(1), "cursor"),
        ("enheter", 12, "a", at(), at(minutes=10), "cursor"),
        ("manual", 20, "n", at(), at(minutes=20), "bootstrap"),
    ],
    "feed_bootstrap source change_id": [("enheter", 12), ("manual", 20)],
    "feed_next_page": [
        ("enheter", 1, 11, "b", 12, 0),
        ("enheter", 2, 12, "a", 12, 0),
        ("manual", 1, 20, "n", 20, 0),
    ],
    "feed_changed_keys": [("a", 1, 1, 12), ("b", 2, 1, 11), ("n", 3, 1, 20)],
    "cursor_advance": [
        ("enheter", 10, 2, 12, RUN_TIME),
        ("idle", 3, 0, 3, RUN_TIME),
        ("manual", None, 1, 20, RUN_TIME),
    ],
    "feed_skipped_changes": [("enheter", 11, "b", at(1), 12, False)],
    "feed_fetch_latency change_id response_id status wait_us": [
        (10, 7, 404, MINUTE_US),
        (11, 3, 200, 120 * MINUTE_US),
        (12, 1, 200, 20 * MINUTE_US),
        (20, None, None, None),
        (21, None, None, None),
    ],
    "ingest_run_counts": [
        ("enheter", at(1), 2, 2, 2, 1, 1, 0, 0, 12),
        ("enheter", at(2), 1, 1, 1, 0, 0, 1, 0, 12),
        ("enheter", at(3), 1, 1, 1, 1, 0, 0, 0, 12),
        ("manual", at(1), 2, 2, 2, 1, 0, 0, 1, 21),
    ],
    "ingest_paged_runs": [(1, RUN_TIME, 2, 2, 0, 2, 12, 10, 3)],
    "staging_refetch_list": [
        ("b", "undated", None, 1, at(1)),
        ("n", "missing", None, 1, at(minutes=20)),
    ],
    "entity_deletions": [
        ("c", "gone", None, at(1), "C"),
        ("e", "date", date(2026, 8, 1), at(3), None),
    ],
    "entity_erasure": [("c", at(2), True, 2, 2, 2)],
    "redirected_keys": [("b", "e", 1, at(3), at(3))],
    "api_call_health": [
        ("entity_responses", AUG_20, 7, 3, 0, 3, 0, 1),
        ("entity_responses", AUG_21, 1, 0, 1, 0, 0, 0),
        ("search_pages", AUG_20, 2, 1, 0, 0, 1, 0),
        *[("group_trees", day, 1, 1, 0, 0, 0, 0) for day in (AUG_20, AUG_21, AUG_31)],
    ],
    "register_rollup level division legal_form municipality entities bankrupt_entities": [
        (0, None, None, None, 3, 1),
        (1, "41", None, None, 1, 0),
        (1, "68", None, None, 2, 1),
        (2, "41", "AS", None, 1, 0),
        (2, "68", "AS", None, 2, 1),
        (3, "41", "AS", "", 1, 0),
        (3, "68", "AS", "", 1, 1),
        (3, "68", "AS", "1804", 1, 0),
    ],
    "constraint_violations": [
        ("change_feed", "duplicate_key", "12", 2),
        ("entity_history", "duplicate_current", "c", 2),
        ("entity_loads", "duplicate_key", "a", 2),
        ("entity_loads", "null_key", "1", 1),
        ("entity_staging", "null_flag", "e", 1),
    ],
    "listing_reconcile": [
        ("a", "differs", "bankrupt", at(), at(1)),
        ("b", "differs", "name", at(), None),
        ("c", "not_live", None, at(), at(1)),
        ("d", "unlisted", None, None, at(1)),
        ("n", "missing", None, at(), None),
    ],
    "group_seeds": [("b", 1, 4, "68.2"), ("n", 1, 3, "68.2")],
    "group_seeds_first": [(1, 2, "b"), (2, 3, "n"), (3, 4, "b")],
    "stale_edges": [("c", "d", "51%", AUG_21, 1, "b")],
    "edge_prune": [
        ("a", "b", "60%", "same"),
        ("a", "c", "n/a", "kept"),
        ("b", "d", "25%", "changed"),
        ("c", "d", "51%", "removed"),
        ("s", "s", None, "kept"),
    ],
    "edge_history": [
        ("a", "b", AUG_20, AUG_21, "60%", False),
        ("a", "b", AUG_31, None, "60%", True),
        ("b", "d", AUG_20, AUG_21, "50%", False),
        ("b", "d", AUG_21, None, "25%", True),
        ("c", "d", AUG_20, AUG_21, "51%", False),
        ("n", "b", AUG_21, AUG_31, "80%", False),
    ],
    "hierarchy_as_of path share_pct": [("n", 100), ("n > b", 80), ("n > b > d", 20)],
    "edge_audit": [
        ("a", "c", "deleted_child"),
        ("b", "d", "over_owned"),
        ("c", "d", "deleted_parent"),
        ("c", "d", "over_owned"),
        *[
            ("s", "s", issue)
            for issue in ("self_loop", "unknown_parent", "unknown_child")
        ],
    ],
    "hierarchy_head position path share_pct remaining": [
        (1, "a", 100, 0),
        (2, "a > b", 60, 0),
        (3, "a > c", None, 0),
        (4, "a > b > d", 30, 0),
        (5, "a > c > d", None, 0),
    ],
    "hierarchy_named named_path all_current": [
        *[(path, True) for path in ("A", "A > B", "A > c")],
        *[(path, False) for path in ("A > B > d", "A > c > d")],
    ],
    "effective_ownership": [
        ("a", "b", 1, 0, 1, 1, 60.0),
        ("a", "c", 1, 1, 1, 1, None),
        ("a", "d", 2, 1, 2, 2, 30.0),
    ],
    "ultimate_controller": [
        ("a", None, "a", 0, False),
        ("b", "a", "a", 1, False),
        ("c", None, "c", 0, False),
        ("d", "c", "c", 1, False),
        ("s", None, "s", 0, False),
    ],
    "group_profile": [("a", "A", 4, 2, 3, 1, 0, "68")],
    "group_bankruptcy_timeline": [("a", 2025, 1, utc_datetime(2025, 3), 1, 4)],
    "company_overview entity_id city valid_from roots root_name path share_pct": [
        ("a", None, RUN_TIME, 1, "A", "a", 100),
        ("b", "Bodø", RUN_TIME, 1, "A", "a > b", 60),
        ("d", None, RUN_TIME, 1, "A", "a > b > d", 30),
    ],
}


@pytest.fixture(scope="module")
def register_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("register"), TABLES)


@pytest.mark.parametrize("example", EXPECTED, ids=lambda example: example.split()[0])
def test_query_returns_expected_rows(spark, register_dir, example):
    query_name, *columns = example.split()
    assert collect_sorted(
        catalog()[query_name](spark, register_dir), *columns
    ) == sort_rows(EXPECTED[example])
