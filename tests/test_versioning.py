"""Test SCD2 history built from incremental batches and from a full replay."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_trunc

from firmtrace.operators import history, keyed, scd2
from firmtrace.operators.staging import get_latest_loads
from firmtrace.plans.versioning import (
    HistoryReport,
    merge_late_loads,
    rebuild_history,
    update_history,
)
from firmtrace.scratch import counted
from firmtrace.sources.schemas import INT
from firmtrace.sources.tables import read_table
from tests.support import at, make_df, scans_of_writes, collect_sorted

DELETED = "deleted"

# (name, bankrupt, municipality) per entity and hourly batch; municipality is not tracked.
# A None state means the entity is absent from that batch.
STATES = {
    "steady": [("X", False, "01"), ("X", False, "01"), None],
    "back": [("X", False, "01"), ("Y", False, "01"), ("X", False, "01")],
    "revived": [("X", False, "01"), DELETED, ("X", False, "01")],
    "never": [DELETED, None, None],
    "blank": [(None, None, "01"), ("", False, "01"), ("", True, "01")],
    "moved": [("X", False, "01"), ("X", False, "02"), DELETED],
}
EXPECTED_VERSIONS = [
    ("back", 1, "X", False, at(0), at(1), False),
    ("back", 2, "Y", False, at(1), at(2), False),
    ("back", 3, "X", False, at(2), None, True),
    ("blank", 1, None, None, at(0), at(2), False),
    ("blank", 2, "", True, at(2), None, True),
    ("moved", 1, "X", False, at(0), at(2), False),
    ("revived", 1, "X", False, at(0), at(1), False),
    ("revived", 2, "X", False, at(2), None, True),
    ("steady", 1, "X", False, at(0), None, True),
]
VERSION_COLUMNS = (
    "entity_id",
    "version_no",
    "name",
    "bankrupt",
    "valid_from",
    "valid_to",
    "is_current",
)


@pytest.fixture
def loads(spark):
    rows = [
        {
            "entity_id": entity_id,
            "batch_ts": at(hour),
            "load_id": hour,
            "is_deleted": state == DELETED,
        }
        | (
            {}
            if state == DELETED
            else dict(zip(("name", "bankrupt", "municipality"), state))
        )
        for entity_id, states in STATES.items()
        for hour, state in enumerate(states)
        if state
    ]
    return make_df(spark, "entity_loads", rows)


def test_incremental_updates_build_history_and_rerun_is_idempotent(store, loads):
    for hour in range(3):
        store.staging.upsert(
            get_latest_loads(loads.filter(col("batch_ts") == at(hour)))
        )
        report = update_history(store.history, store.staging.read(), at(hour))
    assert report == HistoryReport(closed=3, opened=3, versions=9, current_versions=4)
    assert update_history(store.history, store.staging.read(), at(3)) == HistoryReport(
        0, 0, 9, 4
    )
    assert (
        collect_sorted(scd2.number_versions(store.history.read()), *VERSION_COLUMNS)
        == EXPECTED_VERSIONS
    )
    assert collect_sorted(store.history.read(), "version_id") == [
        (version_id,) for version_id in range(1, 10)
    ]


def test_replay_stores_expected_history_and_passes_audit(store, loads):
    assert (
        collect_sorted(rebuild_history(store.history, loads), *VERSION_COLUMNS)
        == EXPECTED_VERSIONS
    )
    assert (
        collect_sorted(scd2.number_versions(store.history.read()), *VERSION_COLUMNS)
        == EXPECTED_VERSIONS
    )
    assert history.audit_history(store.history.read()).isEmpty()


def test_replay_matches_incremental_updates_on_edge_case_data(spark, store, odd_dir):
    loads_df = read_table(spark, odd_dir, "entity_loads").withColumn(
        "batch_ts", date_trunc("year", "batch_ts")
    )
    for (batch_ts,) in collect_sorted(loads_df.select("batch_ts").distinct()):
        batch_df, row_count = counted(
            get_latest_loads(loads_df.filter(col("batch_ts") == batch_ts))
        )
        update_history(store.history, batch_df, batch_ts, row_count)
    assert collect_sorted(scd2.number_versions(store.history.read())) == collect_sorted(
        scd2.replay(scd2.batch_states(loads_df))
    )


def test_late_arriving_batch_splits_existing_versions(spark, store, loads):
    rebuild_history(store.history, loads.filter("entity_id = 'moved'"))
    late_load = {
        "load_id": 1,
        "batch_ts": at(1),
        "entity_id": "moved",
        "name": "Late",
        "is_deleted": False,
    }
    merge_late_loads(store.history, make_df(spark, "entity_loads", [late_load]))
    versions = collect_sorted(store.history.read(), "valid_from", "valid_to", "name")
    assert versions == [(at(0), at(1), "X"), (at(1), at(2), "Late")]


def test_custom_tracked_columns_use_null_safe_comparison(spark):
    schema = "entity_id string, batch_ts timestamp, staff int, is_deleted boolean"
    staff_by_hour = enumerate([None, None, 0, 0, None])
    states_df = make_df(
        spark, schema, [("a", at(hour), staff, False) for hour, staff in staff_by_hour]
    )
    versions_df = scd2.replay(states_df, tracked={"staff": INT})
    assert collect_sorted(versions_df, "valid_from", "staff") == [
        (at(0), None),
        (at(2), 0),
        (at(4), None),
    ]


def test_small_batches_neither_read_nor_rewrite_old_closed_versions(spark, store):
    def apply_name_change(hour):
        batch_df = make_df(
            spark,
            "entity_staging",
            [{"entity_id": "a", "name": str(hour), "is_deleted": False}],
        )
        return update_history(store.history, batch_df, at(hour), staged_count=1)

    closed_version = {
        "version_id": 1,
        "entity_id": "a",
        "valid_from": at(-2),
        "valid_to": at(-1),
        "is_current": False,
    }
    store.history.replace(make_df(spark, "entity_history", [closed_version]))
    apply_name_change(0)
    # Corrupt the Parquet file holding the closed versions so that any read of it fails.
    (closed_file,) = Path(store.location).glob(
        "history/*-full/is_current=false/*.parquet"
    )
    original_bytes = closed_file.read_bytes()
    closed_file.write_bytes(b"garbage")
    assert [apply_name_change(hour) for hour in range(1, 31)][-1] == HistoryReport(
        1, 1, versions=32, current_versions=1
    )
    closed_file.write_bytes(original_bytes)
    assert collect_sorted(store.history.read(), "version_id") == [
        (version_id,) for version_id in range(1, 33)
    ]


@pytest.fixture(params=[keyed.MAX_BROADCAST_KEYS, 0], ids=["broadcast", "shuffled"])
def any_batch_size(request, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", request.param)


def store_current_versions(store, id_name_pairs):
    versions = [
        {
            "version_id": version_id,
            "entity_id": entity_id,
            "name": name,
            "valid_from": at(-1),
            "is_current": True,
        }
        for version_id, (entity_id, name) in enumerate(id_name_pairs, start=1)
    ]
    store.history.replace(make_df(store.spark, "entity_history", versions))


def test_update_scans_stored_versions_once(spark, store, any_batch_size):
    store_current_versions(store, [("a", "X"), ("b", "X")])
    batch_df = make_df(
        spark, "entity_staging", [{"entity_id": "a", "name": "Y", "is_deleted": False}]
    )
    with scans_of_writes(spark) as scans:
        assert update_history(
            store.history, batch_df, at(), staged_count=1
        ) == HistoryReport(1, 1, 3, 2)
    assert sum("history/00000001-full" in scan for scan in scans) == 1


def test_update_handles_null_keys_duplicate_keys_and_empty_batches(
    spark, store, any_batch_size
):
    store_current_versions(
        store,
        [
            (None, "X"),
            ("twice", "X"),
            ("twice", "Y"),
            ("repeated", "X"),
            ("unknown", "X"),
        ],
    )
    states = [
        (None, "X", False),
        ("twice", "X", False),
        ("repeated", "X", False),
        ("repeated", "Y", False),
    ]
    rows = [
        dict(zip(("entity_id", "name", "is_deleted"), state))
        for state in [*states, ("unknown", "Y", None)]
    ]
    batch_df = make_df(spark, "entity_staging", rows)
    assert update_history(store.history, batch_df, at(), len(rows)) == HistoryReport(
        2, 2, 7, 5
    )
    assert update_history(store.history, batch_df.limit(0), at(1), 0) == HistoryReport(
        0, 0, 7, 5
    )
    current_versions = collect_sorted(
        store.history.read().filter("is_current"), "entity_id", "name"
    )
    assert current_versions == [
        (None, "X"),
        (None, "X"),
        ("repeated", "Y"),
        ("twice", "X"),
        ("unknown", "X"),
    ]
