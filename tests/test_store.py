"""Test stored tables: atomic writes, patches, adoption of external data, setup and migration."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, count, lit, raise_error, when

from firmtrace import scratch
from firmtrace.concurrency import run_concurrently
from firmtrace.operators.keyed import (
    ConstraintError,
    conform_to_spec,
    find_constraint_violations,
)
from firmtrace.plans import setup
from firmtrace.session import temporarily
from firmtrace.sources import store as store_module
from firmtrace.sources.schemas import EDGES, HISTORY, INPUT_SCHEMAS, STAGING
from firmtrace.sources.store import Store
from tests.support import at, make_df, collect_sorted


def edges(spark, *rows):
    return make_df(spark, "group_edges", list(rows))


def test_upserts_replace_whole_rows_and_readers_keep_their_snapshot(spark, store):
    assert not store.edges.exists() and collect_sorted(store.edges.read()) == []
    store.edges.upsert(edges(spark, ("a", "b", "1"), ("a", "c", "2")))
    snapshot = store.edges.read()
    store.edges.append(edges(spark, ("x", "y", "3")))
    store.edges.upsert(
        edges(spark, ("a", "b", None)), removed=edges(spark, ("a", "c"), ("x", "y"))
    )
    store.edges.append(edges(spark, ("a", "c", "4")))
    assert collect_sorted(Store(spark, store.location).edges.read()) == [
        ("a", "b", None),
        ("a", "c", "4"),
    ]
    assert collect_sorted(snapshot) == [("a", "b", "1"), ("a", "c", "2")]


def test_exchange_writes_only_changed_rows(spark, store):
    unchanged = ("a", "same", None)
    store.edges.replace(
        edges(
            spark,
            unchanged,
            ("a", "edited", "1"),
            ("a", "gone", "1"),
            ("b", "other", "1"),
        )
    )
    store.edges.exchange(
        store.edges.read().filter("parent_id = 'a'"),
        edges(spark, unchanged, ("a", "edited", "2"), ("a", "new", "2")),
    )
    assert collect_sorted(store.edges.read()) == [
        ("a", "edited", "2"),
        ("a", "new", "2"),
        unchanged,
        ("b", "other", "1"),
    ]
    assert spark.read.parquet(f"{store.location}/edges/00000002-patch").count() == 3


def test_failed_write_is_not_visible_to_readers(spark, store):
    store.edges.replace(edges(spark, ("a", "b", "1")))
    basis = when(col("id") < 7, "2").otherwise(raise_error("lost"))
    failing_df = (
        spark.range(8)
        .select(lit("a"), col("id").cast("string"), basis)
        .toDF(*EDGES.columns)
    )
    with pytest.raises(Exception, match="lost"):
        store.edges.replace(failing_df)
    assert collect_sorted(store.edges.read()) == [("a", "b", "1")]
    store.edges.upsert(edges(spark, ("a", "c", "3")))
    assert collect_sorted(store.edges.read()) == [("a", "b", "1"), ("a", "c", "3")]


def test_patch_compaction_preserves_rows_deletes_and_batch_id(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    for batch_id in range(4):
        updates = edges(spark, ("a", "b", str(batch_id)), ("a", str(batch_id), None))
        store.edges.upsert(
            updates,
            removed=edges(spark, ("a", "0")) if batch_id == 1 else None,
            batch_id=batch_id,
        )
    assert collect_sorted(store.edges.read(), "child_id", "basis") == [
        ("1", None),
        ("2", None),
        ("3", None),
        ("b", "3"),
    ]
    assert store.edges.last_batch_id() == 3
    assert [Path(folder).name[7] for folder in store.edges.obsolete()] == [
        "2",
        "3",
        "4",
        "5",
    ]
    assert {Path(file).parent.name[7] for file in store.edges.read().inputFiles()} == {
        "1",
        "6",
    }


@pytest.mark.parametrize(
    "limit, write", [("LARGE_PATCH_BYTES", "upsert"), ("MAX_FOLDERS", "append")]
)
def test_large_patches_and_many_appends_trigger_compaction(
    spark, store, monkeypatch, limit, write
):
    monkeypatch.setattr(store_module, limit, 2)
    store.edges.replace(edges(spark))
    getattr(store.edges, write)(edges(spark, ("a", "b", "1")))
    assert collect_sorted(store.edges.read()) == [("a", "b", "1")]
    assert len(store.edges.obsolete()) == 2


def test_adopted_data_is_read_in_place_and_not_modified(spark, store, tmp_path):
    external_dir = tmp_path / "given"
    edges(spark, ("a", "b", "1")).write.parquet(str(external_dir))
    original_files = sorted(external_dir.iterdir())
    store.edges.adopt(str(external_dir))
    store.edges.upsert(edges(spark, ("a", "c", "2")))
    store.edges.compact()
    assert collect_sorted(store.edges.read()) == [("a", "b", "1"), ("a", "c", "2")]
    assert sorted(external_dir.iterdir()) == original_files
    assert all(folder.startswith(store.location) for folder in store.edges.obsolete())


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    defaulted_df = conform_to_spec(
        make_df(spark, "entity_id string", [("1",)]), STAGING, at()
    )
    explicit_null_df = conform_to_spec(
        make_df(spark, "entity_id string, is_deleted boolean", [("1", None)]),
        STAGING,
        at(),
    )
    assert collect_sorted(defaulted_df, "fetched_at", "is_deleted", "name") == [
        (at(), False, None)
    ]
    assert collect_sorted(explicit_null_df, "is_deleted") == [(None,)]
    with pytest.raises(ValueError, match="colour"):
        conform_to_spec(
            make_df(spark, "entity_id string, colour string", []), STAGING, at()
        )


def test_import_with_constraint_violations_creates_no_tables(spark, store):
    invalid_edges = edges(
        spark,
        ("a", "b", "1"),
        ("a", "b", "2"),
        (None, "c", "1"),
        (None, "c", "1"),
        ("", "c", "1"),
    )
    assert collect_sorted(find_constraint_violations(invalid_edges, EDGES)) == [
        ("edges", "duplicate_key", "a,b", 2),
        ("edges", "null_parent_id", "c", 2),
    ]
    with pytest.raises(ConstraintError, match="duplicate_key at key 'a,b'"):
        setup.create_tables(store, at(), {"edges": invalid_edges})
    assert not store.staging.exists() and not store.edges.exists()


def test_setup_creates_only_missing_tables(spark, store):
    store.edges.replace(edges(spark, ("a", "b", "1")))
    versions = make_df(
        spark,
        "version_id bigint, entity_id string, valid_from timestamp",
        [(1, "a", at())],
    )
    imports = {"edges": edges(spark, ("x", "y", "2")), "history": versions}
    assert setup.create_tables(store, at(), imports) == [
        "staging",
        "history",
        "cursors",
    ]
    assert setup.create_tables(store, at(), imports) == []
    assert collect_sorted(store.edges.read()) == [("a", "b", "1")]
    assert collect_sorted(store.history.read(), "is_current") == [(True,)]
    assert setup.add_missing_columns(store.table(HISTORY), at()) == []


def test_migration_adds_missing_columns_once_and_preserves_existing_values(
    spark, store
):
    legacy_table = store.table(replace(STAGING, schema=INPUT_SCHEMAS["legacy_staging"]))
    legacy_table.replace(make_df(spark, "legacy_staging", [("1", "Old")]))
    legacy_table.upsert(make_df(spark, "legacy_staging", [("2", "Patched")]))
    store.staging.upsert(
        make_df(
            spark,
            "entity_staging",
            [{"entity_id": "3", "is_deleted": True}, ("4", "Unknown")],
        )
    )
    assert setup.add_missing_columns(store.staging, at()) == [
        "is_deleted",
        "deleted_on",
    ]
    assert setup.add_missing_columns(store.staging, at()) == []
    assert collect_sorted(store.staging.read(), "name", "fetched_at", "is_deleted") == [
        (None, None, True),
        ("Old", None, False),
        ("Patched", None, False),
        ("Unknown", None, None),
    ]


def test_scratch_files_are_written_to_shared_folder(spark):
    file, *_ = scratch.materialize(spark.range(1)).inputFiles()
    assert spark.conf.get(scratch.SHARED_FOLDER_SETTING) in file


def test_workspace_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.workspace(spark):
        (inner_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(1))
        )
        file = Path(urlsplit(inner_df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()
    assert outer_df.count() == scratch.materialize(outer_df).count() == 1


def test_small_results_can_be_coalesced_into_one_file(spark):
    df = spark.range(0, 100, 1, 8)
    with temporarily(spark, {scratch.SMALL_INPUT_SETTING: "1000"}):
        assert len(scratch.materialize(df).inputFiles()) == 1
        assert len(scratch.materialize(spark.range(0, 1_000, 1, 8)).inputFiles()) == 8
        assert [
            scratch.counted(df.filter(condition))[1]
            for condition in ("id >= 0", "id < 0")
        ] == [100, 0]


def test_iteration_state_keeps_only_latest_revision(spark):
    state = scratch.IterationState(spark.range(1))
    files = []
    for _ in range(2):
        state.revise(state.rows.selectExpr("id + 1 AS id"), rows_written=count("*"))
        files.append(Path(urlsplit(state.rows.inputFiles()[0]).path))
    assert [file.exists() for file in files] == [False, True] and collect_sorted(
        state.rows
    ) == [(2,)]


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
