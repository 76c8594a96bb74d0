"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from firmtrace import scratch
from firmtrace.defaults import FEED_START
from firmtrace.operators import components, feed_health, groups, keyed, responses
from firmtrace.operators import feed as feed_operators
from firmtrace.queries import catalog
from firmtrace.session import temporarily
from firmtrace.sources.tables import read_table
from tests.support import at, make_df, physical_plan, sample_dir, collect_sorted


def get_query_plan(spark, name):
    with temporarily(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "500",
        },
    ):
        return physical_plan(catalog()[name](spark, sample_dir("sf0.001")))


def test_cursor_filters_are_pushed_down_to_parquet_scan(spark):
    plan = get_query_plan(spark, "feed_incremental")
    assert (
        re.search(r"PushedFilters: .*GreaterThan\(change_id,\d+\)", plan)
        and "Join" not in plan
    )


def test_cursor_join_fallback_matches_filter_pushdown(spark, odd_dir, monkeypatch):
    feed = read_table(spark, odd_dir, "change_feed")
    cursors = read_table(spark, odd_dir, "feed_cursors")
    expected = feed_operators.pending_deliveries(feed, cursors, FEED_START)
    monkeypatch.setattr(feed_operators, "MAX_PUSHED_CURSORS", 1)
    assert collect_sorted(
        feed_operators.pending_deliveries(feed, cursors, FEED_START), *expected.columns
    ) == collect_sorted(expected)


@pytest.mark.parametrize(
    "name",
    ["entity_flatten", "redirected_keys", "response_field_profile", "group_seeds"],
)
def test_bodies_are_parsed_once_in_jvm_with_python_fallback_only_on_failure(
    spark, name
):
    plan = get_query_plan(spark, name)
    (python_eval_node,) = re.findall("EvalPython .*", plan)
    assert (
        plan.count("from_json(StructField(sealed") == 1
        and "rewrite(body" in python_eval_node
    )
    assert re.search(r"CASE WHEN .*\.mismatch.* END AS body", plan)


def test_trees_are_parsed_once(spark):
    assert get_query_plan(spark, "edge_dedup").count("ArrowEvalPython") == 1


def test_page_limit_is_applied_before_shuffle_by_source(spark):
    assert re.search(
        r"WindowGroupLimit .*200, Partial", get_query_plan(spark, "feed_next_page")
    )


@pytest.mark.parametrize(
    "name",
    ["history_as_of", "history_snapshot_diff", "history_audit", "history_lifespans"],
)
def test_history_queries_use_one_shuffle(spark, name):
    assert get_query_plan(spark, name).count("Exchange") == 1


def test_unused_columns_are_pruned(spark):
    assert "ReadSchema: struct<entity_id:string,is_current:boolean>" in get_query_plan(
        spark, "scd2_counts"
    )


def test_reading_current_versions_uses_partition_pruning(spark, store, odd_dir):
    store.history.replace(read_table(spark, odd_dir, "entity_history"))
    store.history.upsert(make_df(spark, "entity_history", []))
    assert re.search(
        r"PartitionFilters: \[.*is_current",
        physical_plan(store.history.read().filter("is_current")),
    )


def test_keys_are_broadcast_only_when_count_is_within_limit(spark):
    df, keys = spark.range(10), spark.range(5)
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in physical_plan(
            keyed.filter_by_keys(df, keys, keyed.MAX_BROADCAST_KEYS)
        )
        assert "Broadcast" not in physical_plan(
            keyed.filter_by_keys(df, keys, keyed.MAX_BROADCAST_KEYS + 1)
        )


@pytest.fixture
def split_joins(spark, monkeypatch):
    """Yield a function that executes a DataFrame and returns all skew join keys, including those from scratch writes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    skew_join_keys = []
    original_write = scratch._write

    def record_skew_joins(df):
        df.collect()
        skew_join_keys.extend(
            re.findall(r"Join\(skew=true\) \[(\w+)", physical_plan(df))
        )
        return skew_join_keys

    def record_and_write(df):
        record_skew_joins(df)
        return original_write(df)

    monkeypatch.setattr(scratch, "_write", record_and_write)
    with temporarily(spark, settings):
        yield record_skew_joins


def star_graph(spark):
    """Build edges from one parent to 20,000 subsidiaries, plus one back edge that forms a cycle."""
    spokes = spark.range(0, 20_000, 1, 8).selectExpr(
        "'hot' AS parent_id", "md5(string(id)) AS child_id"
    )
    return scratch.materialize(
        spokes.union(spark.range(1).selectExpr("md5('0')", "'hot'"))
    )


def test_cycle_detection_uses_skew_join_for_hot_parent(spark, split_joins):
    assert "parent_id" in split_joins(
        components.strongly_connected_components(star_graph(spark))
    )


def test_distress_propagation_uses_skew_join_for_hot_parent(
    spark, split_joins, monkeypatch
):
    members = make_df(spark, "node_id string, component string", [("hot", "hot")])
    monkeypatch.setattr(
        groups, "condensed", lambda edges: (members, edges.filter("child_id != 'hot'"))
    )
    assert "end_id" in split_joins(
        groups._count_upstream_sources(star_graph(spark), members.select("node_id"))
    )


def test_skipped_notices_use_skew_join_for_hot_entity(spark, split_joins):
    received_at_expr = "timestamp_seconds(if(id = 0, 0, 7200)) AS received_at"
    feed = spark.range(20_000).selectExpr(
        "-id AS change_id", "'main' AS source", "'hot' AS entity_id", received_at_expr
    )
    skipped = feed_health.find_skipped_notices(scratch.materialize(feed))
    split_joins(skipped)
    assert re.search(
        r"Join\(skew=true\) \[source#\d+, entity_id", physical_plan(skipped)
    )


def test_requests_resolving_to_hot_entity_are_sliced(spark, tiny_slices):
    lookups = [
        (i, str(i), at(i), 200, '{"organisasjonsnummer": "hot"}') for i in range(40)
    ]
    assert "_slice" in physical_plan(
        responses.find_deletions(make_df(spark, "entity_responses", lookups))
    )
