"""Queries on entity lookups and the latest-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmtrace.defaults import RUN_TIME
from firmtrace.operators import calls, responses, staging
from firmtrace.operators.keyed import (
    find_null_violations,
    find_duplicate_keys,
    union_all,
)
from firmtrace.plans.erasure import erase_removed_entities
from firmtrace.plans.loading import load_extract, reconcile_with_listing
from firmtrace.queries.trial import create_scratch_store
from firmtrace.sources.schemas import LANDED_TABLES, STAGING
from firmtrace.sources.tables import read_calls, read_table


def response_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every landed lookup to load, tombstone, skip or fail, with the reason for each failure."""
    routed = responses.parse_responses(_read_responses(spark, data_dir))
    return routed.select("response_id", "request_id", "status", "route", "reason")


def entity_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed staging row per valid entity document, and a tombstone per removed entity."""
    return responses.staging_rows(
        responses.parse_responses(_read_responses(spark, data_dir))
    )


def entity_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities whose latest lookup shows them as deleted, with the deletion signal and start time."""
    return responses.find_deletions(_read_responses(spark, data_dir))


def entity_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the details of removed entities from staging, history and lookups; return an audit record for each."""
    staged, history = (
        read_table(spark, data_dir, name)
        for name in ("entity_staging", "entity_history")
    )
    return erase_removed_entities(
        create_scratch_store(spark),
        staged,
        history,
        _read_responses(spark, data_dir),
        RUN_TIME,
    )


def response_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level fields and JSON types of entity documents to detect API schema drift."""
    return responses.profile_fields(_read_responses(spark, data_dir))


def redirected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys whose lookup now returns another entity's document, leaving their own rows stale."""
    return responses.find_redirects(_read_responses(spark, data_dir))


def api_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readable, malformed, absent, throttled and failed API calls per landed table and day."""
    return union_all(
        calls.count_daily_outcomes(read_calls(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in LANDED_TABLES
    )


def staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a bulk extract into staging, and return the table with the action applied to each row."""
    store = create_scratch_store(spark, data_dir, STAGING)
    loads = read_table(spark, data_dir, "entity_loads")
    existing_keys = store.staging.read().select(
        "entity_id", lit("updated").alias("action")
    )
    load_extract(store, loads)
    loaded_keys = loads.select("entity_id").distinct()
    actions = loaded_keys.join(existing_keys, "entity_id", "left").fillna(
        {"action": "inserted"}
    )
    return (
        store.staging.read()
        .join(actions, "entity_id", "left")
        .fillna({"action": "kept"})
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per uniqueness or not-null violation that a keyed table would reject."""
    loads, feed, staged, history = (
        read_table(spark, data_dir, name)
        for name in ("entity_loads", "change_feed", "entity_staging", "entity_history")
    )
    return union_all(
        [
            find_null_violations(
                loads, "entity_id", ["load_id"], "entity_loads", "null_key"
            ),
            find_duplicate_keys(loads, ["entity_id"], "entity_loads"),
            find_duplicate_keys(feed, ["change_id"], "change_feed"),
            find_null_violations(
                staged, "is_deleted", ["entity_id"], "entity_staging", "null_flag"
            ),
            find_duplicate_keys(
                history.filter("is_current"),
                ["entity_id"],
                "entity_history",
                "duplicate_current",
            ),
        ]
    )


def listing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities that differ between staging and the register's full listing."""
    return reconcile_with_listing(
        create_scratch_store(spark, data_dir, STAGING),
        read_calls(spark, data_dir, "search_pages"),
    )


def register_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live, bankrupt and liquidating entities by division, legal form and municipality, with subtotals."""
    return staging.rollup(read_table(spark, data_dir, "entity_staging"))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_calls(spark, data_dir, "entity_responses")
