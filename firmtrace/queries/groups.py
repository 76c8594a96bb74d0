"""Queries that maintain the edge table: seed selection, tree flattening, upserts and data quality checks."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmtrace.defaults import GROUP_INDUSTRY, REPORT_DAY, TRIAL_HITS, TRIAL_SEEDS
from firmtrace.functions.times import timestamp_literal
from firmtrace.operators import edges, seeds
from firmtrace.operators.calls import parse_pages
from firmtrace.operators.hierarchy import ownership_paths
from firmtrace.operators.trees import extract_tree_edges
from firmtrace.plans import groups
from firmtrace.queries.trial import round_trip_table, create_scratch_store
from firmtrace.scratch import materialize
from firmtrace.sources.schemas import BIGINT, EDGES, INT, SEARCH_PAGE_SCHEMA, layout
from firmtrace.sources.store import Store
from firmtrace.sources.tables import literal_rows, read_calls, read_table


def group_refresh(
    spark: SparkSession, data_dir: str, industry: str = GROUP_INDUSTRY
) -> DataFrame:
    """Run the group refresh job: select seeds, flatten their trees, upsert the edges and return all ownership paths."""
    return groups.GroupRefreshJob(
        create_scratch_store(spark, data_dir, EDGES), industry
    ).run(*_read_pages_and_trees(spark, data_dir))


def group_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the group refresh job between the edge upsert and traversal, restart it, and return metrics per run."""
    store_location = create_scratch_store(spark, data_dir, EDGES).location
    metric_names = (
        "seeds",
        "trees",
        "raw_edges",
        "unique_edges",
        "inserted",
        "changed",
        "stored_edges",
        "paths",
    )
    rows = []
    for run_number, should_traverse in ((1, False), (2, True)):
        job = groups.GroupRefreshJob(Store(spark, store_location), GROUP_INDUSTRY)
        metrics = asdict(job.load_edges(*_read_pages_and_trees(spark, data_dir)))
        metrics["stored_edges"] = job.store.edges.read().count()
        metrics["paths"] = job.traverse()[1] if should_traverse else None
        rows.append([run_number, *[metrics[name] for name in metric_names]])
    return literal_rows(
        spark, layout(run=INT, **dict.fromkeys(metric_names, BIGINT)), rows
    )


def group_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an edge upsert to a stored ownership report; return paths that were added, removed or changed share."""
    store = create_scratch_store(spark, data_dir, EDGES)
    groups.write_ownership_report(store)
    changes = groups.upsert_edges_and_report(store, _read_tree_edges(spark, data_dir))
    return changes.select(
        "path", "root_id", "node_id", "change", "old_share_pct", "new_share_pct"
    )


def group_seeds(
    spark: SparkSession, data_dir: str, industry: str = GROUP_INDUSTRY
) -> DataFrame:
    """Return the solvent companies in an industry that the search results flag as group members."""
    return seeds.select_all_seeds(_read_solvent_hits(spark, data_dir, industry))


def group_seeds_first(
    spark: SparkSession, data_dir: str, industry: str = GROUP_INDUSTRY
) -> DataFrame:
    """Return the seeds for a trial run: the first 20 group members among the first 100 search hits."""
    first_seeds = seeds.select_first_seeds(
        _read_solvent_hits(spark, data_dir, industry), TRIAL_HITS, TRIAL_SEEDS
    )
    return first_seeds.select("seed_no", "hit_no", "entity_id")


def tree_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ownership trees of any depth into edges, in pre-order, and report skipped trees."""
    observations = groups.flatten_trees(
        create_scratch_store(spark), read_calls(spark, data_dir, "group_trees")
    )
    return observations.select(
        "tree_id", "position", "depth", "parent_id", "child_id", "basis", "fetched_at"
    )


def edge_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tree edges by parent-child pair, keeping the basis from the latest observation."""
    return edges.latest_edges(_read_tree_edges(spark, data_dir))


def edge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest observation of each edge, and return the edge table with the action applied to each row."""
    table = create_scratch_store(spark, data_dir, EDGES).edges
    observed_edges, _ = groups.upsert_edges(table, _read_tree_edges(spark, data_dir))
    return (
        table.read()
        .join(observed_edges.drop("basis"), edges.EDGE_KEY, "left")
        .fillna({"sightings": 0, "action": "kept"})
    )


def edge_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tree edges and delete the stale edges they contradict; return the action applied to each pair."""
    return groups.prune_edges(
        create_scratch_store(spark, data_dir, EDGES),
        read_calls(spark, data_dir, "group_trees"),
    )


def edge_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each edge's free-text basis into an ownership fraction, flagging values that may parse incorrectly."""
    return edges.with_shares(read_table(spark, data_dir, "group_edges"))


def edge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored edges with unknown or deleted endpoints, self-loops, or stakes that sum to over 100%."""
    return edges.audit_edges(
        read_table(spark, data_dir, "group_edges"),
        read_table(spark, data_dir, "entity_staging"),
    )


def stale_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored edges that newer trees contradict, such as the edge from a sold subsidiary's former owner."""
    return edges.stale_edges(
        read_table(spark, data_dir, "group_edges"), _read_tree_edges(spark, data_dir)
    )


def edge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store validity intervals for every owner and stake from repeated tree lookups."""
    versions = edges.edge_versions(_read_tree_edges(spark, data_dir))
    return round_trip_table(
        versions, "edge_history", "parent_id", "child_id", "valid_from"
    )


def hierarchy_as_of(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the ownership report as of ``day``, using trees fetched by the end of that day (UTC)."""
    end_of_day = timestamp_literal(datetime.combine(day, time.max, timezone.utc))
    observations = extract_tree_edges(
        read_calls(spark, data_dir, "group_trees").filter(
            col("fetched_at") <= end_of_day
        )
    )
    return ownership_paths(
        materialize(edges.edges_as_of(edges.edge_versions(observations), day)),
        ordered=True,
    )


def _read_pages_and_trees(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_calls(spark, data_dir, "search_pages"), read_table(
        spark, data_dir, "group_trees"
    )


def _read_solvent_hits(spark: SparkSession, data_dir: str, industry: str) -> DataFrame:
    return seeds.filter_solvent_hits(
        parse_pages(read_calls(spark, data_dir, "search_pages"), SEARCH_PAGE_SCHEMA),
        industry,
    )


def _read_tree_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_tree_edges(read_calls(spark, data_dir, "group_trees"))
