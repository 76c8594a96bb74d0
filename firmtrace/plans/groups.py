"""Group job: build the edge table and the ownership report from search results and landed trees."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, zeroifnull

from firmtrace.concurrency import run_concurrently
from firmtrace.operators.calls import filter_rejected
from firmtrace.operators.edges import (
    OBSERVATION_ORDER,
    latest_edges,
    reconcile_edges,
    with_upsert_action,
)
from firmtrace.operators.hierarchy import (
    company_overview,
    ownership_paths,
    diff_report_paths,
)
from firmtrace.operators.keyed import (
    check_constraints,
    keep_last,
    prefilter_by_keys,
    upsert,
)
from firmtrace.operators.seeds import (
    HIT_ORDER,
    select_all_seeds,
    select_first_seeds,
    filter_solvent_hits,
)
from firmtrace.operators.trees import parse_trees, extract_parsed_edges
from firmtrace.plans.loading import UNREADABLE_SEARCH_PAGES, parse_and_quarantine_pages
from firmtrace.scratch import counted, materialize, materialize_with_metrics
from firmtrace.sources.schemas import (
    BIGINT,
    EDGES,
    INT,
    PERCENT,
    SEARCH_PAGE_SCHEMA,
    STRING,
    TableSpec,
    get_column_types,
    layout,
)
from firmtrace.sources.store import Store, Table

log = logging.getLogger(__name__)

_SKIPPED_LOOKUP_SCHEMA = layout(request_id=STRING, tree_id=BIGINT, reason=STRING)

SKIPPED_SEEDS = TableSpec("skipped_seeds", _SKIPPED_LOOKUP_SCHEMA, key=("request_id",))
SKIPPED_TREES = TableSpec("skipped_trees", _SKIPPED_LOOKUP_SCHEMA, key=("tree_id",))
OWNERSHIP_REPORT = TableSpec(
    "ownership_report",
    layout(root_id=STRING, node_id=STRING, depth=INT, path=STRING, share_pct=PERCENT),
    key=("path",),
)


@dataclass(frozen=True)
class EdgeLoadStats:
    """Row counts for one run, up to and including the edge upsert."""

    unreadable_pages: int
    seeds: int
    trees: int
    raw_edges: int
    unique_edges: int
    inserted: int
    changed: int


@dataclass(frozen=True)
class GroupRefreshJob:
    """Refreshes the groups of the solvent companies in one industry.

    Edges are inserted or have their basis updated but are never deleted, so loads are idempotent and an
    interrupted run can be restarted. ``limits``, as (hits, seeds), restricts a trial run to the top
    search results; by default every seed is used.
    """

    store: Store
    industry: str
    limits: tuple[int, int] | None = None

    def run(self, search_pages: DataFrame, trees: DataFrame) -> DataFrame:
        """Load the edges and return the sorted ownership report for all stored edges."""
        self.load_edges(search_pages, trees)
        paths, _ = self.traverse()
        return paths

    def load_edges(self, search_pages: DataFrame, trees: DataFrame) -> EdgeLoadStats:
        """Upsert the edges of each seed's latest tree. Duplicate edges take their basis from the later seed."""
        pages, unreadable_page_count = parse_and_quarantine_pages(
            search_pages, SEARCH_PAGE_SCHEMA, self.store.table(UNREADABLE_SEARCH_PAGES)
        )
        hits = filter_solvent_hits(pages, self.industry)
        seeds, seed_count = counted(
            select_all_seeds(
                hits if self.limits is None else select_first_seeds(hits, *self.limits)
            ).select(
                col("entity_id").alias("request_id"),
                struct(*HIT_ORDER).alias("seed_place"),
            )
        )
        requested_trees = prefilter_by_keys(
            trees, seeds.select("request_id"), seed_count
        )
        latest_trees = keep_last(
            requested_trees, ["request_id"], ["fetched_at", "tree_id"]
        )
        parsed, tree_count = _materialize_parsed_trees(
            seeds.join(latest_trees, "request_id", "left")
        )
        (_, counts), _ = run_concurrently(
            self.store.spark,
            lambda: upsert_edges(
                self.store.edges,
                extract_parsed_edges(parsed),
                ["seed_place", "position"],
            ),
            lambda: self.store.table(SKIPPED_SEEDS).replace(filter_rejected(parsed)),
        )
        stats = EdgeLoadStats(unreadable_page_count, seed_count, tree_count, **counts)
        log.info("edges loaded: %s", stats)
        return stats

    def traverse(self) -> tuple[DataFrame, int]:
        """Return the sorted ownership report for the stored edges, and its path count."""
        paths = ownership_paths(self.store.edges.read(), ordered=True)
        path_count = paths.count()
        log.info("ownership report: %d paths", path_count)
        return paths, path_count


def _materialize_parsed_trees(trees: DataFrame) -> tuple[DataFrame, int]:
    """Parse and materialize the trees. Return the result and the number of valid trees."""
    parsed, counts = materialize_with_metrics(
        parse_trees(trees), lookups=count("*"), skipped=count("reason")
    )
    if counts["skipped"]:
        log.warning(
            "%d of %d tree lookups gave no readable tree",
            counts["skipped"],
            counts["lookups"],
        )
    return parsed, counts["lookups"] - counts["skipped"]


def flatten_trees(store: Store, trees: DataFrame) -> DataFrame:
    """Return the edges of all valid trees, recording rejected trees and their reasons in ``skipped_trees``."""
    parsed, _ = _materialize_parsed_trees(trees)
    store.table(SKIPPED_TREES).upsert(filter_rejected(parsed))
    return extract_parsed_edges(parsed)


def upsert_edges(
    table: Table, observations: DataFrame, order_by: Sequence[str] = OBSERVATION_ORDER
) -> tuple[DataFrame, dict[str, int]]:
    """Upsert the latest observation of each edge. Return those edges, each with its ``action``, and their counts."""
    action = col("action")
    latest, counts = materialize_with_metrics(
        with_upsert_action(latest_edges(observations, order_by), table.read()),
        raw_edges=zeroifnull(F.sum("sightings")),
        unique_edges=count("*"),
        inserted=count_if(action == "inserted"),
        changed=count_if(action == "changed"),
    )
    if counts["inserted"] or counts["changed"]:
        edge_updates = latest.filter(action != "same")
        check_constraints(edge_updates, EDGES)
        table.upsert(edge_updates)
    return latest, counts


def prune_edges(store: Store, trees: DataFrame) -> DataFrame:
    """Upsert the trees' edges and delete stored edges they contradict, in one write. Return each edge's ``action``."""
    reconciled = materialize(
        reconcile_edges(store.edges.read(), flatten_trees(store, trees))
    )
    action = col("action")
    store.edges.upsert(
        reconciled.filter(action.isin("inserted", "changed")),
        removed=reconciled.filter(action == "removed"),
    )
    return reconciled


def publish_overview(store: Store) -> DataFrame:
    """Rebuild the ``company_overview`` table from the stored history and edges, and return it."""
    overview = company_overview(store.history.read(), store.edges.read())
    table = store.table(
        TableSpec(
            "company_overview",
            layout(**get_column_types(overview.schema)),
            key=("entity_id",),
        )
    )
    table.replace(overview)
    return table.read()


def write_ownership_report(store: Store) -> None:
    """Rebuild the ownership report table from the stored edges."""
    store.table(OWNERSHIP_REPORT).replace(ownership_paths(store.edges.read()))


def upsert_edges_and_report(store: Store, observations: DataFrame) -> DataFrame:
    """Upsert edges, merge the affected paths into the stored report, and return the path changes.

    The report is written before the edges. If a run fails between the two writes, the retry detects the
    same edge changes, so the report never misses them.
    """
    stored_edges = store.edges.read()
    report = store.table(OWNERSHIP_REPORT)
    edge_updates = materialize(
        with_upsert_action(latest_edges(observations), stored_edges).filter(
            col("action") != "same"
        )
    )
    merged_edges = materialize(
        upsert(stored_edges, edge_updates.select(*EDGES.columns), EDGES.key)
    )
    changes = materialize(diff_report_paths(report.read(), merged_edges, edge_updates))
    is_removed = col("change") == "removed"
    report.upsert(
        changes.filter(~is_removed).withColumnRenamed("new_share_pct", "share_pct"),
        changes.filter(is_removed),
    )
    store.edges.upsert(edge_updates)
    return changes
