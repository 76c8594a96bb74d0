"""Queries on the stored ownership graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmtrace.defaults import REPORT_HEAD_ROWS
from firmtrace.operators import groups, hierarchy, ownership
from firmtrace.queries.trial import round_trip_table
from firmtrace.sources.tables import read_table


def hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ownership report: every path from every root, with its depth and the product of its shares."""
    return hierarchy.ownership_paths(_edges(spark, data_dir), ordered=True)


def hierarchy_head(
    spark: SparkSession, data_dir: str, rows: int = REPORT_HEAD_ROWS
) -> DataFrame:
    """Return the first rows of the ownership report, with the number of remaining rows."""
    return hierarchy.report_head(
        hierarchy.ownership_paths(_edges(spark, data_dir)), rows
    )


def hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roots: entities that own others and have no owner."""
    return hierarchy.roots(_edges(spark, data_dir))


def hierarchy_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ownership path, labeled with the current company names."""
    return hierarchy.named_paths(
        _edges(spark, data_dir), read_table(spark, data_dir, "entity_history")
    )


def effective_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each root's share in each company, summed over all paths between them."""
    return ownership.effective_ownership(_edges(spark, data_dir))


def integrated_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each root's total stake in each company, including cross-holdings."""
    return ownership.integrated_ownership(_edges(spark, data_dir))


def ultimate_controller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's ultimate controller by following an unbroken chain of majority stakes."""
    return ownership.ultimate_controllers(_edges(spark, data_dir))


def unreachable_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies that are unreachable from any root and therefore missing from the ownership report."""
    return ownership.find_unreachable_entities(_edges(spark, data_dir))


def ownership_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ownership cycles: sets of companies that own each other, directly or indirectly."""
    return ownership.find_ownership_cycles(_edges(spark, data_dir))


def group_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each company to a connected component. Groups that share a subsidiary are in the same component."""
    return ownership.find_ownership_networks(_edges(spark, data_dir))


def ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the closure table of all direct and indirect owners of every company."""
    closure_df = ownership.ancestor_closure(_edges(spark, data_dir))
    return round_trip_table(
        closure_df, "ancestor_closure", "ancestor_id", "descendant_id"
    )


def approx_descendant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of descendants of every owner without enumerating paths or pairs."""
    return ownership.descendant_counts(_edges(spark, data_dir))


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each corporate group's size, depth, member status counts and main industry."""
    members_df = groups.memberships(_edges(spark, data_dir))
    return groups.summarize_groups(
        members_df, read_table(spark, data_dir, "entity_staging")
    )


def group_bankruptcy_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bankruptcies per corporate group and year."""
    members_df = groups.memberships(_edges(spark, data_dir))
    return groups.bankruptcy_timeline(
        members_df, read_table(spark, data_dir, "entity_history")
    )


def distress_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-distressed companies with a direct or indirect owner that is bankrupt or in liquidation."""
    return groups.distress_exposure(
        _edges(spark, data_dir), read_table(spark, data_dir, "entity_staging")
    )


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "group_edges")
