"""Corporate group reports based on the status and history of group members.

A group consists of a root and all its descendants. A jointly owned company can belong to several groups,
but appears only once in each.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from firmtrace.concurrency import run_concurrently
from firmtrace.functions.attributes import division, is_true
from firmtrace.functions.times import utc_year
from firmtrace.operators.components import condensed
from firmtrace.operators.hierarchy import roots
from firmtrace.operators.ownership import as_origins
from firmtrace.operators.staging import filter_live_entities
from firmtrace.operators.walks import (
    follow_to_ends,
    propagate_values,
    reach,
    reverse_edges,
)
from firmtrace.scratch import materialize


def memberships(edges: DataFrame) -> DataFrame:
    """Return one row per ``root_id`` and member ``entity_id``, with the member's minimum ``depth``."""
    return reach(edges, as_origins(roots(edges), "root_id")).toDF(
        "root_id", "entity_id", "depth"
    )


def summarize_groups(members: DataFrame, staging: DataFrame) -> DataFrame:
    """Return each group's size, depth, member counts by status and most common industry division."""
    enriched = members.join(
        staging.withColumn("staged", lit(True)), "entity_id", "left"
    )
    is_live = ~col("is_deleted")
    counts = {
        "members": F.count("*"),
        "live_members": count_if(is_live),
        "bankrupt_members": count_if(is_live & col("bankrupt")),
        "unstaged_members": count_if(col("staged").isNull()),
    }
    by_division = enriched.groupBy(
        "root_id", when(is_live, nullif(division(), lit(""))).alias("division")
    ).agg(
        F.max(when(col("depth") == 0, col("name"))).alias("root_name"),
        F.max("depth").alias("max_depth"),
        *[count.alias(name) for name, count in counts.items()],
    )
    main_division = F.min(
        when(col("division").isNotNull(), struct(-col("members"), "division"))
    )["division"]
    member_count, *status_counts = [F.sum(name).alias(name) for name in counts]
    return by_division.groupBy("root_id").agg(
        F.max("root_name").alias("root_name"),
        member_count,
        F.max("max_depth").alias("max_depth"),
        *status_counts,
        main_division.alias("main_division"),
    )


def bankruptcy_timeline(members: DataFrame, history: DataFrame) -> DataFrame:
    """Count first-time member bankruptcies per group and year, with a running total."""
    first_bankruptcies = (
        history.filter("bankrupt")
        .groupBy("entity_id")
        .agg(F.min("valid_from").alias("failed_at"))
    )
    yearly_counts = (
        members.join(first_bankruptcies, "entity_id", "left")
        .groupBy("root_id", utc_year("failed_at").alias("year"))
        .agg(
            F.count("failed_at").alias("bankruptcies"),
            F.min("failed_at").alias("first_at"),
            F.count("*").alias("size"),
        )
    )
    window = Window.partitionBy("root_id")
    totals = {
        "cumulative": F.sum("bankruptcies").over(window.orderBy("year")),
        "members": F.sum("size").over(window),
    }
    return (
        yearly_counts.withColumns(totals).filter(col("year").isNotNull()).drop("size")
    )


def distress_exposure(edges: DataFrame, staging: DataFrame) -> DataFrame:
    """Find healthy live companies with bankrupt or liquidating owners at any depth.

    Each row has the number of such owners and the nearest one, which is found by a multi-source
    shortest-path search from all distressed companies.
    """
    is_distressed = is_true(col("bankrupt") | col("in_liquidation"))
    sources = (
        filter_live_entities(staging)
        .filter(is_distressed)
        .select(col("entity_id").alias("node_id"))
    )

    def distance_struct(distance: Column, source_id: Column) -> Column:
        return struct(distance.alias("distance"), source_id.alias("nearest_id"))

    def find_nearest_sources() -> DataFrame:
        return propagate_values(
            edges,
            sources.withColumn("value", distance_struct(lit(0), col("node_id"))),
            F.min,
            lambda new, old: new < old,
            lambda value, edge_count: distance_struct(
                value["distance"] + edge_count, value["nearest_id"]
            ),
        )

    counts, nearest = run_concurrently(
        edges.sparkSession,
        lambda: _count_upstream_sources(edges, sources),
        find_nearest_sources,
    )
    exposed = counts.join(nearest, "node_id").select(
        col("node_id").alias("entity_id"),
        col("count").alias("distressed_owners"),
        "value.nearest_id",
        "value.distance",
    )
    return exposed.join(
        filter_live_entities(staging).filter(~is_distressed), "entity_id", "left_semi"
    )


def _count_upstream_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node_id`` reachable from ``sources``, with the ``count`` of sources that reach it.

    Each cycle is condensed into one node, weighted by the number of sources it contains. A node with one
    owner adds its weight to that owner's count, so trees and chains of any depth reduce to cumulative sums.
    Only at a *merge node* (``is_joint``), which has several owners, can paths from the same source converge.
    """
    members, dag_edges = condensed(edges)
    weights = members.join(
        sources.withColumn("weight", lit(1)), "node_id", "left"
    ).select("component", "weight")
    owner_count = F.count("owner_id")
    nodes = materialize(
        weights.toDF("node_id", "weight")
        .unionByName(dag_edges.toDF("owner_id", "node_id"), allowMissingColumns=True)
        .groupBy("node_id")
        .agg(
            when(owner_count == 1, F.min("owner_id")).alias("next_id"),
            F.count("weight").alias("weight"),
            (owner_count > 1).alias("is_joint"),
        )
    )
    tree_sums, merge_weights = run_concurrently(
        edges.sparkSession,
        partial(follow_to_ends, nodes),
        partial(_sum_weights_at_merge_nodes, dag_edges, nodes),
    )

    root_weights = nodes.filter(isnull("next_id") & ~col("is_joint")).select(
        "node_id", "weight"
    )
    joined = tree_sums.join(
        materialize(merge_weights.union(root_weights)).toDF("end_id", "above"),
        "end_id",
        "left",
    )
    counts = joined.select("node_id", col("total") + zeroifnull("above")).toDF(
        "component", "count"
    )
    return members.join(
        materialize(counts.filter(col("count") > 0)), "component"
    ).select("node_id", "count")


def _sum_weights_at_merge_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each merge node's ``node_id`` with the total ``weight`` of the nodes that reach it.

    Only edges that lead to a merge node are traversed. Weights are first pushed down to the next branch or
    merge node, so all sources on a chain share a single traversal.
    """
    merge_nodes = nodes.filter("is_joint").select("node_id")
    ancestors = reach(reverse_edges(links), merge_nodes.withColumn("origin", lit(0)))
    links = materialize(
        links.join(ancestors, col("child_id") == col("node_id"), "left_semi")
    )
    out_degrees = links.groupBy(col("parent_id").alias("node_id")).agg(
        F.count("*").alias("exits"), F.min("child_id").alias("exit_id")
    )
    is_chain_node = (col("exits") == 1) & ~col("is_joint")
    pointers = materialize(
        nodes.join(out_degrees, "node_id", "left")
        .filter(isnotnull("exits") | col("is_joint"))
        .select(
            "node_id", when(is_chain_node, col("exit_id")).alias("next_id"), "weight"
        )
    )
    chain_ends = follow_to_ends(pointers).join(
        pointers.filter(col("weight") > 0), "node_id"
    )
    chain_weights = chain_ends.groupBy("end_id").agg(F.sum("weight").alias("weight"))
    origins = chain_weights.select(
        struct("end_id", "weight").alias("origin"), col("end_id").alias("node_id")
    )
    upstream_weights = (
        reach(links, origins)
        .groupBy("node_id")
        .agg(F.sum("origin.weight").alias("weight"))
    )
    return upstream_weights.join(merge_nodes, "node_id", "left_semi")
