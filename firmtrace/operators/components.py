"""Connected and strongly connected components of a graph of ``parent_id`` and ``child_id`` edges."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from firmtrace.operators.keyed import union_all
from firmtrace.operators.walks import (
    compute_degrees,
    propagate_values,
    find_long_walk_endpoints,
    reverse_edges,
    drop_self_loops,
)
from firmtrace.scratch import counted, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node_id`` with its connected ``component``, identified by a representative node.

    The graph is contracted until no edges remain. Each iteration relabels every node with the id of a nearby
    node chosen by hash, which is expected to remove a constant fraction of the nodes even on a long chain
    (based on Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    active_edges = edges.select("parent_id", "child_id")
    label_mappings = []
    while True:
        mapping = materialize(
            _choose_local_leaders(active_edges, seed=len(label_mappings))
        )
        label_mappings.append(mapping)
        relabeled = _with_endpoint_values(
            active_edges, mapping.withColumnRenamed("component", "value")
        )
        contracted = relabeled.select(
            least("parent_value", "child_value").alias("parent_id"),
            greatest("parent_value", "child_value").alias("child_id"),
        )
        active_edges, edge_count = counted(drop_self_loops(contracted).distinct())
        if not edge_count:
            break

    # Later mappings are smaller, so composing them in reverse order keeps the total work linear.
    components = label_mappings.pop()
    for mapping in reversed(label_mappings):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node_id", coalesce("final", "component").alias("component"))
    return components


def _choose_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node_id`` to its min-hash neighbour or that node's min-hash neighbour, whichever hashes lower.

    The two-hop lookahead gives a parent and all its subsidiaries the same label in a single iteration.
    """

    def hash_rank(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("id")
        )

    candidates = [
        struct(col(node_col).alias("node_id"), hash_rank(neighbour_col).alias("choice"))
        for node_col, neighbour_col in permutations(edges.columns)
    ]
    one_hop = (
        edges.select(inline(array(*candidates)))
        .groupBy("node_id")
        .agg(F.min("choice").alias("choice"))
    )
    two_hop = one_hop.join(
        one_hop.toDF("chosen_id", "next_choice"),
        col("choice.id").eqNullSafe(col("chosen_id")),
    )
    return two_hop.select(
        "node_id", least("choice", "next_choice")["id"].alias("component")
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node_id`` on a cycle of two or more nodes with the minimum id in its ``component``.

    Each iteration computes every node's minimum ancestor and descendant ids. If they are equal, the node and
    that id are mutually reachable, which resolves the component. Nodes in the same component always share
    the same pair of ids, so edges between different pairs are dropped before the next iteration.
    """
    active_edges = drop_self_loops(edges.select("parent_id", "child_id"))
    resolved = [active_edges.toDF("node_id", "component").limit(0)]
    while True:
        active_edges, edge_count = _trim_acyclic_edges(active_edges)
        if not edge_count:
            break
        min_ids = _min_ancestor_and_descendant(active_edges)
        labeled = _with_endpoint_values(active_edges, min_ids)
        candidates = materialize(
            labeled.filter(col("parent_value") == col("child_value")).drop(
                "child_value"
            )
        )
        ids_match = col("parent_value.above") == col("parent_value.below")
        resolved.append(
            candidates.filter(ids_match)
            .select("parent_id", "parent_value.above")
            .toDF("node_id", "component")
        )
        active_edges = candidates.filter(~ids_match).select("parent_id", "child_id")
    return union_all(resolved).distinct()


def condensed(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the graph condensation: the ``node_id`` to ``component`` mapping and the edges between components."""
    nodes = compute_degrees(edges).join(
        strongly_connected_components(edges), "node_id", "left"
    )
    members = materialize(
        nodes.select("node_id", coalesce("component", "node_id").alias("component"))
    )
    component_edges = (
        _with_endpoint_values(edges, members)
        .select("parent_value", "child_value")
        .toDF("parent_id", "child_id")
    )
    return members, materialize(drop_self_loops(component_edges).distinct())


def _with_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Add ``parent_value`` and ``child_value`` from a table of ``node_id`` and ``value``."""
    return edges.join(node_values.toDF("parent_id", "parent_value"), "parent_id").join(
        node_values.toDF("child_id", "child_value"), "child_id"
    )


def _trim_acyclic_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges that cannot be on a cycle and return the remaining edges with their count.

    Trimming one level at a time is cheapest as long as each pass halves the graph. The remaining chains are
    then removed in one step, since only nodes on or between cycles have unbounded walks in both directions.
    """
    edges, edge_count = counted(_filter_traversable_edges(edges, edges))
    previous_count = 2 * edge_count
    while edge_count and 2 * edge_count <= previous_count:
        (edges, edge_count), previous_count = (
            counted(_filter_traversable_edges(edges, edges)),
            edge_count,
        )
    return (
        counted(_filter_traversable_edges(edges, find_long_walk_endpoints(edges)))
        if edge_count
        else (edges, 0)
    )


def _filter_traversable_edges(edges: DataFrame, walks: DataFrame) -> DataFrame:
    """Keep edges whose parent has an incoming walk and whose child has an outgoing walk in ``walks``."""
    # AQE can split a join skewed by a hot parent if the other side is materialized, but not if it is an aggregate.
    degrees = materialize(compute_degrees(walks))
    reachable = edges.join(
        degrees.filter(col("parents") > 0),
        col("parent_id") == col("node_id"),
        "left_semi",
    )
    return reachable.join(
        degrees.filter(col("children") > 0),
        col("child_id") == col("node_id"),
        "left_semi",
    )


def _min_ancestor_and_descendant(edges: DataFrame) -> DataFrame:
    """Return the minimum ancestor and descendant ids of each ``node_id``, itself included, as ``value``.

    Both directions are traversed at once, using two disjoint copies of the graph.
    """

    def tag_direction(df: DataFrame, downwards: bool) -> DataFrame:
        return df.select(
            *[
                struct(lit(downwards).alias("down"), col(name).alias("id")).alias(name)
                for name in edges.columns
            ]
        )

    tagged_edges = tag_direction(edges, True).union(
        tag_direction(reverse_edges(edges), False)
    )
    nodes = tagged_edges.select(
        explode(array(*tagged_edges.columns)).alias("node_id")
    ).distinct()
    min_ids = propagate_values(
        tagged_edges,
        nodes.withColumn("value", col("node_id.id")),
        F.min,
        lambda new, old: new < old,
    )
    is_down = col("node_id.down")
    return min_ids.groupBy(col("node_id.id").alias("node_id")).agg(
        struct(
            F.min(when(is_down, col("value"))).alias("above"),
            F.min(when(~is_down, col("value"))).alias("below"),
        ).alias("value")
    )
