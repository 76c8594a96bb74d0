"""Ownership graph analysis: stakes, control, reachability, cycles and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from firmtrace.functions.shares import fraction
from firmtrace.operators.components import (
    connected_components,
    strongly_connected_components,
)
from firmtrace.operators.hierarchy import roots
from firmtrace.operators.keyed import keep_first
from firmtrace.operators.sketches import distinct_sketch
from firmtrace.operators.stakes import SimplePathAggregator, WalkWeightAggregator
from firmtrace.operators.walks import (
    compute_degrees,
    propagate_values,
    reach,
    reverse_edges,
    drop_self_loops,
)
from firmtrace.scratch import materialize

MAJORITY_THRESHOLD = 0.5

# There is one HLL sketch per owner, so each is limited to 2 KB, for a standard error of 1.6%.
DESCENDANT_SKETCH_PRECISION = 12


def as_origins(entities: DataFrame, column: str) -> DataFrame:
    """Build start nodes for ``reach``, with each entity as its own origin."""
    return entities.select(col(column).alias("origin"), col(column).alias("node_id"))


def effective_ownership(edges: DataFrame) -> DataFrame:
    """Compute each root's percentage share in each company, summed over the paths between them.

    A path with an unparseable stake is counted in ``unknown_paths`` and does not contribute to the share.
    """
    return (
        SimplePathAggregator()
        .from_roots(
            edges.withColumn("value", SimplePathAggregator.of_edge(fraction("basis"))),
            roots(edges),
        )
        .select(
            "root_id",
            "node_id",
            "value.paths",
            (col("value.paths") - col("value.known_paths")).alias("unknown_paths"),
            "value.min_depth",
            "value.max_depth",
            (100 * col("value.share")).alias("share_pct"),
        )
    )


def integrated_ownership(edges: DataFrame) -> DataFrame:
    """Compute each root's total ``stake`` in each company, including feedback through cross-holdings.

    Self-loops and unparseable or zero stakes are dropped. If the stakes in a company sum to more
    than 1, they are normalized to sum to 1.
    """
    stakes = drop_self_loops(edges).select(
        "parent_id", "child_id", fraction("basis").alias("fraction")
    )
    stakes = stakes.filter(col("fraction") > 0)
    overallocated = (
        stakes.groupBy("child_id")
        .agg(F.sum("fraction").alias("claimed"))
        .filter(col("claimed") > 1)
    )
    weighted_edges = stakes.join(
        materialize(overallocated), "child_id", "left"
    ).withColumn("value", col("fraction") / coalesce("claimed", lit(1.0)))
    return (
        WalkWeightAggregator()
        .from_roots(weighted_edges, roots(stakes))
        .withColumnRenamed("value", "stake")
    )


def ultimate_controllers(edges: DataFrame) -> DataFrame:
    """Find each entity's direct and ultimate controller by following majority stakes.

    An entity without a majority owner controls itself. A chain that reaches a cycle has no ultimate controller.
    """
    majority_edges = drop_self_loops(edges).filter(
        fraction("basis") > MAJORITY_THRESHOLD
    )
    control_edges = keep_first(
        majority_edges, ["child_id"], [-fraction("basis"), "parent_id"]
    )
    entities = materialize(
        compute_degrees(edges)
        .select(col("node_id").alias("child_id"))
        .join(control_edges.select("parent_id", "child_id"), "child_id", "left")
    )
    controlled = reach(
        entities, as_origins(entities.filter(col("parent_id").isNull()), "child_id")
    )
    return entities.join(controlled, col("child_id") == col("node_id"), "left").select(
        col("child_id").alias("entity_id"),
        col("parent_id").alias("direct_id"),
        col("origin").alias("controller_id"),
        "distance",
        col("origin").isNull().alias("looped"),
    )


def find_unreachable_entities(edges: DataFrame) -> DataFrame:
    """Find entities that are unreachable from any root and therefore missing from the ownership report."""
    nodes = materialize(compute_degrees(edges))
    reachable = reach(
        edges,
        nodes.filter(col("parents") == 0).select(lit(0).alias("origin"), "node_id"),
    )
    return nodes.join(reachable, "node_id", "left_anti").withColumnRenamed(
        "node_id", "entity_id"
    )


def ancestor_closure(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure: every ancestor-descendant pair with its shortest-path distance."""
    pairs = reach(edges, as_origins(edges.select("parent_id").distinct(), "parent_id"))
    return pairs.filter(col("distance") > 0).toDF(
        "ancestor_id", "descendant_id", "distance"
    )


def descendant_counts(edges: DataFrame) -> DataFrame:
    """Compute each owner's exact count of ``children`` and approximate count of distinct ``descendants``.

    HyperLogLog sketches are propagated from child to parent, which avoids enumerating entity pairs (Boldi,
    Rosa and Vigna, "HyperANF", 2011).
    """
    owners = materialize(
        edges.select(
            "parent_id", explode(array("parent_id", "child_id")).alias("member")
        )
        .groupBy(col("parent_id").alias("node_id"))
        .agg(
            count_if(col("member") != col("parent_id")).alias("children"),
            distinct_sketch("member", DESCENDANT_SKETCH_PRECISION).alias("value"),
        )
    )
    edges_between_owners = edges.join(
        owners.select(col("node_id").alias("child_id")), "child_id", "left_semi"
    )
    sketches = propagate_values(
        reverse_edges(edges_between_owners),
        owners,
        hll_union_agg,
        lambda new, old: hll_sketch_estimate(new) > hll_sketch_estimate(old),
    )
    estimates = sketches.select(
        "node_id", (hll_sketch_estimate("value") - 1).alias("estimate")
    )
    return owners.join(estimates, "node_id").select(
        col("node_id").alias("entity_id"),
        "children",
        greatest("estimate", "children").alias("descendants"),
    )


def find_ownership_cycles(edges: DataFrame) -> DataFrame:
    """Find entities in circular ownership: members of a strongly connected component or a self-loop."""
    self_loops = edges.filter(col("parent_id") == col("child_id")).select(
        "parent_id", "child_id"
    )
    members = materialize(
        strongly_connected_components(edges)
        .union(self_loops)
        .groupBy(col("node_id").alias("entity_id"))
        .agg(F.min("component").alias("circle_id"))
    )
    incoming_edges = edges.join(members.toDF("child_id", "circle_id"), "child_id").join(
        members.toDF("parent_id", "owner_circle"), "parent_id", "left"
    )
    summary = incoming_edges.groupBy("circle_id").agg(
        count_distinct("child_id").alias("members"),
        bool_or(~col("owner_circle").eqNullSafe(col("circle_id"))).alias(
            "has_outside_owner"
        ),
    )
    return members.join(materialize(summary), "circle_id").select(
        "entity_id", *summary.columns
    )


def find_ownership_networks(edges: DataFrame) -> DataFrame:
    """Assign each entity to its network (weakly connected component), identified by the smallest member id."""
    nodes = materialize(
        connected_components(edges).join(compute_degrees(edges), "node_id")
    )
    summary = nodes.groupBy("component").agg(
        F.min("node_id").alias("network_id"),
        count("*").alias("members"),
        count_if(col("parents") == 0).alias("roots"),
    )
    return nodes.join(materialize(summary), "component").select(
        col("node_id").alias("entity_id"), "network_id", "members", "roots"
    )
