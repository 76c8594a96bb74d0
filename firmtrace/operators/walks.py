"""Directed graph traversal to any depth, with a number of passes logarithmic in the depth.

Edges have the columns ``parent_id`` and ``child_id``. Each pass joins the results so far with a table
of *hops*, initially the edges. The hop table is self-joined after each pass (path doubling), so the
passes cover 1, 2, 4, 8, ... further levels, while the hop table of a tree-like graph shrinks.

At a *hub*, a node with high in-degree and out-degree, the self-join would produce every parent-child pair.
Its exact size is therefore computed first, and if it is too large, hops end at the hubs. The traversal then
runs in *phases*: it doubles up to the hubs, crosses them in a single step, and restarts the doubling.
Traversals that never reach a hub are not slowed down by one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from firmtrace.concurrency import Action, background
from firmtrace.operators.keyed import union_all
from firmtrace.scratch import (
    IterationState,
    counted,
    materialize,
    materialize_with_metrics,
)

# The doubled hop table is limited to the larger of this multiple of the edge count and this row count.
MAX_HOP_GROWTH = 4
ALWAYS_AFFORDABLE_HOPS = 4_000_000

# Long traversals compact their layers at this threshold to keep query plans small.
_MAX_LAYERS = 16

HopCombiner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TraversalPass:
    """One pass of a traversal phase, with ``hop_count`` hops that each span ``length`` edges."""

    hops: DataFrame
    hop_count: int
    length: int = 1

    @property
    def depth_after(self) -> int:
        """The cumulative depth, in edges, covered by this pass and the preceding ones."""
        return 2 * self.length - 1


class TraversalPlan:
    """Plans the passes of each phase. Hop tables are built once, in the background, during the traversal.

    ``chain`` combines pairs of consecutive hops, aliased ``upper`` and ``lower``, into single hops.
    """

    def __init__(
        self, edges: DataFrame, chain: HopCombiner, start: Callable[[Action], Future]
    ):
        self._chain, self._start = chain, start
        self._hub_exits: list[DataFrame] = []
        self._new_hubs: DataFrame | None = None
        self._edges = start(partial(counted, edges))
        hubs_future = start(partial(_hubs, edges))
        self._strides = [
            start(
                lambda: self._ending_at(
                    hubs_future.result(), TraversalPass(*self._edges.result())
                )
            )
        ]

    def leg(self) -> Iterator[TraversalPass]:
        """Yield one phase's passes, doubling the hop length until no hops remain or new hubs prevent it."""
        for level in count():
            traversal_pass = self._strides[level].result()
            if isinstance(traversal_pass, DataFrame):
                self._new_hubs = traversal_pass
                return
            if not traversal_pass.hop_count:
                return
            if level + 1 == len(self._strides):
                self._strides.append(
                    self._start(partial(self._doubled, traversal_pass))
                )
            yield traversal_pass

    def crossing(self) -> DataFrame | None:
        """Return the edges from the last phase into the next, or None if the traversal is complete.

        Edges flagged ``from_hub`` extend every path of the phase. If new hubs ended the phase early,
        the other edges are included too, to extend only its longest paths.
        """
        edges = [
            hub_edges.withColumn("from_hub", lit(True)) for hub_edges in self._hub_exits
        ]
        if self._new_hubs is not None:
            first = self._strides[0].result()
            edges.append(first.hops.withColumn("from_hub", lit(False)))
            self._strides, self._new_hubs = [
                self._start(partial(self._ending_at, self._new_hubs, first))
            ], None
        return union_all(edges) if edges else None

    def _ending_at(self, hubs: DataFrame | None, first: TraversalPass) -> TraversalPass:
        if hubs is None:
            return first
        self._hub_exits.append(
            materialize(first.hops.join(hubs, "parent_id", "left_semi"))
        )
        return TraversalPass(*counted(first.hops.join(hubs, "parent_id", "left_anti")))

    def _doubled(self, current: TraversalPass) -> TraversalPass | DataFrame:
        """Return the next pass, or the hubs that prevent doubling. Single-edge hops are already checked."""
        budget = _max_hop_count(self._edges.result()[1])
        hubs = (
            _hubs(current.hops, budget)
            if current.length > 1 and current.hop_count**2 > budget
            else None
        )
        if hubs is not None:
            return hubs
        return TraversalPass(
            *counted(self._chain(join_consecutive_hops(current.hops, current.hops))),
            2 * current.length,
        )


@contextmanager
def route_over(edges: DataFrame, chain: HopCombiner) -> Iterator[TraversalPlan]:
    with background(edges.sparkSession) as start:
        yield TraversalPlan(edges, chain, start)


def _max_hop_count(edge_count: int) -> int:
    return max(MAX_HOP_GROWTH * edge_count, ALWAYS_AFFORDABLE_HOPS)


def _hubs(hops: DataFrame, budget: int | None = None) -> DataFrame | None:
    """Return the nodes over their share of the row budget as ``parent_id``, or None if the self-join fits it."""
    degrees = compute_degrees(hops)
    pairs = col("parents").cast("double") * col("children")
    hop_count, pair_count = degrees.agg(
        zeroifnull(F.sum("parents")), zeroifnull(F.sum(pairs))
    ).first()
    budget = _max_hop_count(hop_count) if budget is None else budget
    if pair_count <= budget:
        return None
    node_budget = (col("parents") + col("children")) * (budget / (2 * hop_count))
    return materialize(
        degrees.filter(pairs > node_budget).select(col("node_id").alias("parent_id"))
    )


def join_consecutive_hops(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Join each ``upper`` hop to the ``lower`` hops that start where it ends, using those aliases."""
    return upper.alias("upper").join(
        lower.alias("lower"), col("upper.child_id") == col("lower.parent_id")
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the in-degree (``parents``) and out-degree (``children``) of every ``node_id``."""
    endpoints = edges.select(
        posexplode(array("parent_id", "child_id")).alias("end", "node_id")
    )
    return endpoints.groupBy("node_id").agg(
        count_if(col("end") == 1).alias("parents"),
        count_if(col("end") == 0).alias("children"),
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns(
        {"parent_id": col("child_id"), "child_id": col("parent_id")}
    )


def drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(col("parent_id") != col("child_id"))


def _select_edge_pairs(edges: DataFrame) -> DataFrame:
    return drop_self_loops(edges.select("parent_id", "child_id"))


def _compose_edge_pairs(pairs: DataFrame) -> DataFrame:
    return _select_edge_pairs(
        pairs.select("upper.parent_id", "lower.child_id")
    ).distinct()


def _add_layer(layers: list[DataFrame], layer: DataFrame) -> list[DataFrame]:
    return (
        [*layers, layer]
        if len(layers) < _MAX_LAYERS
        else [materialize(union_all(layers)), layer]
    )


def find_simple_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return every path from ``start_nodes`` that repeats no node, including zero-length paths.

    ``start_nodes`` has a ``node_id`` and optional extra columns, which ``edges`` must also have. The result
    has ``start_id``, ``node_id`` and ``steps``: one struct per node on the path, with its ``node_id`` and
    the extra columns, taken from the incoming edge or, for the first node, from ``start_nodes``.
    """
    extra_columns = [column for column in start_nodes.columns if column != "node_id"]

    def to_hops(df: DataFrame, first: str, last: str) -> DataFrame:
        step = struct(col(last).alias("node_id"), *extra_columns)
        return df.select(
            col(first).alias("parent_id"),
            col(last).alias("child_id"),
            array(step).alias("steps"),
        )

    def concat_paths(pairs: DataFrame, *passthrough: Column | str) -> DataFrame:
        next_ids = col("lower.steps.node_id")
        has_cycle = array_contains(next_ids, col("upper.parent_id")) | arrays_overlap(
            next_ids, "upper.steps.node_id"
        )
        steps = concat("upper.steps", "lower.steps")
        return pairs.filter(~has_cycle).select(
            "upper.parent_id", "lower.child_id", steps.alias("steps"), *passthrough
        )

    # A path is flagged as longest in its phase if every pass of that phase has extended it.
    is_longest = lit(True).alias("longest")
    phases = []
    with route_over(
        to_hops(drop_self_loops(edges), "parent_id", "child_id"), concat_paths
    ) as plan:
        layer = materialize(
            to_hops(start_nodes, "node_id", "node_id").select("*", is_longest)
        )
        while True:
            layers = [layer]
            for traversal_pass in plan.leg():
                extended = concat_paths(
                    join_consecutive_hops(union_all(layers), traversal_pass.hops),
                    "longest",
                )
                layer, metrics = materialize_with_metrics(
                    extended, longest=count_if("longest")
                )
                layers = _add_layer(
                    [*layers[:-1], layers[-1].withColumn("longest", lit(False))], layer
                )
                if not metrics["longest"]:
                    break
            if (boundary_edges := plan.crossing()) is None:
                break
            boundary_pairs = join_consecutive_hops(
                union_all(layers), boundary_edges
            ).filter(col("from_hub") | col("longest"))
            layer, path_count = counted(concat_paths(boundary_pairs, is_longest))
            if not path_count:
                break
            phases = _add_layer(phases, union_all(layers))
    return (
        union_all([*phases, *layers])
        .drop("longest")
        .toDF("start_id", "node_id", "steps")
    )


def reach(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return one row per ``origin`` and reachable ``node_id``, with the shortest ``distance``.

    ``start_nodes`` holds distinct pairs of ``origin`` and ``node_id``, which are returned at distance 0.
    Start nodes that share an origin form a single multi-source traversal.
    """

    def relax_distances(hops: DataFrame, length: int) -> tuple[DataFrame, dict]:
        """Extend the current phase by ``hops``; return the pairs with a new or shorter distance, and metrics."""
        pairs = (
            union_all(layers)
            .join(hops, col("node_id") == col("parent_id"))
            .select(
                "origin",
                col("child_id").alias("node_id"),
                (col("distance") + length).alias("distance"),
            )
            .unionByName(
                union_all([*phases, *layers]).withColumnRenamed("distance", "known"),
                allowMissingColumns=True,
            )
            .groupBy("origin", "node_id")
            .agg(F.min("distance").alias("distance"), F.min("known").alias("known"))
            .filter(isnull("known") | (col("distance") < col("known")))
        )
        return materialize_with_metrics(
            pairs.drop("known"),
            nearest=F.min("distance"),
            farthest=zeroifnull(F.max("distance")),
        )

    phases, phase_start_depth = [], 0
    with route_over(_select_edge_pairs(edges), _compose_edge_pairs) as plan:
        layers = [
            materialize(
                start_nodes.select("origin", "node_id", lit(0).alias("distance"))
            )
        ]
        while True:
            for traversal_pass in plan.leg():
                layer, metrics = relax_distances(
                    traversal_pass.hops, traversal_pass.length
                )
                layers = _add_layer(layers, layer)
                if metrics["farthest"] < phase_start_depth + traversal_pass.depth_after:
                    break
            if (boundary_edges := plan.crossing()) is None:
                break
            layer, metrics = relax_distances(boundary_edges, 1)
            if not metrics["farthest"]:
                break
            phases, layers, phase_start_depth = (
                _add_layer(phases, union_all(layers)),
                [layer],
                metrics["nearest"],
            )
    distances = union_all([*phases, *layers])
    # A path through a hub may be shorter than one found in an earlier phase.
    return (
        distances.groupBy("origin", "node_id").agg(F.min("distance").alias("distance"))
        if phases
        else distances
    )


def follow_to_ends(nodes: DataFrame) -> DataFrame:
    """Resolve each ``node_id`` to its terminal node, ``end_id``, and the ``total`` weight before that node.

    ``nodes`` has ``node_id``, ``next_id`` and ``weight``; terminal nodes have a null ``next_id``. Pointer jumping
    doubles the distance covered in each pass and keeps at most one row per node. A cycle raises ``ValueError``.
    """
    is_terminal = isnull("next_id")
    state = IterationState(nodes)
    previous_count = None
    pointers = nodes.select(
        "node_id",
        coalesce("next_id", "node_id").alias("end_id"),
        when(is_terminal, 0).otherwise(col("weight")).alias("total"),
        is_terminal.alias("arrived"),
    )
    while unresolved_count := state.revise(
        pointers, under_way=count_if(~col("arrived"))
    )["under_way"]:
        if unresolved_count == previous_count:
            raise ValueError(
                f"the pointers of {unresolved_count} nodes lead into a cycle"
            )
        joined = state.rows.filter(~col("arrived")).join(
            state.rows.toDF("end_id", "far_id", "more", "done"), "end_id"
        )
        advanced = joined.select(
            "node_id", "far_id", col("total") + col("more"), "done"
        )
        pointers = state.rows.filter("arrived").union(advanced)
        previous_count = unresolved_count
    return state.rows.drop("arrived")


def find_long_walk_endpoints(edges: DataFrame) -> DataFrame:
    """Return the endpoints of all walks of one length, doubled until the number of pairs stops decreasing.

    No walks remain in an acyclic graph. Hubs stop the doubling early, so the walks then stay short.
    """
    walks, walk_count = counted(edges.select("parent_id", "child_id"))
    budget = _max_hop_count(walk_count)
    previous_count = math.inf
    while 0 < walk_count < previous_count and (
        walk_count**2 <= budget or _hubs(walks, budget) is None
    ):
        doubled_walks = (
            join_consecutive_hops(walks, walks)
            .select("upper.parent_id", "lower.child_id")
            .distinct()
        )
        (walks, walk_count), previous_count = counted(doubled_walks), walk_count
    return walks


def propagate_values(
    edges: DataFrame,
    values: DataFrame,
    merge: Callable[[Column], Column],
    is_improvement: Callable[[Column, Column], Column],
    transform: Callable[[Column, int], Column] = lambda value, edge_count: value,
) -> DataFrame:
    """Merge the ``value`` of each ``node_id``, if any, with the values of all nodes that can reach it.

    ``merge`` must be a duplicate-insensitive aggregate, such as a minimum or a set union, and
    ``transform`` adjusts a value for the number of edges traversed. Propagation converges when
    ``is_improvement(new, old)`` holds for no node. The state keeps one row per node.
    """
    state = IterationState(
        values.select("node_id", "value", lit(True).alias("is_news"))
    )

    def propagate_step(hops: DataFrame, length: int, same_phase: bool) -> bool:
        """Send the values updated in the current phase along ``hops``. Return whether any node improved."""
        current, value = state.rows, col("value")
        messages = current.filter("is_news").join(
            hops, col("node_id") == col("parent_id")
        )
        improved = isnull("old") | is_improvement(value, col("old"))
        merged = (
            messages.select(
                col("child_id").alias("node_id"),
                transform(value, length).alias("value"),
            )
            .unionByName(
                current.select("node_id", "value", "is_news"), allowMissingColumns=True
            )
            .groupBy("node_id")
            .agg(
                merge(value).alias("value"),
                merge(when(isnotnull("is_news"), value)).alias("old"),
                bool_or("is_news").alias("was_news"),
            )
            .withColumns(
                {
                    "improved": improved,
                    "is_news": improved | (col("was_news") & same_phase),
                }
            )
            .drop("old", "was_news")
        )
        return state.revise(merged, improved=count_if("improved"))["improved"] > 0

    with route_over(_select_edge_pairs(edges), _compose_edge_pairs) as plan:
        while True:
            for traversal_pass in plan.leg():
                if not propagate_step(
                    traversal_pass.hops, traversal_pass.length, same_phase=True
                ):
                    break
            if (boundary_edges := plan.crossing()) is None or not propagate_step(
                boundary_edges, 1, same_phase=False
            ):
                return state.rows.select("node_id", "value")
