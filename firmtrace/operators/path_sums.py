"""Aggregate values over all paths from each root to each node without enumerating the paths.

Most companies have one parent, so they have a single path from the nearest root or *junction*, a node with
multiple parents. Only junctions need aggregation, over a much smaller contracted graph. That graph is made
acyclic by replacing its cycles with shortcut edges holding the totals from each entry node to each member.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from firmtrace.operators.components import strongly_connected_components
from firmtrace.operators.keyed import union_all
from firmtrace.operators.walks import (
    join_consecutive_hops,
    compute_degrees,
    route_over,
    drop_self_loops,
)
from firmtrace.scratch import IterationState, counted, materialize


class PathSum(ABC):
    """Base class defining how each edge ``value`` is combined along a path, across paths and within cycles."""

    @abstractmethod
    def start(self) -> Column:
        """Return the value of a zero-length path."""

    @abstractmethod
    def then(self, first: Column, second: Column) -> Column:
        """Return the value of two concatenated paths, or null if ``first`` is null."""

    @abstractmethod
    def total(self, value: Column) -> Column:
        """Aggregate the non-null values, returning null if there are none."""

    @abstractmethod
    def through_cycles(self, edges: DataFrame, entries: DataFrame) -> DataFrame:
        """Compute the total ``value`` from each entry node (``parent_id``) to each member (``child_id``) per ``component``.

        ``edges`` are internal to strongly connected components, and ``entries`` has each ``node_id`` with its total
        external ``inflow``. A component omitted from the result is traversed iteratively while ``matters`` is true.
        """

    def matters(self, delta: Column, total: Column) -> Column:
        """Return whether adding ``delta`` to ``total`` requires another iteration."""
        return delta.isNotNull()

    def from_roots(self, edges: DataFrame, roots: DataFrame) -> DataFrame:
        """Compute the total ``value`` from each ``root_id`` to every other reachable ``node_id``, ignoring self-loops."""
        non_loop_edges = materialize(
            drop_self_loops(edges.select("parent_id", "child_id", "value"))
        )
        junctions = materialize(
            compute_degrees(non_loop_edges)
            .filter(col("parents") > 1)
            .select(col("node_id").alias("child_id"))
        )
        root_ids = materialize(roots.select("root_id"))

        branches = self._walk(
            non_loop_edges.join(junctions, "child_id", "left_anti"),
            root_ids.union(junctions),
        )
        contracted_edges = materialize(
            self._chain(
                join_consecutive_hops(
                    branches, non_loop_edges.join(junctions, "child_id", "left_semi")
                )
            )
        )
        reachable = self._walk(
            self._without_cycles(contracted_edges),
            root_ids.select(_split_node_key("root_id")),
        )
        contracted_totals = reachable.filter(~col("child_id.entering")).select(
            "parent_id.id", "child_id.id", "value"
        )

        pairs = join_consecutive_hops(
            contracted_totals.toDF("parent_id", "child_id", "value"), branches
        )
        path_totals = pairs.select("upper.parent_id", "lower.child_id", self._joined())
        return drop_self_loops(path_totals).toDF("root_id", "node_id", "value")

    def _without_cycles(self, edges: DataFrame) -> DataFrame:
        """Replace solved cycles with shortcut edges, splitting each entry node into an entry and a member node."""
        members = materialize(strongly_connected_components(edges))
        labeled_edges = materialize(
            edges.join(members.toDF("parent_id", "above"), "parent_id", "left")
            .join(members.toDF("child_id", "component"), "child_id", "left")
            .withColumn("component", coalesce("component", "child_id"))
            .withColumn("inside", coalesce("above", "parent_id") == col("component"))
        )
        internal_edges = labeled_edges.filter("inside")
        external_edges = labeled_edges.filter(~col("inside"))
        inflow = self.total(col("value")).alias("inflow")
        entries = external_edges.groupBy(
            "component", col("child_id").alias("node_id")
        ).agg(inflow)
        entries, entry_count = counted(
            entries.join(
                internal_edges.select("component").distinct(), "component", "left_semi"
            )
        )

        def with_split_keys(
            df: DataFrame, from_entry: bool = False, to_entry: Column | bool = False
        ) -> DataFrame:
            return df.select(
                _split_node_key("parent_id", from_entry),
                _split_node_key("child_id", to_entry),
                "value",
            )

        if not entry_count:
            return with_split_keys(external_edges)
        shortcuts = materialize(
            self.through_cycles(
                internal_edges.select("component", *edges.columns), entries
            )
        )
        solved_components = materialize(
            shortcuts.select("component", lit(True).alias("solved")).distinct()
        )
        return union_all(
            [
                with_split_keys(
                    external_edges.join(solved_components, "component", "left"),
                    to_entry=isnotnull("solved"),
                ),
                with_split_keys(shortcuts, from_entry=True),
                with_split_keys(
                    internal_edges.join(solved_components, "component", "left_anti")
                ),
            ]
        )

    def _walk(self, edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
        """Aggregate all walks from each start node, returning an edge to itself and to every reachable node.

        Each (origin, node) pair tracks its running ``total``, the contribution of the current traversal
        phase (``leg``), and the part of that contributed by the phase's ``longest`` walks.
        """
        initial_values = dict.fromkeys(["total", "leg", "longest"], self.start())
        state = IterationState(
            materialize(
                start_nodes.toDF("origin").withColumns(
                    {"node_id": col("origin")} | initial_values
                )
            )
        )
        total, phase_total, longest_total, delta = map(
            col, ["total", "leg", "longest", "added"]
        )

        def propagate(
            hops: DataFrame, message: Column, longest_message: Column, same_phase: bool
        ) -> bool:
            messages = state.rows.join(hops, col("node_id") == col("parent_id")).filter(
                message.isNotNull()
            )
            aggregated = (
                messages.select(
                    "origin",
                    col("child_id").alias("node_id"),
                    self.then(message, col("value")).alias("added"),
                    self.then(longest_message, col("value")).alias("longest"),
                )
                .unionByName(
                    state.rows.select("origin", "node_id", total, phase_total),
                    allowMissingColumns=True,
                )
                .groupBy("origin", "node_id")
                .agg(
                    self.total(coalesce(total, delta)).alias("total"),
                    self.total(
                        coalesce(phase_total, delta) if same_phase else delta
                    ).alias("leg"),
                    self.total(longest_total).alias("longest"),
                    (
                        (count(total) == 0)
                        | self.matters(self.total(delta), self.total(total))
                    ).alias("moved"),
                )
            )
            return all(
                state.revise(
                    aggregated, moved=count_if("moved"), longest=count(longest_total)
                ).values()
            )

        with route_over(
            edges.select("parent_id", "child_id", "value"), self._chain
        ) as traversal:
            while True:
                for step in traversal.leg():
                    if not propagate(
                        step.hops, phase_total, longest_total, same_phase=True
                    ):
                        break
                next_message = when(col("from_hub"), phase_total).otherwise(
                    longest_total
                )
                if (transition_hops := traversal.crossing()) is None or not propagate(
                    transition_hops, next_message, next_message, same_phase=False
                ):
                    return state.rows.select("origin", "node_id", total).toDF(
                        "parent_id", "child_id", "value"
                    )

    def _chain(self, pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("upper.parent_id", "lower.child_id").agg(
            self.total(self._joined()).alias("value")
        )

    def _joined(self) -> Column:
        return self.then(col("upper.value"), col("lower.value"))


def _split_node_key(node_column: str, is_entry: Column | bool = False) -> Column:
    return struct(col(node_column).alias("id"), lit(is_entry).alias("entering")).alias(
        node_column
    )
