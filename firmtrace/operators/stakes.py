"""Aggregate indirect ownership over either simple paths (no repeated company) or all walks."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_distinct,
    lit,
    raise_error,
    struct,
    when,
)

from firmtrace.operators.path_sums import PathSum
from firmtrace.operators.walks import find_simple_paths
from firmtrace.scratch import materialize

# Pickle this module by value so executors can run the solver without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cycle with up to this many junctions is solved in one task, as a matrix of at most 256 MB.
MAX_SOLVED_JUNCTIONS = 4_000

# Relative differences below this are treated as rounding error.
_TOLERANCE = 1e-12


class SimplePathAggregator(PathSum):
    """Aggregates counts, depths and total ``share`` over simple paths. Paths are enumerated only within cycles."""

    @staticmethod
    def of_edge(fraction: Column) -> Column:
        return _path_stats_struct(
            lit(1), fraction.isNotNull(), lit(1), lit(1), fraction
        )

    def start(self) -> Column:
        return _path_stats_struct(*map(lit, [1, 1, 0, 0, 1.0]))

    def then(self, first: Column, second: Column) -> Column:
        paths, known_paths, share = (
            first[name] * second[name] for name in ("paths", "known_paths", "share")
        )
        min_depth, max_depth = (
            first[name] + second[name] for name in ("min_depth", "max_depth")
        )
        return when(
            first.isNotNull(),
            _path_stats_struct(paths, known_paths, min_depth, max_depth, share),
        )

    def total(self, value: Column) -> Column:
        paths, known_paths, share = (
            F.sum(value[name]) for name in ("paths", "known_paths", "share")
        )
        return when(
            paths > 0,
            _path_stats_struct(
                paths,
                known_paths,
                F.min(value["min_depth"]),
                F.max(value["max_depth"]),
                share,
            ),
        )

    def through_cycles(self, edges: DataFrame, entries: DataFrame) -> DataFrame:
        paths = find_simple_paths(
            edges, entries.select("node_id", "component", self.start().alias("value"))
        ).select(
            col("steps")[0]["component"].alias("component"),
            col("start_id").alias("parent_id"),
            col("node_id").alias("child_id"),
            aggregate("steps.value", self.start(), self.then).alias("value"),
        )
        return paths.groupBy("component", "parent_id", "child_id").agg(
            self.total(col("value")).alias("value")
        )


def _path_stats_struct(
    paths: Column,
    known_paths: Column,
    min_depth: Column,
    max_depth: Column,
    share: Column,
) -> Column:
    fields = "paths: bigint, known_paths: bigint, min_depth: int, max_depth: int, share: double"
    return struct(paths, known_paths, min_depth, max_depth, share).cast(
        f"struct<{fields}>"
    )


class WalkWeightAggregator(PathSum):
    """Sums the product of edge weights over all walks. A node's incoming weights must sum to at most 1."""

    def start(self) -> Column:
        return lit(1.0)

    def then(self, first: Column, second: Column) -> Column:
        return first * second

    def total(self, value: Column) -> Column:
        return F.sum(value)

    def matters(self, added: Column, total: Column) -> Column:
        divergence_error = raise_error(
            "the weights around a very large cycle are too close to 1 for their sum to converge"
        )
        return when(total > 2, divergence_error).otherwise(added > _TOLERANCE * total)

    def through_cycles(self, edges: DataFrame, entries: DataFrame) -> DataFrame:
        component_sizes = edges.groupBy("component").agg(
            count_distinct("child_id").alias("junctions")
        )
        small_components = materialize(
            component_sizes.filter(col("junctions") <= MAX_SOLVED_JUNCTIONS).join(
                entries, "component", "semi"
            )
        )
        cycle_edges, cycle_entries = (
            materialize(df.join(small_components, "component", "semi"))
            for df in (edges, entries)
        )
        output_schema = (
            "component string, parent_id string, child_id string, value double"
        )
        return (
            cycle_edges.groupBy("component")
            .cogroup(cycle_entries.groupBy("component"))
            .applyInArrow(_solve_cycle, output_schema)
        )


def _solve_cycle(edges: pa.Table, entries: pa.Table) -> pa.Table:
    """Solve a cycle's linear system using Grassmann-Taksar-Heyman (GTH) elimination (1985).

    The share of a node that is not self-owned is computed by summing the other shares. Subtracting from 1
    instead would cause catastrophic cancellation when a cycle is almost entirely self-owned.
    """
    nodes = edges["child_id"].unique()
    node_count = len(nodes)
    parent_indices, child_indices, entry_indices = (
        pc.index_in(ids, nodes).to_numpy()
        for ids in (edges["parent_id"], edges["child_id"], entries["node_id"])
    )
    # Row i holds node i's owners. Columns: cycle members, a unit inflow per entry node, then the total external share.
    ownership = np.zeros((node_count, node_count + len(entry_indices) + 1))
    ownership[child_indices, parent_indices] = edges["value"].to_numpy()
    ownership[entry_indices, -1] = entries["inflow"].to_numpy()
    residual_share = 1 - ownership.sum(axis=1)
    ownership[:, -1] += np.where(residual_share > _TOLERANCE, residual_share, 0)
    ownership[entry_indices, node_count + np.arange(len(entry_indices))] = 1

    elimination_order = np.bincount(np.append(parent_indices, child_indices)).argsort()
    is_pending = np.ones(node_count, bool)
    for node in elimination_order:
        is_pending[node], ownership[node, node] = False, 0
        ownership[node] /= max(
            ownership[node, :node_count].sum() + ownership[node, -1],
            np.finfo(float).tiny,
        )
        owned = np.flatnonzero(is_pending & (ownership[:, node] > 0))
        owners = np.flatnonzero(ownership[node])
        ownership[np.ix_(owned, owners)] += np.outer(
            ownership[owned, node], ownership[node, owners]
        )
        ownership[owned, node] = 0
    totals = ownership[:, node_count:-1]
    for node in elimination_order[::-1]:
        owners = np.flatnonzero(ownership[node, :node_count])
        totals[node] += ownership[node, owners] @ totals[owners]

    target_indices, source_indices = np.divmod(
        np.arange(totals.size), len(entry_indices)
    )
    source_cols = entries.select(["component", "node_id"]).take(source_indices).columns
    return pa.table(
        [*source_cols, nodes.take(target_indices), totals.ravel()],
        ["component", "parent_id", "child_id", "value"],
    )
