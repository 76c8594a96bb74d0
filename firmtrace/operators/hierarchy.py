"""The ownership report, which lists every path from every root.

A *root* is an entity that owns others and has no owner. The report has one row per path, so a company
reachable by two paths appears twice. A path terminates when it would form a cycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    explode,
    forall,
    greatest,
    isnull,
    lit,
    nullif,
    row_number,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from firmtrace.functions.shares import (
    FULL_OWNERSHIP_PERCENT,
    compound_percent,
    extract_percent_text,
)
from firmtrace.operators.keyed import union_all
from firmtrace.operators.scd2 import current_snapshot
from firmtrace.operators.walks import compute_degrees, find_simple_paths
from firmtrace.scratch import materialize
from firmtrace.sources.schemas import TRACKED_ATTRIBUTES

PATH_SEPARATOR = " > "
REPORT_ORDER = ("root_id", "depth", "node_id", "path")


def roots(edges: DataFrame) -> DataFrame:
    """Return each ``root_id`` with its number of ``children``. An entity with a self-loop is not a root."""
    return (
        compute_degrees(edges)
        .filter(col("parents") == 0)
        .select(col("node_id").alias("root_id"), "children")
    )


def _path_columns() -> list[Column]:
    return [
        col("start_id").alias("root_id"),
        col("node_id"),
        (size("steps") - 1).alias("depth"),
        array_join("steps.node_id", PATH_SEPARATOR).alias("path"),
    ]


def ownership_paths(
    edges: DataFrame, from_roots: DataFrame | None = None, ordered: bool = False
) -> DataFrame:
    """Return every path with its ``depth`` and compounded ``share_pct``, in report order if ``ordered``.

    ``from_roots`` is an optional table of ``root_id`` values to report instead of all roots.
    """
    root_nodes = roots(edges) if from_roots is None else from_roots
    start_nodes = root_nodes.select(
        col("root_id").alias("node_id"), lit(FULL_OWNERSHIP_PERCENT).alias("percent")
    )
    simple_paths = find_simple_paths(
        edges.withColumn("percent", extract_percent_text("basis")), start_nodes
    )
    paths = simple_paths.select(
        *_path_columns(), col("steps.percent").alias("percents")
    )
    # A sort evaluates its input twice (once for sampling), so multiply the shares after sorting.
    paths = paths.orderBy(*REPORT_ORDER) if ordered else paths
    return paths.withColumn("share_pct", compound_percent(col("percents"))).drop(
        "percents"
    )


def report_head(paths: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows of the sorted report, with their ``position`` and the ``remaining`` count."""
    position = row_number().over(Window.orderBy(*REPORT_ORDER))
    remaining = paths.select(greatest(count("*") - num_rows, lit(0))).scalar()
    head = paths.orderBy(*REPORT_ORDER).limit(num_rows)
    return head.select(
        position.alias("position"), *paths.columns, remaining.alias("remaining")
    )


def named_paths(edges: DataFrame, history: DataFrame) -> DataFrame:
    """Label every path with current names, falling back to ids, and flag whether all its entities are current."""
    names = materialize(
        current_snapshot(history).select(
            col("entity_id").alias("node_id"),
            coalesce(nullif("name", lit("")), "entity_id").alias("name"),
        )
    )
    start_nodes = (
        roots(edges)
        .select(col("root_id").alias("node_id"))
        .join(names, "node_id", "left")
    )
    named_edges = edges.join(
        names.withColumnRenamed("node_id", "child_id"), "child_id", "left"
    )
    labels = transform("steps", lambda step: coalesce(step["name"], step["node_id"]))
    return find_simple_paths(named_edges, start_nodes).select(
        *_path_columns(),
        array_join(labels, PATH_SEPARATOR).alias("named_path"),
        forall("steps", lambda step: step["name"].isNotNull()).alias("all_current"),
    )


def company_overview(history: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each current company with its attributes, number of ``roots`` and main ownership path.

    The main path has the highest share (nulls last). Ties are broken by lowest depth, then by path string.
    """
    companies = materialize(
        current_snapshot(history).select("entity_id", *TRACKED_ATTRIBUTES, "valid_from")
    )
    sort_key = struct(isnull("share_pct"), -col("share_pct"), "depth", "path")
    per_root = ownership_paths(edges).groupBy(
        col("node_id").alias("entity_id"), "root_id"
    )
    owners = (
        per_root.agg(
            F.min(struct(sort_key, "root_id", "path", "share_pct")).alias("main")
        )
        .groupBy("entity_id")
        .agg(count("*").alias("roots"), F.min("main").alias("main"))
        .select("entity_id", "roots", "main.*")
        .join(
            companies.select("entity_id", "name").toDF("root_id", "root_name"),
            "root_id",
            "left",
        )
    )
    return companies.join(owners, "entity_id", "left").select(
        *companies.columns,
        zeroifnull("roots").alias("roots"),
        "root_id",
        "root_name",
        "path",
        "share_pct",
    )


def diff_report_paths(
    old_report: DataFrame, new_edges: DataFrame, upserted_edges: DataFrame
) -> DataFrame:
    """Return the paths that are 'added', 'removed' or 'reshared' by edge inserts and basis updates.

    ``new_edges`` is the full table after the upsert. Only potentially affected groups are recomputed:
    those that contained an upserted edge's parent, and those rooted at either of its endpoints.
    """
    upserted_parents = upserted_edges.select(
        col("parent_id").alias("node_id")
    ).distinct()
    affected_roots = materialize(
        union_all(
            [
                old_report.join(upserted_parents, "node_id", "left_semi").select(
                    "root_id"
                ),
                upserted_edges.select(
                    explode(array("parent_id", "child_id")).alias("root_id")
                ),
            ]
        ).distinct()
    )

    def nest_share(report: DataFrame, alias: str) -> DataFrame:
        return report.select(*REPORT_ORDER, struct("share_pct").alias(alias))

    old_paths = nest_share(
        old_report.join(affected_roots, "root_id", "left_semi"), "old"
    )
    new_paths = nest_share(
        ownership_paths(
            new_edges, roots(new_edges).join(affected_roots, "root_id", "left_semi")
        ),
        "new",
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("reshared")
    )
    return (
        old_paths.join(new_paths, list(REPORT_ORDER), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *REPORT_ORDER,
            change_type.alias("change"),
            old["share_pct"].alias("old_share_pct"),
            new["share_pct"].alias("new_share_pct"),
        )
    )
