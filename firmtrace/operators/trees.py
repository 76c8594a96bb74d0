"""Flatten nested ownership trees into edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnull,
    make_valid_utf8,
    posexplode_outer,
    when,
)
from pyspark.sql.types import ArrayType

from firmtrace.functions.json_text import as_text, read_object
from firmtrace.operators.calls import OK
from firmtrace.sources.schemas import (
    INT,
    STRING,
    TREE_CHILDREN_FIELD,
    TREE_NODE_FIELDS,
    layout,
)

_NODES_SCHEMA = ArrayType(layout(depth=INT, **dict.fromkeys(TREE_NODE_FIELDS, STRING)))


def parse_tree_nodes(body: Column) -> Column:
    """Return all non-root nodes of a JSON tree in pre-order, or null if the body is not a JSON object.

    Spark schemas cannot be recursive, and parsing level by level would reparse every subtree once per
    ancestor, so this uses an Arrow UDF that visits each node once. Its helpers are nested so that
    they are serialized with the task and executors do not need the package installed.
    """
    children_field = TREE_CHILDREN_FIELD
    node_fields = dict(TREE_NODE_FIELDS)

    def iter_descendants(root: dict) -> Iterator[tuple]:
        stack = [(0, root)]
        while stack:
            depth, node = stack.pop()
            if depth:
                yield depth, *map(node.get, node_fields.values())
            children = node.get(children_field)
            if children and isinstance(children, list):
                stack += [
                    (depth + 1, child if isinstance(child, dict) else {})
                    for child in reversed(children)
                ]

    def to_string_array(values: list) -> pa.Array:
        try:
            return pa.array(values, pa.string())
        except (pa.ArrowTypeError, UnicodeError):
            texts = map(as_text, values)
            return pa.array(
                [text and text.encode(errors="replace").decode() for text in texts],
                pa.string(),
            )

    def flatten(bodies: pa.Array) -> pa.Array:
        # All members of a group return the same tree, so parse each distinct body only once per batch.
        encoded_bodies = bodies.dictionary_encode()
        node_rows, offsets, null_mask = [], [0], []
        for root in map(read_object, encoded_bodies.dictionary.to_pylist()):
            if root is not None:
                node_rows.extend(iter_descendants(root))
            offsets.append(len(node_rows))
            null_mask.append(root is None)
        field_names = ["depth", *node_fields]
        depths, *string_cols = (
            [node[index] for node in node_rows] for index in range(len(field_names))
        )
        nodes = pa.StructArray.from_arrays(
            [pa.array(depths, pa.int32()), *map(to_string_array, string_cols)],
            field_names,
        )
        trees = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), nodes, mask=pa.array(null_mask, pa.bool_())
        )
        return trees.take(encoded_bodies.indices)

    return arrow_udf(flatten, _NODES_SCHEMA)(make_valid_utf8(body))


def extract_tree_edges(trees: DataFrame) -> DataFrame:
    """Return one edge per non-root node that has both a child id and a parent id, without deduplicating.

    Adds ``position`` (1-based, in pre-order), ``depth``, ``parent_id``, ``child_id`` and ``basis`` to the
    tree's other columns. ``parent_id`` is read from the node itself and may differ from the enclosing node.
    A node missing either id still counts towards ``position``, and its descendants are still visited.
    """
    return extract_parsed_edges(parse_trees(trees.filter(col("status") == OK)))


def parse_trees(trees: DataFrame) -> DataFrame:
    """Replace ``status`` and ``body`` with the parsed ``nodes`` and a ``reason`` for skipped trees.

    The reason is 'no_response' for a null status, 'http' for a non-200 status, or 'malformed'.
    """
    status = col("status")
    reason = (
        when(status.isNull(), "no_response")
        .when(status != OK, "http")
        .when(isnull("nodes"), "malformed")
    )
    parsed_trees = trees.withColumn(
        "nodes", parse_tree_nodes(when(status == OK, col("body")))
    )
    return parsed_trees.withColumn("reason", reason).drop("status", "body")


def extract_parsed_edges(parsed_trees: DataFrame) -> DataFrame:
    """Extract edges from the output of ``parse_trees``. See ``extract_tree_edges`` for the result columns."""
    passthrough_cols = [
        column for column in parsed_trees.columns if column not in ("nodes", "reason")
    ]
    # With an inner explode, Spark would add an empty-array filter that parses every tree a second time.
    return (
        parsed_trees.select(
            *passthrough_cols, posexplode_outer("nodes").alias("index", "node")
        )
        .select(*passthrough_cols, (col("index") + 1).alias("position"), "node.*")
        .filter((col("parent_id") != "") & (col("child_id") != ""))
    )
