"""Operations on tables with a key: last-wins deduplication, upserts, defaults and constraints."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from firmtrace.functions.times import timestamp_literal
from firmtrace.sources.schemas import LOAD_TIME, TableSpec

# Maximum number of keys to broadcast: a few tens of megabytes of short identifiers.
MAX_BROADCAST_KEYS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def keep_last(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire last row by ``order``, including its null values.

    Uses an aggregation instead of a window to handle skew: with map-side partial aggregation, a hot key
    shuffles only one row per task.
    """
    return _select_row_per_key(rows, key, order, max_by)


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire first row by ``order``. See ``keep_last``."""
    return _select_row_per_key(rows, key, order, min_by)


def _select_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], agg_func
) -> DataFrame:
    non_key_struct = struct(*[column for column in rows.columns if column not in key])
    deduplicated = rows.groupBy(*key).agg(
        agg_func(non_key_struct, struct(*order)).alias("_kept")
    )
    return deduplicated.select(*key, "_kept.*").select(*rows.columns)


def aggregate_after_skewed_join(
    joined: DataFrame, key: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(key).agg(...)`` after a join on the same, possibly skewed, key.

    By default Spark does not split a skewed join if the next step depends on its output partitioning.
    Grouping by a struct removes that dependency, at the cost of shuffling the partial aggregates.
    """
    grouped = joined.groupBy(struct(*key).alias("_key")).agg(*aggregates)
    return grouped.select("_key.*", *grouped.columns[1:])


def upsert(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``rows`` into ``target``, replacing matched rows entirely. ``rows`` must be unique by key."""
    return (
        target.join(rows.select(*key), list(key), "left_anti")
        .unionByName(rows)
        .select(*target.columns)
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Filter ``rows`` with a broadcast semi join on ``keys``, if they are few enough to broadcast.

    A small batch then costs one scan of a large table and no shuffle. With too many keys, ``rows`` is
    returned unfiltered, so the caller must still join.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return rows
    return rows.join(broadcast(keys), keys.columns, "left_semi").select(*rows.columns)


def filter_by_keys(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return only the rows matching ``keys``, using a broadcast join for few keys and a shuffle join otherwise."""
    if key_count > MAX_BROADCAST_KEYS:
        return rows.join(keys.distinct(), keys.columns, "left_semi").select(
            *rows.columns
        )
    return prefilter_by_keys(rows, keys, key_count)


def conform_to_spec(rows: DataFrame, spec: TableSpec, load_time: datetime) -> DataFrame:
    """Cast ``rows`` to the table schema. Missing columns get their defaults; explicit nulls are preserved."""
    unknown_columns = [column for column in rows.columns if column not in spec.columns]
    if unknown_columns:
        raise ValueError(
            f"table {spec.name} has no column {', '.join(unknown_columns)}"
        )
    defaults = {
        column: default_value(spec, column, load_time)
        for column in spec.columns
        if column not in rows.columns
    }
    return rows.withColumns(defaults).select(
        *[col(field.name).cast(field.dataType) for field in spec.schema]
    )


def default_value(spec: TableSpec, column: str, load_time: datetime) -> Column:
    """Return the column's declared default, or null if it has none."""
    default = spec.defaults.get(column)
    return (
        timestamp_literal(load_time) if default is LOAD_TIME else lit(default)
    ).cast(spec.schema[column].dataType)


def find_duplicate_keys(
    rows: DataFrame, key: Sequence[str], table_name: str, rule: str = "duplicate_key"
) -> DataFrame:
    """Return one violation per duplicate key, ignoring keys that contain a null."""
    counts = (
        rows.dropna(subset=list(key)).groupBy(*key).count().filter(col("count") > 1)
    )
    return _format_violations(counts, table_name, rule, key)


def find_null_violations(
    rows: DataFrame, column: str, id_columns: Sequence[str], table_name: str, rule: str
) -> DataFrame:
    """Return one violation per distinct value of ``id_columns`` among rows where ``column`` is null."""
    counts = rows.filter(col(column).isNull()).groupBy(*id_columns).count()
    return _format_violations(counts, table_name, rule, id_columns)


def find_constraint_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Find all violations of the table's unique key and not-null constraints in a single aggregation."""
    is_key_complete = reduce(and_, map(isnotnull, spec.key))
    count_exprs = {
        f"null_{column}": count_if(isnull(column)) for column in spec.required
    }
    count_exprs["duplicate_key"] = when(
        is_key_complete & (F.count("*") > 1), F.count("*")
    )
    counts = rows.groupBy(*spec.key).agg(
        *[count.alias(rule) for rule, count in count_exprs.items()]
    )
    violations = counts.unpivot(
        list(spec.key), list(count_exprs), "rule", "count"
    ).filter(col("count") > 0)
    return _format_violations(violations, spec.name, col("rule"), spec.key)


class ConstraintError(ValueError):
    """Raised when rows violate a table's unique key or not-null constraints."""


def check_constraints(rows: DataFrame, spec: TableSpec) -> None:
    """Raise ``ConstraintError`` with a few examples if ``rows`` violates the table's constraints."""
    examples = find_constraint_violations(rows, spec).take(5)
    if examples:
        details = "; ".join(f"{row.rule} at key '{row.key_value}'" for row in examples)
        raise ConstraintError(f"rows refused for table {spec.name}: {details}")


def _format_violations(
    counts: DataFrame, table_name: str, rule: Column | str, key: Sequence[str]
) -> DataFrame:
    return counts.select(
        lit(table_name).alias("table_name"),
        lit(rule).alias("rule"),
        concat_ws(",", *[col(column).cast("string") for column in key]).alias(
            "key_value"
        ),
        col("count").alias("row_count"),
    )
