"""Window functions that stay parallel under key skew.

A standard window sends all rows of a key to one task. A ``Timeline`` samples the table first and splits
each skewed key into contiguous slices. The window then runs per slice, and its result is merged with
the aggregate of the preceding slices. That summary has one row per slice, so it is broadcast.
Without skewed keys the plan is a standard window.

    timeline = Timeline(history, "entity_id", ["valid_from", "version_id"])
    numbered = timeline.scan(history, version_no=position(), old_name=lag_scan("name"))
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    named_struct,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from firmtrace.scratch import materialize
from firmtrace.sources.tables import JSON_TIMESTAMP_OPTIONS

# Keys with fewer rows than this are never split.
SLICE_ROWS_SETTING = "spark.firmtrace.minSliceRows"
DEFAULT_SLICE_ROWS = 100_000

# These limit the size of the sample, the boundary list and the broadcast summary, regardless of table size.
MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 40
_SLICES_PER_PARTITION = 4

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Fold:
    """An associative aggregation that ignores nulls."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = Fold(F.sum, lambda acc, value: coalesce(acc + value, value, acc))
MAX = Fold(F.max, greatest)
LAST_NON_NULL = Fold(
    lambda value: last(value, ignorenulls=True), lambda acc, value: coalesce(value, acc)
)


@dataclass(frozen=True)
class Scan:
    """A window aggregation over the rows preceding or following each row. Build one with the functions below."""

    fold: Fold
    value: Column
    looks_ahead: bool = False
    includes_self: bool = False
    neighbour_only: bool = False


def cumulative(fold: Fold, value: Column) -> Scan:
    """Aggregate ``value`` over the current and preceding rows of the key."""
    return Scan(fold, value, includes_self=True)


def earlier(fold: Fold, value: Column) -> Scan:
    """Aggregate ``value`` over the preceding rows of the key; null for its first row."""
    return Scan(fold, value)


def later(fold: Fold, value: Column) -> Scan:
    """Aggregate ``value`` over the following rows of the key; null for its last row."""
    return Scan(fold, value, looks_ahead=True)


def lag_scan(value: Column | str) -> Scan:
    """Take ``value`` from the previous row, like ``lag``."""
    return Scan(LAST_NON_NULL, _wrap_in_struct(value), neighbour_only=True)


def lead_scan(value: Column | str) -> Scan:
    """Take ``value`` from the next row, like ``lead``."""
    return Scan(
        LAST_NON_NULL, _wrap_in_struct(value), looks_ahead=True, neighbour_only=True
    )


def cumulative_count(condition: Column) -> Scan:
    """Count the key's rows that meet ``condition``, up to and including the current row."""
    return cumulative(SUM, when(condition, 1).otherwise(0))


def position() -> Scan:
    """Number the rows of each key from 1, like ``row_number`` but as a 64-bit integer."""
    return cumulative(SUM, lit(1))


def _wrap_in_struct(value: Column | str) -> Column:
    """Wrap a value in a struct so that a null in the adjacent row is not skipped."""
    return named_struct(lit("value"), value)


class Timeline:
    """The row ordering within each key, and the slice boundaries for skewed keys.

    ``like`` is counted and sampled to choose the boundaries. It needs only the key and sort columns and
    affects only partition balance, so a cheap base table can replace an expensive derived DataFrame. The
    key is a string or integer column, or None for a global ordering. ``order_by`` must be unique per key.
    """

    def __init__(
        self,
        like: DataFrame,
        key: str | None,
        order_by: Sequence[str],
        row_count: int | None = None,
    ):
        self._keys = [key] if key else []
        self._order = list(order_by)
        sort_keys_df = like.select(*self._keys, *self._order)
        self._point_type = sort_keys_df.schema
        self._cuts = self._place_cuts(
            sort_keys_df, sort_keys_df.count() if row_count is None else row_count
        )

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan.

        The result may include a helper column that lets subsequent scans reuse the same shuffle. End a
        chain of scans with a ``select`` to drop it.
        """
        # Repartition explicitly, or Spark would compute the scanned values first and shuffle them with their inputs.
        if not self._cuts:
            columns = {
                name: _unwrap_scan_result(scan, self._near(scan, self._keys))
                for name, scan in scans.items()
            }
            return (df.repartition(*self._keys) if self._keys else df).withColumns(
                columns
            )

        if _SLICE_COLUMN not in df.columns:
            df = df.withColumn(
                _SLICE_COLUMN, when(self._is_cut(), self._slice_number())
            )
        partition_by = [*self._keys, _SLICE_COLUMN]
        columns = {
            name: _unwrap_scan_result(
                scan, scan.fold.merge(col("_far")[name], self._near(scan, partition_by))
            )
            for name, scan in scans.items()
        }
        with_summaries = df.repartition(*partition_by).join(
            broadcast(self._far(df, scans)), partition_by, "left"
        )
        return with_summaries.withColumns(columns).drop("_far")

    def _near(self, scan: Scan, partition_by: Sequence[str]) -> Column:
        """Evaluate the scan within a single window partition."""
        if scan.neighbour_only:
            offset_fn = lead if scan.looks_ahead else lag
            return offset_fn(scan.value).over(
                Window.partitionBy(*partition_by).orderBy(*self._order)
            )
        return scan.fold.aggregate(scan.value).over(
            _build_window_spec(
                partition_by, self._order, scan.looks_ahead, scan.includes_self
            )
        )

    def _far(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """For every slice, aggregate each scan over the preceding slices, or the following ones if it looks ahead."""
        slice_aggs, cross_slice_aggs = [], []
        for name, scan in scans.items():
            if scan.fold is LAST_NON_NULL:
                agg_fn = min_by if scan.looks_ahead else max_by
                slice_agg = agg_fn(
                    scan.value, when(scan.value.isNotNull(), struct(*self._order))
                )
            else:
                slice_agg = scan.fold.aggregate(scan.value)
            slice_aggs.append(slice_agg.alias(name))
            cross_slice_window = _build_window_spec(
                self._keys, [_SLICE_COLUMN], scan.looks_ahead, includes_self=False
            )
            cross_slice_aggs.append(
                scan.fold.aggregate(col(name)).over(cross_slice_window).alias(name)
            )
        slice_summaries = (
            df.filter(self._is_cut())
            .groupBy(*self._keys, _SLICE_COLUMN)
            .agg(*slice_aggs)
        )
        return materialize(
            slice_summaries.select(
                *self._keys, _SLICE_COLUMN, struct(*cross_slice_aggs).alias("_far")
            )
        )

    def _place_cuts(self, sort_keys_df: DataFrame, row_count: int) -> list[dict]:
        """Return the slice start boundaries: the key and sort values of every nth sampled row per key."""
        conf = sort_keys_df.sparkSession.conf
        slice_count = min(
            _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
            MAX_SLICES,
        )
        rows_per_slice = max(
            int(conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))),
            row_count // slice_count,
        )
        if row_count <= rows_per_slice:
            return []

        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        boundaries = (
            sort_keys_df.sample(samples_per_slice / rows_per_slice, seed=0)
            .withColumn(
                "_rank",
                row_number().over(
                    Window.partitionBy(*self._keys).orderBy(*self._order)
                ),
            )
            .filter(col("_rank") % samples_per_slice == 0)
        )
        return json.loads(
            boundaries.agg(
                to_json(
                    collect_list(struct(*sort_keys_df.columns)), JSON_TIMESTAMP_OPTIONS
                )
            ).first()[0]
        )

    def _is_cut(self) -> Column:
        """Return a filter for skewed keys that supports predicate pushdown."""
        if not self._keys:
            return lit(True)
        (key,) = self._keys
        return col(key).isin({boundary.get(key) for boundary in self._cuts})

    def _slice_number(self) -> Column:
        """Count the boundaries at or before a row, using binary search over a constant array."""
        boundaries = sort_array(
            from_json(
                lit(json.dumps(self._cuts)),
                ArrayType(self._point_type),
                JSON_TIMESTAMP_OPTIONS,
            )
        )
        sort_key = struct(*self._point_type.fieldNames())
        steps = array(
            *[lit(2**bit) for bit in reversed(range(len(self._cuts).bit_length()))]
        )

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(boundaries, index + step - 1) <= sort_key, index + step
            ).otherwise(index)

        return F.aggregate(steps, lit(0), advance)


def with_global_row_number(
    df: DataFrame,
    row_count: int,
    order_by: Sequence[str],
    output_col: str,
    after: int = 0,
) -> DataFrame:
    """Add consecutive row numbers in ``order_by`` order, starting at ``after`` + 1, without a single-task sort.

    Unlike generated ids, the numbers are deterministic across task retries. ``df`` is read
    more than once, so it should be cheap to compute or materialized.
    """
    numbered = Timeline(df, None, order_by, row_count).scan(df, _serial=position())
    return numbered.withColumn(output_col, col("_serial") + after).select(
        *dict.fromkeys([*df.columns, output_col])
    )


def _build_window_spec(
    partition_by: Sequence[str],
    order_by: Sequence[str],
    looks_ahead: bool,
    includes_self: bool,
) -> WindowSpec:
    # Spark recomputes an unbounded following frame for every row, so look-ahead scans
    # use an unbounded preceding frame with the sort order reversed.
    direction = desc if looks_ahead else asc
    window = Window.partitionBy(*partition_by).orderBy(
        *[direction(column) for column in order_by]
    )
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if includes_self else -1
    )


def _unwrap_scan_result(scan: Scan, result: Column) -> Column:
    return result["value"] if scan.neighbour_only else result
