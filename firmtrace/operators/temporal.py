"""As-of joins and interval merging, built on sliced timelines to handle skewed keys."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from firmtrace.functions.times import to_micros
from firmtrace.operators.timeline import (
    MAX,
    LAST_NON_NULL,
    Timeline,
    cumulative_count,
    earlier,
    later,
)

_OPEN_END_MICROS = 2**63 - 1


class AsOfStrategy(Enum):
    """Which event an as-of join matches, relative to the probe's timestamp."""

    AT_OR_BEFORE = "the last event at or before it"
    BEFORE = "the last event strictly before it"
    AT_OR_AFTER = "the first event at or after it"


@dataclass(frozen=True)
class TimeSeries:
    """Timestamped rows for multiple keys. ``tie`` is an integer tiebreaker column for equal timestamps.

    ``like`` is an optional, cheaper DataFrame with the same three columns and a similar key distribution,
    which is sampled instead of ``rows``.
    """

    rows: DataFrame
    key: str
    time: str
    tie: str
    like: DataFrame | None = None

    @property
    def sampled(self) -> DataFrame:
        return self.rows if self.like is None else self.like


def asof_join(
    probes: TimeSeries, events: TimeSeries, strategy: AsOfStrategy, output_col: str
) -> DataFrame:
    """Add the nearest event with the same key to each probe row as the struct ``output_col``, null if unmatched.

    Both sides are unioned into one timeline and events are forward- or backward-filled. No probe is ever
    paired with more than one event, so the cost is linear even for a key with millions of both.
    """
    probe_side, event_side = (1, 0) if strategy is AsOfStrategy.AT_OR_BEFORE else (0, 1)

    def align_sort_columns(series: TimeSeries, side: int) -> list[Column]:
        """Return one side's key and sort columns, aliased to the probe column names."""
        column_mapping = {
            probes.key: series.key,
            probes.time: series.time,
            probes.tie: series.tie,
        }
        return [
            *[col(source).alias(target) for target, source in column_mapping.items()],
            lit(side).alias("_side"),
        ]

    sample_source = probes.sampled.select(
        *align_sort_columns(probes, probe_side)
    ).union(events.sampled.select(*align_sort_columns(events, event_side)))
    timeline = Timeline(sample_source, probes.key, [probes.time, "_side", probes.tie])
    valid_events = events.rows.dropna(subset=[events.key, events.time])
    combined = probes.rows.withColumn("_side", lit(probe_side)).unionByName(
        valid_events.select(
            *align_sort_columns(events, event_side), struct("*").alias("_event")
        ),
        allowMissingColumns=True,
    )
    build_scan = later if strategy is AsOfStrategy.AT_OR_AFTER else earlier
    return (
        timeline.scan(combined, _match=build_scan(LAST_NON_NULL, col("_event")))
        .filter(col("_side") == probe_side)
        .select(
            *probes.rows.columns,
            when(isnotnull(probes.time), col("_match")).alias(output_col),
        )
    )


def end_micros(end_col: str) -> Column:
    """Return an interval's end in epoch microseconds, or the maximum bigint if it is null."""
    return coalesce(unix_micros(end_col), lit(_OPEN_END_MICROS))


def assign_spans(
    timeline: Timeline,
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    gap: timedelta = timedelta(),
) -> DataFrame:
    """Group each key's intervals into spans with no gap longer than ``gap`` (gaps and islands).

    ``timeline`` must be ordered by ``start_col``; a null ``end_col`` is open-ended. Adds ``span_no`` (1-based
    per key) and ``gap_us``, the preceding gap, which is set on the first row of every span but the first.
    """
    start_micros = unix_micros(start_col)
    with_coverage = timeline.scan(
        intervals, _covered_to=earlier(MAX, end_micros(end_col))
    )
    exceeds_gap = start_micros - to_micros(gap) > col("_covered_to")
    numbered = timeline.scan(
        with_coverage,
        span_no=cumulative_count(col("_covered_to").isNull() | exceeds_gap),
    )
    return numbered.select(
        *intervals.columns,
        "span_no",
        when(exceeds_gap, start_micros - col("_covered_to")).alias("gap_us"),
    )
