"""Approximate feed statistics using mergeable sketches: one scan, shuffling only kilobytes per group and task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_date,
    xxhash64,
)

from firmtrace.functions.times import micros_between, utc_day

# 2**14 HyperLogLog registers give a standard error of 0.8%; small sets are counted exactly.
DISTINCT_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.05% and preserves full 64-bit precision.
PERCENTILE_SKETCH_SIZE = 8_192
PERCENTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}


def distinct_sketch(key_col: str, precision: int = DISTINCT_PRECISION) -> Column:
    """Aggregate keys into a HyperLogLog sketch. Keys are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64(key_col), precision)


def daily_summaries(feed: DataFrame) -> DataFrame:
    """Return the delivery count and a mergeable ``entities`` sketch per source and arrival day."""
    return feed.groupBy("source", utc_day("received_at").alias("day")).agg(
        count("*").alias("deliveries"), distinct_sketch("entity_id").alias("entities")
    )


def estimate_changed_entities(summaries: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct entity counts without rescanning the feed."""
    day_window = Window.partitionBy("source").orderBy(unix_date("day"))

    def estimate_distinct_since(start_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("entities").over(day_window.rangeBetween(start_offset, 0))
        )

    return summaries.select(
        "source",
        "day",
        "deliveries",
        hll_sketch_estimate("entities").alias("day_entities"),
        estimate_distinct_since(-6).alias("week_entities"),
        estimate_distinct_since(Window.unboundedPreceding).alias("total_entities"),
    )


def estimate_delay_percentiles(feed: DataFrame) -> DataFrame:
    """Estimate change-to-delivery latency percentiles, in microseconds, per source and arrival day."""
    delay = micros_between("changed_at", "received_at")
    sketch = kll_sketch_agg_bigint(delay, PERCENTILE_SKETCH_SIZE)
    daily_stats = (
        feed.filter(col("changed_at").isNotNull())
        .groupBy("source", utc_day("received_at").alias("day"))
        .agg(
            count("*").alias("deliveries"),
            kll_sketch_get_quantile_bigint(
                sketch, lit(list(PERCENTILES.values()))
            ).alias("percentiles"),
            F.max(delay).alias("max_us"),
        )
    )
    percentile_cols = [
        col("percentiles")[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return daily_stats.select("source", "day", "deliveries", *percentile_cols, "max_us")


def find_heavy_hitters(feed: DataFrame, min_share: float) -> DataFrame:
    """Return the most frequent entities in each source, with estimated ``deliveries``.

    Every entity with at least ``min_share`` of its source's rows is returned, and none with less than half
    of that. The sketch is sized for an error below a quarter of ``min_share``, and the threshold is set
    midway between the two bounds.
    """
    top_k = call_function(
        "approx_top_k",
        col("entity_id"),
        lit(int(2 / min_share)),
        lit(int(16 / min_share)),
    )
    source_stats = feed.groupBy("source").agg(
        top_k.alias("candidates"), count("*").alias("source_deliveries")
    )
    candidates = source_stats.select(
        "source",
        inline("candidates").alias("entity_id", "deliveries"),
        "source_deliveries",
    )
    return candidates.filter(
        col("deliveries") >= 0.75 * min_share * col("source_deliveries")
    )
