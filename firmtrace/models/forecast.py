"""Forecast the number of entity lookups for each hourly run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    greatest,
    lead,
    lit,
    percentile,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

from firmtrace.functions.times import (
    HOUR,
    timestamp_literal,
    to_micros,
    micros_between,
    utc_day,
    count_whole_intervals,
)

HOURS_PER_WEEK = 168


def weekly_forecast(
    feed: DataFrame, origin: datetime, lookback_weeks: int = 4
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` counts per source for the week starting at ``origin``.

    Two seasonal medians over the last ``lookback_weeks`` are compared: one by hour of week, and a more
    stable one by hour of day, split into weekdays and weekends. Each source uses the one with the lower
    historical error. Rows received at or after ``origin`` are never used for training.
    """
    hour = col("hour")
    source_window = Window.partitionBy("source")
    counts = (
        feed.filter(
            col("received_at") < timestamp_literal(origin + HOURS_PER_WEEK * HOUR)
        )
        .groupBy(
            "source",
            count_whole_intervals(
                micros_between(timestamp_literal(origin), "received_at"), HOUR
            ).alias("hour"),
        )
        .agg(count_distinct("entity_id").alias("entities"))
    )
    # Expand each observed hour up to the next one so that gaps are filled with zero counts.
    fill_end = lead(hour, default=HOURS_PER_WEEK).over(source_window.orderBy(hour)) - 1
    fill_start = greatest(hour, lit(-2 * lookback_weeks * HOURS_PER_WEEK))
    series = (
        counts.withColumns(
            {
                "since": fill_start,
                "until": fill_end,
                "first_hour": F.min(hour).over(source_window),
            }
        )
        .filter((col("first_hour") < 0) & (col("since") <= col("until")))
        .withColumn("filled", explode(sequence("since", "until")))
        .select(
            "source",
            col("filled").alias("hour"),
            timestamp_micros(
                unix_micros(timestamp_literal(origin)) + col("filled") * to_micros(HOUR)
            ).alias("hour_start"),
            when(col("filled") == hour, col("entities")).otherwise(0).alias("actual"),
        )
    )

    def seasonal_median(*season_keys: Column) -> Column:
        season_window = Window.partitionBy("source", *season_keys).orderBy(
            floor(hour / HOURS_PER_WEEK)
        )
        return percentile("actual", 0.5).over(
            season_window.rangeBetween(-lookback_weeks, -1)
        )

    def historical_error(forecast_col: str) -> Column:
        is_comparable = (hour < 0) & col("weekly").isNotNull()
        return F.sum(
            when(is_comparable, F.abs(col(forecast_col) - col("actual")))
        ).over(source_window)

    is_weekend = weekday(utc_day("hour_start")) >= 5
    candidates = series.withColumns(
        {
            "weekly": seasonal_median(pmod(hour, HOURS_PER_WEEK)),
            "daily": seasonal_median(pmod(hour, 24), is_weekend),
            "level": avg(when(hour < 0, col("actual"))).over(source_window),
        }
    )
    weekly_if_better = when(
        historical_error("weekly") < historical_error("daily"), col("weekly")
    )
    forecasts = candidates.withColumn(
        "forecast", coalesce(weekly_if_better, "daily", "level")
    )
    return forecasts.filter(hour >= 0).select(
        "source", "hour_start", "actual", "forecast"
    )
