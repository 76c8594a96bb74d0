"""Time series statistics from version history: entity counts, transitions and survival analysis."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    month,
    product,
    sequence,
    struct,
    when,
    year,
)

from firmtrace.functions.attributes import division, is_true, solvency_status
from firmtrace.functions.times import (
    timestamp_literal,
    micros_between,
    add_interval,
    utc_day,
    utc_month,
    utc_year,
    count_whole_intervals,
)
from firmtrace.operators.scd2 import VERSION_ORDER, version_timeline
from firmtrace.operators.timeline import lead_scan, lag_scan

UNREGISTERED = "none"


def count_entities_by_month(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count registered, bankrupt and liquidating entities per division at the start of each month.

    Versions are pre-aggregated by month range, so only the counts, rather than individual versions, are
    exploded into months.
    """
    month_count = (
        12 * (last_month.year - first_month.year)
        + last_month.month
        - first_month.month
        + 1
    )

    def ceil_to_month_index(timestamp: Column) -> Column:
        """Return the index of the first month that starts at or after ``timestamp``."""
        day_before = utc_day(add_interval(timestamp, -timedelta(microseconds=1)))
        return (
            12 * (year(day_before) - first_month.year)
            + month(day_before)
            - first_month.month
            + 1
        )

    versions = version_timeline(history).scan(
        history, next_from=lead_scan("valid_from")
    )
    measures = {
        "entities": count("*"),
        "bankrupt_entities": count_if("bankrupt"),
        "liquidating_entities": count_if("in_liquidation"),
    }
    range_counts = versions.groupBy(
        division().alias("division"),
        greatest(ceil_to_month_index(col("valid_from")), lit(0)).alias("start"),
        least(
            ceil_to_month_index(least("valid_to", "next_from")), lit(month_count)
        ).alias("stop"),
    ).agg(*[measure.alias(name) for name, measure in measures.items()])
    return (
        range_counts.filter(col("start") < col("stop"))
        .withColumn("index", explode(sequence("start", col("stop") - 1)))
        .groupBy(
            add_months(lit(first_month.replace(day=1)), col("index")).alias("month"),
            "division",
        )
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Count monthly transitions between 'active', 'liquidating', 'bankrupt' and 'none' (unregistered)."""
    versions = version_timeline(history).scan(
        history.withColumn("status", solvency_status()),
        previous_status=lag_scan("status"),
        previous_to=lag_scan("valid_to"),
        next_from=lead_scan("valid_from"),
    )
    enters_register = col("previous_status").isNull() | (
        col("previous_to") < col("valid_from")
    )
    leaves_register = col("valid_to").isNotNull() & ~is_true(
        col("next_from") <= col("valid_to")
    )

    def build_transition(
        time_col: str, from_status: Column, to_status: Column
    ) -> Column:
        return struct(
            utc_month(time_col).alias("month"),
            from_status.alias("from_status"),
            to_status.alias("to_status"),
        )

    status = col("status")
    start_transition = build_transition(
        "valid_from",
        when(enters_register, UNREGISTERED).otherwise(col("previous_status")),
        status,
    )
    end_transition = build_transition(
        "valid_to", status, when(leaves_register, UNREGISTERED).otherwise(status)
    )
    return (
        versions.select(inline(array(start_transition, end_transition)))
        .filter(col("from_status") != col("to_status"))
        .groupBy("month", "from_status", "to_status")
        .agg(count("*").alias("transitions"))
    )


def relocation_flows(history: DataFrame) -> DataFrame:
    """Count moves between cities per year. ``net_moves`` subtracts the moves in the opposite direction."""
    with_previous_city = version_timeline(history).scan(
        history.filter(col("city") != ""), from_city=lag_scan("city")
    )
    flows = (
        with_previous_city.filter(col("from_city") != col("city"))
        .groupBy(
            utc_year("valid_from").alias("year"),
            "from_city",
            col("city").alias("to_city"),
        )
        .agg(count("*").alias("moves"), count_distinct("entity_id").alias("entities"))
    )
    city_pair_window = Window.partitionBy(
        "year", least("from_city", "to_city"), greatest("from_city", "to_city")
    )
    return flows.withColumn(
        "net_moves", 2 * col("moves") - F.sum("moves").over(city_pair_window)
    )


def survival(
    history: DataFrame, observed_until: datetime, period: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for time to bankruptcy, by initial legal form.

    An entity that never goes bankrupt is censored when it leaves the register or at ``observed_until``.
    Entities that are already bankrupt in their first version are excluded.
    """
    version_order = struct(*VERSION_ORDER)
    entities = history.groupBy("entity_id").agg(
        min_by(struct("valid_from", "legal_form", "bankrupt"), version_order).alias(
            "first"
        ),
        F.min(when(col("bankrupt"), col("valid_from"))).alias("failed_at"),
        max_by("valid_to", version_order).alias("left_at"),
    )
    lifetime = micros_between(
        "first.valid_from",
        coalesce("failed_at", "left_at", timestamp_literal(observed_until)),
    )
    exit_counts = (
        entities.filter(~is_true("first.bankrupt"))
        .groupBy(
            coalesce("first.legal_form", lit("")).alias("legal_form"),
            greatest(count_whole_intervals(lifetime, period), lit(0))
            .cast("int")
            .alias("period"),
        )
        .agg(
            count("failed_at").alias("failed"),
            count_if(isnull("failed_at")).alias("censored"),
        )
    )
    legal_form_window = Window.partitionBy("legal_form")
    at_risk = F.sum(col("failed") + col("censored")).over(
        legal_form_window.orderBy(desc("period"))
    )
    return exit_counts.select(
        "legal_form", "period", at_risk.alias("at_risk"), "failed", "censored"
    ).withColumn(
        "survival",
        product(1 - col("failed") / col("at_risk")).over(
            legal_form_window.orderBy("period")
        ),
    )
