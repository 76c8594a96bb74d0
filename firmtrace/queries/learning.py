"""Queries that train a model on register data, apply it and log its evaluation metrics."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from firmtrace.models import bankruptcy, forecast, industry, outliers
from firmtrace.sources.tables import read_table

log = logging.getLogger(__name__)

RISK_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)
FORECAST_ORIGIN = datetime(2026, 9, 2, tzinfo=timezone.utc)


def bankruptcy_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = RISK_CUTOFF
) -> DataFrame:
    """Return each solvent entity's bankruptcy risk for the year after ``cutoff``, with the actual outcome."""
    backtest = bankruptcy.back_test(
        read_table(spark, data_dir, "entity_history"), cutoff
    )
    log.info(
        "back-test: %d entities, %d bankruptcies, area under ROC %s",
        backtest.entities,
        backtest.bankruptcies,
        backtest.auc,
    )
    return backtest.scores


def industry_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the industry division of every active entity from its name, training on the labeled entities."""
    predictions = industry.predict_divisions(
        read_table(spark, data_dir, "entity_staging")
    )
    log.info(
        "accuracy on %d held-out entities: %s",
        predictions.test_rows,
        predictions.accuracy,
    )
    return predictions.rows


def change_volume_forecast(
    spark: SparkSession, data_dir: str, origin: datetime = FORECAST_ORIGIN
) -> DataFrame:
    """Return a one-week forecast of the hourly count of changed entities per source, with the actual counts."""
    return forecast.weekly_forecast(read_table(spark, data_dir, "change_feed"), origin)


def unusual_change_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all entities by outlier score, based on their name changes, relocations, reactivations and change events."""
    history_df = read_table(spark, data_dir, "entity_history")
    feed_df = read_table(spark, data_dir, "change_feed")
    return outliers.rank_outliers(outliers.activity_counts(history_df, feed_df))
