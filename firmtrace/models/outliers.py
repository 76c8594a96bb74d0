"""Rank entities by how anomalous their combination of edit and notice counts is."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    zeroifnull,
)

from firmtrace.functions.attributes import field_change_flags
from firmtrace.operators.scd2 import version_timeline
from firmtrace.operators.timeline import lag_scan, with_global_row_number
from firmtrace.scratch import materialize_with_metrics
from firmtrace.sources.schemas import TRACKED_ATTRIBUTES

ACTIVITIES = ("renamings", "moves", "reclassifications", "revivals", "notices")

# Added to every variance so that a near-constant activity cannot dominate the score.
_VARIANCE_FLOOR = 0.01


def activity_counts(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Count each of the ``ACTIVITIES`` for every entity in the history or the feed."""
    previous = col("before")
    version = struct(*TRACKED_ATTRIBUTES, "valid_to")
    changed = {
        name: previous.isNotNull() & differs
        for name, differs in field_change_flags(
            previous, version, TRACKED_ATTRIBUTES
        ).items()
    }
    edits = (
        version_timeline(history)
        .scan(history, before=lag_scan(version))
        .groupBy("entity_id")
        .agg(
            count_if(changed["name"]).alias("renamings"),
            count_if(
                changed["address"] | changed["postal_code"] | changed["city"]
            ).alias("moves"),
            count_if(changed["industry_code"] | changed["legal_form"]).alias(
                "reclassifications"
            ),
            count_if(previous["valid_to"] < col("valid_from")).alias("revivals"),
        )
    )
    notices = feed.groupBy("entity_id").agg(
        count_distinct("change_id").alias("notices")
    )
    return edits.join(notices, "entity_id", "full").fillna(0, list(ACTIVITIES))


def rank_outliers(activities: DataFrame) -> DataFrame:
    """Add each entity's outlier ``score``, ``rank`` (1 is the most anomalous) and ``main_factor``.

    The score is the Mahalanobis distance based on the mean and covariance of the log-transformed counts,
    so a rare combination scores high even when no single count is extreme.
    """
    log_counts = [log1p(activity) for activity in ACTIVITIES]
    indices = range(len(log_counts))
    counts, moments = materialize_with_metrics(
        activities,
        entities=count("*"),
        **{f"mean{i}": zeroifnull(avg(log_counts[i])) for i in indices},
        **{
            f"cov{i}_{j}": zeroifnull(covar_pop(log_counts[i], log_counts[j]))
            for i, j in combinations_with_replacement(indices, 2)
        },
    )
    covariance = np.array(
        [[moments[f"cov{min(i, j)}_{max(i, j)}"] for j in indices] for i in indices]
    )
    covariance += _VARIANCE_FLOOR * np.eye(len(log_counts))
    deviations = [log_counts[i] - moments[f"mean{i}"] for i in indices]
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    squared_distance = sum(
        F.pow(sum(w * d for w, d in zip(row, deviations)), 2)
        for row in whitening_matrix
    )
    factors = [
        struct(
            (F.abs(deviations[i]) / float(covariance[i, i] ** 0.5)).alias("size"),
            lit(name).alias("name"),
        )
        for i, name in enumerate(ACTIVITIES)
    ]

    scored_df = counts.withColumns(
        {
            "score": F.round(sqrt(squared_distance), 6),
            "main_factor": greatest(*factors)["name"],
        }
    ).withColumn("usualness", -col("score"))
    ranked_df = with_global_row_number(
        scored_df, moments["entities"], ["usualness", "entity_id"], "rank"
    )
    return ranked_df.select("rank", "entity_id", "score", "main_factor", *ACTIVITIES)
