"""Predict each entity's one-year bankruptcy risk from its version history."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    from_json,
    inline,
    least,
    lit,
    max_by,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from firmtrace.functions.attributes import division, is_true
from firmtrace.functions.times import (
    timestamp_literal,
    micros_between,
    count_whole_intervals,
)
from firmtrace.operators.scd2 import VERSION_ORDER
from firmtrace.scratch import materialize, materialize_with_metrics

FEATURES = ["division", "legal_form", "in_liquidation", "age_years", "recent_versions"]

_YEAR = timedelta(days=365)
_MAX_AGE_YEARS = 3
_MAX_RECENT_VERSIONS = 3
_MAX_VOCAB_SIZE = 2**31 - 1
# Precision of the normal prior on each coefficient, which shrinks rare categories toward the average.
_PRIOR_PRECISION = 3.0


@dataclass(frozen=True)
class Scorecard:
    """Log-odds of bankruptcy as an intercept plus a coefficient per feature token, such as 'division=56'."""

    base: float
    points: dict[str, float]

    def risk(self) -> Column:
        """Return the bankruptcy probability for a cohort row. Feature values unseen in training are ignored."""
        coefficients = from_json(lit(json.dumps(self.points)), "map<string,double>")
        log_odds = self.base + sum(
            zeroifnull(try_element_at(coefficients, token))
            for token in _feature_tokens()
        )
        return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class BacktestResult:
    """``scores`` has ``entity_id``, ``went_bankrupt`` and ``risk``. ``auc`` is None unless both classes occur."""

    scorecard: Scorecard
    scores: DataFrame
    entities: int
    bankruptcies: int
    auc: float | None


def back_test(
    history: DataFrame, cutoff: datetime, training_years: int = 4
) -> BacktestResult:
    """Score the entities that were solvent at ``cutoff`` and evaluate the scores against actual outcomes.

    The model is trained on earlier annual cohorts, whose outcomes were all known at the cutoff.
    """
    cutoffs = [_add_years(cutoff, -years) for years in range(training_years + 1)]
    examples = materialize(build_cohorts(history, cutoffs))
    is_test = col("cutoff") == timestamp_literal(cutoff)
    scorecard = fit_scorecard(examples.filter(~is_test))
    scores, counts = materialize_with_metrics(
        examples.filter(is_test).select(
            "entity_id", "went_bankrupt", scorecard.risk().alias("risk")
        ),
        entities=count("*"),
        bankruptcies=count_if("went_bankrupt"),
    )
    auc = None
    if 0 < counts["bankruptcies"] < counts["entities"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
        auc = evaluator.evaluate(
            scores.withColumn("label", col("went_bankrupt").cast("double"))
        )
    return BacktestResult(scorecard, scores, auc=auc, **counts)


def build_cohorts(history: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Return features and outcomes for the entities that were active and not bankrupt as of each ``cutoff``.

    Features use only versions that took effect at or before the cutoff.
    """
    horizons = [
        struct(
            timestamp_literal(c).alias("cutoff"),
            timestamp_literal(_add_years(c, 1)).alias("horizon"),
        )
        for c in cutoffs
    ]
    valid_from = col("valid_from")
    cutoff = col("cutoff")
    known_at_cutoff = valid_from <= cutoff
    version = struct(
        "industry_code", "legal_form", "bankrupt", "in_liquidation", "valid_to"
    )
    entities = (
        history.select("*", inline(array(*horizons)))
        .filter(known_at_cutoff | (col("bankrupt") & (valid_from <= col("horizon"))))
        .groupBy("entity_id", "cutoff")
        .agg(
            max_by(version, when(known_at_cutoff, struct(*VERSION_ORDER))).alias(
                "last"
            ),
            F.min(valid_from).alias("first_from"),
            count_if(
                count_whole_intervals(micros_between(valid_from, cutoff), _YEAR) == 0
            ).alias("recent_versions"),
            bool_or(~known_at_cutoff).alias("went_bankrupt"),
        )
    )
    is_solvent = (
        col("last").isNotNull()
        & ~is_true(col("last.valid_to") <= cutoff)
        & ~is_true("last.bankrupt")
    )
    return entities.filter(is_solvent).select(
        "entity_id",
        "cutoff",
        "went_bankrupt",
        division("last.industry_code").alias("division"),
        coalesce("last.legal_form", lit("")).alias("legal_form"),
        is_true("last.in_liquidation").alias("in_liquidation"),
        least(
            count_whole_intervals(micros_between("first_from", cutoff), _YEAR),
            lit(_MAX_AGE_YEARS),
        ).alias("age_years"),
        least("recent_versions", lit(_MAX_RECENT_VERSIONS)).alias("recent_versions"),
    )


def fit_scorecard(train_df: DataFrame) -> Scorecard:
    """Fit a logistic regression to cohort rows.

    All features are categorical, so identical examples are aggregated first and training iterates over a
    small number of weighted rows rather than over every entity.
    """
    weight = col("count")
    grouped_df, totals = materialize_with_metrics(
        train_df.groupBy(*FEATURES, "went_bankrupt").count(),
        examples=zeroifnull(F.sum(weight)),
        bankruptcies=zeroifnull(F.sum(when(col("went_bankrupt"), weight))),
    )
    n_examples = totals["examples"]
    n_bankruptcies = totals["bankruptcies"]
    if n_bankruptcies in (0, n_examples):
        return Scorecard(
            math.log((n_bankruptcies + 1) / (n_examples - n_bankruptcies + 1)), {}
        )

    labelled_df = grouped_df.withColumns(
        {
            "traits": array(*_feature_tokens()),
            "label": col("went_bankrupt").cast("double"),
        }
    )
    encoder = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    ).fit(labelled_df)
    regression = LogisticRegression(
        weightCol="count", regParam=_PRIOR_PRECISION / n_examples, standardization=False
    )
    model = regression.fit(encoder.transform(labelled_df))
    return Scorecard(
        model.intercept,
        dict(zip(encoder.vocabulary, model.coefficients.toArray().tolist())),
    )


def _feature_tokens() -> list[Column]:
    return [
        concat(lit(f"{feature}="), col(feature).cast("string")) for feature in FEATURES
    ]


def _add_years(timestamp: datetime, years: int) -> datetime:
    """Shift a timestamp by calendar years. Any nonzero shift maps 29 February to the 28th."""
    day = 28 if years and (timestamp.month, timestamp.day) == (2, 29) else timestamp.day
    return timestamp.replace(year=timestamp.year + years, day=day)
