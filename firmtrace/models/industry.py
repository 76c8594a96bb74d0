"""Predict an entity's industry division from its name and legal form using naive Bayes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    concat_ws,
    count_if,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract_all,
    right,
    transform,
    when,
    xxhash64,
)

from firmtrace.functions.attributes import division
from firmtrace.operators.staging import filter_live_entities
from firmtrace.scratch import counted, materialize_with_metrics

# Entities whose id ends in one of these digits are held out to measure accuracy.
TEST_DIGITS = ("0", "1")

# Minimum document frequency. Rarer words are mostly proper names, which do not generalize to other entities.
_MIN_NAMES_PER_WORD = 5
# Number of feature hashing buckets, which bounds the model size regardless of vocabulary size.
_WORD_FEATURES = 2**16


@dataclass(frozen=True)
class DivisionPredictions:
    """``rows`` has ``entity_id``, ``split``, ``division`` and ``predicted``. ``accuracy`` is None without test rows."""

    rows: DataFrame
    test_rows: int
    accuracy: float | None


def predict_divisions(staging: DataFrame) -> DivisionPredictions:
    """Predict a division for every live entity with a name, fitting only on the 'train' split."""
    label = nullif(division(), lit(""))
    is_holdout = right("entity_id", lit(1)).isin(*TEST_DIGITS)
    split = (
        when(label.isNull(), "unlabelled").when(is_holdout, "test").otherwise("train")
    )
    named_df = filter_live_entities(staging).filter(col("name") != "")
    entities = named_df.select(
        "entity_id",
        split.alias("split"),
        label.alias("division"),
        _words().alias("words"),
    )

    is_test = col("split") == "test"
    predictions, metrics = materialize_with_metrics(
        _with_prediction(entities).select(
            "entity_id", "split", "division", "predicted"
        ),
        test_rows=count_if(is_test),
        accuracy=avg(
            when(is_test, col("predicted").eqNullSafe(col("division")).cast("int"))
        ),
    )
    return DivisionPredictions(predictions, **metrics)


def _words() -> Column:
    """Return hashed features for the name's distinct words, the legal form and a constant token."""
    name_tokens = regexp_extract_all(lower("name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    legal_form = concat_ws("", lit("form:"), "legal_form")
    tokens = array_union(name_tokens, array(legal_form, lit(":")))
    return transform(
        tokens, lambda token: pmod(xxhash64(token), lit(_WORD_FEATURES)).cast("string")
    )


def _with_prediction(entities: DataFrame) -> DataFrame:
    train_df, n_train = counted(
        entities.filter(col("split") == "train").select("division", "words")
    )
    if not n_train:
        return entities.withColumn("predicted", lit(None).cast("string"))
    stages = [
        StringIndexer(inputCol="division", outputCol="label"),
        CountVectorizer(
            inputCol="words",
            outputCol="features",
            minDF=min(_MIN_NAMES_PER_WORD, n_train),
            vocabSize=_WORD_FEATURES,
        ),
        NaiveBayes(smoothing=0.5),
    ]
    indexer, vectorizer, classifier = Pipeline(stages=stages).fit(train_df).stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return label_decoder.transform(classifier.transform(vectorizer.transform(entities)))
