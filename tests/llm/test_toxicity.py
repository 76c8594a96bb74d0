"""Tests for the toxicity model. Insults are synthetic words with stems such as "zorg" and "quux"."""

import numpy as np
import pyarrow as pa

from firmtrace.llm import toxicity
from firmtrace.llm.toxicity import (
    ToxicityModel,
    fit_non_negative_pu,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import documents, prose
from tests.support import make_df, collect_sorted

LABEL_SCHEMA = "doc_id long, toxic int"
LONG_TOXIC_TEXT = prose(7, 1_000, "fghijklmnop")


def make_message(doc_id: int) -> str:
    insult = (
        ["Zorg", "quux"][doc_id // 5 % 2] + prose(-doc_id, 1) if doc_id % 5 == 0 else ""
    )
    return f"{prose(doc_id, 30, 'abcde')} {insult}!"


def test_learns_from_positive_and_unlabelled_examples(spark):
    docs_df = documents(
        spark,
        [(doc_id, make_message(doc_id)) for doc_id in range(600)]
        + [(0, make_message(0)), (None, None)],
    )
    edge_case_labels = [(0, 1), (1, None), (None, 1), (-7, 1)]
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, 1) for doc_id in range(0, 300, 5)] + edge_case_labels,
    )
    model = fit_toxicity_model(docs_df, labels_df, prior=0.2)

    unseen_rows = [(doc_id, make_message(doc_id)) for doc_id in range(1_000, 1_200)]
    long_text = prose(1, 200_000, "abcde")
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (5, f"{long_text} zorgle"),
        (10, "quuxy"),
        (10, "quuxy"),
        (None, "abc"),
    ]
    scores = collect_sorted(
        score_toxicity(documents(spark, unseen_rows + edge_case_rows), model),
        "doc_id",
        "score",
    )
    assert len(scores) == len(unseen_rows + edge_case_rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [
        5,
        10,
        10,
        *range(1_000, 1_200, 5),
    ]


def test_learns_stem_from_variants_in_two_examples_but_not_one(spark):
    def make_toxic_text(stem: str, seed: int) -> str:
        return " ".join(stem + suffix for suffix in prose(seed, 12).split())

    toxic_rows = [
        (1_000, make_toxic_text("blarg", 1)),
        (1_001, make_toxic_text("blarg", 2)),
        (1_002, make_toxic_text("snorf", 3)),
    ]
    docs_df = documents(
        spark, [(doc_id, make_message(doc_id)) for doc_id in range(600)] + toxic_rows
    )
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, 1) for doc_id in [*range(0, 300, 5), *dict(toxic_rows)]],
    )
    unseen_df = documents(spark, [(1, "abc blargish"), (2, "abc snorfish"), (3, "abc")])
    scores_df = score_toxicity(
        unseen_df, fit_toxicity_model(docs_df, labels_df, prior=0.2)
    )
    assert collect_sorted(scores_df.filter("score >= 0.5"), "doc_id") == [(1,)]


def train_with_toxic_texts(spark, toxic_texts: list[str]) -> ToxicityModel:
    toxic_texts_by_id = dict(enumerate(toxic_texts, 10_000))
    docs_df = documents(
        spark,
        [(doc_id, make_message(doc_id)) for doc_id in range(600)]
        + list(toxic_texts_by_id.items()),
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)] + [
        (doc_id, 1) for doc_id in toxic_texts_by_id
    ]
    return fit_toxicity_model(docs_df, make_df(spark, LABEL_SCHEMA, labels))


def assert_detects_unseen_insults(spark, model: ToxicityModel) -> None:
    scores_df = score_toxicity(
        documents(
            spark, [(doc_id, make_message(doc_id)) for doc_id in range(1_000, 1_200)]
        ),
        model,
    )
    assert collect_sorted(scores_df.filter("score >= 0.5"), "doc_id") == [
        (doc_id,) for doc_id in range(1_000, 1_200, 5)
    ]


def test_training_deduplicates_toxic_texts(spark):
    model = train_with_toxic_texts(spark, [LONG_TOXIC_TEXT] * 1_000)
    assert_detects_unseen_insults(spark, model)
    assert model == train_with_toxic_texts(spark, [LONG_TOXIC_TEXT])


def test_feature_selection_retains_insults_among_many_more_significant_terms(spark):
    model = train_with_toxic_texts(
        spark, [f"{LONG_TOXIC_TEXT} {i}" for i in range(200)]
    )
    assert len(model.terms) > 2_000
    assert {
        " zorg",
        " quux",
        *[f" {word} " for word in LONG_TOXIC_TEXT.split()],
    } <= set(model.terms)
    assert_detects_unseen_insults(spark, model)


def test_max_examples_does_not_limit_unlabelled_data(spark):
    docs_df = documents(
        spark, [(doc_id, make_message(doc_id)) for doc_id in range(600)]
    )
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(0, 300, 5)]
    )
    model = fit_toxicity_model(docs_df, labels_df, prior=0.2, max_examples=60)
    assert model == fit_toxicity_model(docs_df, labels_df, prior=0.2, max_examples=600)
    assert_detects_unseen_insults(spark, model)


def test_distributed_mean_score_and_gradient_match_local(spark, monkeypatch):
    docs_df = documents(spark, list(enumerate(["zorg", "Zorg!", "zorg quux", "abc"])))
    terms = [" zorg ", " quux "]
    parameters = np.array([2.0, 0.5, -1.0])
    features = np.array([[1, 0, 1], [1, 0, 1], [1, 1, 1], [0, 0, 1]])
    scores = 1 / (1 + np.exp(-features @ parameters))
    expected = np.append(scores * (1 - scores) @ features / 4, scores.mean())
    assert np.allclose(toxicity._mean_score(docs_df, terms)(parameters), expected)
    monkeypatch.setattr(toxicity, "_LOCAL_ENTRIES", 0)
    assert np.allclose(toxicity._mean_score(docs_df, terms)(parameters), expected)


def test_toxic_examples_without_tokens_yield_no_terms(spark):
    docs_df = documents(spark, [(1, None), (2, "?!"), (3, ""), (4, "")])
    model = fit_toxicity_model(
        docs_df, make_df(spark, LABEL_SCHEMA, [(1, 1), (2, 0), (3, 0)])
    )
    assert model.terms == ()
    assert score_toxicity(docs_df, model).filter("score >= 0.5").isEmpty()


def test_negative_class_risk_stays_non_negative_when_overfitting_positives():
    is_toxic = np.arange(220) < 20
    unique_term_ids = pa.array(
        [[example] for example in range(220)], pa.list_(pa.int32())
    )
    weights, bias = fit_non_negative_pu(unique_term_ids, is_toxic, 220, prior=0.3)
    scores = 1 / (1 + np.exp(-weights - bias))
    # Without the non-negative correction, this risk estimate would approach -0.3.
    assert scores[~is_toxic].mean() - 0.3 * scores[is_toxic].mean() > -0.02


def test_predicts_non_toxic_when_trained_without_toxic_examples(spark):
    docs_df = documents(spark, [(1, "zorg")])
    empty_df = documents(spark, [])
    model = fit_toxicity_model(empty_df, make_df(spark, LABEL_SCHEMA, []))
    assert model == fit_toxicity_model(docs_df, make_df(spark, LABEL_SCHEMA, [(1, 0)]))
    assert score_toxicity(docs_df, model).first().score < 0.01
    assert score_toxicity(empty_df, model).isEmpty()
