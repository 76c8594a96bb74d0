import random
from base64 import b64encode

import numpy as np

from firmtrace.llm.language_id import (
    TrigramEncoder,
    drop_unidentified,
    identify_languages,
    fit_language_profiles,
    weighted_trigrams,
)
from tests.llm.support import documents, prose, read_sample_rows
from tests.support import collect_sorted

# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"xa": "aeklmn", "xb": "aorstü"}
TRAINING_ROWS = [
    (seed, prose(seed, 60, ALPHABETS[lang]), lang)
    for seed, lang in enumerate([*ALPHABETS] * 10)
]


def test_binding_encodes_letter_order_and_bundling_preserves_component_similarity():
    vectors = TrigramEncoder(4_096, seed=0).bundle(
        [weighted_trigrams(text) for text in ("abc", "cba", "ABC, 12 xyz")]
    )
    base_vec, reversed_vec, extended_vec = vectors / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    assert abs(base_vec @ reversed_vec) < 0.06
    assert abs(base_vec @ extended_vec - np.sqrt(3 / 7)) < 0.06


def test_predicts_from_full_text_and_handles_edge_case_rows(spark):
    profiles = fit_language_profiles(
        documents(
            spark,
            [*TRAINING_ROWS, (50, None, "xc"), (51, "12", "xd"), (52, "abc", None)],
        )
    )
    assert profiles.languages == ("xa", "xb")

    mixed_text = (
        f"{prose(1, 200, ALPHABETS['xa'])} {prose(2, 250_000, ALPHABETS['xb'])}"
    )
    short_text = prose(3, 5, ALPHABETS["xa"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² ?"),
        (4, mixed_text),
        (5, short_text, "xb"),
        (5, short_text, "xb"),
        (None, short_text),
    ]
    result_df = identify_languages(documents(spark, rows), profiles).selectExpr(
        "doc_id", "lang_pred", "ceil(score)"
    )
    assert collect_sorted(result_df) == [
        (None, "xa", 1),
        *[(n, "und", 0) for n in (1, 2, 3)],
        (4, "xb", 1),
        *[(5, "xa", 1)] * 2,
    ]

    rows = [
        (1, None),
        (2, "?!"),
        (3, short_text),
        (4, prose(4, 80, "абвгдеж")),
        (5, "да"),
    ]
    assert collect_sorted(
        drop_unidentified(documents(spark, rows), profiles), "doc_id"
    ) == [(3,), (5,)]


def test_drops_gibberish_and_unseen_language_in_same_script_but_keeps_clean_texts(
    spark,
):
    sample = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_sample_rows("documents")
    ]
    clean_rows = [row for row in sample if row[2] != "es"]
    unseen_lang_rows = [
        (doc_id, text)
        for doc_id, text, lang in sample
        if lang == "es" and len(weighted_trigrams(text)[0]) >= 50
    ]
    # Synthetic gibberish. It has a language label, as it would in crawled data.
    gibberish = [prose(num_words, num_words) for num_words in (300, 1_000, 5_000)]
    gibberish.append(b64encode(random.Random(0).randbytes(9_000)).decode())
    docs_df = documents(
        spark, clean_rows + unseen_lang_rows + [(-1, text, "en") for text in gibberish]
    )

    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted(
            drop_unidentified(docs_df, fit_language_profiles(docs_df)), "doc_id"
        )
    }
    assert retained_ids >= {row[0] for row in clean_rows}
    assert -1 not in retained_ids
    # Some sample texts are partly written in a language seen in training.
    assert len(retained_ids & dict(unseen_lang_rows).keys()) <= 0.05 * len(
        unseen_lang_rows
    )


def test_ties_resolve_to_first_language(spark):
    docs_df = documents(spark, [(1, "same", "xb"), (2, "same", "xa")])
    assert (
        collect_sorted(
            identify_languages(docs_df, fit_language_profiles(docs_df)),
            "lang_pred",
            "score",
        )
        == [("xa", 1.0)] * 2
    )


def test_empty_training_set_identifies_no_language_and_drops_no_text(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, prose(1, 80))])
    profiles = fit_language_profiles(empty_df)
    assert collect_sorted(
        identify_languages(docs_df, profiles), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert drop_unidentified(docs_df, profiles).count() == 1
    assert identify_languages(empty_df, profiles).isEmpty()
