import random
from unittest.mock import patch

import numpy as np
import pytest

from firmtrace.llm.count_tree import CountTree, count_vector, meets_jaccard_threshold
from firmtrace.llm.jaccard_join import JaccardJoin
from tests.llm.support import (
    brute_force_clusters,
    documents,
    brute_force_similar_pairs,
    prose,
)
from tests.support import collect_sorted


def edited(
    text: str, rng: random.Random, num_edits: int, replacement_vocab_size: int
) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(replacement_vocab_size)}"
    return " ".join(words)


def descendants(most_edits: int) -> dict[int, str]:
    """Generate a few base texts and hundreds of near-duplicates, each a lightly edited copy of an earlier text."""
    rng = random.Random(3)
    texts = [prose(seed, rng.randint(3, 60)) for seed in range(12)]
    while len(texts) < 300:
        texts.append(edited(rng.choice(texts), rng, rng.randint(0, most_edits), 30))
    return dict(enumerate(texts))


def test_count_tree_returns_exactly_the_pairs_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(0)
    token_sets = [
        rng.choice(40, rng.integers(1, 30), replace=False) for _ in range(300)
    ]
    counts = np.array([count_vector(tokens, 8) for tokens in token_sets])
    sizes = np.array(list(map(len, token_sets)))
    bounds = np.minimum(counts[:, None], counts).sum(axis=2)
    expected = np.argwhere(meets_jaccard_threshold(bounds, sizes[:, None], sizes, 75))
    candidates = CountTree(counts, sizes).search(counts, sizes, 75)
    assert sorted(candidates[:, :2].tolist()) == expected.tolist()
    assert all(
        bound >= len(np.intersect1d(token_sets[probe], token_sets[point]))
        for probe, point, bound in candidates
    )


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(shingle_words=1, percent=70, groups=4, tile_size=8)],
)
def test_clusters_match_brute_force_near_threshold(spark, join):
    texts = descendants(most_edits=9 // join.shingle_words + 1)
    expected = brute_force_clusters(texts, join.shingle_words, join.percent)
    assert 30 < len({row[2] for row in expected}) < 250
    assert (
        collect_sorted(join.classes(documents(spark, list(texts.items())))) == expected
    )


def test_finds_all_similar_pairs_of_distinct_texts_across_tiles(spark):
    texts = descendants(most_edits=4)
    canonical_ids = set(
        {text: doc_id for doc_id, text in reversed(texts.items())}.values()
    )
    expected = [
        (left_id, right_id, jaccard)
        for left_id, right_id, jaccard in brute_force_similar_pairs(
            texts, width=2, percent=60
        )
        if left_id in canonical_ids
        and (right_id in canonical_ids or texts[left_id] == texts[right_id])
    ]
    join = JaccardJoin(shingle_words=2, percent=60, groups=16, tile_size=6)
    assert collect_sorted(join.links(documents(spark, list(texts.items())))) == expected


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 150_000)
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: " \n",
        5: "Two words",
        6: "two\tWORDS ",
        7: "É",
        8: "é",
    }
    texts |= {
        10: "a b c d e f g",
        9: "a b c d e f g h",
        11: long_text,
        12: f"{long_text} end",
        13: long_text[:600_000],
    }
    rows = [*texts.items(), (5, "Two words"), (None, "two words")]
    assert collect_sorted(
        JaccardJoin().classes(documents(spark, rows))
    ) == brute_force_clusters(texts)


def test_large_groups_of_similar_texts_need_few_comparisons_per_document(spark):
    rng = random.Random(5)
    original = prose(2, 200)
    template = prose(3, 84)
    near_duplicates = [edited(original, rng, 1, 10**9) for _ in range(1_500)]
    templated_texts = [f"{template} {prose(100 + seed, 20)}" for seed in range(1_500)]
    pair_counts = []
    original_verified = JaccardJoin._verified

    def count_and_verify(join, pairs_df, points_df):
        pair_counts.append(pairs_df.count())
        return original_verified(join, pairs_df, points_df)

    with patch.object(JaccardJoin, "_verified", count_and_verify):
        deduped_df = JaccardJoin().drop_near_copies(
            documents(spark, list(enumerate(near_duplicates + templated_texts)))
        )
    assert collect_sorted(deduped_df, "doc_id") == [
        (0,),
        *[(doc_id,) for doc_id in range(1_500, 3_000)],
    ]
    assert sum(pair_counts) <= 3 * len(near_duplicates)


def test_empty_input_has_no_clusters(spark):
    assert JaccardJoin().classes(documents(spark, [])).isEmpty()
