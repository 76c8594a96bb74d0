import random
from unittest.mock import patch

import pytest

from firmtrace.llm import shuffles
from firmtrace.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import documents, brute_force_overlaps, prose
from tests.support import make_df, collect_sorted

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(("gram", "broadcast_limit"), [(5, 1_000), (2, 0)])
def test_overlaps_match_brute_force_with_frequent_hash_ties(
    spark, gram, broadcast_limit
):
    rng = random.Random(gram)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "ü"]) + rng.choice([" ", "-", ".\n"])
            for _ in range(num_words)
        )

    items = list(
        enumerate(make_text(num_words) for num_words in (0, 7, 9, 10, 11, 14, 25))
    )
    texts = dict(enumerate(make_text(rng.randint(0, 80)) for _ in range(150)))
    with patch.object(shuffles, "MAX_BROADCAST_KEYS", broadcast_limit):
        result_df = find_contamination(
            documents(spark, list(texts.items())),
            make_df(spark, ITEM_SCHEMA, items),
            gram=gram,
        )
    assert collect_sorted(result_df.drop("spans")) == brute_force_overlaps(texts, items)


def test_handles_edge_case_rows(spark):
    passage = prose(1, 12)
    items_df = make_df(
        spark,
        ITEM_SCHEMA,
        [(7, passage), (7, passage), (8, None), (9, "..."), (None, "Lone")],
    )
    nine_words = passage.rsplit(" ", 3)[0]
    long_text = f"{prose(2, 200_000, 'abc')} {passage}"
    rows = [
        (1, None),
        (2, ""),
        (3, f"x {passage} y lone"),
        (4, long_text),
        (4, long_text),
        (None, "lone"),
        (None, nine_words),
    ]
    docs_df = documents(spark, rows)
    assert collect_sorted(
        find_contamination(docs_df, items_df),
        "doc_id",
        "n_hit",
        "spans.start",
        "spans.end",
        "item_ids",
    ) == [
        (None, 0, [], [], []),
        (None, 1, [0], [1], []),
        (1, 0, [], [], []),
        (2, 0, [], [], []),
        (3, 13, [1, 14], [13, 15], [7]),
        (4, 12, [200_000], [200_012], [7]),
    ]
    assert collect_sorted(drop_contaminated(docs_df, items_df), "doc_id", "text") == [
        (None, nine_words),
        (1, None),
        (2, ""),
    ]


def test_handles_empty_inputs(spark):
    empty_items_df = make_df(spark, ITEM_SCHEMA, [])
    assert collect_sorted(
        find_contamination(documents(spark, [(1, "a b")]), empty_items_df)
    ) == [(1, 2, 0, [], [])]
    assert find_contamination(
        documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a")])
    ).isEmpty()
