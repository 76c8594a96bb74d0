import pytest
from pyspark.sql.functions import length

from firmtrace.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tests.llm.support import brute_force_exact_duplicates, documents
from tests.support import collect_sorted

LONG_TEXT = "long text " * 200_000
TEXTS = {
    9: "a b",
    3: "a\t\n b",
    5: "a b ",
    6: "a\xa0b",
    7: "A b",
    8: "c d",
    4: "c\x0bd",
    1: None,
    2: "",
    10: " ",
}
TEXTS |= {
    11: LONG_TEXT + "x",
    12: LONG_TEXT + "y",
    13: LONG_TEXT + " x",
} | dict.fromkeys(range(100, 400), "hot")


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, lambda text: length(text) % 2], ids=["md5", "colliding"]
)
def test_groups_by_content_despite_hash_collisions(spark, content_hash):
    assert collect_sorted(
        find_exact_duplicates(documents(spark, list(TEXTS.items())), content_hash)
    ) == brute_force_exact_duplicates(TEXTS)


def test_handles_duplicate_and_null_ids(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (3, "c"), (None, "a")]
    )
    assert collect_sorted(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size"
    ) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]
    assert collect_sorted(drop_exact_duplicates(docs_df), "doc_id", "text") == [
        (None, "a"),
        (1, "a"),
        (3, "b"),
        (3, "c"),
    ]


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
