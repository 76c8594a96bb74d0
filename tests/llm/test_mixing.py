import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from firmtrace.llm.mixing import MixtureSpec
from tests.llm.support import documents
from tests.support import collect_sorted


def get_targets_by_source(plan_df) -> dict:
    return dict(collect_sorted(plan_df.select("source", "target").distinct()))


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 1_000, "é": 400, None: 2_000}
    rows = [
        (doc_id, "w " * size, None, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan_df = MixtureSpec((3, 1, 2), volume=1.0, max_epochs=2).plan(
        documents(spark, rows)
    )
    # "é" exceeds its cap only after receiving its share of the excess from "B".
    assert get_targets_by_source(plan_df) == pytest.approx(
        {"B": 20, "é": 800, "a": 647.5, None: 1_942.5}
    )


def test_sampling_meets_targets_is_deterministic_per_seed_and_matches_plan(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * rng.randint(1, 200), None, "hot" if doc_id % 40 else "small")
        for doc_id in range(3_000)
    ]
    docs_df = documents(spark, [*rows, (-1, "w " * 150_000, None, "hot")])
    mix = MixtureSpec({"hot": 50, "small": 1}, volume=1.3, max_epochs=2)
    plan_df = mix.plan(docs_df)
    for target, sampled_size in collect_sorted(
        plan_df.groupBy("target").agg(F.sum("taken"))
    ):
        assert sampled_size == pytest.approx(target, rel=0.002)

    repeats = collect_sorted(plan_df, "doc_id", "repeats")
    assert {count for _, count in repeats} == {1, 2}
    assert (
        collect_sorted(
            mix.apply(docs_df.repartition(5)).groupBy("doc_id").agg(F.max("epoch"))
        )
        == repeats
    )
    assert (
        collect_sorted(replace(mix, seed=1).plan(docs_df), "doc_id", "repeats")
        != repeats
    )


def test_handles_edge_case_rows_and_unreachable_target_volume(spark):
    rows = [
        (1, None, None, "mute"),
        (2, "a b", None, "x"),
        (2, "a b", None, "x"),
        (None, "c", None, "x"),
        (3, "d"),
    ]
    mix = MixtureSpec({"mute": 1, "x": 1}, volume=10, max_epochs=2)
    assert collect_sorted(
        mix.plan(documents(spark, rows)),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    ) == [
        (None, 1, 5, 10.0, 2),
        (1, 0, 0, 0.0, 0),
        (2, 2, 5, 10.0, 4),
        (2, 2, 5, 10.0, 4),
        (3, 1, 1, 0.0, 0),
    ]
    assert mix.plan(documents(spark, [])).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureSpec((1, -1))
