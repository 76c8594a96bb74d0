"""Test sliced timelines, as-of joins and interval merging against plain Python reference results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from firmtrace.operators import timeline
from firmtrace.operators.temporal import (
    AsOfStrategy,
    TimeSeries,
    asof_join,
    assign_spans,
)
from firmtrace.operators.timeline import (
    MAX,
    LAST_NON_NULL,
    SUM,
    Timeline,
    with_global_row_number,
)
from firmtrace.session import temporarily
from tests.support import at, make_df, sort_rows, physical_plan, collect_sorted


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_way(request):
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_slices")


def test_scans_match_python_reference_per_key(spark, either_way):
    rng = random.Random(5)
    keys = ["hot", "hot", "a", "", None]
    rows = [
        (rng.choice([*keys, f"k{step}"]), step, rng.choice([None, None, step % 7]))
        for step in range(200)
    ]
    df = make_df(spark, "key string, step int, value int", rng.sample(rows, len(rows)))
    value = col("value")
    scans = {
        "number": timeline.position(),
        "before": timeline.lag_scan(value),
        "after": timeline.lead_scan(value),
        "total": timeline.cumulative(SUM, value),
        "peak_ahead": timeline.later(MAX, value),
        "last_known": timeline.earlier(LAST_NON_NULL, value),
        "next_known": timeline.later(LAST_NON_NULL, value),
    }

    def build_expected_row(key, step):
        prefix = [v for k, s, v in rows if k == key and s <= step]
        suffix = [v for k, s, v in rows if k == key and s > step]
        running, preceding, following = (
            [v for v in frame if v is not None]
            for frame in (prefix, prefix[:-1], suffix)
        )
        lag_lead = ([None, *prefix][-2], [*suffix, None][0])
        nearest = ([None, *preceding][-1], [*following, None][0])
        return (
            step,
            len(prefix),
            *lag_lead,
            sum(running) if running else None,
            max(following, default=None),
            *nearest,
        )

    scanned_df = Timeline(df, "key", ["step"]).scan(df, **scans)
    assert collect_sorted(scanned_df, "step", *scans) == [
        build_expected_row(key, step) for key, step, _ in rows
    ]


def test_only_hot_key_is_sliced_even_with_tied_timestamps(spark):
    df = spark.range(60_000).select(
        when(col("id") % 3 == 0, "hot")
        .otherwise(col("id").cast("string"))
        .alias("key"),
        lit(at()).alias("time"),
        "id",
    )
    with temporarily(spark, {timeline.SLICE_ROWS_SETTING: "2000"}):
        scanned_df = Timeline(df, "key", ["time", "id"]).scan(
            df, number=timeline.position()
        )
    slice_sizes_df = (
        scanned_df.filter("_slice IS NOT NULL").groupBy("key", "_slice").count()
    )
    assert {key for key, _, _ in collect_sorted(slice_sizes_df)} == {"hot"}
    assert max(size for _, _, size in collect_sorted(slice_sizes_df)) < 4000
    assert scanned_df.filter("key = 'hot' AND number <> id / 3 + 1").isEmpty()


def test_chained_scans_share_one_shuffle(spark, either_way):
    df = spark.range(100).select((col("id") % 2).alias("key"), "id")
    tl = Timeline(df, "key", ["id"])
    chained_df = tl.scan(
        tl.scan(df, before=timeline.lag_scan("id")),
        total=timeline.cumulative(SUM, col("before")),
    )
    assert physical_plan(chained_df).count("Exchange hashpartitioning") == 1


def test_global_row_numbers_have_no_gaps(spark, either_way):
    df = make_df(
        spark, "name string", [(f"{number:03d}",) for number in reversed(range(90))]
    )
    assert collect_sorted(with_global_row_number(df, 90, ["name"], "id", after=10)) == [
        (f"{n:03d}", n + 11) for n in range(90)
    ]


@pytest.mark.parametrize("match", AsOfStrategy)
def test_asof_join_matches_brute_force_search(spark, either_way, match):
    rng = random.Random(7)

    def generate_series(count):
        return [
            (rng.choice("aaabc"), rng.choice([None, *map(at, range(12))]), row_id)
            for row_id in range(count)
        ]

    probes = [*generate_series(80), ("lonely", at(), 99)]
    events = generate_series(40)

    def find_nearest_event_id(key, ts):
        candidates = sorted(
            (t, row_id) for k, t, row_id in events if k == key and t and ts
        )
        if match is AsOfStrategy.AT_OR_AFTER:
            return next((row_id for t, row_id in candidates if t >= ts), None)
        return next(
            (
                n
                for t, n in reversed(candidates)
                if t < ts or (t == ts and match is AsOfStrategy.AT_OR_BEFORE)
            ),
            None,
        )

    schema = "key string, time timestamp, id int"
    join_inputs = [
        TimeSeries(make_df(spark, schema, rows), "key", "time", "id")
        for rows in (probes, events)
    ]
    joined_df = asof_join(*join_inputs, match, "event")
    assert collect_sorted(
        joined_df.select("id", col("event.id").alias("found"))
    ) == sort_rows(
        (row_id, find_nearest_event_id(key, ts)) for key, ts, row_id in probes
    )


def test_spans_merge_nested_adjacent_and_open_ended_intervals(spark, either_way):
    intervals = [(0, 9), (1, 2), (5, 6), (10, 11), (13, None), (20, 21)]
    df = make_df(
        spark,
        "key int, start timestamp, end timestamp",
        [(1, at(a), b and at(b)) for a, b in intervals],
    )
    spans_df = assign_spans(
        Timeline(df, "key", ["start"]), df, "start", "end", gap=timedelta(hours=1)
    )
    assert [
        row[1:] for row in collect_sorted(spans_df, "start", "span_no", "gap_us")
    ] == [
        *[(1, None)] * 4,
        (2, 7_200_000_000),
        (2, None),
    ]
