"""Validate sketches against exact counts, and models against held-out data and simple baselines."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from firmtrace.models import bankruptcy, forecast, industry, outliers
from firmtrace.queries import feed, learning
from firmtrace.queries.history_sql import versions_as_of_sql
from firmtrace.sources.tables import read_table
from tests.support import at, connect_duckdb, make_df, sample_dir, collect_sorted


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.1")


def deliveries_by_day(spark, data_dir):
    daily_rows = defaultdict(list)
    for row in read_table(spark, data_dir, "change_feed").toArrow().to_pylist():
        daily_rows[row["source"], row["received_at"].date()].append(row)
    return daily_rows


def test_approx_distinct_entities_per_day_week_and_all_time(spark, data_dir):
    daily_rows = deliveries_by_day(spark, data_dir)
    entities = {
        group: {row["entity_id"] for row in rows} for group, rows in daily_rows.items()
    }
    result = collect_sorted(feed.approx_changed_entities(spark, data_dir))
    assert {(source, day): deliveries for source, day, deliveries, *_ in result} == {
        g: len(r) for g, r in daily_rows.items()
    }
    for source, day, _, *estimates in result:
        for estimate, window_days in zip(estimates, (1, 7, 9999)):
            key_sets = [
                keys
                for (s, d), keys in entities.items()
                if s == source and 0 <= (day - d).days < window_days
            ]
            distinct_keys = set().union(*key_sets)
            assert estimate == pytest.approx(len(distinct_keys), rel=0.03)


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    daily_rows = deliveries_by_day(spark, data_dir)
    result = collect_sorted(feed.approx_feed_delay(spark, data_dir))
    assert {row[:2] for row in result} == {
        group
        for group, rows in daily_rows.items()
        if any(row["changed_at"] for row in rows)
    }
    for source, day, count, *percentiles, max_delay in result:
        timestamped_rows = [row for row in daily_rows[source, day] if row["changed_at"]]
        delays = sorted(
            (row["received_at"] - row["changed_at"]) // timedelta(microseconds=1)
            for row in timestamped_rows
        )
        assert (count, max_delay) == (len(delays), delays[-1])
        for value, quantile in zip(percentiles, (0.5, 0.9, 0.99)):
            tolerance = 0.001 * count + 1
            assert value in delays
            assert (
                bisect_left(delays, value) + 1 - tolerance
                <= quantile * count
                <= bisect_right(delays, value) + tolerance
            )


def test_finds_all_heavy_hitters_and_excludes_infrequent_entities(spark, data_dir):
    counts = Counter(
        collect_sorted(
            read_table(spark, data_dir, "change_feed"), "source", "entity_id"
        )
    )
    totals = Counter(source for source, _ in counts.elements())
    heavy_hitters = {
        (source, key): rest
        for source, key, *rest in collect_sorted(
            feed.approx_busiest_entities(spark, data_dir)
        )
    }
    assert heavy_hitters.keys() >= {
        group for group, count in counts.items() if count >= 0.002 * totals[group[0]]
    }
    for group, (estimate, total) in heavy_hitters.items():
        assert total == totals[group[0]] and counts[group] >= 0.001 * total
        assert abs(estimate - counts[group]) <= 0.0005 * total


def exact_cohort(data_dir, year):
    """Return each entity solvent on 1 July, with its division and whether it went bankrupt within a year."""
    cutoff = f"TIMESTAMPTZ '{year}-07-01 00:00:00+00'"
    sql = f"""
        SELECT entity_id, coalesce(industry_code[:2], ''), entity_id IN (
            SELECT entity_id FROM entity_history
            WHERE bankrupt AND valid_from > {cutoff} AND valid_from <= {cutoff} + INTERVAL 1 YEAR)
        FROM ({versions_as_of_sql(cutoff)}) WHERE bankrupt IS NOT true ORDER BY entity_id"""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def area_under_roc(scores_and_labels):
    negatives = sorted(score for score, label in scores_and_labels if not label)
    doubled_ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score, label in scores_and_labels
        if label
    ]
    return sum(doubled_ranks) / (2 * len(doubled_ranks) * len(negatives))


def test_risk_model_outperforms_prior_year_division_rates(spark):
    data_dir = sample_dir("sf0.1")
    backtest = bankruptcy.back_test(
        read_table(spark, data_dir, "entity_history"), learning.RISK_CUTOFF
    )
    division_sizes = Counter(
        division for _, division, _ in exact_cohort(data_dir, 2024)
    )
    bankruptcies = Counter(
        division
        for _, division, went_bankrupt in exact_cohort(data_dir, 2024)
        if went_bankrupt
    )
    rates = {
        division: bankruptcies[division] / size
        for division, size in division_sizes.items()
    }
    baseline = [
        (rates.get(division, 0), went_bankrupt)
        for _, division, went_bankrupt in exact_cohort(data_dir, 2025)
    ]
    assert backtest.auc == pytest.approx(
        area_under_roc(collect_sorted(backtest.scores, "risk", "went_bankrupt"))
    )
    assert backtest.auc > area_under_roc(baseline) + 0.03


def test_risk_model_has_no_leakage_from_after_cutoff(spark, data_dir):
    history_df = read_table(spark, data_dir, "entity_history")
    cutoff = learning.RISK_CUTOFF
    as_of_df = history_df.filter(col("valid_from") <= cutoff).withColumns(
        {
            "valid_to": when(col("valid_to") <= cutoff, col("valid_to")),
            "is_current": ~col("is_current"),
        }
    )
    scores = collect_sorted(bankruptcy.back_test(history_df, cutoff).scores)
    as_of_scores = collect_sorted(
        bankruptcy.back_test(as_of_df.repartition(3), cutoff).scores
    )
    assert [row[:2] for row in scores] == [
        (key, went_bankrupt) for key, _, went_bankrupt in exact_cohort(data_dir, 2025)
    ]
    assert {key: risk for key, _, risk in as_of_scores} == pytest.approx(
        {key: risk for key, _, risk in scores}, rel=1e-9
    )
    assert all(0 < risk < 1 for _, _, risk in scores)


def test_division_classifier_outperforms_majority_class_baseline(spark):
    predictions = industry.predict_divisions(
        read_table(spark, sample_dir("sf0.01"), "entity_staging")
    )
    rows = collect_sorted(predictions.rows, "split", "division", "predicted")
    ((majority_class, _),) = Counter(
        division for split, division, _ in rows if split == "train"
    ).most_common(1)
    test_rows = [
        (division, predicted) for split, division, predicted in rows if split == "test"
    ]
    assert predictions.accuracy == pytest.approx(
        sum(a == b for a, b in test_rows) / len(test_rows)
    )
    assert (
        predictions.accuracy
        > sum(division == majority_class for division, _ in test_rows) / len(test_rows)
        + 0.25
    )


def test_division_classifier_ignores_case_and_does_not_train_on_held_out_rows(spark):
    def make_entity(key, name, code):
        return {
            "entity_id": key,
            "name": name,
            "industry_code": code,
            "is_deleted": False,
        }

    rows = [make_entity(f"{i}5", "Nord Bygg", "41.2") for i in range(6)]
    rows += [make_entity(f"{i}6", "Nord Fisk", "03.1") for i in range(7)]
    rows += [
        make_entity("10", "bygg", "99"),
        make_entity("12", "BYGG", ""),
        make_entity("13", "?!", None),
        make_entity("14", "", "41"),
    ]
    predictions_df = industry.predict_divisions(
        make_df(spark, "entity_staging", rows)
    ).rows
    assert collect_sorted(predictions_df.filter("split <> 'train'")) == [
        ("10", "test", "99", "41"),
        ("12", "unlabelled", None, "41"),
        ("13", "unlabelled", None, "03"),
    ]


def test_single_training_division_is_predicted_for_all_rows(spark):
    rows = [{"entity_id": "5", "industry_code": "41.2"}, {"entity_id": "6"}]
    staging_df = make_df(
        spark,
        "entity_staging",
        [row | {"name": "Nord", "is_deleted": False} for row in rows],
    )
    assert collect_sorted(industry.predict_divisions(staging_df).rows, "predicted") == [
        ("41",),
        ("41",),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, scale):
    sql = "SELECT source, date_trunc('hour', received_at), count(DISTINCT entity_id) FROM change_feed GROUP BY ALL"
    counts = Counter(
        {
            (source, hour): count
            for source, hour, count in connect_duckdb(sample_dir(scale))
            .sql(sql)
            .fetchall()
        }
    )
    rows = collect_sorted(learning.change_volume_forecast(spark, sample_dir(scale)))
    assert len(rows) == 168 * len({source for source, _ in counts})
    assert all(actual == counts[source, hour] for source, hour, actual, _ in rows)
    naive_error = sum(
        abs(actual - counts[source, hour - timedelta(weeks=1)])
        for source, hour, actual, _ in rows
    )
    assert (
        sum(abs(actual - predicted) for _, _, actual, predicted in rows)
        < 0.9 * naive_error
    )


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    past_rows = [
        (1, "weekly", f"k{n}", None, at(5, weeks=-weeks))
        for weeks in range(1, 5)
        for n in range(9)
    ]
    past_rows += [
        (1, "ancient", "k", None, at(weeks=-300)),
        (1, "new", "k", None, at(microseconds=-1)),
    ]
    future_rows = [(1, source, "k", None, at(30)) for source in ("weekly", "unborn")]
    past_only_df = forecast.weekly_forecast(
        make_df(spark, "change_feed", past_rows), at()
    )
    with_future_df = forecast.weekly_forecast(
        make_df(spark, "change_feed", past_rows + future_rows), at()
    )
    assert collect_sorted(
        past_only_df, "source", "hour_start", "forecast"
    ) == collect_sorted(with_future_df, "source", "hour_start", "forecast")
    hour_counts_df = with_future_df.groupBy("source").agg(F.count("forecast"))
    assert collect_sorted(hour_counts_df) == [
        ("ancient", 168),
        ("new", 168),
        ("weekly", 168),
    ]
    assert collect_sorted(
        with_future_df.filter("source = 'weekly' AND forecast > 0"),
        "hour_start",
        "forecast",
    ) == [(at(5), 9.0)]


def test_injected_outliers_rank_first(spark):
    rng = random.Random(1)
    names_by_entity = {
        f"plain{i}": ["A"] * rng.randint(1, 3) + ["B"] * rng.randint(0, 1)
        for i in range(200)
    }
    names_by_entity["renamer"] = list("ABCDEFGHIJKL")
    versions = [
        {
            "version_id": hour,
            "entity_id": key,
            "name": name,
            "valid_from": at(hour),
            "valid_to": at(hour + 1),
        }
        for key, name_history in names_by_entity.items()
        for hour, name in enumerate(name_history)
    ]
    events = [
        (change_id, "main", key)
        for key in names_by_entity
        for change_id in range(rng.randint(2, 6))
    ]
    events += [(change_id, "main", "flooder") for change_id in range(900)]
    duplicated_feed_df = make_df(spark, "change_feed", events * 2)
    counts_df = outliers.activity_counts(
        make_df(spark, "entity_history", versions), duplicated_feed_df
    )
    ranked = collect_sorted(
        outliers.rank_outliers(counts_df),
        "rank",
        "entity_id",
        "main_factor",
        "renamings",
        "notices",
    )
    assert [rank for rank, *_ in ranked] == list(range(1, 203))
    assert ranked[0] == (1, "flooder", "notices", 0, 900)
    assert ranked[1][:4] == (2, "renamer", "renamings", 11)
