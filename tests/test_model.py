"""Tests for the outcome model on held-out years, and for its training, tuning and scoring jobs."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import date
from statistics import correlation, mean

import pytest

from tests.support import (
    index_by_key,
    date_from_offset,
    match,
    generate_matches,
    table,
    to_sorted_tuples,
)
from touchline.jobs import outcome as jobs
from touchline.model import evaluation, forecast, forest, tuning
from touchline.model.dataset import FEATURES, OUTCOMES
from touchline.model.examples import (
    MAX_ROWS_PER_TASK,
    PREDICTION_COLUMNS,
    training_tasks,
)
from touchline.model.forest import ForestSettings
from touchline.model.scoring import RESPONSE_COLUMNS
from touchline.plans.match.silver import current_matches
from touchline.plans.match.upsets import upset_analysis
from touchline.queries import outcomes as queries
from touchline.queries.inputs import create_run_with_model, load_silver_matches
from touchline.session import materialize, create_report_df
from touchline.sources.tables import read_table, read_table_stream
from touchline.streaming.requests import LIVE_INFERENCE_LOG, start_request_scoring


@pytest.fixture(scope="module")
def folder(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def trained(spark, folder):
    return create_run_with_model(spark, folder)[0]


@pytest.fixture(scope="module")
def labelled(trained):
    return jobs.build_training_set(trained)


@pytest.fixture(scope="module")
def predictions(trained, labelled):
    return materialize(
        evaluation.predict_test_set(jobs.get_model_registry(trained).load(1), labelled)
    )


def assert_valid_prediction(row) -> None:
    probabilities = [row[f"p_{label}"] for label in OUTCOMES]
    assert min(probabilities) >= 0 and sum(probabilities) == pytest.approx(1)
    assert row.predicted == list(OUTCOMES)[probabilities.index(max(probabilities))]


def test_model_beats_class_prior_baseline_on_held_out_years(labelled, predictions):
    class_counts = Counter(
        row.target_label for row in labelled.filter("split = 'train'").collect()
    )
    rows = predictions.collect()
    assert len(rows) == labelled.filter("year(match_date) >= 2014").count()
    for row in rows:
        assert_valid_prediction(row)
    majority_class = class_counts.most_common(1)[0][0]
    assert mean(r.predicted == r.actual for r in rows) > mean(
        r.actual == majority_class for r in rows
    )
    log_loss = -mean(math.log(row[f"p_{row.actual}"]) for row in rows)
    assert log_loss < -mean(
        math.log(class_counts[row.actual] / class_counts.total()) for row in rows
    )


def test_reloaded_model_matches_model_refitted_without_test_rows(labelled, predictions):
    refitted_model = forest.train(labelled.filter("split = 'train'").repartition(7))
    assert to_sorted_tuples(
        evaluation.predict_test_set(refitted_model, labelled)
    ) == to_sorted_tuples(predictions)


def test_model_version_records_training_metadata_and_metrics(trained, predictions):
    details = jobs.get_model_registry(trained).versions.get(1).details
    assert tuple(details["input_schema"]) == FEATURES
    assert (details["settings"]["trees"], details["settings"]["max_depth"]) == (200, 5)
    assert sum(details["importances"].values()) == pytest.approx(1)
    confusion_counts = Counter(to_sorted_tuples(predictions, "actual", "predicted"))
    assert details["confusion"] == {
        a: {p: confusion_counts[a, p] for p in OUTCOMES} for a in OUTCOMES
    }
    correct_count = sum(confusion_counts[label, label] for label in OUTCOMES)
    assert (
        details["metrics"]["accuracy"] == correct_count / details["split_sizes"]["test"]
    )


def test_underdog_win_probability_is_lower_for_large_gaps(spark, folder, predictions):
    upsets_df = upset_analysis(load_silver_matches(spark, folder))
    buckets = index_by_key(
        evaluation.underdog_calibration(predictions, upsets_df), "gap_bucket"
    )
    assert sum(bucket.match_count for bucket in buckets.values()) == predictions.count()
    assert buckets["30%+"].predicted_rate < buckets["0-5%"].predicted_rate
    assert buckets["30%+"].observed_rate < buckets["0-5%"].observed_rate


def expected_statuses(payload: str | None) -> list[tuple[int, str]]:
    try:
        records = json.loads(payload)["dataframe_records"]
    except (TypeError, ValueError, KeyError):
        return [(0, "malformed")]
    valid_flags = [
        all(type(record.get(f)) in (int, float) for f in FEATURES) for record in records
    ]
    return [
        (n, "scored" if is_valid else "invalid")
        for n, is_valid in enumerate(valid_flags, start=1)
    ]


def test_requests_are_logged_once_with_same_batch_and_streaming_results(
    spark, folder, trained
):
    requests_df = read_table(spark, folder, "scoring_requests")
    jobs.score_requests(trained, requests_df.filter("request_id < 100"), 1)
    jobs.score_requests(trained, requests_df, 1)
    batch_log_df = trained.catalog.read(jobs.INFERENCE_LOG.name)
    assert to_sorted_tuples(batch_log_df, "request_id", "record_no", "status") == [
        (request_id, *status)
        for request_id, payload in dict(
            to_sorted_tuples(requests_df, "request_id", "payload")
        ).items()
        for status in expected_statuses(payload)
    ]
    for row in batch_log_df.collect():
        if row.status == "scored":
            assert_valid_prediction(row)
        else:
            assert all(row[column] is None for column in PREDICTION_COLUMNS)

    request_stream_df = read_table_stream(spark, folder, "scoring_requests")
    start_request_scoring(trained, request_stream_df, 1).awaitTermination()
    stream_log_df = trained.catalog.read(LIVE_INFERENCE_LOG.name)
    assert to_sorted_tuples(stream_log_df, *RESPONSE_COLUMNS) == to_sorted_tuples(
        batch_log_df, *RESPONSE_COLUMNS
    )


def test_training_requires_rows_but_allows_missing_classes(labelled):
    assert forest.train(labelled.filter("split = 'test'")) is None
    assert evaluation.predict_test_set(None, labelled).count() == 0
    home_wins_df = labelled.filter("target_label = 'home_win'")
    model = forest.train(home_wins_df, settings=ForestSettings(trees=3))
    assert set(to_sorted_tuples(model.predict(labelled), *PREDICTION_COLUMNS)) == {
        ("home_win", 1, 0, 0)
    }
    assert model.importances() == dict.fromkeys(FEATURES, 0)


def test_feature_importances_are_ranked(spark, test_data):
    ranking_df = queries.outcome_feature_importance(spark, str(test_data / "sf0.001"))
    ranks, importances, features = zip(
        *to_sorted_tuples(ranking_df, "rank", "importance", "feature")
    )
    assert ranks == tuple(range(1, 12)) and set(features) == set(FEATURES)
    assert list(importances) == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)


def test_classification_report_returns_zero_for_undefined_metrics(spark):
    label_pairs = [("home_win", "home_win")] * 3 + [
        ("home_win", "away_win"),
        ("draw", "home_win"),
    ]
    report_df = evaluation.classification_report(
        create_report_df(spark, label_pairs, "actual string, predicted string")
    )
    assert to_sorted_tuples(report_df) == [
        ("away_win", 0, 0, 0, 0, 0, 0, 0, 0.6, 0.25, 0.6),
        ("draw", 1, 1, 0, 0, 0, 0, 0, 0.6, 0.25, 0.6),
        ("home_win", 4, 3, 0, 1, 0.75, 0.75, 0.75, 0.6, 0.25, 0.6),
    ]


def test_thirty_distinct_hyperparameter_samples_span_search_space():
    candidates = tuning.sample_hyperparameters()
    assert len(set(candidates)) == 30
    assert all(params.trees % 50 == 0 for params in candidates)
    for name, bounds in {**tuning.SEARCH_RANGES, "trees": (100, 500)}.items():
        values = [getattr(params, name) for params in candidates]
        assert (min(values), max(values)) == bounds
    assert (
        abs(
            correlation(
                *zip(*((params.trees, params.max_depth) for params in candidates))
            )
        )
        < 0.3
    )


@pytest.mark.parametrize("rows", [0, 1, 10**5, 10**7, 10**10])
def test_rows_per_training_task_stay_within_limit(rows):
    assert rows / training_tasks(rows) <= MAX_ROWS_PER_TASK


def test_tuning_registers_best_model_as_next_version(trained, labelled):
    details = jobs.tune_model(trained, labelled, trials=3).details
    trials = {trial["number"]: trial for trial in details["trials"]}
    best_trial = trials[details["best_trial"]]
    assert best_trial["validation_macro_f1"] == max(
        t["validation_macro_f1"] for t in trials.values()
    )
    assert best_trial["fit_rows"] == labelled.filter("year(match_date) < 2010").count()
    validation_df = labelled.filter("year(match_date) BETWEEN 2010 AND 2013")
    assert best_trial["validation_rows"] == validation_df.count()
    assert details["metrics"]["macro_f1"] > 1 / 3

    versions = jobs.get_model_registry(trained).versions
    assert (
        versions.get(details["model_version"]).details["settings"]
        == best_trial["settings"]
    )
    assert versions.get(1).operation == "train"
    assert tuning.search(labelled.filter("year(match_date) < 2010")) == []


def test_fixture_features_match_training_features(spark):
    history = generate_matches(60)
    # Fixture features exclude same-day results, so compare with the first match of that day.
    played_match = match("A first", "T1", "T0", 5, 0, on=12)
    fixture_rows = [
        {
            "fixture_id": n,
            "fixture_date": date_from_offset(12),
            "home_team_name": home_team,
            "away_team_name": "T0 ",
        }
        for n, home_team in enumerate([" T1", "Unknown", None, "T0"])
    ]
    matches_df = materialize(
        current_matches(table(spark, "match_records", [*history, played_match]))
    )
    fixtures_df = table(spark, "fixtures", fixture_rows)
    features_by_fixture = index_by_key(
        forecast.build_fixture_features(fixtures_df, matches_df), "fixture_id"
    )
    expected = forecast.training_set(matches_df).filter("match_id = 'A first'").first()
    assert expected.prior_meetings > 0
    for feature in forecast.FORECAST_FEATURES:
        assert features_by_fixture[0][feature] == expected[feature]

    prior_matches = [row for row in history if row["match_date"] < date_from_offset(12)]
    t0_match_count = sum(
        "T0" in (row["home_team_name"], row["away_team_name"]) for row in prior_matches
    )
    edge_cases = [features_by_fixture[n] for n in (1, 2, 3)]
    counts = [
        (row.home_history, row.away_history, row.prior_meetings) for row in edge_cases
    ]
    assert counts == [
        (0, t0_match_count, 0),
        (0, t0_match_count, 0),
        (t0_match_count, t0_match_count, 0),
    ]


def test_forecast_model_beats_majority_class_baseline_on_held_out_years(spark, folder):
    report = queries.forecast_model_report(spark, folder).collect()
    supports = [row.support for row in report]
    assert report[0].accuracy > max(supports) / sum(supports)


def test_class_weighted_forecast_predicts_draws_and_beats_form_baseline(
    spark, test_data
):
    data_dir = str(test_data / "sf0.1")
    report = index_by_key(queries.forecast_model_report(spark, data_dir), "actual")
    assert report["draw"].predicted_draw > 0
    assert (
        report["draw"].macro_f1
        > queries.form_baseline_report(spark, data_dir).first().macro_f1
    )


def test_forecasts_favour_team_in_better_form(spark, folder):
    forecasts = index_by_key(
        queries.fixture_outcome_forecast(spark, folder), "fixture_id"
    )
    fixtures_df = read_table(spark, folder, "fixtures")
    home_win_probabilities = {True: [], False: []}
    for fixture in forecast.build_fixture_features(
        fixtures_df, load_silver_matches(spark, folder)
    ).collect():
        if fixture.fixture_date is None or fixture.fixture_date < date(2014, 1, 1):
            assert fixture.fixture_id not in forecasts
            continue
        row = forecasts[fixture.fixture_id]
        if (
            not row.home_history
            or not row.away_history
            or fixture.home_team == fixture.away_team
        ):
            assert all(row[column] is None for column in PREDICTION_COLUMNS)
            continue
        assert_valid_prediction(row)
        if (
            win_rate_diff := fixture.home_form_10_win_rate
            - fixture.away_form_10_win_rate
        ):
            home_win_probabilities[win_rate_diff > 0].append(row.p_home_win)
    assert mean(home_win_probabilities[True]) > mean(home_win_probabilities[False])
