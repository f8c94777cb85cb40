"""Tests for model query results, checked against expected values computed in plain Python."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import expr

from tests.support import (
    INGESTED_AT,
    append_source_file,
    index_by_key,
    generate_matches,
    to_sorted_tuples,
)
from tests.test_model import assert_valid_prediction
from touchline.jobs import outcome as jobs
from touchline.model import evaluation, forest, tuning
from touchline.model.boosting import BoostingSettings
from touchline.model.dataset import FEATURES, OUTCOMES
from touchline.model.forest import ForestSettings
from touchline.queries import matches, outcomes, streams
from touchline.session import materialize
from touchline.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="module")
def labelled(spark, folder):
    return materialize(outcomes.outcome_training_set(spark, folder))


@pytest.fixture(scope="module")
def predictions(spark, folder):
    return index_by_key(outcomes.outcome_model_train(spark, folder), "match_id")


@pytest.fixture(scope="module")
def trials(spark, folder):
    """Yield the tuning query's rows, caching the search so later queries don't repeat 30 fits."""
    original_search, cached_trials = tuning.search, []

    def cached_search(*args):
        cached_trials[:] = cached_trials or original_search(*args)
        return cached_trials

    with pytest.MonkeyPatch.context() as patcher:
        patcher.setattr(tuning, "search", cached_search)
        yield outcomes.outcome_model_tune(spark, folder).collect()


def macro_f1(rows) -> float:
    true_positives = Counter(row.actual for row in rows if row.actual == row.predicted)
    label_counts = Counter(
        label for row in rows for label in (row.actual, row.predicted)
    )
    return mean(
        2 * true_positives[label] / max(label_counts[label], 1) for label in OUTCOMES
    )


def test_training_query_predicts_every_test_match(labelled, predictions):
    test_labels = to_sorted_tuples(
        labelled.filter("year(match_date) >= 2014"), "match_id", "target_label"
    )
    assert sorted(row[:2] for row in predictions.values()) == test_labels != []
    for row in predictions.values():
        assert_valid_prediction(row)


def test_report_confusion_matrix_and_f1_match_predictions(spark, folder, predictions):
    confusion_counts = Counter(
        (row.actual, row.predicted) for row in predictions.values()
    )
    for row in outcomes.outcome_model_report(spark, folder).collect():
        assert row[2:5] == tuple(
            confusion_counts[row.actual, predicted] for predicted in OUTCOMES
        )
        assert row.macro_f1 == pytest.approx(macro_f1(predictions.values()))


def test_calibration_averages_underdog_predictions_per_bucket(
    spark, folder, predictions
):
    buckets = defaultdict(list)
    for match in matches.upset_analysis(spark, folder).collect():
        if row := predictions.get(match.match_id):
            home = (match.home_goals > match.away_goals, row.p_home_win)
            away = (match.away_goals > match.home_goals, row.p_away_win)
            buckets[match.gap_bucket].append(
                home if match.underdog == match.home_team else away
            )
    calibration = index_by_key(
        outcomes.outcome_calibration(spark, folder), "gap_bucket"
    )
    assert set(calibration) == set(buckets)
    for bucket, underdogs in buckets.items():
        won, probabilities = zip(*underdogs)
        expected = (
            len(won),
            sum(won),
            mean(won),
            mean(probabilities),
            mean(probabilities) - mean(won),
        )
        assert calibration[bucket][1:] == pytest.approx(expected)


def test_trial_is_reproducible_from_recorded_hyperparameters(labelled, trials):
    assert [row.trial for row in trials] == list(range(1, 31))
    (best_trial,) = [row for row in trials if row.is_best]
    assert best_trial == max(trials, key=lambda row: row.validation_macro_f1)
    assert [row for row in trials if row.test_macro_f1 is not None] == [best_trial]
    split_expr = expr("if(year(match_date) < 2010, 'train', 'test')")
    tuning_df = labelled.filter("split = 'train'").withColumn("split", split_expr)
    for row in (best_trial, max(trials, key=lambda row: row.trees)):
        model = forest.train(tuning_df, settings=ForestSettings(*row[1:6]))
        validation_predictions = evaluation.predict_test_set(model, tuning_df).collect()
        assert len(validation_predictions) == row.validation_rows
        assert macro_f1(validation_predictions) == pytest.approx(
            row.validation_macro_f1
        )


def test_comparison_reproduces_default_and_tuned_model_metrics(
    spark, folder, predictions, trials
):
    comparison_df = outcomes.outcome_model_compare(spark, folder)
    default, tuned = comparison_df.filter("actual = 'draw'").orderBy("model").collect()
    (best_trial,) = [row for row in trials if row.is_best]
    assert comparison_df.count() == 6 and default.support == tuned.support
    assert (default[2:5], tuned[2:5]) == (
        (1, 5, 200),
        (2, best_trial.max_depth, best_trial.trees),
    )
    assert default.macro_f1 == pytest.approx(macro_f1(predictions.values()))
    assert (default.macro_f1_change_pct, tuned.macro_f1) == (
        0,
        best_trial.test_macro_f1,
    )
    assert tuned.macro_f1_change_pct == pytest.approx(
        100 * (tuned.macro_f1 / default.macro_f1 - 1)
    )


def test_boosting_reduces_training_log_loss(spark, folder, labelled):
    rows = index_by_key(
        outcomes.outcome_boosted_train(spark, folder), "match_id"
    ).values()
    assert sorted(row[:3] for row in rows) == to_sorted_tuples(
        labelled, "match_id", "split", "target_label"
    )
    for row in rows:
        assert_valid_prediction(row)
    train_rows = [row for row in rows if row.split == "train"]
    class_counts = Counter(row.actual for row in train_rows)
    baseline_log_loss = -mean(
        math.log(class_counts[row.actual] / len(train_rows)) for row in train_rows
    )
    assert (
        -mean(math.log(row[f"p_{row.actual}"]) for row in train_rows)
        <= 0.8 * baseline_log_loss
    )


def test_registered_boosted_model_scores_requests(spark, run, folder, labelled):
    assert not jobs.train_boosted_model(
        run, labelled.filter("split = 'test'")
    ).succeeded
    details = jobs.train_boosted_model(run, labelled, BoostingSettings(trees=3)).details
    predictions_df = evaluation.predict_test_set(
        jobs.get_model_registry(run).load(), labelled
    )
    assert evaluation.log_loss(predictions_df) == pytest.approx(
        details["metrics"]["log_loss"]
    )
    jobs.score_requests(run, read_table(spark, folder, "scoring_requests"))
    assert_valid_prediction(
        run.catalog.read("inference_log").filter("status = 'scored'").first()
    )


def test_request_queries_handle_edge_case_payloads_consistently(spark, tmp_path):
    records_json = f'"dataframe_records": [{json.dumps(dict.fromkeys(FEATURES, 1))}]'
    payloads = [
        f'{{"note": "x", "note": "y", {records_json}}}',
        f'{{"note": "{"x" * 25_000_000}", {records_json}}}',
        f'{{"note": {"[" * 1200}{"]" * 1200}, {records_json}}}',
        f'{{{records_json}}}, "end of payload"',
    ]
    requests = [
        {"request_id": n, "payload": payload} for n, payload in enumerate(payloads)
    ]
    append_source_file(
        tmp_path,
        "scoring_requests",
        [{**request, "requested_at": INGESTED_AT} for request in requests],
    )
    append_source_file(tmp_path, "match_records", generate_matches(60))
    for query in (outcomes.outcome_request_scoring, streams.stream_request_scoring):
        statuses = to_sorted_tuples(query(spark, str(tmp_path)), "request_id", "status")
        assert statuses == [
            (0, "scored"),
            (1, "scored"),
            (2, "scored"),
            (3, "malformed"),
        ]
    assert streams.stream_request_usage(spark, str(tmp_path)).first()[2:] == (4, 1, 3)
