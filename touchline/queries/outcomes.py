"""Datasets, training, evaluation and inference for the match outcome model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs import outcome as jobs
from touchline.jobs.run import Run
from touchline.model import dataset, evaluation, forecast, forest
from touchline.model.examples import PREDICTION_COLUMNS, with_null_prediction
from touchline.model.scoring import RESPONSE_COLUMNS
from touchline.plans.match.upsets import upset_analysis
from touchline.queries.inputs import (
    create_run_with_features,
    create_run_with_model,
    materialize_match_results,
)
from touchline.session import materialize, create_report_df
from touchline.sources.tables import read_table

_TUNED_SETTINGS = (
    "max_depth",
    "trees",
    "row_share",
    "feature_share",
    "min_leaf_weight",
)
_COMPARISON_COLUMNS = (
    "model string, actual string, model_version int, max_depth int, trees int, support bigint,"
    " predicted_home_win bigint, predicted_draw bigint, predicted_away_win bigint,"
    " precision double, recall double, f1 double, accuracy double, macro_f1 double,"
    " weighted_f1 double, macro_f1_change_pct double"
)


def outcome_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled dataset, split chronologically into 'train' and 'test'."""
    return dataset.training_set(
        dataset.match_features(materialize_match_results(spark, data_dir))
    )


def outcome_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the three outcome classes, overall and per train/test split."""
    return dataset.class_balance(
        dataset.match_features(materialize_match_results(spark, data_dir))
    )


def outcome_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's null values and correlation with the outcome."""
    return dataset.feature_profile(
        dataset.match_features(materialize_match_results(spark, data_dir))
    )


def form_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline a model must beat: predicting a win for the team in better form."""
    labelled = outcome_training_set(spark, data_dir)
    return evaluation.classification_report(evaluation.predict_form_baseline(labelled))


def outcome_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the model, then reload it and return its test set predictions."""
    run = create_run_with_features(spark, data_dir)
    labelled = jobs.build_training_set(run)
    train_status = jobs.train_model(run, labelled)
    model = jobs.get_model_registry(run).load() if train_status.succeeded else None
    return evaluation.predict_test_set(model, labelled)


def outcome_boosted_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a boosted tree model, then reload it and predict on both splits."""
    run = create_run_with_features(spark, data_dir)
    labelled = jobs.build_training_set(run)
    if jobs.train_boosted_model(run, labelled).succeeded:
        predictions = jobs.get_model_registry(run).load().predict(labelled)
    else:
        predictions = with_null_prediction(labelled).filter("false")
    return predictions.selectExpr(
        "match_id", "split", "target_label AS actual", *PREDICTION_COLUMNS
    )


def outcome_model_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 30 hyperparameter trials, refit and register the best model, and return trial scores."""
    tuning_results = jobs.tune_model(create_run_with_features(spark, data_dir)).details
    rows = []
    for trial in tuning_results["trials"]:
        is_best = trial["number"] == tuning_results["best_trial"]
        hyperparams = [trial["settings"][name] for name in _TUNED_SETTINGS]
        metrics = [
            trial[name]
            for name in ("fit_rows", "validation_rows", "validation_macro_f1")
        ]
        test_score = tuning_results["metrics"]["macro_f1"] if is_best else None
        rows.append([trial["number"], *hyperparams, *metrics, is_best, test_score])
    return create_report_df(
        spark,
        rows,
        "trial int, max_depth int, trees int, row_share double, feature_share double,"
        " min_leaf_weight int, fit_rows bigint, validation_rows bigint,"
        " validation_macro_f1 double, is_best boolean, test_macro_f1 double",
    )


def outcome_model_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the default and tuned models, then compare their test metrics."""
    run = create_run_with_features(spark, data_dir)
    labelled = jobs.build_training_set(run)
    statuses = {
        "default": jobs.train_model(run, labelled),
        "tuned": jobs.tune_model(run, labelled),
    }
    if not all(status.succeeded for status in statuses.values()):
        return create_report_df(spark, [], _COMPARISON_COLUMNS)
    versions = {
        name: status.details["model_version"] for name, status in statuses.items()
    }
    return jobs.compare_models(run, versions, labelled)


def outcome_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return its test set confusion matrix, per-class and overall metrics."""
    labelled = materialize(outcome_training_set(spark, data_dir))
    predictions = evaluation.predict_test_set(forest.train(labelled), labelled)
    return evaluation.classification_report(predictions)


def outcome_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the eleven features by their gain-based importance in the trained model."""
    model = forest.train(materialize(outcome_training_set(spark, data_dir)))
    importances = (
        model.importances() if model else dict.fromkeys(sorted(dataset.FEATURES), 0.0)
    )
    ranked = [(*item, rank) for rank, item in enumerate(importances.items(), start=1)]
    return create_report_df(
        spark, ranked, "feature string, importance double, rank int"
    )


def outcome_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted underdog win probabilities with observed rates, by win rate gap."""
    matches = materialize_match_results(spark, data_dir)
    labelled = materialize(dataset.training_set(dataset.match_features(matches)))
    predictions = evaluation.predict_test_set(forest.train(labelled), labelled)
    return evaluation.underdog_calibration(predictions, upset_analysis(matches))


def outcome_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all logged requests with a registered model and return the inference log."""
    run, version = create_run_with_model(spark, data_dir)
    jobs.score_requests(run, read_table(spark, data_dir, "scoring_requests"), version)
    return run.catalog.read(jobs.INFERENCE_LOG.name).select(*RESPONSE_COLUMNS)


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return daily feature drift between scoring requests and the training data."""
    run = Run.scratch(spark)
    scoring_requests = read_table(spark, data_dir, "scoring_requests")
    jobs.monitor_drift(run, scoring_requests, outcome_training_set(spark, data_dir))
    return run.catalog.read(jobs.FEATURE_DRIFT.name)


def fixture_outcome_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast fixtures from 2014 onward with a model trained only on earlier matches."""
    matches = materialize_match_results(spark, data_dir)
    return forecast.forecast(read_table(spark, data_dir, "fixtures"), matches)


def forecast_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast model's test metrics, which are free of look-ahead bias."""
    labelled = materialize(
        forecast.training_set(materialize_match_results(spark, data_dir))
    )
    model = forecast.train(labelled)
    return evaluation.classification_report(
        evaluation.predict_test_set(model, labelled)
    )
