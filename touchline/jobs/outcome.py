"""Outcome model jobs: training, hyperparameter tuning and scoring of logged requests."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame

from touchline.functions import named
from touchline.jobs.match import read_view
from touchline.jobs.run import Run, StageStatus
from touchline.model import boosting, dataset, evaluation, forest, tuning
from touchline.model.boosting import BoostingSettings
from touchline.model.drift import compute_feature_drift
from touchline.model.forest import ForestSettings
from touchline.model.registry import Model, ModelRegistry
from touchline.model.scoring import answers
from touchline.operators.latest import latest_per_key
from touchline.operators.stacking import union_with_label
from touchline.plans.match.views import MATCH_FEATURES
from touchline.session import materialize
from touchline.sources.requests import parse_records
from touchline.storage.catalog import TableSpec

INFERENCE_LOG = TableSpec(
    "inference_log",
    "monitoring",
    "Every record sent to the outcome model, with its inputs, its answer and the model version.",
    keys=["request_id", "record_no", "model_version"],
)
FEATURE_DRIFT = TableSpec(
    "request_feature_drift",
    "monitoring",
    "How far each feature in each day's requests lies from the outcome model's training data.",
    keys=["request_date", "feature"],
)


def get_model_registry(run: Run) -> ModelRegistry:
    """Return the outcome model registry for this run's environment."""
    return ModelRegistry(run.spark, run.folder("models", "match_outcome"))


def build_training_set(run: Run) -> DataFrame:
    """Build the training set from the published `match_features` view, materialized for reuse."""
    return materialize(dataset.training_set(read_view(run, MATCH_FEATURES)))


def train_model(
    run: Run,
    labelled: DataFrame | None = None,
    settings: ForestSettings = ForestSettings(),
) -> StageStatus:
    """Fit the model on the training years, evaluate it on the test set and save a new version."""
    labelled = build_training_set(run) if labelled is None else labelled
    return _evaluate_and_save_model(
        run, "train", labelled, forest.train(labelled, settings=settings)
    )


def train_boosted_model(
    run: Run,
    labelled: DataFrame | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> StageStatus:
    """Train like `train_model` but with boosted trees, which need one data pass per tree level."""
    labelled = build_training_set(run) if labelled is None else labelled
    return _evaluate_and_save_model(
        run, "boost", labelled, boosting.train(labelled, settings=settings)
    )


def tune_model(
    run: Run, labelled: DataFrame | None = None, trials: int = tuning.TRIALS
) -> StageStatus:
    """Tune hyperparameters, refit the best model on all training years and save it with all trials."""
    labelled = build_training_set(run) if labelled is None else labelled
    trial_results = tuning.search(labelled, trials)
    if not trial_results:
        return run.finish("tune", violations=["no_fit_or_validation_rows"], trials=[])
    best_trial = tuning.best(trial_results)
    history = [asdict(trial) for trial in trial_results]
    model = forest.train(labelled, settings=best_trial.settings)
    return _evaluate_and_save_model(
        run, "tune", labelled, model, best_trial=best_trial.number, trials=history
    )


def compare_models(
    run: Run, versions: Mapping[str, int], labelled: DataFrame
) -> DataFrame:
    """Return classification reports for the named model versions on the same test set.

    `macro_f1_change_pct` is the percentage change in macro F1 relative to the first version.
    """
    reports = {}
    for name, version in versions.items():
        model = get_model_registry(run).load(version)
        report_df = evaluation.classification_report(
            evaluation.predict_test_set(model, labelled)
        )
        max_depth = model.settings.max_depth
        num_trees = model.settings.trees
        metadata_cols = named(
            model_version=str(version), max_depth=str(max_depth), trees=str(num_trees)
        )
        reports[name] = materialize(
            report_df.select("actual", *metadata_cols, *report_df.columns[1:])
        )
    baseline_f1 = next(iter(reports.values())).first().macro_f1
    change_expr = f"try_divide(100 * (macro_f1 - {baseline_f1!r}D), {baseline_f1!r}D)"
    return union_with_label(reports, "model").select(
        "*", *named(macro_f1_change_pct=change_expr)
    )


def monitor_drift(
    run: Run, requests: DataFrame, labelled: DataFrame | None = None
) -> StageStatus:
    """Overwrite the table of daily feature drift between requests and the training data."""
    labelled = build_training_set(run) if labelled is None else labelled
    write_result = run.table(FEATURE_DRIFT).overwrite(
        compute_feature_drift(requests, labelled)
    )
    return run.finish("drift", rows_out=write_result.rows)


def score_requests(
    run: Run, requests: DataFrame, model_version: int | None = None
) -> StageStatus:
    """Score and log the requests not yet scored by `model_version` (default: the latest)."""
    model_version = get_model_registry(run).versions.get(model_version).number
    model = get_model_registry(run).load(model_version)

    def score(requests_df: DataFrame) -> DataFrame:
        return answers(parse_records(requests_df, model.features), model, model_version)

    inference_log = run.append_table(INFERENCE_LOG, score(requests).schema)
    scored_ids_df = (
        inference_log.read()
        .filter(f"model_version = {model_version}")
        .select("request_id")
        .distinct()
    )
    pending_df = latest_per_key(requests, ["request_id"], ["requested_at"]).join(
        scored_ids_df, "request_id", "anti"
    )
    write_result = inference_log.append(score(pending_df))
    return run.finish("score", rows_out=write_result.rows, model_version=model_version)


def _evaluate_and_save_model(
    run: Run, stage: str, labelled: DataFrame, model: Model | None, **metadata: Any
) -> StageStatus:
    if model is None:
        return run.finish(stage, violations=["no_training_rows"])

    predictions_df = materialize(evaluation.predict_test_set(model, labelled))
    report = evaluation.classification_report(predictions_df).collect()
    metrics = {
        name: report[0][name] for name in ("accuracy", "macro_f1", "weighted_f1")
    }
    total_count = labelled.count()
    test_count = sum(row.support for row in report)
    metadata |= {
        "split_sizes": {"train": total_count - test_count, "test": test_count},
        "metrics": metrics | {"log_loss": evaluation.log_loss(predictions_df)},
        "confusion": {
            row.actual: {
                predicted: row[f"predicted_{predicted}"]
                for predicted in dataset.OUTCOMES
            }
            for row in report
        },
        "importances": model.importances(),
    }
    saved_version = get_model_registry(run).save(
        model, stage, run_id=run.run_id, **metadata
    )
    return run.finish(
        stage, rows_in=total_count, model_version=saved_version.number, **metadata
    )
