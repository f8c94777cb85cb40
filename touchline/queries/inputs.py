"""Shared query inputs: silver matches, published features and a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.match import publish_view
from touchline.jobs.outcome import train_model
from touchline.jobs.run import Run
from touchline.plans.match.perspectives import RESULT_COLUMNS
from touchline.plans.match.silver import current_matches
from touchline.plans.match.views import MATCH_FEATURES, View
from touchline.session import materialize
from touchline.sources.tables import read_table


def load_silver_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid version of every match in `match_records`."""
    return current_matches(read_table(spark, data_dir, "match_records"))


def materialize_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each match's teams and result for plans that read the matches repeatedly."""
    matches = current_matches(
        read_table(spark, data_dir, "match_records"), in_place=True
    )
    return materialize(matches.select(*RESULT_COLUMNS))


def create_run_with_view(matches: DataFrame, view: View) -> Run:
    """Create a scratch run and publish `view` and the gold tables it depends on."""
    run = Run.scratch(matches.sparkSession)
    publish_view(run, matches, view)
    return run


def create_run_with_features(spark: SparkSession, data_dir: str) -> Run:
    """Create a scratch run and publish the `match_features` view."""
    return create_run_with_view(
        materialize_match_results(spark, data_dir), MATCH_FEATURES
    )


def create_run_with_model(spark: SparkSession, data_dir: str) -> tuple[Run, int]:
    """Train a model in a new scratch run and return the run and the model version."""
    run = create_run_with_features(spark, data_dir)
    training_result = train_model(run)
    if not training_result.succeeded:
        raise LookupError(
            f"No model could be trained on {data_dir}: {training_result.violations}"
        )
    return run, training_result.details["model_version"]
