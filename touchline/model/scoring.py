"""Score logged prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.model.examples import PREDICTION_COLUMNS
from touchline.model.registry import Model
from touchline.sources.requests import explode_records

RESPONSE_COLUMNS = ("request_id", "record_no", "status", *PREDICTION_COLUMNS)


def answers(parsed_df: DataFrame, model: Model, model_version: int) -> DataFrame:
    """Return inference log rows with each record's features, status, prediction and model version.

    `parsed_df` is the batch or streaming output of `parse_records` for this model's features.
    """
    predictions_df = model.predict(explode_records(parsed_df, model.features))
    return predictions_df.selectExpr("*", f"{model_version} AS model_version")
