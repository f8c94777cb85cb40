"""Tests for training the forecast model on large datasets."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier

from tests.test_histogram_trees import make_labelled_df
from touchline.model import evaluation, forecast
from touchline.model.forest import HISTOGRAM_ROWS_SETTING


def test_forecast_uses_histogram_training_for_both_forests(
    spark, configure, monkeypatch
):
    configure({HISTOGRAM_ROWS_SETTING: 1000})
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    labelled_df = make_labelled_df(spark, 4000, forecast.FORECAST_FEATURES)
    model = forecast.train(labelled_df)
    assert model.forest.getNumTrees == 200 and len(model.settings.class_weights) == 3
    report_df = evaluation.classification_report(
        evaluation.predict_test_set(model, labelled_df)
    )
    assert report_df.first().macro_f1 > 0.6
