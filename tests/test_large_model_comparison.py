"""Tests for saving, reloading and comparing histogram-based models with the standard jobs."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier

from tests.support import index_by_key
from tests.test_histogram_trees import make_labelled_df
from touchline.jobs import outcome as jobs
from touchline.model.forest import HISTOGRAM_ROWS_SETTING, ForestSettings


def test_reloaded_models_reproduce_recorded_metrics(spark, run, configure, monkeypatch):
    configure({HISTOGRAM_ROWS_SETTING: 1000})
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    labelled_df = make_labelled_df(spark, 4000)
    details_by_model = {
        name: jobs.train_model(run, labelled_df, ForestSettings(depth, trees=5)).details
        for name, depth in (("shallow", 1), ("deeper", 2))
    }
    versions = {
        name: details["model_version"] for name, details in details_by_model.items()
    }
    comparison = index_by_key(
        jobs.compare_models(run, versions, labelled_df).filter("actual = 'draw'"),
        "model",
    )
    for name, details in details_by_model.items():
        assert comparison[name].macro_f1 == details["metrics"]["macro_f1"]
        assert comparison[name].predicted_draw == details["confusion"]["draw"]["draw"]
    assert (comparison["shallow"][2:5], comparison["deeper"][2:5]) == (
        (1, 1, 5),
        (2, 2, 5),
    )
