"""Model registry that stores each version with its input schema, settings and metrics."""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from touchline.model.boosting import BoostedModel
from touchline.model.forest import OutcomeModel
from touchline.storage.versions import Version, VersionLog

Model = OutcomeModel | BoostedModel

_MODEL_TYPES = {"forest": OutcomeModel, "boosted": BoostedModel}


class ModelRegistry:
    """Versioned storage for one model. Saving a new version never modifies earlier ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = VersionLog(spark, folder)

    def save(self, model: Model, operation: str, **records: Any) -> Version:
        """Save the model as the next version, with any JSON-serializable metadata in `records`."""
        location = self.versions.new_location()
        model.save(location)
        return self.versions.commit(
            operation,
            location,
            kind=next(
                name
                for name, model_cls in _MODEL_TYPES.items()
                if isinstance(model, model_cls)
            ),
            input_schema=dict.fromkeys(model.features, "double"),
            settings=asdict(model.settings),
            **records,
        )

    def load(self, version: int | None = None) -> Model:
        """Load the given model version, defaulting to the latest."""
        entry = self.versions.get(version)
        details = entry.details
        model_cls = _MODEL_TYPES[details["kind"]]
        return model_cls.load(
            entry.location, list(details["input_schema"]), details["settings"]
        )
