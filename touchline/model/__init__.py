"""Match outcome model: data preparation, training, evaluation, tuning, versioning and forecasts."""
