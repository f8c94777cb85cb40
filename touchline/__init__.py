"""Touchline: football tournament analytics on Spark, from raw CSV to outcome forecasts."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
