"""Composable scalar helpers that take and return Spark SQL expressions."""

from touchline.functions.calendar import era, instant, utc_date, utc_hour
from touchline.functions.ratios import percent, ratio
from touchline.functions.sql import first_match, flag, identifier, named, rows_of, text

__all__ = [
    "era",
    "first_match",
    "flag",
    "identifier",
    "instant",
    "named",
    "percent",
    "ratio",
    "rows_of",
    "text",
    "utc_date",
    "utc_hour",
]
