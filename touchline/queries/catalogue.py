"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.queries import (
    events,
    match_loads,
    match_quality,
    matches,
    outcomes,
    players,
    streams,
    teams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        match_loads,
        match_quality,
        matches,
        teams,
        players,
        events,
        outcomes,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
