"""Helpers for declaring columns as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg`, e.g. `named(wins="count_if(won)")`."""
    return [expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def identifier(*parts: str) -> str:
    """Build a backtick-quoted SQL identifier, joining multiple parts with dots."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def text(value: object) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def flag(condition: str) -> str:
    """Build an expression that is 1 if the condition is true and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def first_match(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the first matching label, or `otherwise`."""
    branches = " ".join(
        f"WHEN {cond} THEN {text(label)}" for label, cond in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else text(otherwise)} END"
    )


def rows_of(records: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator column that explodes each input row into one row per record in one scan.

    Every record must map the same column names, in the same order, to SQL expressions.
    """
    structs = (
        "struct("
        + ", ".join(f"{sql} AS {identifier(name)}" for name, sql in record.items())
        + ")"
        for record in records
    )
    return expr(f"inline(array({', '.join(structs)}))")
