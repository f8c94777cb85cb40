"""Row-level change detection between stored and incoming data."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from touchline.functions import first_match, identifier, named
from touchline.operators.stacking import union_by_name

_NESTED_TYPES = (ArrayType, StructType)
# Number of columns covered by each null bitmask in the row hash.
_NULL_MASK_BITS = 32


def detect_row_changes(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    lineage: Collection[str] = (),
    ignored: Collection[str] = (),
    period: str | None = None,
) -> DataFrame:
    """Return one row per key with its `change` type and the `periods` of its old and new rows.

    Both sides must have the same columns; comparison is null-safe. The change is 'inserted',
    'deleted', 'updated', 'relabelled' if only `lineage` columns differ, 'unchanged' if at most
    `ignored` columns differ, or 'repeated' if the incoming key is duplicated. A row's period is
    the value of the `period` expression, or null if none is given.

    Only the keys and 64-bit hashes of the other values are shuffled, so shuffle size is independent
    of row width. A hash collision hides a changed row with probability 2**-64.
    """
    comparison_exprs = {
        "_values": _row_hash(
            stored_df.schema, stored_df.drop(*keys, *lineage, *ignored).columns
        ),
        "_lineage": _row_hash(stored_df.schema, lineage),
        "_period": period or "int(NULL)",
    }
    combined_df = union_by_name(
        df.select(*keys, *named(_is_new=is_new, **comparison_exprs))
        for df, is_new in ((stored_df, "false"), (incoming_df, "true"))
    )
    agg_exprs = {"_copies": "count_if(_is_new)", "_stored": "count_if(NOT _is_new)"}
    for column in comparison_exprs:
        agg_exprs[f"_old{column}"] = f"max(if(_is_new, NULL, {column}))"
        agg_exprs[f"_new{column}"] = f"max(if(_is_new, {column}, NULL))"
    # A key occurs once on each side, so map-side aggregation would not reduce the shuffle.
    paired_df = combined_df.repartition(*keys).groupBy(*keys).agg(*named(**agg_exprs))

    change_conditions = {
        "repeated": "_copies > 1",
        "inserted": "_stored = 0",
        "deleted": "_copies = 0",
        "updated": "_old_values <> _new_values",
        "relabelled": "_old_lineage <> _new_lineage",
    }
    periods = (
        "array(if(_stored > 0, _old_period, _new_period),"
        " if(_copies > 0, _new_period, _old_period))"
    )
    return paired_df.select(
        *keys,
        *named(change=first_match(change_conditions, "unchanged"), periods=periods),
    )


def _row_hash(schema: StructType, columns: Collection[str]) -> str:
    """Build a SQL hash of the columns, including null bitmasks because Spark's hashes skip nulls."""
    hash_args, null_bits = ["0"], []
    for i, column in enumerate(columns):
        name = identifier(column)
        is_nested = isinstance(schema[column].dataType, _NESTED_TYPES)
        hash_args += [name, *([f"to_json({name})"] if is_nested else [])]
        null_bits.append(f"if({name} IS NULL, {1 << i % _NULL_MASK_BITS}L, 0L)")
    hash_args += (
        " | ".join(null_bits[start : start + _NULL_MASK_BITS])
        for start in range(0, len(null_bits), _NULL_MASK_BITS)
    )
    return f"xxhash64({', '.join(hash_args)})"
