"""DataFrame and Arrow helpers for passing columns between Spark and the text operators.

Operators that process each text independently add their results to the input rows. A result
column replaces an input column of the same name, and all other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions import identifier
from touchline.session import materialize, distribute_library

# Tasks process text in blocks of about this size to bound memory use and fit CPU caches.
BLOCK_BYTES = 256 * 1024
ROW_OVERHEAD_BYTES = 128
MAX_BROADCAST_KEYS = 2_000_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 * 1024**2

Columns = Sequence[Sequence]
BatchFn = Callable[[pa.Array], Columns]


def quoted_col(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or spaces."""
    return col(identifier(name))


def clean_text_col(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(quoted_col(name).cast("string")), lit(""))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct once per row.

    The `explode` generator stops Spark from inlining the expression into filters on those columns.
    """
    temp_col = _unused_column_name(rows)
    exploded_df = rows.withColumn(temp_col, explode(array(struct_col)))
    field_names = exploded_df.schema[temp_col].dataType.names
    return exploded_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def apply_text_udf(
    spark: SparkSession, text: str, measure: BatchFn, ddl: str
) -> Column:
    """Apply `measure` to blocks of non-null texts and return a struct column with schema `ddl`.

    Only the text column is sent to the Python workers, and nothing is shuffled.
    """
    _configure_session(spark)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        blocks = _split_batches([pa.record_batch({"text": texts})], BLOCK_BYTES)
        chunks = [
            _to_record_batch(measure(block["text"]), arrow_schema).to_struct_array()
            for block in blocks
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    return arrow_udf(process_batch, schema)(clean_text_col(text))


def with_text_udf_columns(
    rows: DataFrame, text: str, measure: BatchFn, ddl: str
) -> DataFrame:
    """Add the struct fields returned by `apply_text_udf` as columns."""
    return with_struct_fields(
        rows, apply_text_udf(rows.sparkSession, text, measure, ddl)
    )


def map_blocks(
    rows: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Stream each partition through `map_fn` in blocks sized by the non-null `text` column."""
    _configure_session(rows.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in map_fn(_split_batches(batches, block_bytes)):
            yield _to_record_batch(columns, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Return rows whose `key` is (`how="semi"`) or is not (`"anti"`) in the single-column `keys`.

    The distinct keys are counted first. Up to `MAX_BROADCAST_KEYS` are broadcast to avoid
    shuffling the wide rows; larger key sets use a shuffle join, with the same result.
    """
    key_name = _unused_column_name(rows)
    keys = materialize(keys.toDF(key_name).distinct())
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    return rows.join(keys, key == quoted_col(key_name), how)


def _configure_session(spark: SparkSession) -> None:
    """Distribute the library to executors and limit the Arrow batch size unless already set.

    Spark's default suits narrow rows; with text it uses several hundred megabytes per task.
    """
    distribute_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _unused_column_name(rows: DataFrame) -> str:
    existing_names = {column.lower() for column in rows.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def _split_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        row_bytes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + ROW_OVERHEAD_BYTES
        )
        boundaries = (
            np.flatnonzero(np.diff((np.cumsum(row_bytes) - row_bytes) // block_bytes))
            + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
