"""Readers for source tables at `<folder>/<name>.parquet`, either a single file or a directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.schemas import SCHEMAS
from touchline.storage.files import FileStore

TableReader = Callable[[str], DataFrame]

DEFAULT_BATCH_BYTES = 16 * 1024**3


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(folder, name))


def make_table_reader(spark: SparkSession, folder: str) -> TableReader:
    """Return a function that reads source tables by name, for plans and jobs that need several."""
    return partial(read_table, spark, folder)


def read_table_stream(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Read a source table as a stream of its existing and newly arriving files.

    A backlog is processed in micro-batches of about `batch_bytes`, each with at least one file.
    """
    path = get_table_path(folder, name)
    if FileStore(spark, folder).has_file(f"{name}.parquet"):
        # The streaming file source only accepts directories and globs, so use a glob for the file.
        path = f"{folder}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path)
