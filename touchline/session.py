"""Helpers for Spark session setup, shared temporary storage and concurrent actions."""

from __future__ import annotations

import io
import operator
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.storage.files import FileStore, TempDirectory

Item = TypeVar("Item")
Result = TypeVar("Result")

LIBRARY_ARCHIVE = "touchline-library.zip"
_LIBRARY_DISTRIBUTION_LOCK = threading.Lock()

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A gold refresh compiles several hundred classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive query execution. `settings` override the defaults."""
    builder = SparkSession.builder.appName("touchline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder. A cluster must name one,
    because a folder on one machine would vanish with that machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession) -> str:
    """Create an empty subdirectory of the shared directory that is deleted on application exit."""
    return _create_shared_temp_dir(spark).path


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it wherever it's installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # If the package isn't a directory, it was loaded from an archive Spark has already distributed.
    if not package_dir.is_dir():
        return
    with _LIBRARY_DISTRIBUTION_LOCK:
        if any(name.endswith(LIBRARY_ARCHIVE) for name in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        store = FileStore(spark, create_temp_dir(spark))
        store.create_file(LIBRARY_ARCHIVE, buffer.getvalue())
        sc.addPyFile(f"{store.uri()}/{LIBRARY_ARCHIVE}")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared directory and read it back to truncate its lineage.

    The Parquet copy survives executor loss, allows column pruning downstream, and gives Spark
    accurate size statistics for choosing join strategies. It is deleted on application exit.
    """
    return _stored(df, create_temp_dir(df.sparkSession))


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, keeping at most two checkpoints on disk."""

    def __init__(self) -> None:
        self._latest: TempDirectory | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint `state`, deleting the previous checkpoint only after the write completes."""
        temp_dir = _create_shared_temp_dir(state.sparkSession)
        checkpointed = _stored(state, temp_dir.path)
        if self._latest:
            self._latest.remove()
        self._latest = temp_dir
        return checkpointed


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of job metadata, such as statuses, catalog entries or trials."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def parallel_map(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    width: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the given actions concurrently and return their results in argument order."""
    return parallel_map(spark, operator.call, actions)


def _create_shared_temp_dir(spark: SparkSession) -> TempDirectory:
    return FileStore(spark, get_shared_dir(spark)).new_scratch_folder()


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder, mode="append", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)
