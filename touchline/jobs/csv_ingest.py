"""Bronze ingestion of CSV sources into typed datasets, shared by the team and player jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from touchline.jobs.run import Run, StageStatus
from touchline.operators.checks import profile_columns
from touchline.operators.stacking import union_with_label
from touchline.session import parallel_map
from touchline.sources.csv_files import read_csv
from touchline.sources.schemas import MATCH_FILE_SCHEMA, SCHEMAS


def get_file_schema(source: str) -> StructType:
    """Return the schema of a source's CSV files. Match files have no ingestion metadata."""
    return MATCH_FILE_SCHEMA if source == "match_records" else SCHEMAS[source]


def ingest_sources(
    run: Run, stage: str, folder: str, sources: Sequence[str], multiline: bool = False
) -> StageStatus:
    """Ingest each `<folder>/<source>.csv` (a file or directory) into a bronze dataset.

    Nothing is trimmed, dropped or deduplicated. A file whose header doesn't match its schema
    raises an error and leaves that source's dataset unchanged.
    """

    def ingest(source: str) -> tuple[str, int]:
        df = read_csv(
            run.spark, f"{folder}/{source}.csv", get_file_schema(source), multiline
        )
        return source, run.dataset("bronze", source).overwrite(df).rows

    row_counts = dict(parallel_map(run.spark, ingest, sources))
    total_rows = sum(row_counts.values())
    return run.finish(
        stage, rows_in=total_rows, rows_out=total_rows, row_counts=row_counts
    )


def profile_bronze_columns(run: Run, sources: Sequence[str]) -> DataFrame:
    """Return row, value and character counts per bronze column, for validating a load."""
    read_bronze = run.reader("bronze")
    return union_with_label(
        {source: profile_columns(read_bronze(source)) for source in sources}, "dataset"
    )
