"""Helpers for building small synthetic datasets and comparing results."""

from __future__ import annotations

import base64
import contextlib
import io
import itertools
import random
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.jobs.run import Run
from touchline.sources.schemas import MATCH_FILE_SCHEMA, SCHEMAS

INGESTED_AT = datetime(2023, 6, 1, tzinfo=UTC)
HEADER = ",".join(MATCH_FILE_SCHEMA.names)
# A deliberately malformed match CSV line.
MALFORMED_LINE = "cut,short"

_ids = itertools.count(1)


def date_from_offset(offset: int) -> date:
    """Return the date `offset` days after 2000-01-01."""
    return date(2000, 1, 1) + timedelta(offset)


def match(
    match_id, home, away, home_goals=0, away_goals=0, on=0, loaded=0, **columns
) -> dict:
    """Build a `match_records` row played on day `on`, ingested `loaded` days after `INGESTED_AT`."""
    return {
        "key_id": next(_ids),
        "match_id": match_id,
        "tournament_id": "C-1",
        "tournament_name": "Cup",
        "stage_name": "group stage",
        "country_name": "Hostland",
        "match_date": date_from_offset(on),
        "home_team_name": home,
        "away_team_name": away,
        "home_team_code": home,
        "away_team_code": away,
        "home_team_score": home_goals,
        "away_team_score": away_goals,
        "result": "reported",
        "ingested_at": INGESTED_AT + timedelta(loaded),
        "batch_id": "load",
        "source_file": "results.csv",
        **columns,
    }


def generate_matches(
    num_matches: int, teams: int = 6, seed: int = 1, first_day: int = 0
) -> list[dict]:
    """Generate random valid matches, several on most days, with team T0 in about half of them."""
    rng = random.Random(seed)
    rows = []
    for i in range(num_matches):
        team_ids = rng.sample(range(1, teams), 2)
        if rng.random() < 0.5:
            team_ids[rng.randrange(2)] = 0
        goals = rng.choices(range(4), k=2)
        on = first_day + rng.randrange(num_matches // 3 + 1)
        rows.append(match(f"M{i}", f"T{team_ids[0]}", f"T{team_ids[1]}", *goals, on=on))
    return rows


def csv_line(row: dict) -> str:
    """Format a match as a source CSV line, without quoting or escaping values."""
    return ",".join(
        "" if row.get(name) is None else str(row[name])
        for name in MATCH_FILE_SCHEMA.names
    )


def make_delivery(
    lines: Iterable[str], source_file: str = "a.csv", header: str | None = HEADER
) -> list[dict]:
    """Build the `match_csv_lines` rows for one source file."""
    numbered_lines = [
        (n, text)
        for n, text in enumerate([header, *lines], start=1)
        if text is not None
    ]
    metadata = {"source_file": source_file, "delivered_at": INGESTED_AT}
    return [
        {"line_id": next(_ids), "line_no": n, "line_text": t, **metadata}
        for n, t in numbered_lines
    ]


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with a source table's schema, filling omitted columns with nulls."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def append_source_file(folder: Path, name: str, rows: Sequence[dict]) -> None:
    """Append a Parquet part file to a source table in `folder`."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(name, rows), table_dir / f"part-{next(_ids)}.parquet"
    )


def make_next_run(run: Run, now: datetime | None = None, **overrides) -> Run:
    """Create a subsequent run on the same root, with optional config overrides."""
    return Run(run.spark, replace(run.config, **overrides), now=now)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only `columns`."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def index_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the `key` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final adaptive plan if `df` has been collected)."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def count_files_read(df: DataFrame) -> int:
    """Execute `df` and return the number of files scanned. The plan must have no shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def generate_incompressible_text(seed: int, length: int) -> str:
    """Generate nearly incompressible text to give test rows a predictable size."""
    return base64.b64encode(random.Random(seed).randbytes(length)).decode()[:length]


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the size in bytes of the shuffle files `action` leaves on disk in a local session."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def get_shuffle_file_sizes() -> dict[Path, int]:
        file_sizes = {}
        for folder in disk_manager.localDirsString():
            for file in Path(folder).glob("*/shuffle_*.data"):
                with contextlib.suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size
        return file_sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables in `folder` as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = folder / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a small float tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted(
            zip(*(column.to_pylist() for column in arrow_table.columns)),
            key=_row_sort_key,
        )
        for arrow_table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(row) == approx_row


def _to_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def _row_sort_key(row: tuple) -> list:
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]
