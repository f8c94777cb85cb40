"""Test that queries with a SQL equivalent match DuckDB's results on the same tables."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_table, connect_duckdb
from touchline.operators.history import HOT_KEY_ROWS_SETTING
from touchline.queries import sql
from touchline.queries.catalogue import QUERIES
from touchline.sources.schemas import SCHEMAS

NON_NULL_COLUMNS = {"ingested_at", "batch_id", "source_file", "requested_at"}
UNIQUE_KEY_BY_TABLE = {
    "players": "player_id",
    "teams": "team_id",
    "fixtures": "fixture_id",
}
SKEWED_COLUMNS = {"home_team_name", "team_name"}
ORDER_DEPENDENT_QUERIES = [
    "team_form",
    "team_streaks",
    "head_to_head_asof",
    "upset_analysis_asof",
    "fixture_features_asof",
]


def inject_dirty_data(name: str, table: pa.Table, rng: np.random.Generator) -> pa.Table:
    """Inject synthetic nulls, duplicates and skew (one team gets a third of the rows)."""
    if name == "match_csv_lines":
        return table
    # Sample by the value of the first column so that existing duplicates remain identical.
    distinct_keys, key_indices = np.unique(table[0].to_numpy(), return_inverse=True)

    def sample_mask(fraction: float) -> np.ndarray:
        return (rng.random(len(distinct_keys)) < fraction)[key_indices]

    for position, column in enumerate(table.column_names[1:], start=1):
        if column in NON_NULL_COLUMNS or column == UNIQUE_KEY_BY_TABLE.get(name):
            continue
        values = table[column]
        if column in SKEWED_COLUMNS:
            values = pc.if_else(sample_mask(1 / 3), "Everywhere United", values)
        table = table.set_column(
            position, column, pc.if_else(sample_mask(0.03), None, values)
        )
    if name not in UNIQUE_KEY_BY_TABLE:
        table = pa.concat_tables([table, table.filter(sample_mask(0.05))])
    return table.take(rng.permutation(table.num_rows))


@pytest.fixture(scope="module")
def rough_tables(test_data, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        source = pq.read_table(test_data / "sf0.01" / f"{name}.parquet")
        pq.write_table(inject_dirty_data(name, source, rng), folder / f"{name}.parquet")
    return folder


def assert_query_matches_sql(spark, name: str, folder: Path) -> None:
    expected = connect_duckdb(folder).sql(sql.load_sql(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, str(folder)).toArrow(), expected)


@pytest.mark.parametrize("name", ORDER_DEPENDENT_QUERIES)
def test_query_matches_sql_when_hot_keys_are_split(
    spark, rough_tables, configure, name
):
    configure({HOT_KEY_ROWS_SETTING: 5, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert_query_matches_sql(spark, name, rough_tables)


@pytest.mark.parametrize("name", ["freshness_sla", "stream_request_usage"])
def test_query_is_independent_of_session_time_zone(
    spark, rough_tables, configure, name
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert_query_matches_sql(spark, name, rough_tables)
