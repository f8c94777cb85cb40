"""Test that a gold refresh shuffles and materializes only the data its tables need."""

from __future__ import annotations

from tests.support import (
    measure_shuffle_bytes,
    match,
    generate_incompressible_text,
    generate_matches,
    table,
    to_sorted_tuples,
)
from touchline.jobs.match import refresh_gold_tables
from touchline.operators.changes import detect_row_changes
from touchline.session import materialize, create_report_df

PADDING_LENGTH = 20_000


def test_refresh_shuffles_only_matches_with_multiple_versions(spark, run):
    match_rows = [
        {**row, "stadium_name": generate_incompressible_text(n, PADDING_LENGTH)}
        for n, row in enumerate(generate_matches(100))
    ]
    invalid_update = match("M0", "T1", "T1", loaded=1)
    bronze_df = materialize(
        table(spark, "match_records", [*match_rows, invalid_update])
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: refresh_gold_tables(run, bronze_df, ["era_trends"])
    )
    assert shuffle_bytes < 20 * PADDING_LENGTH
    assert to_sorted_tuples(run.catalog.read("era_trends"), "total_matches") == [(99,)]


def test_refresh_materializes_only_required_columns_without_shuffling_them(
    spark, run, monkeypatch
):
    materialized_columns = set()

    def materialize_spy(df):
        materialized_columns.update(df.columns)
        return materialize(df)

    monkeypatch.setattr("touchline.jobs.match.materialize", materialize_spy)
    match_rows = [
        {**row, "country_name": generate_incompressible_text(n, PADDING_LENGTH)}
        for n, row in enumerate(generate_matches(100))
    ]
    bronze_df = materialize(table(spark, "match_records", match_rows))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: refresh_gold_tables(run, bronze_df, ["era_trends"])
    )
    assert shuffle_bytes < 20 * PADDING_LENGTH
    assert "country_name" in materialized_columns and not materialized_columns & {
        "stadium_name",
        "city_name",
        "batch_id",
    }


def test_detects_value_moved_between_columns_of_wide_table(spark):
    column_indices = range(40)
    ddl = "k int, " + ", ".join(f"c{n} int" for n in column_indices)

    def build_sparse_df(column_for_key):
        rows = [
            [key, *(1 if n == column_for_key(key) else None for n in column_indices)]
            for key in column_indices
        ]
        return create_report_df(spark, rows, ddl)

    changes_df = detect_row_changes(
        build_sparse_df(lambda key: 0), build_sparse_df(lambda key: key), ["k"]
    )
    expected = {key: "updated" if key else "unchanged" for key in column_indices}
    assert dict(to_sorted_tuples(changes_df, "k", "change")) == expected
