"""Tests that merges and deliveries produce exact results without shuffling rows unnecessarily."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    measure_shuffle_bytes,
    csv_line,
    make_delivery,
    generate_incompressible_text,
    generate_matches,
    table,
    to_sorted_tuples,
)
from tests.test_storage import SPEC
from touchline.jobs import deliveries
from touchline.jobs.match_tables import SILVER
from touchline.operators import sieve
from touchline.operators.changes import detect_row_changes
from touchline.operators.latest import latest_in_place, latest_per_key
from touchline.session import materialize, create_report_df
from touchline.storage.datasets import DuplicateKeyError

PADDING_LENGTH = 20_000


@pytest.mark.parametrize("slot_bits", [1, sieve.SLOT_BITS])
def test_deduplication_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, slot_bits
):
    monkeypatch.setattr(sieve, "SLOT_BITS", slot_bits)
    df = spark.range(1000).selectExpr("nullif(id % 950, 7) AS k", "id AS v")
    assert to_sorted_tuples(latest_in_place(df, ["k"], ["v"])) == to_sorted_tuples(
        latest_per_key(df, ["k"], ["v"])
    )


def test_swapping_value_and_null_is_detected_as_update(spark):
    schema = "k int, a int, b int, c array<int>"
    old_rows = [(1, 5, None, []), (2, 0, 0, [5, None]), (3, None, None, None)]
    new_rows = [(1, None, 5, []), (2, 0, 0, [None, 5]), (3, None, None, None)]
    changes_df = detect_row_changes(
        create_report_df(spark, old_rows, schema),
        create_report_df(spark, new_rows, schema),
        ["k"],
    )
    assert to_sorted_tuples(changes_df, "k", "change") == [
        (1, "updated"),
        (2, "updated"),
        (3, "unchanged"),
    ]


@pytest.mark.parametrize("partition_date", [None, "played"])
def test_upsert_avoids_full_shuffle_of_source_and_target(spark, run, partition_date):
    def make_df(rows):
        return materialize(
            create_report_df(spark, rows, "k int, v string, played date")
        )

    old_rows = [
        (k, generate_incompressible_text(k, PADDING_LENGTH), date(1990 + k % 20, 6, 1))
        for k in range(100)
    ]
    new_rows = [
        (
            k,
            generate_incompressible_text(k + k % 2, PADDING_LENGTH),
            date(1990 + k % 20, 6, 1),
        )
        for k in range(2, 103)
    ]
    target_table = run.table(replace(SPEC, partition_date=partition_date))
    source_df = make_df(new_rows)
    target_table.overwrite(make_df(old_rows))
    assert (
        measure_shuffle_bytes(spark, lambda: target_table.upsert(source_df, ["k"]))
        < 20 * PADDING_LENGTH
    )
    assert (
        to_sorted_tuples(run.catalog.read(SPEC.name), "k", "v", "played")
        == old_rows[:2] + new_rows
    )
    expected_changes = {"inserted": 3, "updated": 49, "deleted": 0, "unchanged": 51}
    assert (
        target_table.versions.get().rows,
        target_table.versions.get().details["changes"],
    ) == (103, expected_changes)

    with pytest.raises(DuplicateKeyError, match="'k': 2"):
        target_table.upsert(make_df(new_rows[:1] * 2), ["k"])
    assert not list(Path(run.config.root).rglob("touchline-scratch-*"))


def test_delivery_does_not_shuffle_single_version_matches(spark, run):
    matches = [
        {**row, "stadium_name": generate_incompressible_text(n, PADDING_LENGTH)}
        for n, row in enumerate(generate_matches(100))
    ]
    deliveries.get_or_create_history(run, table(spark, "match_records", matches[:20]))
    lines_df = materialize(
        table(spark, "match_csv_lines", make_delivery(map(csv_line, matches[20:])))
    )
    assert (
        measure_shuffle_bytes(spark, lambda: deliveries.apply_delivery(run, lines_df))
        < 40 * PADDING_LENGTH
    )
    expected = sorted((row["match_id"], row["stadium_name"]) for row in matches)
    assert (
        to_sorted_tuples(run.table(SILVER).read(), "match_id", "stadium_name")
        == expected
    )
