"""Test atomic writes, version history and metadata preservation for datasets and tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.support import count_files_read, make_next_run, to_sorted_tuples
from touchline.session import create_report_df
from touchline.storage.catalog import TableSpec
from touchline.storage.datasets import DuplicateKeyError, get_partitions
from touchline.storage.files import FileStore
from touchline.storage.versions import VersionLog

SPEC = TableSpec(
    "scores",
    "gold",
    "A team's score.",
    keys=["k"],
    columns={"k": "The team.", "v": "Its score.", "w": "Its wins."},
    properties={"quality_tier": "analytics"},
)


@pytest.fixture
def frame(spark):
    return lambda *rows, ddl="k string, v int": create_report_df(spark, rows, ddl)


def get_column_comments(run) -> dict[str, str]:
    return {
        field.name: field.metadata["comment"]
        for field in run.catalog.read("scores").schema
    }


def test_versions_are_sequential_and_immutable(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    assert log.latest() is None
    assert [log.commit("full", note=n).number for n in range(11)] == list(range(1, 12))
    assert log.get(3).details == {"note": 2}
    with pytest.raises(LookupError):
        log.get(12)
    with pytest.raises(FileExistsError):
        log.commit("incremental", based_on=log.get(10))

    store = FileStore(spark, str(tmp_path))
    store.create_json("record.json", {"first": True})
    with pytest.raises(FileExistsError):
        store.create_json("record.json", {"first": False})
    assert store.read_json("record.json") == {"first": True}


def test_failed_write_leaves_table_unchanged(spark, run, frame):
    table = run.table(SPEC)
    table.overwrite(frame(("a", 1)))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "'b' AS k", "int(100 div (id - 99)) AS v"
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert (
        to_sorted_tuples(run.catalog.read("scores"))
        == to_sorted_tuples(table.read())
        == [("a", 1)]
    )
    assert table.overwrite(frame(("c", 3))).number == 2
    assert to_sorted_tuples(run.catalog.read("scores")) == [("c", 3)]


def test_upsert_updates_inserts_and_retains_unmatched_rows(run, frame):
    table = run.table(SPEC)
    assert table.upsert(frame(("a", 1), ("b", 2), (None, 3)), ["k"]).operation == "full"
    updates_df = frame(("b", None), ("c", 5), (None, 6))
    for _ in range(2):
        version = table.upsert(updates_df, ["k"])
        assert (version.operation, version.rows) == ("incremental", 4)
        assert to_sorted_tuples(run.catalog.read("scores")) == [
            (None, 6),
            ("a", 1),
            ("b", None),
            ("c", 5),
        ]
    assert table.upsert(frame(), ["k"]).rows == 4


def test_upsert_rejects_duplicate_keys(run, frame):
    table = run.table(SPEC)
    table.overwrite(frame(("a", 1)))
    with pytest.raises(DuplicateKeyError):
        table.upsert(frame((None, 1), (None, 2)), ["k"])
    assert to_sorted_tuples(run.catalog.read("scores")) == [("a", 1)]


def test_schema_merge_preserves_existing_columns_and_metadata(spark, run, frame):
    run.table(SPEC).overwrite(frame(("a", 1)))
    spark.sql(
        f"ALTER TABLE {run.catalog.qualify('scores')} SET TBLPROPERTIES (steward = 'ops')"
    )
    run.table(SPEC).overwrite(frame((7, "b"), ddl="w int, k string"), merge_schema=True)
    assert to_sorted_tuples(run.catalog.read("scores")) == [("b", None, 7)]
    assert get_column_comments(run) == SPEC.columns
    assert run.catalog.comment_of("scores") == SPEC.comment
    assert run.catalog.properties_of("scores")["steward"] == "ops"
    with pytest.raises(TypeError):
        run.table(SPEC).overwrite(
            frame(("a", "x"), ddl="k string, v string"), merge_schema=True
        )


def test_overwrite_updates_catalog_comments(run, frame):
    run.table(SPEC).overwrite(frame(("a", 1)))
    updated_spec = replace(SPEC, comment="Scores.", columns={"k": "The team's name."})
    run.table(updated_spec).overwrite(frame(("a", 2)))
    assert get_column_comments(run) == {"k": "The team's name.", "v": "Its score."}
    assert run.catalog.comment_of("scores") == "Scores."


def test_schema_overwrite_preserves_table_properties(spark, run, frame):
    run.table(SPEC).overwrite(frame(("a", 1)))
    spark.sql(
        f"ALTER TABLE {run.catalog.qualify('scores')} SET TBLPROPERTIES (steward = 'ops')"
    )
    run.table(SPEC).overwrite(frame(("b", 0.5), ddl="k string, w double"))
    assert to_sorted_tuples(run.catalog.read("scores")) == [("b", 0.5)]
    assert list(get_column_comments(run)) == ["k", "w"]
    assert run.catalog.properties_of("scores")["steward"] == "ops"
    assert to_sorted_tuples(run.table(SPEC).read(version=1)) == [("a", 1)]


def test_managed_table_with_same_name_is_not_overwritten(spark, run, frame):
    run.table(TableSpec("other", "gold", "Creates the schema.")).overwrite(frame())
    frame(("mine",), ddl="owner string").write.saveAsTable(
        run.catalog.qualify("scores")
    )
    with pytest.raises(ValueError, match="not an external table"):
        run.table(SPEC).overwrite(frame(("a", 1)))
    assert to_sorted_tuples(run.catalog.read("scores")) == [("mine",)]


def test_restore_commits_earlier_snapshot_as_new_version(run, frame):
    first_version = run.table(SPEC).overwrite(frame(("a", 1)))
    second_version = make_next_run(run).table(SPEC).overwrite(frame(("b", 2)))
    restore_run = make_next_run(run)
    restore_run.table(SPEC).restore(1)
    assert to_sorted_tuples(run.catalog.read("scores")) == [("a", 1)]
    assert to_sorted_tuples(run.table(SPEC).read(version=2)) == [("b", 2)]
    properties = run.catalog.properties_of("scores")
    assert (properties["version"], properties["operation"], properties["run_id"]) == (
        "3",
        "restore",
        restore_run.run_id,
    )
    assert (
        run.table(SPEC).superseded_locations(keep=1)
        == {second_version.location}
        != {first_version.location}
    )


def test_root_path_supports_spaces(run, frame, tmp_path):
    run_with_spaces = make_next_run(run, root=str(tmp_path / "data lake"))
    for value in (1, 2):
        run_with_spaces.table(SPEC).overwrite(frame(("a", value)))
        assert to_sorted_tuples(run_with_spaces.catalog.read("scores")) == [
            ("a", value)
        ]


def test_append_table_is_idempotent_and_reopens_in_new_catalog_schema(run, frame):
    table = run.append_table(SPEC, frame().schema)
    assert to_sorted_tuples(table.read()) == []
    for batch_id, value in [(0, 1), (1, 2), (1, 2)]:
        table.append_once(frame(("a", value)), batch_id)
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        table.append_once(frame(("a", 3)), 0)
    reopened = make_next_run(run, schema=f"{run.config.schema}_new").append_table(SPEC)
    assert (
        to_sorted_tuples(table.read())
        == to_sorted_tuples(reopened.read())
        == [("a", 1), ("a", 2)]
    )


def test_keyed_table_reads_are_consistent_across_compaction(run, frame):
    ddl = "k string, v int, removed boolean"
    batches = [
        [
            (None, 0, False),
            ("gone", 0, True),
            *((f"k{n}", 0, False) for n in range(18)),
        ],
        [("k1", 1, False), ("k2", None, True)],
        [("k1", 2, False), (None, 2, False)],
        [("k2", 3, False), ("k3", None, True), ("new", 3, False)],
        [("new", None, True)],
    ]
    table = run.keyed_table(SPEC, frame(ddl=ddl).schema)
    expected = {}
    for batch_id, changes in enumerate(batches):
        expected_before = dict(expected)
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
        for _ in range(2):
            table.upsert(frame(*changes, ddl=ddl), batch_id)
        actual = run.catalog.read("scores").collect()
        assert len(actual) == len(expected) and dict(actual) == expected
        assert dict(table.read(before_batch=batch_id).collect()) == expected_before
    operations = [version.operation for version in table.versions.newest_first()]
    assert operations == ["append", "compact", *["append"] * 4]
    assert table.superseded_locations() == {
        table.versions.get(n).location for n in (1, 2, 3, 4)
    }
    reopened = make_next_run(run, schema=f"{run.config.schema}_new").keyed_table(SPEC)
    assert dict(reopened.read().collect()) == expected


def test_upsert_rewrites_only_changed_partitions(run, frame):
    def make_dated_df(*rows):
        dated_rows = [
            (key, value, year and date(year, 6, 1)) for key, value, year in rows
        ]
        return frame(*dated_rows, ddl="k string, v int, played date")

    partitioned_run = make_next_run(run, partition_years=1)
    table = partitioned_run.table(replace(SPEC, partition_date="played"))
    unchanged_rows = [("a", 1, 1990), ("undated", 0, None)]
    first_version = table.overwrite(
        make_dated_df(
            *unchanged_rows, ("b", 2, 1991), ("moved", 3, 1992), ("left", 4, 1993)
        )
    )
    updates_df = make_dated_df(*unchanged_rows, ("b", 5, 1991), ("moved", 3, 1994))
    second_version = table.upsert(updates_df, ["k"])
    reused_partitions = set(get_partitions(first_version)) & set(
        get_partitions(second_version)
    )
    assert {partition.period for partition in reused_partitions} == {0, 1990, 1993}
    assert second_version.details["changes"] == {
        "inserted": 0,
        "updated": 2,
        "deleted": 0,
        "unchanged": 3,
    }
    assert to_sorted_tuples(run.catalog.read("scores"), "k", "v", "period_start") == [
        ("a", 1, 1990),
        ("b", 5, 1991),
        ("left", 4, 1993),
        ("moved", 3, 1994),
        ("undated", 0, 0),
    ]
    assert (
        count_files_read(run.catalog.read("scores").filter("period_start = 1991")) == 1
    )

    assert get_partitions(table.upsert(updates_df, ["k"])) == get_partitions(
        second_version
    )
    assert (
        table.upsert(updates_df, ["k"], delete_missing=True).details["changes"][
            "deleted"
        ]
        == 1
    )
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(updates_df)
    assert table.upsert(make_dated_df(), ["k"], delete_missing=True).rows == 0
    assert (
        to_sorted_tuples(run.catalog.read("scores"))
        == to_sorted_tuples(table.read())
        == []
    )
    table.restore(1)
    assert to_sorted_tuples(
        run.catalog.read("scores").drop("period_start")
    ) == to_sorted_tuples(table.read(1))
