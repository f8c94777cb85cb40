"""Tests for the match jobs: quality gates, restarts, refresh modes, versioning and catalog docs."""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support import (
    MALFORMED_LINE,
    HEADER,
    INGESTED_AT,
    append_source_file,
    assert_same_table,
    index_by_key,
    csv_line,
    make_delivery,
    connect_duckdb,
    match,
    make_next_run,
    get_physical_plan,
    generate_matches,
    table,
    to_sorted_tuples,
)
from touchline.config import JobConfig
from touchline.jobs import deliveries
from touchline.jobs import match as jobs
from touchline.jobs.match_tables import BRONZE, GOLD, QUARANTINE, SILVER
from touchline.jobs.run import Run, run_stages
from touchline.plans.match.views import MATCH_FEATURES, VIEWS
from touchline.queries import match_loads, sql
from touchline.sources.match_lines import MATCH_COLUMNS
from touchline.storage.datasets import get_partitions

# Key columns and quality tier for each gold table.
GOLD_TABLES = {
    "team_performance": (["team", "team_code"], "business_ready"),
    "tournament_summary": (["tournament_name"], "business_ready"),
    "head_to_head": (["team_1", "team_2"], "business_ready"),
    "team_form": (["team", "match_id"], "ml_feature"),
    "home_advantage": (["era", "stage_name", "country_name"], "ml_feature"),
    "stage_performance": (["team", "team_code", "stage_category"], "ml_feature"),
    "upset_analysis": (["match_id"], "ml_feature"),
    "era_trends": (["era"], "analytics"),
}


def build_stages(spark, lines, header=HEADER):
    return jobs.stages(
        lambda: table(spark, "match_csv_lines", make_delivery(lines, header=header))
    )


def summarise_statuses(statuses):
    return [(status.status, status.rows_in, status.rows_out) for status in statuses]


def test_job_config_rejects_invalid_settings():
    for invalid_kwargs in (
        {"environment": "qa"},
        {"refresh_mode": "append"},
        {"freshness_hours": -1},
    ):
        with pytest.raises(ValueError):
            JobConfig("root", **invalid_kwargs)


def test_interrupted_run_resumes_and_publishes_all_layers(spark, run, monkeypatch):
    rows = generate_matches(900)
    correction = {**rows[0], "key_id": 0, "home_team_score": 9}
    stages = build_stages(
        spark,
        [*map(csv_line, [*rows, correction]), MALFORMED_LINE],
        HEADER + ",attendance",
    )

    def failing_plan(matches):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patcher, pytest.raises(RuntimeError, match="stopped"):
        patcher.setitem(jobs.GOLD_PLANS, "era_trends", failing_plan)
        run_stages(run, stages)
    assert run.last_status("gold").violations == ["error: RuntimeError"]
    bronze, silver, gold = run_stages(Run(spark, run.config, run.run_id), stages)

    gold_row_count = sum(run.catalog.read(name).count() for name in GOLD)
    assert summarise_statuses([bronze, silver, gold]) == [
        ("SUCCESS", 902, 901),
        ("SUCCESS", 901, 900),
        ("SUCCESS", 900, gold_row_count),
    ]
    assert (bronze.details["quarantined"], bronze.details["drifted_files"]) == (1, 1)
    grades = [
        (s.details["overall_grade"], s.details["reasons"]) for s in (bronze, silver)
    ]
    # The malformed line has a null key, which the quality profile counts as a duplicate.
    assert grades == [("WARN", "corrupt_records,duplicate_key_ids"), ("PASS", "")]
    assert run.table(BRONZE).versions.count() == 1
    assert gold.details["row_counts"]["team_form"] == 1800
    assert (
        run.catalog.read(MATCH_FEATURES.name)
        .filter("match_id = 'M0'")
        .first()
        .home_goals
        == 9
    )
    expected_datasets = {
        BRONZE.name,
        QUARANTINE.name,
        SILVER.name,
        *GOLD,
        *(view.name for view in VIEWS),
    }
    assert set(run.catalog.names()) == expected_datasets

    tags = run.catalog.properties_of("team_form")
    assert (tags["run_id"], tags["refresh_mode"], tags["version"]) == (
        run.run_id,
        "full",
        "2",
    )
    assert float(tags["source_staleness_hours"]) < 1

    new_schema_run = make_next_run(run, schema=f"{run.config.schema}_new")
    assert jobs.read_view(new_schema_run, MATCH_FEATURES).count() == 900


def test_stages_after_failure_are_skipped_and_write_nothing(spark, run):
    statuses = run_stages(run, build_stages(spark, map(csv_line, generate_matches(5))))
    assert summarise_statuses(statuses) == [
        ("FAILED", 5, 5),
        ("SKIPPED", None, None),
        ("SKIPPED", None, None),
    ]
    assert statuses[0].violations == ["min_rows: 5"]
    assert run.catalog.names() == [BRONZE.name, QUARANTINE.name]
    assert run.last_status("gold").status == "SKIPPED"

    empty_load_status, *_ = run_stages(make_next_run(run), build_stages(spark, []))
    assert empty_load_status.violations == ["no_rows"]
    assert run.catalog.read(BRONZE.name).count() == 5


def test_silver_row_counts_reconcile_with_bronze(spark, run):
    rows = generate_matches(10)
    extra_rows = [rows[0], rows[1], match("invalid", "A", "A"), match(None, "A", "B")]
    status = jobs.load_silver(run, table(spark, "match_records", rows + extra_rows))
    assert summarise_statuses([status]) == [("FAILED", 14, 10)]
    assert status.violations == ["row_preservation: 10"]
    assert (
        status.details["duplicates_removed"],
        status.details["matches_left_out"],
    ) == (2, 1)
    assert run.catalog.read(SILVER.name).count() == 10


def test_stale_source_fails_only_in_prod(spark, run):
    bronze_df = table(spark, "match_records", generate_matches(4))
    fresh_time = INGESTED_AT + timedelta(hours=168)
    stale_time = INGESTED_AT + timedelta(days=30)

    stale_run = make_next_run(run, stale_time, environment="prod")
    assert jobs.load_silver(stale_run, bronze_df).violations == ["stale_source: 720.0"]
    assert stale_run.catalog.names() == []
    assert jobs.load_silver(
        make_next_run(run, stale_time, environment="staging"), bronze_df
    ).succeeded

    assert jobs.load_silver(
        make_next_run(run, fresh_time, environment="prod"), bronze_df
    ).succeeded
    assert jobs.publish_gold(stale_run).violations == ["stale_source: 552.0"]
    assert stale_run.catalog.names() == [SILVER.name]


@pytest.fixture
def loads(spark):
    """Return bronze DataFrames before and after adding a correction and a late-arriving match."""
    initial_rows = [
        match("M1", "A", "Misnamed", 2, 0, on=10),
        match("M2", "A", "B", 1, 1, on=20),
    ]
    updates = [
        match("M1", "A", "C", 2, 3, on=10, loaded=1),
        match("M0", "B", "A", 0, 1, loaded=1),
    ]
    return table(spark, "match_records", initial_rows), table(
        spark, "match_records", initial_rows + updates
    )


def test_incremental_refresh_upserts_and_retains_keys_missing_from_source(run, loads):
    for bronze_df in (*loads, loads[1]):
        incremental_run = make_next_run(run, refresh_mode="incremental")
        status = jobs.refresh_gold_tables(
            incremental_run, bronze_df, MATCH_FEATURES.tables
        )
    assert status.details["row_counts"] == {"head_to_head": 3, "team_form": 7}
    form_df = run.catalog.read("team_form")
    assert to_sorted_tuples(
        form_df, "team", "match_id", "result", "team_match_number", "form_5_points"
    ) == [
        ("A", "M0", "W", 1, None),
        ("A", "M1", "L", 2, 3),
        ("A", "M2", "D", 3, 3),
        ("B", "M0", "L", 1, None),
        ("B", "M2", "D", 2, 0),
        ("C", "M1", "W", 1, None),
        ("Misnamed", "M1", "L", 1, None),
    ]
    features_df = jobs.read_view(run, MATCH_FEATURES)
    assert to_sorted_tuples(features_df, "match_id", "away_team") == [
        ("M0", "A"),
        ("M1", "C"),
        ("M2", "B"),
    ]


def test_each_run_writes_tagged_version_and_latest_can_be_rolled_back(run, loads):
    for bronze_df in loads:
        jobs.refresh_gold_tables(
            make_next_run(run, INGESTED_AT + timedelta(2)),
            bronze_df,
            ["team_performance"],
        )
    performance_table = run.table(GOLD["team_performance"])
    performance_table.restore(1)
    history_df = performance_table.read_history().filter("team = 'A'")
    assert to_sorted_tuples(
        history_df, "version", "operation", "is_current", "total_matches", "win_rate"
    ) == [
        (1, "full", False, 2, 50.0),
        (2, "full", False, 3, 33.3),
        (3, "restore", True, 2, 50.0),
    ]
    assert len(set(to_sorted_tuples(history_df, "run_id"))) == 3
    summaries = [
        version.summary() for version in performance_table.versions.newest_first()
    ]
    assert [summary["source_staleness_hours"] for summary in summaries] == [48, 24, 48]


def test_catalog_documents_all_gold_columns(spark, test_data):
    entries = match_loads.gold_catalog_docs(spark, str(test_data / "sf0.001")).collect()
    assert all(entry.table_comment and entry.column_comment for entry in entries)
    assert {(entry.layer, entry.environment) for entry in entries} == {("gold", "dev")}
    assert [entry[:2] for entry in entries if entry.is_time_key] == [
        ("team_form", "match_date")
    ]
    expected_keys = {
        (name, key) for name, (columns, _) in GOLD_TABLES.items() for key in columns
    }
    assert {entry[:2] for entry in entries if entry.is_key} == expected_keys
    expected_tiers = {(name, tier) for name, (_, tier) in GOLD_TABLES.items()}
    assert {(entry.dataset, entry.quality_tier) for entry in entries} == expected_tiers


def test_bronze_contains_exactly_the_non_quarantined_lines(spark, test_data):
    data_dir = test_data / "sf0.01"
    field_exprs = ", ".join(
        f"fields[{n}] AS {name}" for n, name in enumerate(MATCH_COLUMNS, start=1)
    )
    expected = connect_duckdb(data_dir).sql(
        f"""SELECT line_id, {field_exprs}, delivered_at AS ingested_at, source_file,
                   md5(array_to_string([coalesce(f, '') FOR f IN fields], '|')) AS row_hash
            FROM ({sql.load_sql("_parsed_lines")}) WHERE NOT malformed"""
    )
    string_casts = {name: col(name).cast("string") for name in MATCH_COLUMNS}
    bronze_df = match_loads.match_bronze_ingest(spark, str(data_dir)).withColumns(
        string_casts
    )
    assert_same_table(bronze_df.drop("batch_id").toArrow(), expected.to_arrow_table())
    assert bronze_df.select("batch_id").distinct().count() == 1


def test_fully_malformed_delivery_produces_empty_bronze_table(spark, run):
    status = jobs.ingest_bronze(
        run, table(spark, "match_csv_lines", make_delivery([MALFORMED_LINE]))
    )
    assert (status.rows_in, status.rows_out, run.catalog.read(BRONZE.name).count()) == (
        1,
        0,
        0,
    )
    assert to_sorted_tuples(run.catalog.read(QUARANTINE.name), "corrupt_record") == [
        (MALFORMED_LINE,)
    ]


def test_repeated_team_name_corrections_keep_one_feature_row_per_match(spark, run):
    match_versions = []
    for load_index, team_names in enumerate(
        [("A", "B"), ("C", "D"), ("A", "B"), ("C", "D")]
    ):
        match_versions.append(match("M1", *team_names, loaded=load_index))
        incremental_run = make_next_run(run, refresh_mode="incremental")
        bronze_df = table(spark, "match_records", match_versions)
        jobs.refresh_gold_tables(incremental_run, bronze_df, MATCH_FEATURES.tables)
        assert to_sorted_tuples(
            jobs.read_view(run, MATCH_FEATURES), "home_team", "away_team"
        ) == [team_names]


@pytest.fixture(scope="module")
def revision(tmp_path_factory):
    """Return initial rows, updates, and keyed before/after snapshots of each derived table."""
    initial_rows = [
        *generate_matches(30),
        match("old", "X", "Y", on=-9000, tournament_name="Gone"),
    ]
    initial_rows = [
        {**row, "ingested_at": INGESTED_AT - timedelta(1)} for row in initial_rows
    ]
    updates = [
        match("old", "X", "Y", 99, 0),
        match("M1", "T1", "New", 4, 0, on=4000, stage_name="final"),
        match("late", "T2", "T3", 1, 1, on=-5),
        {**initial_rows[2], "ingested_at": INGESTED_AT},
    ]
    keys_by_table = {"match_silver_load": ["match_id"]} | {
        n: key for n, (key, _) in GOLD_TABLES.items()
    }
    data_dir = tmp_path_factory.mktemp("revision")
    snapshots = []
    for rows in (initial_rows, updates):
        append_source_file(data_dir, "match_records", rows)
        snapshots.append({})
        for name, key_columns in keys_by_table.items():
            result = connect_duckdb(data_dir).sql(sql.load_sql(name)).to_arrow_table()
            data_columns = [
                c for c in result.column_names if c not in ("ingested_at", "batch_id")
            ]
            snapshots[-1][name] = {
                tuple(row[c] for c in key_columns): row
                for row in result.select(data_columns).to_pylist()
            }
    return initial_rows, updates, *snapshots


def assert_table_rows(run, table_name, expected_rows):
    expected = pa.Table.from_pylist(list(expected_rows))
    assert_same_table(
        run.catalog.read(table_name).select(expected.column_names).toArrow(), expected
    )


def test_incremental_refresh_upserts_into_all_gold_tables(spark, run, revision):
    initial_rows, updates, before, after = revision
    for rows in (initial_rows, initial_rows + updates):
        incremental_run = make_next_run(run, refresh_mode="incremental")
        jobs.refresh_gold_tables(incremental_run, table(spark, "match_records", rows))
    for name in GOLD_TABLES:
        assert_table_rows(run, name, (before[name] | after[name]).values())


def test_delivery_updates_all_tables_idempotently(spark, run, revision):
    initial_rows, updates, _, after = revision
    deliveries.load_history(run, table(spark, "match_records", initial_rows))
    lines_df = table(
        spark,
        "match_csv_lines",
        make_delivery([*map(csv_line, updates), MALFORMED_LINE]),
    )
    first_status, replay_status = (
        deliveries.apply_delivery(make_next_run(run), lines_df) for _ in range(2)
    )
    assert (
        first_status.rows_in,
        replay_status.rows_in,
        run.catalog.read(QUARANTINE.name).count(),
    ) == (4, 0, 1)
    for name, rows in after.items():
        spec = GOLD.get(name, SILVER)
        assert_table_rows(run, spec.name, rows.values())
        versions = run.table(spec).versions
        assert get_partitions(versions.get(3)) == get_partitions(versions.get(2))
    assert run.catalog.read(MATCH_FEATURES.name).count() == 31


def test_delivery_reports_change_counts_per_table(spark, tmp_path, revision):
    initial_rows, updates, before, after = revision
    append_source_file(tmp_path, "match_records", initial_rows)
    append_source_file(
        tmp_path, "match_csv_lines", make_delivery(map(csv_line, updates))
    )
    report = index_by_key(
        match_loads.match_delivery_apply(spark, str(tmp_path)), "dataset"
    )
    assert set(report) == set(after) and report["match_silver_load"][1:] == (
        1,
        1,
        1,
        29,
    )
    for name, new_rows in after.items():
        old_rows = before[name]
        unchanged_flags = [
            old_rows[key] == new_rows[key] for key in old_rows.keys() & new_rows.keys()
        ]
        inserted = len(new_rows) - len(unchanged_flags)
        deleted = len(old_rows) - len(unchanged_flags)
        assert report[name][1:] == (
            inserted,
            unchanged_flags.count(False),
            deleted,
            unchanged_flags.count(True),
        )


def test_rankings_view_scans_source_at_most_three_times(spark, test_data):
    rankings_df = match_loads.team_rankings(spark, str(test_data / "sf0.001"))
    assert (
        rankings_df.collect() and get_physical_plan(rankings_df).count("FileScan") <= 3
    )
