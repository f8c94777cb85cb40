"""Player jobs: bronze CSV ingestion, quality-checked silver totals and gold leaderboards."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame

from touchline.jobs.csv_ingest import ingest_sources
from touchline.jobs.run import Run, Stages, StageStatus, format_failed_checks
from touchline.operators.checks import (
    Check,
    control_totals,
    min_rows,
    no_nulls,
    none_where,
    unique,
    verify_checks,
)
from touchline.operators.lookup import prevent_broadcast
from touchline.operators.stacking import union_with_label
from touchline.plans.player import attributes, leaders, repair, totals
from touchline.session import (
    materialize,
    create_report_df,
    parallel_map,
    run_concurrently,
)
from touchline.sources.tables import TableReader
from touchline.storage.catalog import TableSpec

SOURCES = (
    "players",
    "bookings",
    "goals",
    "penalty_kicks",
    "substitutions",
    "squads",
    "match_records",
    "player_appearances",
)

# Silver dataset names for each event table.
PER_TOURNAMENT_DATASETS = {
    "goals": "goals_per_tournament",
    "bookings": "bookings_per_tournament",
    "substitutions": "subs_per_tournament",
    "penalty_kicks": "penalties_per_tournament",
}
ALL_TIME_DATASETS = {
    "goals": "total_goals",
    "bookings": "total_bookings",
    "substitutions": "total_subs",
    "penalty_kicks": "total_penalties",
}
MATCHES = "matches_with_year"
QUALITY_GATE_REPORT = "player_gate_report"
EVENT_QUARANTINE = "event_quarantine"
# The column summed to reconcile each event table's silver datasets.
CONTROL_TOTAL_COLUMNS = {
    "goals": "num_goals",
    "bookings": "num_bookings",
    "substitutions": "times_subbed_on",
    "penalty_kicks": "penalty_shootout_goals",
}


def _spec(name: str, layer: str, comment: str, keys: Sequence[str] = ()) -> TableSpec:
    return TableSpec(name, layer, comment, keys, properties={"subject": "players"})


SILVER_TABLES = (
    _spec(MATCHES, "silver", "Every loaded match row, with the year of its date."),
    *(
        _spec(
            name,
            "silver",
            f"Each player's {kind} per tournament, with gender and position.",
        )
        for kind, name in PER_TOURNAMENT_DATASETS.items()
    ),
    *(
        _spec(
            name, "silver", f"Each player's {kind} over all tournaments, with gender."
        )
        for kind, name in ALL_TIME_DATASETS.items()
    ),
)
TOP_SCORERS = _spec(
    "top_scorers", "gold", "Each tournament's top five scorers, with ties."
)
CAREERS = _spec(
    "player_careers", "gold", "The career figures of every scorer.", totals.PLAYER_KEYS
)


def _build_checks(
    required: list[str], keys: list[str], metric: str | None = None
) -> list[Check]:
    metric_checks = [none_where("negative_metric", f"{metric} < 0")] if metric else []
    return [
        min_rows("row_count"),
        *no_nulls(required),
        unique("duplicates", keys),
        *metric_checks,
    ]


_PLAYER_TOURNAMENT_KEY = ["player_id", "tournament_id"]
_PLAYER_TEAM_KEY = ["player_id", "team_name"]
QUALITY_GATE_CHECKS = {
    "goals_per_tournament": _build_checks(
        _PLAYER_TOURNAMENT_KEY, [*_PLAYER_TOURNAMENT_KEY, "team_name"], "num_goals"
    ),
    "bookings_per_tournament": _build_checks(
        _PLAYER_TOURNAMENT_KEY, _PLAYER_TOURNAMENT_KEY, "num_bookings"
    ),
    "subs_per_tournament": _build_checks(
        _PLAYER_TOURNAMENT_KEY, _PLAYER_TOURNAMENT_KEY
    ),
    "penalties_per_tournament": _build_checks(
        _PLAYER_TOURNAMENT_KEY, _PLAYER_TOURNAMENT_KEY
    ),
    "total_goals": _build_checks(["player_id"], _PLAYER_TEAM_KEY, "num_goals"),
    "total_bookings": _build_checks(["player_id"], _PLAYER_TEAM_KEY),
    "total_subs": _build_checks(["player_id"], _PLAYER_TEAM_KEY),
    "total_penalties": _build_checks(["player_id"], _PLAYER_TEAM_KEY),
}


def build_stages(folder: str, multiline: bool = False) -> Stages:
    """Build the bronze, silver and gold stages for the CSV sources in `folder`."""
    return {
        "player_bronze": partial(ingest_bronze, folder=folder, multiline=multiline),
        "player_silver": load_silver,
        "player_gold": publish_gold,
    }


def build_repair_stages(sources: TableReader) -> Stages:
    """Build the repair, silver and gold stages for typed events with data quality issues."""

    def make_repaired_reader(run: Run) -> TableReader:
        read_repaired = run.reader("repaired")
        return lambda name: (
            read_repaired(name) if name in totals.EVENT_KINDS else sources(name)
        )

    return {
        "player_repair": partial(repair_events, sources=sources),
        "player_silver": lambda run: load_silver(run, make_repaired_reader(run)),
        "player_gold": partial(publish_gold, bronze=sources),
    }


def ingest_bronze(run: Run, folder: str, multiline: bool = False) -> StageStatus:
    """Ingest the eight CSV sources for the player analysis as typed bronze datasets."""
    return ingest_sources(run, "player_bronze", folder, SOURCES, multiline)


def repair_events(run: Run, sources: TableReader) -> StageStatus:
    """Overwrite the four repaired event datasets and the quarantine of events with missing keys."""
    events = {kind: sources(kind) for kind in totals.EVENT_KINDS}
    names_df = materialize(
        repair.resolve_player_names(events.values(), sources("players"))
    )
    outputs = {
        kind: repair.repaired_events(df, names_df) for kind, df in events.items()
    }
    quarantined = {
        kind: repair.get_quarantined_events(df) for kind, df in events.items()
    }
    outputs[EVENT_QUARANTINE] = union_with_label(quarantined, "dataset")

    def write_dataset(name: str) -> tuple[str, int]:
        return name, run.dataset("repaired", name).overwrite(outputs[name]).rows

    row_counts = dict(parallel_map(run.spark, write_dataset, outputs))
    quarantined_count = row_counts.pop(EVENT_QUARANTINE)
    valid_count = sum(row_counts.values())
    return run.finish(
        "player_repair",
        valid_count + quarantined_count,
        valid_count,
        row_counts=row_counts,
        quarantined=quarantined_count,
    )


def load_silver(run: Run, bronze: TableReader | None = None) -> StageStatus:
    """Write the nine silver datasets and publish them only if the quality gate passes.

    The gate validates the written files, and its report is saved as a separate dataset.
    Publishing only points the catalog at those files, so after a failure the catalog tables
    still serve the last data that passed.
    """
    bronze = bronze or run.reader("bronze")
    matches_df = bronze("match_records").selectExpr("*", "year(match_date) AS year")
    row_counts, matches_result = run_concurrently(
        run.spark,
        lambda: write_player_totals(run, bronze),
        lambda: run.dataset("silver", MATCHES).overwrite(matches_df),
    )
    row_counts[MATCHES] = matches_result.rows
    coverage, violations = run_concurrently(
        run.spark, lambda: _compute_position_coverage(run), lambda: _gate(run)
    )
    if not violations:
        for spec in SILVER_TABLES:
            run.table(spec).publish()
    return run.finish(
        "player_silver",
        rows_out=sum(row_counts.values()),
        violations=violations,
        row_counts=row_counts,
        position_coverage=coverage,
    )


def _compute_position_coverage(run: Run) -> dict[str, float | None]:
    """Return the percentage of rows with a position in each stored per-tournament dataset."""
    silver = run.reader("silver")
    names = list(PER_TOURNAMENT_DATASETS.values())
    combined_df = union_with_label({name: silver(name) for name in names}, "dataset")
    coverage_df = attributes.position_coverage(combined_df, names)
    return dict(coverage_df.select("dataset", "coverage_pct").collect())


def _gate(run: Run) -> list[str]:
    """Run the quality checks on the stored datasets, write the report and return the failures."""
    silver = run.reader("silver")
    results = {
        name: verify_checks(silver(name), checks)
        for name, checks in QUALITY_GATE_CHECKS.items()
    }
    run.dataset("silver", QUALITY_GATE_REPORT).overwrite(
        union_with_label(results, "df_name")
    )
    return format_failed_checks(silver(QUALITY_GATE_REPORT))


def write_player_totals(
    run: Run, bronze: TableReader, per_tournament: Collection[str] = totals.EVENT_KINDS
) -> dict[str, int]:
    """Overwrite the player aggregate datasets and return their row counts.

    Every event kind gets an all-time dataset. Kinds in `per_tournament` also get a per-tournament
    dataset, which is rolled up into their all-time totals to save a scan and a gender lookup.
    """
    genders_df, positions_df = run_concurrently(
        run.spark,
        lambda: prevent_broadcast(
            materialize(attributes.player_genders(bronze("players")))
        ),
        lambda: prevent_broadcast(
            materialize(attributes.tournament_positions(bronze("squads")))
        ),
    )

    def write_totals(kind: str) -> dict[str, int]:
        all_time_dataset = run.dataset("silver", ALL_TIME_DATASETS[kind])
        if kind not in per_tournament:
            all_time_df = attributes.with_gender(
                totals.aggregate_all_time(bronze(kind), kind), genders_df
            )
            return {
                ALL_TIME_DATASETS[kind]: all_time_dataset.overwrite(all_time_df).rows
            }

        tournament_df = totals.aggregate_per_tournament(bronze(kind), kind)
        enriched_df = attributes.with_position(
            attributes.with_gender(tournament_df, genders_df), positions_df
        )
        tournament_dataset = run.dataset("silver", PER_TOURNAMENT_DATASETS[kind])
        return {
            PER_TOURNAMENT_DATASETS[kind]: tournament_dataset.overwrite(
                enriched_df
            ).rows,
            ALL_TIME_DATASETS[kind]: all_time_dataset.overwrite(
                totals.roll_up_to_all_time(tournament_dataset.read(), kind)
            ).rows,
        }

    counts_per_kind = parallel_map(run.spark, write_totals, totals.EVENT_KINDS)
    return {
        name: row_count
        for counts in counts_per_kind
        for name, row_count in counts.items()
    }


def publish_gold(run: Run, bronze: TableReader | None = None) -> StageStatus:
    """Rebuild the top scorer and career tables from the stored silver datasets and the squads."""
    bronze = bronze or run.reader("bronze")
    silver = run.reader("silver")
    outputs = [
        (TOP_SCORERS, leaders.top_scorers(silver(PER_TOURNAMENT_DATASETS["goals"]))),
        (
            CAREERS,
            totals.scorer_careers(
                lambda kind: silver(ALL_TIME_DATASETS[kind]), bronze("squads")
            ),
        ),
    ]

    def publish_table(output: tuple[TableSpec, DataFrame]) -> tuple[str, int]:
        spec, df = output
        return spec.name, run.table(spec).overwrite(df).rows

    row_counts = dict(parallel_map(run.spark, publish_table, outputs))
    return run.finish(
        "player_gold", rows_out=sum(row_counts.values()), row_counts=row_counts
    )


def build_run_report(run: Run, published: bool) -> DataFrame:
    """Report the row count, control total and failed check count of each stored player dataset.

    Metrics for the gold tables are null unless `published` is true.
    """
    gate_report_df = run.reader("silver")(QUALITY_GATE_REPORT)
    failure_counts = dict(
        gate_report_df.filter("NOT passed").groupBy("df_name").count().collect()
    )
    datasets = {
        names[kind]: ("silver", names[kind], control_col)
        for kind, control_col in CONTROL_TOTAL_COLUMNS.items()
        for names in (ALL_TIME_DATASETS, PER_TOURNAMENT_DATASETS)
    }
    datasets["top_scorers"] = ("gold", TOP_SCORERS.name, "num_goals")
    datasets["career_summary"] = ("gold", CAREERS.name, "career_bookings")

    def build_report_row(label: str) -> tuple:
        layer, name, control_col = datasets[label]
        if layer == "gold" and not published:
            return label, layer, None, None, None, published
        metrics = control_totals(run.reader(layer)(name), control_col).first()
        failed_count = failure_counts.get(name, 0) if layer == "silver" else None
        return label, layer, *metrics, failed_count, published

    return create_report_df(
        run.spark,
        parallel_map(run.spark, build_report_row, datasets),
        "dataset string, stage string, row_count bigint, control_total bigint, failed_checks int,"
        " published boolean",
    )
