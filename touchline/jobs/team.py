"""Team jobs: bronze CSV ingestion, silver event flags and gold scorecards."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from touchline.jobs.csv_ingest import ingest_sources
from touchline.jobs.run import Run, Stages, StageStatus
from touchline.plans.team import flags, scorecards
from touchline.plans.team.scorecards import ALL_TIME_KEYS, PER_YEAR_KEYS
from touchline.session import parallel_map
from touchline.sources.tables import TableReader
from touchline.storage.catalog import TableSpec

SOURCES = ("teams", "squads", "goals", "penalty_kicks", "substitutions", "bookings")

# Maps each silver dataset to its bronze source and transformation.
SILVER = {
    "goal_flags": ("goals", flags.goal_flags),
    "booking_flags": ("bookings", flags.booking_flags),
    "substitution_flags": ("substitutions", flags.substitution_flags),
    "penalty_flags": ("penalty_kicks", flags.penalty_flags),
}


@dataclass(frozen=True)
class GoldTable:
    """Definition of a gold scorecard: silver source, transformation, keys and table comment."""

    source: str
    plan: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    comment: str


GOLD = {
    "team_goals_rank": GoldTable(
        "goal_flags",
        scorecards.goals_ranking,
        ALL_TIME_KEYS,
        "Teams ranked by all their goals.",
    ),
    "team_top_by_year": GoldTable(
        "goal_flags",
        scorecards.top_team_per_year,
        ["year"],
        "Each year's top-scoring team.",
    ),
    "team_discipline_year": GoldTable(
        "booking_flags",
        scorecards.discipline_per_year,
        PER_YEAR_KEYS,
        "Cards and aggression by year.",
    ),
    "team_discipline_total": GoldTable(
        "booking_flags",
        scorecards.discipline_all_time,
        ALL_TIME_KEYS,
        "All-time cards and aggression.",
    ),
    "team_tactical_year": GoldTable(
        "substitution_flags",
        scorecards.tactics_per_year,
        PER_YEAR_KEYS,
        "Use of substitutes by year.",
    ),
    "team_penalty_year": GoldTable(
        "penalty_flags",
        scorecards.penalties_per_year,
        PER_YEAR_KEYS,
        "Shoot-out finishing by year.",
    ),
    "team_penalty_total": GoldTable(
        "penalty_flags",
        scorecards.penalties_all_time,
        ALL_TIME_KEYS,
        "All-time shoot-out kicks.",
    ),
}


def stages(folder: str, multiline: bool = False) -> Stages:
    """Build the bronze, silver and gold stages for the CSV sources in `folder`."""
    return {
        "team_bronze": partial(ingest_bronze, folder=folder, multiline=multiline),
        "team_silver": load_silver,
        "team_gold": publish_gold,
    }


def ingest_bronze(run: Run, folder: str, multiline: bool = False) -> StageStatus:
    """Ingest the six CSV sources for the team analysis as typed bronze datasets."""
    return ingest_sources(run, "team_bronze", folder, SOURCES, multiline)


def load_silver(run: Run, bronze: TableReader | None = None) -> StageStatus:
    """Overwrite the four flagged event datasets, reading this run's bronze layer by default."""
    bronze = bronze or run.reader("bronze")

    def load_dataset(name: str) -> tuple[str, int]:
        source, transform = SILVER[name]
        return (
            name,
            run.dataset("silver", name).overwrite(transform(bronze(source))).rows,
        )

    row_counts = dict(parallel_map(run.spark, load_dataset, SILVER))
    total_count = sum(row_counts.values())
    return run.finish(
        "team_silver", rows_in=total_count, rows_out=total_count, row_counts=row_counts
    )


def publish_gold(run: Run) -> StageStatus:
    """Overwrite the seven scorecards, each a Parquet dataset published as a catalog table."""
    silver = run.reader("silver")

    def publish_table(name: str) -> tuple[str, int]:
        gold = GOLD[name]
        properties = {"subject": "teams", "source_table": gold.source}
        table = run.table(
            TableSpec(name, "gold", gold.comment, gold.keys, properties=properties)
        )
        return name, table.overwrite(gold.plan(silver(gold.source))).rows

    row_counts = dict(parallel_map(run.spark, publish_table, GOLD))
    return run.finish(
        "team_gold",
        rows_out=sum(row_counts.values()),
        row_counts=row_counts,
        tables=run.catalog.names(),
    )
