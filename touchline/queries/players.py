"""Player analytics over match events, appearances, squads and the players table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs import player as jobs
from touchline.jobs.run import Run, run_stages
from touchline.operators.stacking import union_by_name, union_with_label
from touchline.plans.player import attributes, leaders, totals
from touchline.plans.player.totals import EVENT_KINDS, PLAYER_KEYS
from touchline.session import materialize
from touchline.sources.tables import TableReader, read_table, make_table_reader


def player_goals_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals per player and tournament, with gender and position."""
    return _per_tournament(spark, data_dir, "goals")


def player_bookings_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards per player and tournament, with gender and position."""
    return _per_tournament(spark, data_dir, "bookings")


def player_subs_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count substitutions (on and off) per player and tournament, with gender and position."""
    return _per_tournament(spark, data_dir, "substitutions")


def player_pens_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shoot-out kicks and goals per player and tournament, with gender and position."""
    return _per_tournament(spark, data_dir, "penalty_kicks")


def player_goals_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time goal counts per scorer, with gender."""
    return _get_all_time_totals(spark, data_dir, "goals")


def player_bookings_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time card counts per booked player, with gender."""
    return _get_all_time_totals(spark, data_dir, "bookings")


def player_subs_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time substitution counts (on and off) per substituted player, with gender."""
    return _get_all_time_totals(spark, data_dir, "substitutions")


def player_pens_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time shoot-out kick and goal counts per penalty taker, with gender."""
    return _get_all_time_totals(spark, data_dir, "penalty_kicks")


def player_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career goals, cards, substitutions and shoot-out kicks for players with any event."""
    tables = make_table_reader(spark, data_dir)
    careers = totals.career_totals(tables)
    metric_columns = careers.drop(*PLAYER_KEYS).columns
    return _with_gender(careers, tables).select(*PLAYER_KEYS, "gender", *metric_columns)


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's position in their most recent tournament."""
    return attributes.latest_position(read_table(spark, data_dir, "squads"))


def position_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the player-tournament rows that match a squad position, for each event table."""
    tables = make_table_reader(spark, data_dir)
    keys_by_kind = {
        kind: tables(kind).select(*PLAYER_KEYS, "tournament_id") for kind in EVENT_KINDS
    }
    player_positions = _with_position(
        union_with_label(keys_by_kind, "dataset").distinct(), tables
    )
    return attributes.position_coverage(player_positions, EVENT_KINDS)


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five scorers in each tournament, including ties."""
    tables = make_table_reader(spark, data_dir)
    scorers = totals.aggregate_per_tournament(tables("goals"), "goals")
    return leaders.top_scorers(materialize(scorers), squads=tables("squads"))


def all_time_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top ten for goals, bookings, substitutions and shoot-out goals."""
    return leaders.all_time_leaders(
        totals.career_totals(make_table_reader(spark, data_dir))
    )


def player_scoring_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tournament's scorers by goals per match played."""
    tables = make_table_reader(spark, data_dir)
    return leaders.scoring_rate(tables("goals"), tables("player_appearances"))


def least_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten players with the fewest bookings, breaking ties by most matches played."""
    tables = make_table_reader(spark, data_dir)
    return leaders.least_booked(tables("player_appearances"), tables("bookings"))


def most_subbed_per_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players most often substituted off and most often brought on per tournament."""
    return leaders.most_substituted(read_table(spark, data_dir, "substitutions"))


def load_player_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the player datasets, publish them if the quality gate passes, and return its report."""
    run = Run.scratch(spark)
    jobs.load_silver(run, make_table_reader(spark, data_dir))
    return run.dataset("silver", jobs.QUALITY_GATE_REPORT).read()


def publish_player_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish top scorers and career summaries, and return the summary of every scorer."""
    run = Run.scratch(spark)
    bronze_reader = make_table_reader(spark, data_dir)
    jobs.write_player_totals(run, bronze_reader, per_tournament=["goals"])
    jobs.publish_gold(run, bronze_reader)
    return run.catalog.read(jobs.CAREERS.name)


def repair_player_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events with canonical player names, quarantine those missing keys, and return both."""
    run = Run.scratch(spark)
    jobs.repair_events(run, make_table_reader(spark, data_dir))
    repaired_reader = run.reader("repaired")
    repaired = union_with_label(
        {kind: repaired_reader(kind) for kind in EVENT_KINDS}, "dataset"
    )
    return union_by_name([repaired, repaired_reader(jobs.EVENT_QUARANTINE)]).select(
        *("dataset", "key_id", "player_id", "tournament_id"),
        *("team_name", "family_name", "given_name", "status"),
    )


def run_player_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair events, publish silver and gold if the quality gate passes, and report per dataset."""
    run = Run.scratch(spark)
    statuses = run_stages(
        run, jobs.build_repair_stages(make_table_reader(spark, data_dir))
    )
    return jobs.build_run_report(
        run, published=all(status.succeeded for status in statuses)
    )


def _per_tournament(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    tables = make_table_reader(spark, data_dir)
    return _with_position(
        _with_gender(totals.aggregate_per_tournament(tables(kind), kind), tables),
        tables,
    )


def _get_all_time_totals(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    tables = make_table_reader(spark, data_dir)
    return _with_gender(totals.aggregate_all_time(tables(kind), kind), tables)


def _with_gender(rows: DataFrame, tables: TableReader) -> DataFrame:
    return attributes.with_gender(rows, attributes.player_genders(tables("players")))


def _with_position(rows: DataFrame, tables: TableReader) -> DataFrame:
    return attributes.with_position(
        rows, attributes.tournament_positions(tables("squads"))
    )
