"""Team analytics over goals, bookings, substitutions and shoot-out kicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs import team as jobs
from touchline.jobs.run import Run
from touchline.operators.checks import control_totals
from touchline.operators.stacking import union_with_label
from touchline.plans.team import flags, scorecards
from touchline.queries.inputs import load_silver_matches
from touchline.sources.tables import read_table, make_table_reader

# The column summed as a control total to reconcile each published scorecard.
CONTROL_COLUMNS = {
    "team_goals_rank": "rank",
    "team_top_by_year": "total_goals",
    "team_discipline_year": "rank",
    "team_discipline_total": "aggression_rank",
    "team_tactical_year": "rank",
    "team_penalty_year": "rank",
    "team_penalty_total": "penalty_rank",
}


def goal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each goal with its year and an early-goal flag."""
    return flags.goal_flags(read_table(spark, data_dir, "goals"))


def booking_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking with its year and flags for card type and timing."""
    return flags.booking_flags(read_table(spark, data_dir, "bookings"))


def substitution_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each substitution with its year and flags for timing and direction."""
    return flags.substitution_flags(read_table(spark, data_dir, "substitutions"))


def penalty_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shoot-out kick with its year, flagged as scored or missed."""
    return flags.penalty_flags(read_table(spark, data_dir, "penalty_kicks"))


def team_goals_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all teams by the goals credited to them."""
    return scorecards.goals_ranking(goal_flags(spark, data_dir))


def team_goal_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams with at least five matches by goals per match, with a breakdown by goal type."""
    goals = read_table(spark, data_dir, "goals")
    return scorecards.goal_efficiency(goals, load_silver_matches(spark, data_dir))


def team_top_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring team for each year."""
    return scorecards.top_team_per_year(goal_flags(spark, data_dir))


def team_discipline_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's discipline score, category and rank per year."""
    return scorecards.discipline_per_year(booking_flags(spark, data_dir))


def team_discipline_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's all-time discipline score, category and rank."""
    return scorecards.discipline_all_time(booking_flags(spark, data_dir))


def team_tactical_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's substitution usage score, category and rank per year."""
    return scorecards.tactics_per_year(substitution_flags(spark, data_dir))


def team_penalty_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's shoot-out conversion grade and rank per year."""
    return scorecards.penalties_per_year(penalty_flags(spark, data_dir))


def team_penalty_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all teams by shoot-out kicks taken, with their conversion rates."""
    return scorecards.penalties_all_time(penalty_flags(spark, data_dir))


def team_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's attributes with its attack, tactics, discipline and shoot-out metrics."""
    return scorecards.team_profile(
        read_table(spark, data_dir, "teams"),
        goal_flags(spark, data_dir),
        substitution_flags(spark, data_dir),
        booking_flags(spark, data_dir),
        penalty_flags(spark, data_dir),
    )


def load_team_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four flagged datasets to silver and return the yearly count of each flag."""
    run = Run.scratch(spark)
    jobs.load_silver(run, make_table_reader(spark, data_dir))
    silver_reader = run.reader("silver")
    totals = {name: flags.flag_totals(silver_reader(name)) for name in jobs.SILVER}
    return union_with_label(totals, "dataset")


def publish_team_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven scorecards and return the row count and control total of each."""
    run = Run.scratch(spark)
    jobs.load_silver(run, make_table_reader(spark, data_dir))
    jobs.publish_gold(run)
    totals = {
        name: control_totals(run.catalog.read(name), column)
        for name, column in CONTROL_COLUMNS.items()
    }
    return union_with_label(totals, "dataset")
