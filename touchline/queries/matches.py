"""Match analytics over the latest valid version of every match in `match_records`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.match import form, network, perspectives, records, trends, upsets
from touchline.queries.inputs import load_silver_matches, materialize_match_results
from touchline.sources.tables import read_table


def team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per match, one from each team's perspective."""
    return perspectives.team_matches(load_silver_matches(spark, data_dir))


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's all-time wins, draws, losses and goals, with a home and away split."""
    return records.team_performance(load_silver_matches(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for every pair of teams that have played each other."""
    return records.head_to_head(load_silver_matches(spark, data_dir))


def stage_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record by tournament stage type."""
    return records.stage_performance(load_silver_matches(spark, data_dir))


def knockout_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams by win rate in quarter-finals and later rounds."""
    return records.knockout_specialists(stage_performance(spark, data_dir))


def team_attack_defence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by goals scored and by goals conceded per match."""
    return records.attack_and_defence(load_silver_matches(spark, data_dir))


def team_decayed_form(
    spark: SparkSession, data_dir: str, as_of: date = date(2023, 1, 1)
) -> DataFrame:
    """Return each team's record before `as_of`, with time decay applied to older matches."""
    return records.decayed_form(load_silver_matches(spark, data_dir), as_of)


def tournament_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tournament's matches, goals, draws, extra time, shoot-outs and dates."""
    return trends.tournament_summary(load_silver_matches(spark, data_dir))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home team results by decade, stage and host country."""
    return trends.home_advantage(load_silver_matches(spark, data_dir))


def home_advantage_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home and away win rates by decade."""
    return trends.home_advantage_by_era(home_advantage(spark, data_dir))


def era_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trends in scoring, outcomes and goal margins by decade."""
    return trends.era_trends(load_silver_matches(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rolling five- and ten-match form before every match."""
    return form.team_form(materialize_match_results(spark, data_dir))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's streak and unbeaten run before every match."""
    return form.team_streaks(materialize_match_results(spark, data_dir))


def head_to_head_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two teams' head-to-head record before each match."""
    return form.prior_head_to_head(materialize_match_results(spark, data_dir))


def fixture_features_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up both teams' precomputed form features as of each fixture date, without look-ahead."""
    return form.fixture_form(
        read_table(spark, data_dir, "fixtures"), team_form(spark, data_dir)
    )


def upset_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each match's favourite and underdog by all-time win rate and flag upsets."""
    return upsets.upset_analysis(load_silver_matches(spark, data_dir))


def upset_analysis_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag upsets using point-in-time win rates from before each match."""
    return upsets.prior_upset_analysis(materialize_match_results(spark, data_dir))


def upset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upset rate, grouped by the gap between the teams' all-time win rates."""
    return upsets.upset_summary(upset_analysis(spark, data_dir))


def team_strength_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's opponent-adjusted strength rating."""
    return network.strength_rating(load_silver_matches(spark, data_dir))


def team_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group team IDs linked by shared names to resolve renamed and successor teams."""
    return network.identity_groups(load_silver_matches(spark, data_dir))
