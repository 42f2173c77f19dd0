"""Entry points that fit each model to a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from hoopledger.models import adjusted_scoring, anomalies, forecasts, profiles, ratings
from hoopledger.schemas import GAME_LOGS, TEAMS
from hoopledger.sources.files import read_table, read_tables


def competition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of teams connected by games, within which standings and ratings are comparable."""
    return ratings.find_competition_groups(read_table(spark, data_dir, GAME_LOGS))


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by wins and losses, adjusted for strength of schedule."""
    return ratings.compute_colley_ratings(read_table(spark, data_dir, GAME_LOGS))


def team_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating history over the season."""
    return ratings.compute_elo_ratings(read_table(spark, data_dir, GAME_LOGS))


def opponent_adjusted_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's scoring against an average defence."""
    return adjusted_scoring.opponent_adjusted_scoring(
        *read_tables(spark, data_dir, GAME_LOGS, TEAMS)
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar players by per-game statistics for each player with enough games."""
    return profiles.find_similar_players(
        profiles.build_player_profiles(read_table(spark, data_dir, GAME_LOGS))
    )


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players with enough games into five playing styles."""
    return profiles.cluster_player_archetypes(
        profiles.build_player_profiles(read_table(spark, data_dir, GAME_LOGS))
    )


def next_game_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict points in held-out games from earlier games."""
    return forecasts.next_game_points(read_table(spark, data_dir, GAME_LOGS))


def game_winner_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win probabilities for held-out games from both teams' earlier results."""
    return forecasts.game_winner_forecast(read_table(spark, data_dir, GAME_LOGS))


def impute_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing playing time, and predict it on held-out rows for validation."""
    return forecasts.impute_minutes(read_table(spark, data_dir, GAME_LOGS))


def form_luck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a p-value for each player's recent scoring form."""
    return anomalies.estimate_form_p_values(read_table(spark, data_dir, GAME_LOGS))


def unusual_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect box scores that are multivariate outliers, whether exceptional games or data entry errors."""
    return anomalies.detect_unusual_box_scores(read_table(spark, data_dir, GAME_LOGS))
