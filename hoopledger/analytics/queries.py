"""Metrics and reports computed directly from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopledger.analytics import (
    form,
    metrics,
    players,
    reports,
    sketches,
    teammates,
    teams,
)
from hoopledger.schemas import GAME_LOGS, PLAYERS, RAW_GAME_LOGS, TEAMS
from hoopledger.sources.files import read_table, read_tables


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-game and ten-game rolling means of points, rebounds and assists as of every game."""
    return metrics.rolling_stats(read_table(spark, data_dir, GAME_LOGS))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's game count, averages, scoring standard deviation and consistency."""
    return metrics.season_summary(read_table(spark, data_dir, GAME_LOGS))


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's five-game scoring mean as of their latest game."""
    return metrics.recent_form(read_table(spark, data_dir, GAME_LOGS))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the classified, hot and cold players."""
    return metrics.status_counts(
        metrics.classify_form_from_games(read_table(spark, data_dir, GAME_LOGS))
    )


def hot_cold_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players whose latest five-game scoring mean is at least two standard errors from their season mean."""
    logs, players_df = read_tables(spark, data_dir, GAME_LOGS, PLAYERS)
    return reports.hot_cold_players(metrics.classify_form_from_games(logs), players_df)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season averages and consistency for every player with at least 40 games."""
    return reports.leaderboard(
        season_summary(spark, data_dir), read_table(spark, data_dir, PLAYERS)
    )


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten qualified players by points per game."""
    return reports.leaders(leaderboard(spark, data_dir), "pts_avg")


def top_rebounders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten qualified players by rebounds per game."""
    return reports.leaders(leaderboard(spark, data_dir), "reb_avg")


def top_playmakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten qualified players by assists per game."""
    return reports.leaders(leaderboard(spark, data_dir), "ast_avg")


def most_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most consistent qualified players who average at least 15 points."""
    return reports.most_consistent(leaderboard(spark, data_dir))


def stat_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every qualified player in points, rebounds and assists."""
    return reports.stat_ranks(season_summary(spark, data_dir))


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten scorers as of each game date."""
    return reports.leaderboard_history(
        *read_tables(spark, data_dir, GAME_LOGS, PLAYERS)
    )


def player_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List players with at least one game, sorted by name."""
    return reports.player_list(*read_tables(spark, data_dir, GAME_LOGS, PLAYERS))


def resolve_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name in the player list to a player id and count the players who share that name."""
    return reports.resolve_players(*read_tables(spark, data_dir, GAME_LOGS, PLAYERS))


def player_trend(
    spark: SparkSession, data_dir: str, player_id: int | None = None
) -> DataFrame:
    """Return one player's game-by-game scoring, defaulting to the first player in the player list."""
    logs, lookup = read_tables(spark, data_dir, GAME_LOGS, PLAYERS)
    return reports.trend_from_games(
        logs,
        reports.resolve_player_id(logs, lookup) if player_id is None else player_id,
    )


def team_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teams by distinct players, points per player-game and total points."""
    return reports.team_comparison(*read_tables(spark, data_dir, GAME_LOGS, TEAMS))


def form_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's hot/cold status after every game, once they reach the minimum game count."""
    return form.form_history(read_table(spark, data_dir, GAME_LOGS))


def form_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hot and cold streak of the season."""
    return form.form_streaks(read_table(spark, data_dir, GAME_LOGS))


def form_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean scoring over the five games following each status."""
    return form.form_follow_up(read_table(spark, data_dir, GAME_LOGS))


def multi_stat_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify players as hot, cold or normal in points, rebounds and assists."""
    return form.multi_stat_outliers(read_table(spark, data_dir, GAME_LOGS))


def shooting_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's shooting percentages and points per 36 minutes."""
    return players.shooting_efficiency(read_table(spark, data_dir, GAME_LOGS))


def player_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's averages by venue, result and rest."""
    return players.player_splits(read_table(spark, data_dir, GAME_LOGS))


def player_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each player's consecutive games with one team into stints."""
    return players.player_stints(read_table(spark, data_dir, GAME_LOGS))


def season_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's highest-scoring game and double-double and triple-double counts."""
    return players.season_highs(read_table(spark, data_dir, GAME_LOGS))


def scoring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear scoring trend per player to identify who is improving or declining."""
    return players.scoring_trend(read_table(spark, data_dir, GAME_LOGS))


def teammate_with_without(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's scoring with and without each regular teammate."""
    return teammates.teammate_with_without(read_table(spark, data_dir, GAME_LOGS))


def team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game logs into one box score per team and game."""
    return teams.team_game_totals(*read_tables(spark, data_dir, GAME_LOGS, TEAMS))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record, last ten results and current streak."""
    return teams.team_standings(*read_tables(spark, data_dir, GAME_LOGS, TEAMS))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's wins and losses against each opponent, a tiebreaker for the standings."""
    return teams.head_to_head(read_table(spark, data_dir, GAME_LOGS))


def team_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top three players in points, rebounds and assists per game."""
    return teams.team_leaders(*read_tables(spark, data_dir, GAME_LOGS, PLAYERS, TEAMS))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify teams as hot, cold or normal by their scoring over the last five games."""
    return teams.team_form(*read_tables(spark, data_dir, GAME_LOGS, TEAMS))


def opponent_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare defences by the statistics they allow to opposing players."""
    return teams.opponent_allowed(*read_tables(spark, data_dir, GAME_LOGS, TEAMS))


def team_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up players, games and points by team and month, with subtotals."""
    return teams.team_month_rollup(read_table(spark, data_dir, GAME_LOGS))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player and game counts per day, per month and overall."""
    return sketches.approx_coverage(read_table(spark, data_dir, GAME_LOGS))


def approx_stat_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate single-game percentiles per month and overall."""
    return sketches.approx_stat_percentiles(read_table(spark, data_dir, GAME_LOGS))


def approx_heavy_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player ids with over 0.1% of the raw rows, such as placeholder ids and heavily duplicated records."""
    return sketches.approx_heavy_keys(
        read_table(spark, data_dir, RAW_GAME_LOGS), "player_id"
    )
