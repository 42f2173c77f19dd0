"""Dashboard reports. Ties are broken by id or name to keep the ordering deterministic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    lead,
    lit,
    sort_array,
    when,
)

from hoopledger.analytics.metrics import HEADLINE_STATS, SEASON_PLACES, rolling_stats
from hoopledger.functions.numbers import round_metric, rounded_ratio
from hoopledger.functions.ordering import game_order
from hoopledger.operators.lookup import lookup_join
from hoopledger.operators.ranking import bottom_k, top_n_per_key, top_k
from hoopledger.operators.timeline import Timeline
from hoopledger.sources.scratch import materialize_with_metrics

QUALIFYING_GAMES = 40
CONSISTENT_MIN_POINTS = 15
DEFAULT_TOP_K = 10
TREND_COLUMNS = (
    "player_id",
    "game_id",
    "game_date",
    "points",
    "pts_roll5",
    "pts_roll10",
)


def name_order() -> list[Column]:
    return [asc_nulls_last("full_name"), asc("player_id")]


def zscore_order() -> list[Column]:
    return [desc("pts_zscore"), asc("player_id")]


def team_order() -> list[Column]:
    return [desc_nulls_first("total_points"), asc_nulls_last("team")]


def with_player_name(player_stats: DataFrame, players: DataFrame) -> DataFrame:
    """Join ``full_name`` onto a table with few rows per player, dropping rows with no match in ``players``."""
    return player_stats.join(players.select("player_id", "full_name"), "player_id")


def leaderboard(
    summary: DataFrame, players: DataFrame, min_games: int = QUALIFYING_GAMES
) -> DataFrame:
    """Return season averages and consistency for every player with at least ``min_games`` games."""
    qualified = with_player_name(
        summary.filter(col("games_played") >= min_games), players
    )
    return qualified.select(
        "player_id",
        "full_name",
        "games_played",
        "pts_avg",
        "reb_avg",
        "ast_avg",
        "pts_consistency",
    )


def leaders(
    leaderboard_df: DataFrame, metric_col: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return a leaderboard's top ``k`` players by ``metric_col``: ``pts_avg``, ``reb_avg`` or ``ast_avg``."""
    return top_k(
        leaderboard_df.select("player_id", "full_name", metric_col),
        metric_col,
        k,
        ties="player_id",
    )


def most_consistent(
    df: DataFrame, min_points: float = CONSISTENT_MIN_POINTS, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return a leaderboard's ``k`` most consistent scorers among those averaging at least ``min_points``."""
    scorers = df.filter(col("pts_avg") >= min_points)
    return bottom_k(
        scorers.select("player_id", "full_name", "pts_avg", "pts_consistency"),
        "pts_consistency",
        k,
        ties="player_id",
    )


def stat_ranks(summary: DataFrame, min_games: int = QUALIFYING_GAMES) -> DataFrame:
    """Rank every qualified player in each headline statistic; ties share a rank.

    Ranks are derived from cumulative counts over the distinct averages, which avoids sorting the player rows.
    """
    averages = [
        col(f"{prefix}_avg").alias(stat) for stat, prefix in HEADLINE_STATS.items()
    ]
    player_stats, player_counts = materialize_with_metrics(
        summary.filter(col("games_played") >= min_games)
        .unpivot("player_id", averages, "stat", "average")
        .filter("average IS NOT NULL")
        .selectExpr("player_id", "struct(stat, average) AS level"),
        **{stat: count_if(col("level.stat") == stat) for stat in HEADLINE_STATS},
    )
    value_counts = (
        player_stats.groupBy("level")
        .agg(count("*").alias("tied"))
        .select("level", "level.*", "tied")
    )
    cumulative = Timeline.of(value_counts, ["stat"], ["average"]).with_running_totals(
        {"at_or_below": col("tied")}
    )
    total_players = coalesce(
        *(when(col("stat") == stat, player_counts[stat]) for stat in HEADLINE_STATS)
    )
    ranks = cumulative.rows().select(
        "level",
        (total_players - col("at_or_below") + 1).alias("place"),
        (col("at_or_below") / total_players).alias("share_at_or_below"),
    )
    ranked = lookup_join(player_stats, ranks, "level", "inner", spread_by=["player_id"])
    return ranked.select("player_id", "level.*", "place", "share_at_or_below")


def leaderboard_history(
    logs: DataFrame,
    players: DataFrame,
    min_games: int = QUALIFYING_GAMES,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` scorers as of each game date.

    Games are pre-aggregated per player and date, so window partitions and the date array are bounded by the number
    of calendar days. Each player's running totals are then forward-filled until their next game, and each date is
    limited to ``k`` players before the shuffle.
    """
    dated_logs = logs.filter("game_date IS NOT NULL")
    game_dates = dated_logs.agg(sort_array(collect_set("game_date"))).scalar()
    player_window = Window.partitionBy("player_id").orderBy("game_date")
    running_totals = (
        dated_logs.filter("points IS NOT NULL")
        .groupBy("player_id", "game_date")
        .agg(count("*").alias("games"), F.sum("points").alias("points"))
        .select(
            "player_id",
            "game_date",
            lead("game_date").over(player_window).alias("next_date"),
            F.sum("games").over(player_window).alias("games"),
            F.sum("points").over(player_window).alias("points"),
        )
        .filter(col("games") >= min_games)
    )
    start_pos = array_position(game_dates, col("game_date"))
    end_pos = coalesce(
        array_position(game_dates, col("next_date")), array_size(game_dates) + 1
    )
    daily_stats = with_player_name(running_totals, players).select(
        explode(
            F.slice(
                game_dates, start_pos.cast("int"), (end_pos - start_pos).cast("int")
            )
        ).alias("as_of_date"),
        "player_id",
        "full_name",
        col("games").cast("int").alias("games_played"),
        round_metric(col("points") / col("games"), SEASON_PLACES).alias("pts_avg"),
    )
    daily_leaders = top_n_per_key(
        daily_stats, ["as_of_date"], [desc("pts_avg"), "player_id"], k
    )
    return daily_leaders.select(
        "as_of_date", "place", "player_id", "full_name", "games_played", "pts_avg"
    )


def player_list(games: DataFrame, players: DataFrame) -> DataFrame:
    """List players that appear in ``games`` (box scores or a table derived from them), sorted by name."""
    return _players_with_games(games, players).orderBy(*name_order())


def resolve_players(games: DataFrame, players: DataFrame) -> DataFrame:
    """Resolve each name in the player list to its lowest player id and count the players who share that name."""
    named_df = _players_with_games(games, players).filter("full_name IS NOT NULL")
    return named_df.groupBy("full_name").agg(
        F.min("player_id").alias("player_id"), count("*").alias("namesakes")
    )


def resolve_player_id(
    games: DataFrame, players: DataFrame, name: str | None = None
) -> int | None:
    """Return the first id in the player list, optionally filtered by exact name, or None if there is no match."""
    candidates = players if name is None else players.filter(col("full_name") == name)
    first_row = player_list(games, candidates).first()
    return first_row["player_id"] if first_row else None


def player_trend(rolling: DataFrame, player_id: int | None) -> DataFrame:
    """Return one player's points and rolling scoring means in game order."""
    return (
        rolling.filter(col("player_id") == player_id)
        .select(*TREND_COLUMNS)
        .orderBy(*game_order())
    )


def selected_player_trends(
    rolling: DataFrame, players: DataFrame, selections: DataFrame
) -> DataFrame:
    """Return ``player_trend`` for each row of ``selections``, which has a ``player_id``, a ``full_name`` or both.

    Names are resolved with ``resolve_players``. Null and unmatched selections produce no rows. Selections are
    deduplicated per player, and ``chosen_by`` is ``name`` if any of them was by name.
    """
    name_matches = players.join(
        selections.select("full_name").distinct(), "full_name", "left_semi"
    )
    resolved_ids = resolve_players(rolling, name_matches).select(
        "player_id", lit("name").alias("chosen_by")
    )
    grouped_selections = resolved_ids.union(
        selections.select("player_id", lit("id"))
    ).groupBy("player_id")
    selected_players = grouped_selections.agg(
        F.max("chosen_by").alias("chosen_by")
    ).join(players, "player_id")
    trends = lookup_join(
        rolling, selected_players, "player_id", "inner", spread_by=["game_id"]
    )
    return trends.select(
        "player_id", "full_name", "chosen_by", *TREND_COLUMNS[1:]
    ).orderBy("player_id", *game_order())


def trend_from_games(logs: DataFrame, player_id: int | None) -> DataFrame:
    """Compute ``player_trend`` without a rolling table. The player filter is pushed down to the scan."""
    return player_trend(
        rolling_stats(logs.filter(col("player_id") == player_id)), player_id
    )


def hot_cold_players(classified: DataFrame, players: DataFrame) -> DataFrame:
    """Return hot and cold players with their names, sorted by descending z-score."""
    outliers = with_player_name(classified.filter("status != 'normal'"), players)
    report = outliers.select(
        "player_id", "full_name", "pts_avg", "pts_recent5", "pts_zscore", "status"
    )
    return report.orderBy(*zscore_order())


def roster_totals(logs: DataFrame) -> DataFrame:
    """Aggregate per team and player: rows (``lines``), rows with non-null points (``scored_games``) and ``points``."""
    return (
        logs.filter("team_id IS NOT NULL")
        .groupBy("team_id", "player_id")
        .agg(
            count("*").alias("lines"),
            count("points").alias("scored_games"),
            coalesce(F.sum("points"), lit(0)).alias("points"),
        )
    )


def compare_rosters(
    totals: DataFrame, teams: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Aggregate the output of ``roster_totals`` into unsorted ``team_comparison`` rows."""
    team_names = teams.select("team_id", col("full_name").alias("team"))
    total_games = F.sum("scored_games")
    total_points = F.sum("points")
    return (
        lookup_join(
            totals,
            team_names,
            "team_id",
            "inner",
            spread_by=["player_id"],
            skewed_like=skewed_like,
        )
        .groupBy("team")
        .agg(
            count_distinct("player_id").alias("players"),
            rounded_ratio(total_points, total_games, 1).alias(
                "avg_pts_per_player_game"
            ),
            when(total_games > 0, total_points).alias("total_points"),
        )
    )


def team_comparison(logs: DataFrame, teams: DataFrame) -> DataFrame:
    """Return distinct players, points per player-game and total points per team name, highest total first."""
    return compare_rosters(roster_totals(logs), teams, skewed_like=logs).orderBy(
        *team_order()
    )


def _players_with_games(games: DataFrame, players: DataFrame) -> DataFrame:
    player_ids = games.select("player_id").distinct()
    return players.join(player_ids, "player_id", "left_semi").select(
        "player_id", "full_name"
    )
