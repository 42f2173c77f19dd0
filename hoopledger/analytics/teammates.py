"""Scoring with and without each regular teammate.

A lineup is a team's players in one game. Pair generation is quadratic in lineup size, and a placeholder game id
can produce an oversized lineup. These skewed lineups are handled exactly, by prefix filtering: a pair that shares
``n`` games must still share one after any ``n - 1`` are excluded. Each player's ``n - 1`` largest skewed lineups are
deferred, candidate pairs are generated from the remaining games, and only those pairs are joined to the deferred games.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    pmod,
    struct,
    xxhash64,
)

from hoopledger.operators.lookup import lookup_join
from hoopledger.operators.ranking import top_n_per_key
from hoopledger.sources.scratch import materialize, materialize_with_metrics

MAX_LINEUP_SIZE = 32

_LINEUP_KEY = ["team_id", "game_id"]
_TEAM_PLAYER_KEY = ["team_id", "player_id"]
_PAIR_KEY = [*_TEAM_PLAYER_KEY, "teammate_id"]


def teammate_with_without(
    logs: DataFrame, min_shared_games: int = 10, largest_lineup: int = MAX_LINEUP_SIZE
) -> DataFrame:
    """Return each player's mean points with and without each teammate, for pairs with at least ``min_shared_games``."""
    player_games = logs.filter("team_id IS NOT NULL AND points IS NOT NULL").select(
        *_LINEUP_KEY, "player_id", "points"
    )
    lineup_sizes = player_games.groupBy(*_LINEUP_KEY).agg(count("*").alias("size"))
    skewed_lineups, metrics = materialize_with_metrics(
        lineup_sizes.filter(col("size") > largest_lineup)
    )
    if metrics["rows"]:
        pair_totals = _aggregate_skewed_pairs(
            player_games, skewed_lineups, min_shared_games, largest_lineup
        )
    else:
        pair_totals = _aggregate_pairs(_explode_lineup_pairs(player_games))

    player_totals = player_games.groupBy(*_TEAM_PLAYER_KEY).agg(
        count("*").alias("games"), F.sum("points").alias("points")
    )
    return (
        pair_totals.filter(col("games_with") >= min_shared_games)
        .join(player_totals, _TEAM_PLAYER_KEY)
        .selectExpr(
            *_PAIR_KEY,
            "games_with",
            "points_with / games_with AS pts_with",
            "games - games_with AS games_without",
            "try_divide(points - points_with, games - games_with) AS pts_without",
        )
    )


def _aggregate_pairs(pair_games: DataFrame) -> DataFrame:
    teammate_pairs = pair_games.filter("player_id != teammate_id")
    return teammate_pairs.groupBy(*_PAIR_KEY).agg(
        count("*").alias("games_with"), F.sum("points").alias("points_with")
    )


def _explode_lineup_pairs(player_games: DataFrame) -> DataFrame:
    lineups = player_games.groupBy(*_LINEUP_KEY).agg(
        collect_list(struct("player_id", "points")).alias("members")
    )
    exploded = lineups.select(
        "team_id", "members", explode("members.player_id").alias("teammate_id")
    )
    return exploded.select("team_id", "teammate_id", inline("members"))


def _aggregate_skewed_pairs(
    player_games: DataFrame,
    skewed_lineups: DataFrame,
    min_shared_games: int,
    block_size: int,
) -> DataFrame:
    """Return exact totals for every pair with at least ``min_shared_games``. Pairs with fewer may also appear."""
    unskewed_rows = lookup_join(
        player_games, skewed_lineups, _LINEUP_KEY, "left_anti", spread_by=["player_id"]
    )
    skewed_rows = materialize(
        lookup_join(
            player_games, skewed_lineups, _LINEUP_KEY, "inner", spread_by=["player_id"]
        )
    )
    teammates = skewed_rows.select(*_LINEUP_KEY, col("player_id").alias("teammate_id"))
    deferred_rows = top_n_per_key(
        skewed_rows, _TEAM_PLAYER_KEY, [desc("size"), "game_id"], min_shared_games - 1
    )
    prefix_rows = skewed_rows.join(
        deferred_rows, [*_LINEUP_KEY, "player_id"], "left_anti"
    )

    pair_games = _explode_lineup_pairs(unskewed_rows).unionByName(
        _join_pairs_in_blocks(prefix_rows, teammates, block_size)
    )
    candidates = materialize(_aggregate_pairs(pair_games))
    deferred_pairs = (
        candidates.select(*_PAIR_KEY)
        .join(deferred_rows, _TEAM_PLAYER_KEY)
        .join(teammates, [*_LINEUP_KEY, "teammate_id"])
    )
    return (
        candidates.union(_aggregate_pairs(deferred_pairs))
        .groupBy(*_PAIR_KEY)
        .sum("games_with", "points_with")
        .toDF(*candidates.columns)
    )


def _join_pairs_in_blocks(
    player_games: DataFrame, teammates: DataFrame, block_size: int
) -> DataFrame:
    """Pair players with teammates using a salted join that spreads each lineup across tasks.

    Only needed for the few players who appear in more skewed lineups than can be deferred.
    """
    block_counts = materialize(
        player_games.groupBy(*_LINEUP_KEY).agg(
            ceil(count("*") / block_size).alias("blocks")
        )
    )
    player_rows = lookup_join(
        player_games, block_counts, _LINEUP_KEY, "inner", spread_by=["player_id"]
    )
    teammate_rows = lookup_join(
        teammates, block_counts, _LINEUP_KEY, "inner", spread_by=["teammate_id"]
    )
    return (
        player_rows.withColumn("block", pmod(xxhash64("player_id"), "blocks"))
        .repartition(*_LINEUP_KEY, "block")
        .join(
            teammate_rows.withColumn("block", expr("explode(sequence(0, blocks - 1))")),
            [*_LINEUP_KEY, "block"],
        )
        .select(*_PAIR_KEY, "points")
    )
