"""Team ratings adjusted for strength of schedule."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_from_unix_date,
    lit,
    unix_date,
)

from hoopledger.analytics.teams import decided_games, team_games
from hoopledger.operators.components import (
    connected_components,
    split_by_component_size,
)
from hoopledger.operators.linear_system import solve, sparse_matrix
from hoopledger.operators.lookup import HotKeySalter, lookup_join
from hoopledger.session import pickle_module_by_value
from hoopledger.sources.scratch import (
    IntermediateTables,
    materialize,
    create_scratch_folder,
)

pickle_module_by_value(__name__)

MAX_ROWS_PER_TASK = 250_000

ELO_INITIAL_RATING = 1500.0
ELO_K_FACTOR = 20.0
ELO_SCALE = 400.0

_ELO_SCHEMA = "team_id bigint, game_date date, games bigint, rating double"


def find_competition_groups(logs: DataFrame) -> DataFrame:
    """Find the connected components of teams linked by games, each identified by its lowest team id.

    Each team is linked only to the lowest team id in its game, which gives the same components as linking all pairs.
    """
    game_teams = materialize(
        logs.filter("team_id IS NOT NULL").select("game_id", "team_id").distinct()
    )
    anchors = game_teams.groupBy("game_id").agg(F.min("team_id").alias("anchor"))
    edges = lookup_join(
        game_teams, anchors, "game_id", "inner", spread_by=["team_id"]
    ).select("team_id", "anchor")
    return connected_components(edges).toDF("team_id", "group_id", "group_size")


def compute_colley_ratings(logs: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Compute Colley ratings: win-loss records adjusted for opponent ratings, with a mean of 0.5.

    The system is solved for offsets from 0.5. The matrix is diagonally dominant by a margin of 2, so the error in
    any rating is at most half the largest residual.
    """
    unpivot_expr = "stack(2, winner, loser, 1L, 0L, loser, winner, 0L, 1L) AS (team_id, opponent_id, wins, losses)"
    win_loss_aggs = F.sum("wins").alias("wins"), F.sum("losses").alias("losses")
    matchups = (
        decided_games(team_games(logs))
        .selectExpr(unpivot_expr)
        .groupBy("team_id", "opponent_id")
    )
    head_to_head = materialize(matchups.agg(*win_loss_aggs))
    totals = materialize(head_to_head.groupBy("team_id").agg(*win_loss_aggs))
    equations = totals.selectExpr(
        "team_id AS node", "2 + wins + losses AS diagonal", "(wins - losses) / 2 AS rhs"
    )
    with sparse_matrix(
        head_to_head.selectExpr("team_id", "opponent_id", "-(wins + losses)"), totals
    ) as coupling:
        ratings = solve(equations, coupling, max_residual=2 * tolerance)
    return totals.join(
        ratings.selectExpr("node AS team_id", "value + 0.5 AS rating"), "team_id"
    )


def compute_elo_ratings(
    logs: DataFrame, max_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute each team's Elo rating after each day it played. All games on a day use the start-of-day ratings.

    Competition groups are independent. Groups with at most ``max_rows`` results are processed in one task each,
    and larger ones with one distributed step per day. Both paths produce the same ratings.
    """
    dated_games = decided_games(team_games(logs)).filter("game_date IS NOT NULL")
    results = materialize(
        dated_games.groupBy("game_date", "winner", "loser").agg(
            count("*").alias("games")
        )
    )
    small, large = split_by_component_size(
        results, "winner", "loser", max_rows, max_rows
    )
    ratings = small.groupBy("component").applyInPandas(_compute_elo_local, _ELO_SCHEMA)
    return (
        ratings
        if large is None
        else ratings.unionByName(_compute_elo_distributed(large))
    )


def _compute_elo_delta(winner_rating, loser_rating):
    """Return the rating points transferred from loser to winner. Accepts NumPy arrays or Spark columns."""
    return ELO_K_FACTOR / (1 + 10.0 ** ((winner_rating - loser_rating) / ELO_SCALE))


def _compute_elo_local(results: pd.DataFrame) -> pd.DataFrame:
    team_ids, team_indices = np.unique(
        results[["winner", "loser"]].to_numpy(), return_inverse=True
    )
    team_indices = team_indices.reshape(-1, 2)
    games = results["games"].to_numpy()
    ratings = np.full(len(team_ids), ELO_INITIAL_RATING)
    end_of_day_ratings = np.empty(team_indices.shape)
    for _, day_rows in sorted(results.groupby("game_date").indices.items()):
        winners, losers = team_indices[day_rows].T
        delta = games[day_rows] * _compute_elo_delta(ratings[winners], ratings[losers])
        np.add.at(ratings, winners, delta)
        np.subtract.at(ratings, losers, delta)
        end_of_day_ratings[day_rows] = ratings[team_indices[day_rows]]
    team_ratings = pd.DataFrame(
        {
            "team_id": team_ids[team_indices.ravel()],
            "game_date": results["game_date"].to_numpy().repeat(2),
            "games": games.repeat(2),
            "rating": end_of_day_ratings.ravel(),
        }
    )
    return team_ratings.groupby(["team_id", "game_date"], as_index=False).agg(
        {"games": "sum", "rating": "first"}
    )


def _compute_elo_distributed(results: DataFrame) -> DataFrame:
    """Compute Elo in one step per game day (there are few), appending each day's updated ratings to one directory."""
    spark = results.sparkSession
    history_dir = create_scratch_folder(spark, "elo")
    with IntermediateTables(spark) as tables:
        # Sort by date so that predicate pushdown lets each step skip the other days.
        results, metrics = tables.write_measured(
            results.orderBy("game_date", "winner", "loser"),
            days=collect_set(unix_date("game_date")),
        )
        ratings = tables.write(
            results.selectExpr(
                "explode(array(winner, loser)) AS team_id",
                f"{ELO_INITIAL_RATING}D AS rating",
            ).distinct()
        )
        salters = {
            side: HotKeySalter.plan(results, [side]) for side in ("winner", "loser")
        }
        for day in sorted(metrics["days"]):
            date = date_from_unix_date(lit(day))
            day_results = results.filter(col("game_date") == date)
            for side, salter in salters.items():
                side_ratings = ratings.selectExpr(
                    f"team_id AS {side}", f"rating AS {side}_rating"
                )
                day_results = salter.join(
                    salter.deal(day_results, list(salters)), side_ratings, "inner"
                )
            delta = col("games") * _compute_elo_delta(
                col("winner_rating"), col("loser_rating")
            )
            unpivot_expr = "stack(2, winner, swing, loser, -swing) AS (team_id, rating)"
            changes = day_results.withColumn("swing", delta).selectExpr(
                unpivot_expr, "games"
            )
            by_team = changes.union(
                ratings.selectExpr("team_id", "rating", "0L AS games")
            ).groupBy("team_id")
            previous, ratings = ratings, tables.write(
                by_team.sum("games", "rating").toDF("team_id", "games", "rating")
            )
            tables.release(previous)
            ratings.filter("games > 0").withColumn("game_date", date).write.mode(
                "append"
            ).parquet(history_dir)
    return spark.read.schema(_ELO_SCHEMA).parquet(history_dir)
