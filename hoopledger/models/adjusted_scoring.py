"""Player scoring adjusted for the strength of opposing defences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hoopledger.functions.text import opponent_code
from hoopledger.ingest.box_scores import team_codes
from hoopledger.operators.linear_system import solve, sparse_matrix
from hoopledger.operators.lookup import lookup_join
from hoopledger.session import run_concurrently
from hoopledger.sources.scratch import materialize, materialize_with_metrics


def opponent_adjusted_scoring(
    logs: DataFrame, teams: DataFrame, penalty: float = 10.0, tolerance: float = 0.004
) -> DataFrame:
    """Estimate each player's scoring against an average defence by ridge regression on player and opponent effects.

    Rows are first aggregated by player and opponent, which is sufficient for the normal equations. Player effects
    follow directly from opponent effects, so only the much smaller opponent system is solved iteratively. That system
    is diagonally dominant by a margin of at least ``penalty``, so the error in any effect is bounded by the
    largest residual divided by ``penalty``.
    """
    scored = logs.filter("points IS NOT NULL").select(
        "player_id", opponent_code("matchup").alias("code"), "points"
    )
    matchup_totals = scored.groupBy("player_id", "code").agg(
        count("*").alias("games"), F.sum("points").alias("points")
    )
    matchups, metrics = materialize_with_metrics(
        lookup_join(
            matchup_totals,
            team_codes(teams, "opponent_id"),
            "code",
            "inner",
            spread_by=["player_id"],
            skewed_like=scored,
        ),
        mean=expr("coalesce(sum(points) / sum(games), 0D)"),
    )
    diagonal = col("games") + penalty
    centered_points = col("points") - col("games") * metrics["mean"]

    def aggregate_totals(key: str) -> DataFrame:
        return materialize(
            matchups.groupBy(key).sum("games", "points").toDF("node", "games", "points")
        )

    players, opponents = run_concurrently(
        logs.sparkSession,
        lambda: aggregate_totals("player_id"),
        lambda: aggregate_totals("opponent_id"),
    )
    with (
        sparse_matrix(
            matchups.select("player_id", "opponent_id", "games"), opponents
        ) as to_players,
        sparse_matrix(
            matchups.select("opponent_id", "player_id", "games"), players
        ) as to_opponents,
    ):

        def apply_schur_correction(opponent_effects: DataFrame) -> DataFrame:
            schedule_effects = _sum_by_node(players, to_players(opponent_effects))
            return to_opponents(
                schedule_effects.select(
                    "node", (-col("value") / diagonal).alias("value")
                )
            )

        unadjusted = players.select("node", (centered_points / diagonal).alias("value"))
        equations = _sum_by_node(opponents, to_opponents(unadjusted)).select(
            "node",
            diagonal.alias("diagonal"),
            (centered_points - col("value")).alias("rhs"),
        )
        schedule_effects = _sum_by_node(
            players,
            to_players(
                solve(
                    equations, apply_schur_correction, max_residual=tolerance * penalty
                )
            ),
        )
    return schedule_effects.select(
        col("node").alias("player_id"),
        "games",
        (col("points") / col("games")).alias("pts_avg"),
        ((centered_points - col("value")) / diagonal + metrics["mean"]).alias(
            "adjusted_pts"
        ),
    )


def _sum_by_node(nodes: DataFrame, terms: DataFrame) -> DataFrame:
    """Add each node's sum of ``terms`` to ``nodes`` as ``value``, in one shuffle instead of an aggregation and a join."""
    combined = nodes.unionByName(terms, allowMissingColumns=True)
    return combined.groupBy("node").sum(*combined.columns[1:]).toDF(*combined.columns)
