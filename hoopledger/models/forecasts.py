"""Models trained on the season up to a cutoff date and evaluated on the remaining games.

A game's features come from strictly earlier dates. They are window sums over daily totals, so the size of
any window is bounded by the number of dates, regardless of how many games a player or team has.
"""

import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expm1,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    log1p,
    signum,
    struct,
    try_divide,
    when,
)

from hoopledger.analytics.teams import decided_games, team_games
from hoopledger.functions.numbers import clamp, finite, signed_log
from hoopledger.functions.text import home_sign, opponent_code
from hoopledger.models.regression import fit_linear, fit_logistic
from hoopledger.operators.lookup import lookup_join
from hoopledger.sources.scratch import materialize, materialize_with_metrics

TRAIN_CUTOFF_DATE = datetime.date(2025, 2, 1)
MAX_MINUTES = 60.0

# Where the Huber loss switches from quadratic to linear, in units of a player's scoring volatility (``swing``).
_HUBER_THRESHOLD = 3.0

# Pseudo-counts that shrink small-sample averages towards zero.
_DEFENCE_PRIOR_LINES = 50
_TEAM_PRIOR_GAMES = 10

_ACTIVITY_COLUMNS = (
    "points",
    "rebounds",
    "assists",
    "steals",
    "blocks",
    "turnovers",
    "field_goals_att",
    "free_throws_att",
)


def next_game_points(
    logs: DataFrame,
    train_before: datetime.date = TRAIN_CUTOFF_DATE,
    min_games: int = 10,
) -> DataFrame:
    """Predict points for each game on or after the cutoff, with the player's historical mean as ``baseline``.

    The model adjusts the baseline for recent form, recent shot volume, venue and how far players have exceeded their
    baselines against the opponent. Residuals are scaled by each player's volatility, so it suits any level and scale
    of scoring. Data entry errors are not clipped, but features saturate and the fit uses one Huber reweighting step.
    """
    games = logs.filter("points IS NOT NULL AND game_date IS NOT NULL").select(
        "player_id",
        "game_id",
        "game_date",
        "points",
        col("field_goals_att").alias("shots"),
        home_sign(col("matchup")).alias("home"),
        opponent_code("matchup").alias("opponent"),
    )
    player_features = (
        _build_player_features(games)
        .filter(col("earlier_games") >= min_games)
        .drop("earlier_games")
    )
    examples = materialize(
        lookup_join(
            games,
            player_features,
            ["player_id", "game_date"],
            "inner",
            spread_by=["game_id"],
        )
        .withColumn("surprise", try_divide(col("points") - col("baseline"), "swing"))
        .drop("shots")
    )
    prior_days = _prior_days_window("opponent")
    opponent_effect = F.sum("surprise").over(prior_days) / (
        F.sum("lines").over(prior_days) + _DEFENCE_PRIOR_LINES
    )
    opponent_features = materialize(
        examples.groupBy("opponent", "game_date")
        .agg(
            F.sum(signed_log("surprise")).alias("surprise"),
            F.count("surprise").alias("lines"),
        )
        .select("opponent", "game_date", opponent_effect.alias("leniency"))
    )
    examples = lookup_join(
        examples,
        opponent_features,
        ["opponent", "game_date"],
        "left",
        spread_by=["game_id", "player_id"],
    )
    examples = examples.fillna({"leniency": 0.0})
    predicted_residual = fit_linear(
        examples.filter((col("game_date") < train_before) & isnotnull("surprise")),
        ["form5", "form10", "shot_form", "shot_luck", "home", "leniency"],
        col("surprise"),
        weight=1 / greatest(F.abs("surprise") / _HUBER_THRESHOLD, lit(1.0)),
    )
    predicted = greatest(col("baseline") + col("swing") * predicted_residual, lit(0.0))
    return examples.filter(col("game_date") >= train_before).select(
        "player_id",
        "game_id",
        "game_date",
        "points",
        "baseline",
        predicted.alias("predicted"),
    )


def game_winner_forecast(
    logs: DataFrame, train_before: datetime.date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Predict the win probability of the team with the lower id for each decided game on or after the cutoff.

    The features are the venue and the differences between the two teams' prior records and plus-minus margins.
    Margins are log-scaled so that neither a blowout nor a data entry error outweighs a season.
    """
    team_results = team_games(
        logs,
        F.max("game_date").alias("last_date"),
        avg(signed_log("plus_minus")).alias("margin"),
        signum(F.sum(home_sign(col("matchup")))).alias("home"),
    )
    winner_advantages = (
        expr(f"coalesce(avg(if(result = 'W', {name}, -{name})), 0D) AS {name}")
        for name in ("margin", "home")
    )
    decided = decided_games(
        team_results, F.max("last_date").alias("last_date"), *winner_advantages
    )
    games = enriched = materialize(decided.filter("game_date IS NOT NULL"))
    team_features = materialize(_build_team_features(games))
    for side in ("winner", "loser"):
        side_features = team_features.toDF(
            side, "game_date", f"{side}_record", f"{side}_margin"
        )
        enriched = lookup_join(
            enriched,
            side_features,
            [side, "game_date"],
            "inner",
            spread_by=["game_id"],
            skewed_like=games,
        )
    team_a_sign = "if(winner < loser, 1, -1)"
    examples = enriched.selectExpr(
        "game_id",
        "game_date",
        "last_date",
        "least(winner, loser) AS team_a",
        "greatest(winner, loser) AS team_b",
        "winner < loser AS a_won",
        f"{team_a_sign} * (winner_record - loser_record) AS record_gap",
        f"{team_a_sign} * (winner_margin - loser_margin) AS margin_gap",
        f"{team_a_sign} * home AS a_at_home",
    )
    training = examples.filter(col("last_date") < train_before)
    win_probability = fit_logistic(
        training, ["record_gap", "margin_gap", "a_at_home"], col("a_won")
    )
    return examples.filter(col("game_date") >= train_before).select(
        "game_id",
        "game_date",
        "team_a",
        "team_b",
        "a_won",
        win_probability.alias("p_a_wins"),
    )


def impute_minutes(
    logs: DataFrame, train_before: datetime.date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Estimate minutes for every non-training row with non-null points; rows with ``minutes`` serve as a holdout set.

    The estimate is the player's mean minutes, adjusted by how far the row's activity stats deviate from their means.
    Players unseen in training fall back to the mean across players. Counts are compared on a log scale.
    """
    box_scores = (
        logs.filter("points IS NOT NULL")
        .withColumns(
            {
                "minutes": finite(col("minutes")),
                **{name: signed_log(name) for name in _ACTIVITY_COLUMNS},
            }
        )
        .withColumn(
            "time",
            when(
                col("game_date") < train_before, clamp(col("minutes"), 0.0, MAX_MINUTES)
            ),
        )
    )
    stat_columns = ("time", *_ACTIVITY_COLUMNS)
    player_means, global_means = materialize_with_metrics(
        box_scores.filter("time IS NOT NULL")
        .groupBy("player_id")
        .agg(*(avg(c).alias(f"usual_{c}") for c in stat_columns)),
        **{name: expr(f"coalesce(avg(usual_{name}), 0D)") for name in stat_columns},
    )
    deviations = {
        f"extra_{name}": expr(f"coalesce({name} - usual_{name}, 0D)")
        for name in _ACTIVITY_COLUMNS
    }
    examples = (
        lookup_join(
            box_scores, player_means, "player_id", "left", spread_by=["game_id"]
        )
        .fillna({f"usual_{name}": global_means[name] for name in stat_columns})
        .withColumns(deviations)
    )
    minutes_adjustment = fit_linear(
        examples.filter("time IS NOT NULL"),
        list(deviations),
        col("time") - col("usual_time"),
    )
    estimate = clamp(col("usual_time") + minutes_adjustment, 0.0, MAX_MINUTES)
    return examples.filter("time IS NULL").select(
        "game_id", "player_id", "minutes", estimate.alias("estimated_minutes")
    )


def _prior_days_window(key: str) -> WindowSpec:
    """Return a window over all earlier dates for the same key. Assumes one row per key and date."""
    return (
        Window.partitionBy(key)
        .orderBy("game_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _build_player_features(games: DataFrame) -> DataFrame:
    """Build point-in-time features for each player and game date, using only earlier dates.

    ``swing`` measures volatility as a geometric mean of scoring changes between game days, which is robust to outliers.
    """
    daily_totals = games.groupBy("player_id", "game_date").agg(
        F.count("*").alias("games"),
        F.count("shots").alias("games_with_shots"),
        *(F.sum(name).alias(name) for name in ("points", "shots")),
    )
    prior_days = _prior_days_window("player_id")
    player_window = Window.partitionBy("player_id").orderBy("game_date")
    season_totals = struct(
        *(F.sum(name).over(prior_days).alias(name) for name in daily_totals.columns[2:])
    )
    lagged_totals = {f"ago{n}": lag("season", n).over(player_window) for n in (5, 10)}
    points_per_game = col("points") / col("games")
    totals = daily_totals.withColumns(
        {
            "season": season_totals,
            "change": F.abs(points_per_game - lag(points_per_game).over(player_window)),
        }
    )
    totals = totals.withColumns(
        {**lagged_totals, "swing": expm1(avg(log1p("change")).over(prior_days))}
    )

    def mean_sql(total: str, count: str) -> str:
        return f"try_divide(season.{total}, season.{count})"

    def form_sql(total: str, count: str, days: int, scale: str) -> str:
        recent_totals = ", ".join(
            f"season.{name} - coalesce(ago{days}.{name}, 0)" for name in (total, count)
        )
        return soft_clip_sql(
            f"try_divide({recent_totals}) - {mean_sql(total, count)}", scale
        )

    def soft_clip_sql(value: str, scale: str) -> str:
        return f"coalesce(tanh(try_divide({value}, {scale})), 0D)"

    return totals.selectExpr(
        "player_id",
        "game_date",
        "season.games AS earlier_games",
        f"{mean_sql('points', 'games')} AS baseline",
        *(
            f"{form_sql('points', 'games', days, f'{_HUBER_THRESHOLD} * swing')} AS form{days}"
            for days in (5, 10)
        ),
        f"{form_sql('shots', 'games_with_shots', 10, mean_sql('shots', 'games_with_shots'))} AS shot_form",
        f"{soft_clip_sql(mean_sql('shots', 'games_with_shots'), mean_sql('points', 'games'))} AS shot_luck",
        "coalesce(swing, 0D) AS swing",
    )


def _build_team_features(games: DataFrame) -> DataFrame:
    """Build point-in-time ``record`` and ``margin`` features for each team and game date, using only earlier dates.

    A result counts from the day after its latest box score row, in case a game's rows have inconsistent dates.
    """
    team_rows = games.selectExpr(
        "stack(2, winner, 1, loser, -1) AS (team_id, sign)",
        "game_date",
        "last_date",
        "margin",
    )
    date_spine = team_rows.selectExpr(
        "team_id", "game_date", "0 AS games", "0 AS record", "0D AS margin"
    )
    results = team_rows.selectExpr("team_id", "last_date", "1", "sign", "sign * margin")
    prior_days = _prior_days_window("team_id")
    smoothed_count = F.sum("games").over(prior_days) + _TEAM_PRIOR_GAMES
    return (
        date_spine.union(results)
        .groupBy("team_id", "game_date")
        .agg(*(F.sum(name).alias(name) for name in ("games", "record", "margin")))
        .select(
            "team_id",
            "game_date",
            *(
                (F.sum(c).over(prior_days) / smoothed_count).alias(c)
                for c in ("record", "margin")
            ),
        )
        .fillna(0.0, ["record", "margin"])
    )
