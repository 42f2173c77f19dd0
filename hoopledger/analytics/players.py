"""Per-player breakdowns beyond the season summary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    lag,
    regr_slope,
    struct,
    unix_date,
    when,
)

from hoopledger.analytics.metrics import HEADLINE_STATS, player_timeline
from hoopledger.functions.numbers import finite
from hoopledger.functions.ordering import game_order
from hoopledger.functions.text import venue


def shooting_efficiency(logs: DataFrame) -> DataFrame:
    """Compute season shooting percentages and points per 36 minutes. Each ratio skips games missing either input."""

    def ratio_of_sums(numerator: Column, denominator: Column) -> Column:
        both_present = numerator.isNotNull() & denominator.isNotNull()
        denominator_sum = F.sum(when(both_present, denominator))
        return when(
            denominator_sum > 0, F.sum(when(both_present, numerator)) / denominator_sum
        )

    shot_types = {
        "fg_pct": "field_goals",
        "three_pct": "three_pointers",
        "ft_pct": "free_throws",
    }
    minutes_played = when(col("minutes") > 0, finite(col("minutes")))
    return logs.groupBy("player_id").agg(
        *(
            ratio_of_sums(col(f"{shot}_made"), col(f"{shot}_att")).alias(name)
            for name, shot in shot_types.items()
        ),
        (36 * ratio_of_sums(col("points"), minutes_played)).alias("pts_per36"),
    )


def player_splits(logs: DataFrame) -> DataFrame:
    """Compute each player's averages by venue, by result and by rest before the game."""
    result = expr(
        "CASE win_loss WHEN 'W' THEN 'win' WHEN 'L' THEN 'loss' ELSE 'unknown' END AS result"
    )
    timeline = player_timeline(
        logs, *HEADLINE_STATS, venue(col("matchup")).alias("venue"), result, before=1
    )
    days_since_last_game = datediff("game_date", lag("game_date").over(timeline.window))
    rest = (
        when(days_since_last_game <= 1, "short")
        .when(days_since_last_game > 1, "rested")
        .otherwise("unknown")
    )
    return (
        timeline.with_columns({"rest": rest})
        .rows()
        .unpivot(
            ["player_id", *HEADLINE_STATS],
            ["venue", "result", "rest"],
            "split_name",
            "category",
        )
        .groupBy("player_id", "split_name", "category")
        .agg(
            count("*").alias("games"),
            *(
                avg(stat).alias(f"{prefix}_avg")
                for stat, prefix in HEADLINE_STATS.items()
            ),
        )
    )


def player_stints(logs: DataFrame) -> DataFrame:
    """Group each player's consecutive games with one team into stints. Games with a null team id are ignored."""
    timeline = player_timeline(
        logs.filter("team_id IS NOT NULL"), "team_id", "points", before=1
    )
    return (
        timeline.with_run_numbers("stint_no", "team_id")
        .rows()
        .groupBy("player_id", "stint_no", "team_id")
        .agg(
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            count("*").alias("games"),
            avg("points").alias("pts_avg"),
        )
    )


def season_highs(logs: DataFrame) -> DataFrame:
    """Return each player's highest-scoring game (earliest on ties) and double-double and triple-double counts."""
    categories = ("points", "rebounds", "assists", "steals", "blocks")
    double_digit_count = expr(
        " + ".join(f"if({name} >= 10, 1, 0)" for name in categories)
    )
    game_sort_key = struct(-col("points").cast("bigint"), *game_order(), "points")
    return (
        logs.groupBy("player_id")
        .agg(
            F.min(when(isnotnull("points"), game_sort_key)).alias("best"),
            count_if(double_digit_count >= 2).alias("double_doubles"),
            count_if(double_digit_count >= 3).alias("triple_doubles"),
        )
        .filter("best IS NOT NULL")
        .selectExpr(
            "player_id",
            "best.points AS best_points",
            "best.game_id AS best_game_id",
            "best.game_date AS best_date",
            "double_doubles",
            "triple_doubles",
        )
    )


def scoring_trend(logs: DataFrame, min_games: int = 10) -> DataFrame:
    """Fit a least-squares trend to each player's points; return the slope per 30 days and the latest fitted value."""
    epoch_day = unix_date("game_date")
    slope = when(F.min(epoch_day) < F.max(epoch_day), regr_slope("points", epoch_day))
    return (
        logs.filter("points IS NOT NULL AND game_date IS NOT NULL")
        .groupBy("player_id")
        .agg(
            count("*").alias("games"),
            (30 * slope).alias("pts_per_30_days"),
            (avg("points") + slope * (F.max(epoch_day) - avg(epoch_day))).alias(
                "fitted_latest"
            ),
        )
        .filter(col("games") >= min_games)
    )
