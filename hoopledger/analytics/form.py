"""Hot/cold form analysis: status history, streaks, subsequent performance and multi-statistic outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from hoopledger.analytics.metrics import (
    DEFAULT_RULE,
    HEADLINE_STATS,
    RECENT_GAMES,
    ROLLING_PLACES,
    FormRule,
    baseline_columns,
    last_games,
    player_timeline,
)
from hoopledger.functions.columns import aliased
from hoopledger.functions.numbers import round_metric
from hoopledger.functions.statistics import Moments
from hoopledger.operators.timeline import Timeline
from hoopledger.schemas import OUTLIERS
from hoopledger.sources.scratch import materialize


def form_history(logs: DataFrame, rule: FormRule = DEFAULT_RULE) -> DataFrame:
    """Return each player's point-in-time status after every game, once they reach the rule's minimum games."""
    classified = _games_with_status(logs, rule).rows().filter(rule.established)
    return classified.select("player_id", "game_id", "game_date", *OUTLIERS.columns[1:])


def form_streaks(logs: DataFrame, rule: FormRule = DEFAULT_RULE) -> DataFrame:
    """Return every streak of consecutive hot or cold games, with its length and peak z-score.

    Uses gaps and islands: the difference between a game's season row number and its per-status row number is
    constant within a streak and identifies it. Only the few hot and cold games need the second row number.
    """
    timeline = _games_with_status(logs, rule, after=1)
    games = timeline.with_columns(
        {"is_latest": lead("game_id").over(timeline.window).isNull()}
    ).rows()
    streak_columns = (
        "player_id",
        "status",
        "game_no",
        "game_id",
        "game_date",
        "pts_zscore",
        "is_latest",
    )
    streak_games = materialize(
        games.filter("status != 'normal'").select(*streak_columns)
    )
    numbered = Timeline.of(
        streak_games, ["player_id", "status"], ["game_no"]
    ).with_running_totals({"n": lit(1)})
    peak_zscore = when(col("status") == "hot", F.max("pts_zscore")).otherwise(
        F.min("pts_zscore")
    )
    return (
        numbered.rows()
        .groupBy("player_id", "status", col("game_no") - col("n"))
        .agg(
            min_by("game_id", "game_no").alias("first_game_id"),
            min_by("game_date", "game_no").alias("first_date"),
            max_by("game_date", "game_no").alias("last_date"),
            count("*").alias("games"),
            peak_zscore.alias("peak_zscore"),
            bool_or("is_latest").alias("ongoing"),
        )
        .select(
            "player_id",
            "first_game_id",
            "status",
            "first_date",
            "last_date",
            "games",
            "peak_zscore",
            "ongoing",
        )
    )


def form_follow_up(
    logs: DataFrame, rule: FormRule = DEFAULT_RULE, horizon: int = RECENT_GAMES
) -> DataFrame:
    """Compute mean baseline, recent and subsequent scoring per status, to show whether the status is predictive."""
    timeline = _games_with_status(logs, rule, after=horizon)
    games = timeline.with_columns(
        {
            "next_form": avg("points").over(timeline.window.rowsBetween(1, horizon)),
            "followed": lead("game_id", horizon).over(timeline.window).isNotNull(),
        }
    ).rows()
    return (
        games.filter(rule.established)
        .filter("followed AND next_form IS NOT NULL")
        .groupBy("status")
        .agg(
            count("*").alias("cases"),
            avg("pts_avg").alias("baseline_avg"),
            avg("pts_recent5").alias("recent_avg"),
            avg("next_form").alias("next_avg"),
        )
    )


def multi_stat_outliers(logs: DataFrame, rule: FormRule = DEFAULT_RULE) -> DataFrame:
    """Classify player form for each headline statistic. Statistics are unpivoted only after aggregation."""
    baselines = logs.groupBy("player_id").agg(
        *(
            struct(*aliased(baseline_columns(Moments.of_group(col(stat))))).alias(stat)
            for stat in HEADLINE_STATS
        )
    )
    recent_means = (
        last_games(logs)
        .groupBy("player_id")
        .agg(
            *(
                round_metric(avg(stat), ROLLING_PLACES).alias(f"recent_{stat}")
                for stat in HEADLINE_STATS
            )
        )
    )
    stack_args = ", ".join(
        f"'{stat}', {stat}, recent_{stat}" for stat in HEADLINE_STATS
    )
    per_stat = (
        baselines.join(recent_means, "player_id")
        .selectExpr(
            "player_id",
            f"stack({len(HEADLINE_STATS)}, {stack_args}) AS (stat, baseline, pts_recent5)",
        )
        .select("player_id", "stat", "baseline.*", "pts_recent5")
        .filter(rule.established)
    )
    return per_stat.withColumns(rule.verdict()).selectExpr(
        "player_id",
        "stat",
        "games_played AS games",
        "pts_avg AS season_avg",
        "pts_recent5 AS recent5",
        "pts_zscore AS zscore",
        "status",
    )


def _games_with_status(logs: DataFrame, rule: FormRule, after: int = 0) -> Timeline:
    """Build a timeline with each game's ``game_no`` and post-game status, and a lookahead of ``after`` games."""
    timeline = player_timeline(logs, "points", before=RECENT_GAMES - 1, after=after)
    recent_mean = round_metric(
        avg("points").over(timeline.trailing(RECENT_GAMES)), ROLLING_PLACES
    )
    return (
        timeline.with_columns({"pts_recent5": recent_mean})
        .with_running_totals(
            {"game_no": lit(1), **Moments.of_row(col("points"))._asdict()}
        )
        .with_columns(baseline_columns(Moments.from_columns()))
        .with_columns(rule.verdict())
    )
