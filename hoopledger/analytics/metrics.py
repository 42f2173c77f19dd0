"""The three derived tables: rolling means, the season summary and hot/cold status."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, min_by, when

from hoopledger.functions.columns import aliased
from hoopledger.functions.numbers import nan_to_null, round_metric
from hoopledger.functions.ordering import game_order, latest_first
from hoopledger.functions.statistics import Moments, classify, consistency, form_zscore
from hoopledger.operators.ranking import top_n_per_key
from hoopledger.operators.timeline import Timeline
from hoopledger.schemas import OUTLIERS, SEASON_SUMMARY

# Maps each headline statistic to the prefix of its derived columns.
HEADLINE_STATS = {"points": "pts", "rebounds": "reb", "assists": "ast"}
ROLLING_WINDOWS = (5, 10)
RECENT_GAMES = 5
ROLLING_PLACES = 2
SEASON_PLACES = 3


@dataclass(frozen=True)
class FormRule:
    """Form classification thresholds: minimum games, and hot/cold cutoffs in standard errors from the baseline."""

    min_games: int = 10
    hot: float = 2.0
    cold: float = -2.0

    def verdict(self) -> dict[str, Column]:
        """Derive ``pts_zscore`` and ``status`` from the columns ``games_played, pts_avg, pts_std, pts_recent5``.

        The inputs are the rounded values shown in the tables. The status uses the unrounded z-score, so a row can
        show 2.0 and still be normal. Rows below ``min_games`` get a null z-score and the status ``normal``.
        """
        zscore = form_zscore(
            col("pts_recent5"), col("pts_avg"), col("pts_std"), RECENT_GAMES
        )
        zscore = when(self.established, zscore)
        return {
            "pts_zscore": round_metric(zscore, SEASON_PLACES),
            "status": classify(zscore, self.hot, self.cold),
        }

    @property
    def established(self) -> Column:
        return col("games_played") >= self.min_games


DEFAULT_RULE = FormRule()


def baseline_columns(moments: Moments) -> dict[str, Column]:
    """Return ``games_played``, ``pts_avg`` and ``pts_std`` expressions, rounded as in the season summary."""
    return {
        "games_played": moments.n.cast("int"),
        "pts_avg": round_metric(moments.mean(), SEASON_PLACES),
        "pts_std": round_metric(moments.sample_std(), SEASON_PLACES),
    }


def player_timeline(
    logs: DataFrame,
    *columns: Column | str,
    before: int = 0,
    after: int = 0,
    rows: int | None = None,
) -> Timeline:
    """Build a per-player timeline in game order, with ``player_id, game_id, game_date`` and the given columns."""
    games = logs.select("player_id", "game_id", "game_date", *columns)
    return Timeline.of(games, ["player_id"], game_order(), before, after, rows)


def with_rolling_means(
    timeline: Timeline,
    stats: Mapping[str, str] = HEADLINE_STATS,
    windows: Sequence[int] = ROLLING_WINDOWS,
) -> Timeline:
    """Add ``<prefix>_roll<n>`` per statistic and window. Nulls count toward the window size but not the mean."""
    means = {
        f"{prefix}_roll{n}": (stat, n)
        for n in windows
        for stat, prefix in stats.items()
    }
    return timeline.with_trailing_means(means).with_columns(
        {c: round_metric(col(c), ROLLING_PLACES) for c in means}
    )


def rolling_stats(
    logs: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS, rows: int | None = None
) -> DataFrame:
    """Compute each player's rolling mean points, rebounds and assists as of every game.

    Pass an estimated row count as ``rows`` to avoid counting the input.
    """
    timeline = player_timeline(
        logs, *HEADLINE_STATS, before=max(windows) - 1, rows=rows
    )
    return with_rolling_means(timeline, windows=windows).rows()


def season_summary(logs: DataFrame) -> DataFrame:
    """Aggregate per player: games with non-null points, averages, scoring standard deviation and consistency."""
    moments = Moments.of_group(col("points"))
    summary = logs.groupBy("player_id").agg(
        *aliased(baseline_columns(moments)),
        round_metric(avg("rebounds"), SEASON_PLACES).alias("reb_avg"),
        round_metric(avg("assists"), SEASON_PLACES).alias("ast_avg"),
        round_metric(
            consistency(moments.sample_std(), moments.mean()), SEASON_PLACES
        ).alias("pts_consistency"),
        round_metric(avg(nan_to_null("minutes")), SEASON_PLACES).alias("min_avg"),
    )
    return summary.select(*SEASON_SUMMARY.columns)


def last_games(
    logs: DataFrame, n: int = RECENT_GAMES, key: str = "player_id"
) -> DataFrame:
    """Return the latest ``n`` rows per key in game order; ``place`` 1 is the most recent."""
    return top_n_per_key(logs, [key], latest_first(), n)


def recent_form(logs: DataFrame, key: str = "player_id") -> DataFrame:
    """Return each key's latest game and five-game scoring mean. Only five rows per key and task are shuffled."""
    return (
        last_games(logs, key=key)
        .groupBy(key)
        .agg(
            min_by("game_id", "place").alias("game_id"),
            min_by("game_date", "place").alias("game_date"),
            round_metric(avg("points"), ROLLING_PLACES).alias("pts_roll5"),
        )
    )


def classify_form(
    summary: DataFrame,
    form: DataFrame,
    rule: FormRule = DEFAULT_RULE,
    key: str = "player_id",
) -> DataFrame:
    """Classify each player with at least ``rule.min_games`` games as hot, cold or normal.

    ``form`` must have one ``pts_roll5`` per player, as from ``recent_form(logs)`` or ``last_games(rolling, 1)``.
    """
    recent_means = form.select(key, col("pts_roll5").alias("pts_recent5"))
    classified = (
        summary.filter(rule.established)
        .join(recent_means, key)
        .withColumns(rule.verdict())
    )
    return classified.select(key, *OUTLIERS.columns[1:])


def classify_form_from_games(
    games: DataFrame, rule: FormRule = DEFAULT_RULE, key: str = "player_id"
) -> DataFrame:
    """Run ``classify_form`` on rows with ``game_id, game_date, points``, skipping the summary and rolling tables."""
    baselines = games.groupBy(key).agg(
        *aliased(baseline_columns(Moments.of_group(col("points"))))
    )
    return classify_form(baselines, recent_form(games, key), rule, key)


def status_counters() -> dict[str, Column]:
    """Return aggregate expressions that count ``hot`` and ``cold`` rows."""
    return {status: count_if(col("status") == status) for status in ("hot", "cold")}


def status_counts(classified: DataFrame) -> DataFrame:
    """Return one row with the counts of classified, hot and cold players."""
    return classified.agg(count("*").alias("players"), *aliased(status_counters()))
