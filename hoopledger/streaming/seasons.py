"""Select the date ranges an incremental update needs, using counts per two-week bucket to avoid sorting games."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    when,
)

from hoopledger.analytics.metrics import RECENT_GAMES, ROLLING_WINDOWS
from hoopledger.operators.sieve import apply_bloom_filter
from hoopledger.sources.scratch import materialize_with_metrics

# Lookback of the longest rolling window, which is also the number of later games a change affects.
LOOKBACK_GAMES = max(ROLLING_WINDOWS) - 1

_BUCKET_KEY = ("player_id", "fortnight")
# Games with a null date sort last, consistent with game order.
_FORTNIGHT_EXPR = f"coalesce(floor(unix_date(game_date) / 14), {2**31})"


@dataclass(frozen=True)
class Seasons:
    """All ``games`` for a set of players, with a ``changed`` flag, and the two-week buckets an update needs."""

    games: DataFrame
    stretches: DataFrame
    counts: dict[str, int]

    @classmethod
    def of(cls, games: DataFrame) -> Seasons:
        games = games.withColumn("fortnight", expr(_FORTNIGHT_EXPR))
        asc_window, desc_window = (
            Window.partitionBy("player_id").orderBy(order("fortnight"))
            for order in (asc, desc)
        )

        def count_preceding_games(window: WindowSpec) -> Column:
            return F.sum("games").over(window) - col("games")

        def count_games_since_change(offset_col: str, window: WindowSpec) -> Column:
            return col(offset_col) - F.max(
                when(col("changed"), col(offset_col) + col("games"))
            ).over(window)

        distance_to_change = least(
            count_games_since_change("later", desc_window),
            count_games_since_change("earlier", asc_window),
        )
        buckets, counts = materialize_with_metrics(
            games.groupBy(*_BUCKET_KEY)
            .agg(count("*").alias("games"), bool_or("changed").alias("changed"))
            .withColumns(
                {
                    "earlier": count_preceding_games(asc_window),
                    "later": count_preceding_games(desc_window),
                }
            )
            .select(
                *_BUCKET_KEY,
                "games",
                (distance_to_change < LOOKBACK_GAMES).alias("near"),
                expr(f"later < {RECENT_GAMES} AS recent"),
            )
            .filter("near OR recent"),
            near=count_if("near"),
            near_games=expr("coalesce(sum(if(near, games, 0)), 0)"),
            recent=count_if("recent"),
        )
        return cls(games, buckets, counts)

    def near_changes(self) -> DataFrame:
        """Return a superset of the changed games and the ``LOOKBACK_GAMES`` games before and after each."""
        return self._games_in("near")

    def latest(self) -> DataFrame:
        """Return a superset of each player's last ``RECENT_GAMES`` games."""
        return self._games_in("recent")

    def of_changed_players(self, df: DataFrame) -> DataFrame:
        """Filter a table with one row per player to exactly the players with a changed game."""
        return df.join(
            self.stretches.filter("near").select("player_id").distinct(),
            "player_id",
            "left_semi",
        )

    def _games_in(self, flag: str) -> DataFrame:
        return apply_bloom_filter(
            self.games,
            self.stretches.filter(flag).select(*_BUCKET_KEY),
            self.counts[flag],
        )
