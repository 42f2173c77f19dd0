"""Publish the dashboard reports as small, precomputed tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, desc_nulls_last, lit

from hoopledger.analytics import reports
from hoopledger.operators.lookup import build_pushdown_filter
from hoopledger.plans.steps import Counts
from hoopledger.schemas import (
    GAME_LOGS,
    OUTLIERS,
    PLAYERS,
    ROLLING_STATS,
    SEASON_SUMMARY,
    TEAMS,
    Table,
)
from hoopledger.session import run_concurrently
from hoopledger.sources.files import create_report_df
from hoopledger.sources.store import Snapshot, Store

TableReader = Callable[[Table], DataFrame]

_PLAYER_COLUMNS = PLAYERS.pick("player_id", "full_name")

TEAM_COMPARISON = Table(
    "team_comparison",
    {
        "team": "string",
        "players": "bigint",
        "avg_pts_per_player_game": "double",
        "total_points": "bigint",
    },
)


@dataclass(frozen=True)
class Report:
    """A report definition: its output table, its query and, for ranked reports, its sort order and label column."""

    table: Table
    derive: Callable[[TableReader], DataFrame]
    order: Callable[[], list[Column]] | None = None
    label: str = "full_name"


def _build_leaderboard(read: TableReader) -> DataFrame:
    return reports.leaderboard(read(SEASON_SUMMARY), read(PLAYERS))


def _define_summary_table(name: str, *columns: str) -> Table:
    return Table(name, {**_PLAYER_COLUMNS, **SEASON_SUMMARY.pick(*columns)})


def _define_leaders_report(name: str, avg_col: str) -> Report:
    return Report(
        _define_summary_table(name, avg_col),
        lambda read: reports.leaders(_build_leaderboard(read), avg_col),
        lambda: [desc_nulls_last(avg_col), asc("player_id")],
    )


def _build_default_trend(read: TableReader) -> DataFrame:
    return reports.trend_from_games(
        read(GAME_LOGS), reports.resolve_player_id(read(SEASON_SUMMARY), read(PLAYERS))
    )


REPORTS = (
    Report(
        _define_summary_table(
            "leaderboard",
            "games_played",
            "pts_avg",
            "reb_avg",
            "ast_avg",
            "pts_consistency",
        ),
        _build_leaderboard,
    ),
    _define_leaders_report("top_scorers", "pts_avg"),
    _define_leaders_report("top_rebounders", "reb_avg"),
    _define_leaders_report("top_playmakers", "ast_avg"),
    Report(
        _define_summary_table("most_consistent", "pts_avg", "pts_consistency"),
        lambda read: reports.most_consistent(_build_leaderboard(read)),
        lambda: [asc_nulls_last("pts_consistency"), asc("player_id")],
    ),
    Report(
        Table("player_list", _PLAYER_COLUMNS),
        lambda read: reports.player_list(read(SEASON_SUMMARY), read(PLAYERS)),
        reports.name_order,
    ),
    Report(
        Table("player_trend", ROLLING_STATS.pick(*reports.TREND_COLUMNS)),
        _build_default_trend,
    ),
    Report(
        Table(
            "hot_cold_players",
            {
                **_PLAYER_COLUMNS,
                **OUTLIERS.pick("pts_avg", "pts_recent5", "pts_zscore", "status"),
            },
        ),
        lambda read: reports.hot_cold_players(read(OUTLIERS), read(PLAYERS)),
        reports.zscore_order,
    ),
    Report(
        TEAM_COMPARISON,
        lambda read: reports.team_comparison(read(GAME_LOGS), read(TEAMS)),
        reports.team_order,
        "team",
    ),
)


def build_player_overview(read: TableReader) -> DataFrame:
    """Return the season summary joined with each player's current form, where available."""
    form_df = read(OUTLIERS).select("player_id", "pts_recent5", "pts_zscore", "status")
    return read(SEASON_SUMMARY).join(form_df, "player_id", "left")


def read_player_trends(
    store: Store,
    ids: DataFrame | Sequence[int | None] = (),
    names: DataFrame | Sequence[str | None] = (),
) -> DataFrame:
    """Return trends for players selected by id or name, reading only the rolling stats and players tables.

    ``ids`` and ``names`` are lists or single-column DataFrames. Small selections are pushed down to the stats scan.
    """
    snapshot = store.snapshot()
    ids, names = (
        (
            selection
            if isinstance(selection, DataFrame)
            else create_report_df(store.spark, zip(selection), f"c {data_type}")
        ).toDF(column)
        for selection, (column, data_type) in zip((ids, names), _PLAYER_COLUMNS.items())
    )
    players_df = snapshot.read(PLAYERS)
    candidate_ids_df = ids.union(
        players_df.join(names, "full_name", "left_semi").select("player_id")
    )
    rolling_df = snapshot.read(ROLLING_STATS).filter(
        build_pushdown_filter(candidate_ids_df, "player_id")
    )
    return reports.selected_player_trends(
        rolling_df, players_df, ids.unionByName(names, allowMissingColumns=True)
    )


def publish_reports(read: TableReader, report_store: Store) -> Counts:
    """Atomically replace all reports in ``report_store``, writing each to its own directory.

    Pass a snapshot's ``read`` so that all reports are built from a consistent view of the tables.
    """
    with report_store.transaction() as tx:

        def publish_report(report: Report) -> tuple[str, int]:
            return (
                report.table.name,
                tx.replace(report.table, report.derive(read))["rows"],
            )

        return dict(
            run_concurrently(
                report_store.spark,
                *(partial(publish_report, report) for report in REPORTS),
            )
        )


def build_report_index(snapshot: Snapshot) -> DataFrame:
    """Return one row per published report with its name, ``row_count`` and, if ranked, ``first_entry``."""

    def summarize_report(report: Report) -> DataFrame:
        report_df = snapshot.read(report.table).withColumn(
            "report", lit(report.table.name)
        )
        count_df = report_df.selectExpr(
            f"'{report.table.name}' AS report",
            "count(*) AS row_count",
            "string(NULL) AS entry",
        )
        if report.order is None:
            return count_df
        return count_df.union(
            report_df.orderBy(*report.order())
            .limit(1)
            .select("report", lit(0), report.label)
        )

    summaries_df = reduce(DataFrame.union, map(summarize_report, REPORTS))
    return summaries_df.groupBy("report").agg(
        F.sum("row_count").alias("row_count"), F.max("entry").alias("first_entry")
    )
