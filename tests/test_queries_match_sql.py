"""Every query expressible in SQL must return exactly what DuckDB computes from the same files."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hoopledger.analytics import queries as analytics
from hoopledger.analytics import sql as analytics_sql
from hoopledger.cli import available_queries
from hoopledger.ingest import queries as ingest
from hoopledger.ingest import sql as ingest_sql
from hoopledger.models import queries as models
from hoopledger.models import sql as models_sql
from hoopledger.plans import queries as plans
from hoopledger.plans import sql as plans_sql
from hoopledger.session import settings
from hoopledger.streaming import queries as streaming
from hoopledger.streaming import sql as streaming_sql
from tests.helpers import LARGE_SCALE_CONF, assert_matches_sql

CASES = [
    (plans.daily_refresh, plans_sql.REFRESH_COUNTS),
    (plans.daily_refresh_restart, plans_sql.REBUILT_PLAYER_OVERVIEW),
    (plans.daily_refresh_strict, plans_sql.STRICT_REFRESH_STEPS),
    (plans.stepwise_refresh, plans_sql.STEPWISE_PLAYERS),
    (plans.quarantine_summary, plans_sql.REJECTIONS_BY_STAGE),
    (plans.replay_quarantine, plans_sql.REPLAYED_QUARANTINE),
    (plans.reconcile_game_logs, plans_sql.GAME_LOG_MISMATCHES),
    (plans.stored_player_trends, plans_sql.SELECTED_PLAYER_TRENDS),
    (plans.init_tables, plans_sql.STORED_COLUMNS),
    (plans.load_teams, ingest_sql.ACCEPTED_TEAMS),
    (plans.load_players, ingest_sql.ACCEPTED_PLAYERS),
    (plans.reload_reference_data, plans_sql.RELOAD_EFFECTS),
    (plans.fetch_game_logs, ingest_sql.FETCH_OUTCOMES),
    (plans.parse_api_responses, ingest_sql.PARSED_RESPONSES),
    (plans.load_game_logs, plans_sql.LOADED_GAME_LOGS),
    (plans.normalize_game_logs, ingest_sql.NORMALIZED_GAME_LOGS),
    (plans.rejected_game_logs, ingest_sql.REJECTED_GAME_LOGS),
    (plans.upsert_game_logs, plans_sql.UPSERTED_GAME_LOGS),
    (plans.backfill_team_ids, ingest_sql.BACKFILLED_TEAM_IDS),
    (plans.compute_metrics, plans_sql.STORED_METRICS),
    (plans.detect_outliers, analytics_sql.PLAYER_OUTLIERS),
    (plans.publish_dashboard_reports, plans_sql.PUBLISHED_REPORTS),
    (ingest.active_players, ingest_sql.ACTIVE_PLAYERS),
    (ingest.key_violations, ingest_sql.KEY_VIOLATIONS),
    (ingest.length_violations, ingest_sql.LENGTH_VIOLATIONS),
    (ingest.orphan_rows, ingest_sql.ORPHAN_ROWS),
    (ingest.correction_audit, ingest_sql.CORRECTION_AUDIT),
    (ingest.player_list_changes, ingest_sql.PLAYER_LIST_CHANGES),
    (ingest.rebuild_loss_audit, ingest_sql.REBUILD_LOSS_AUDIT),
    (ingest.team_code_audit, ingest_sql.TEAM_CODE_AUDIT),
    (ingest.box_score_checks, ingest_sql.BOX_SCORE_CHECKS),
    (analytics.rolling_stats, analytics_sql.ROLLING_STATS),
    (analytics.season_summary, analytics_sql.SEASON_SUMMARY),
    (analytics.recent_form, analytics_sql.RECENT_FORM),
    (analytics.status_counts, analytics_sql.STATUS_COUNTS),
    (analytics.hot_cold_players, analytics_sql.HOT_COLD_PLAYERS),
    (analytics.leaderboard, analytics_sql.LEADERBOARD),
    (analytics.top_scorers, analytics_sql.TOP_SCORERS),
    (analytics.top_rebounders, analytics_sql.TOP_REBOUNDERS),
    (analytics.top_playmakers, analytics_sql.TOP_PLAYMAKERS),
    (analytics.most_consistent, analytics_sql.MOST_CONSISTENT),
    (analytics.stat_ranks, analytics_sql.STAT_RANKS),
    (analytics.leaderboard_history, analytics_sql.LEADERBOARD_HISTORY),
    (analytics.player_list, analytics_sql.PLAYER_LIST),
    (analytics.resolve_player, analytics_sql.RESOLVED_PLAYERS),
    (analytics.player_trend, analytics_sql.PLAYER_TREND),
    (analytics.team_comparison, analytics_sql.TEAM_COMPARISON),
    (analytics.form_history, analytics_sql.FORM_HISTORY),
    (analytics.form_spells, analytics_sql.FORM_SPELLS),
    (analytics.form_follow_up, analytics_sql.FORM_FOLLOW_UP),
    (analytics.multi_stat_outliers, analytics_sql.MULTI_STAT_OUTLIERS),
    (analytics.shooting_efficiency, analytics_sql.SHOOTING_EFFICIENCY),
    (analytics.player_splits, analytics_sql.PLAYER_SPLITS),
    (analytics.player_stints, analytics_sql.PLAYER_STINTS),
    (analytics.season_highs, analytics_sql.SEASON_HIGHS),
    (analytics.scoring_trend, analytics_sql.SCORING_TREND),
    (analytics.teammate_with_without, analytics_sql.TEAMMATE_WITH_WITHOUT),
    (analytics.team_game_totals, analytics_sql.TEAM_GAME_TOTALS),
    (analytics.team_standings, analytics_sql.TEAM_STANDINGS),
    (analytics.head_to_head, analytics_sql.HEAD_TO_HEAD),
    (analytics.team_leaders, analytics_sql.TEAM_LEADERS),
    (analytics.team_form, analytics_sql.TEAM_FORM),
    (analytics.opponent_allowed, analytics_sql.OPPONENT_ALLOWED),
    (analytics.team_month_rollup, analytics_sql.TEAM_MONTH_ROLLUP),
    (models.competition_groups, models_sql.COMPETITION_GROUPS),
    (models.team_elo, models_sql.TEAM_ELO),
    (streaming.stream_load_game_logs, streaming_sql.INCREMENTAL_GAME_LOGS),
    (streaming.incremental_refresh, streaming_sql.INCREMENTAL_PLAYER_OVERVIEW),
    (streaming.stream_rolling_stats, streaming_sql.FEED_ROLLING_STATS),
    (streaming.stream_team_comparison, streaming_sql.INCREMENTAL_TEAM_COMPARISON),
    (streaming.stream_changed_rows, streaming_sql.CHANGED_ROWS),
    (streaming.stream_status_alerts, streaming_sql.STATUS_ALERTS),
    (streaming.stream_ingest_monitor, streaming_sql.FEED_HOURS),
    (streaming.stream_fetch_health, streaming_sql.FETCH_HEALTH),
]

ORDERED_QUERIES = {
    plans.stored_player_trends,
    analytics.hot_cold_players,
    analytics.top_scorers,
    analytics.top_rebounders,
    analytics.top_playmakers,
    analytics.most_consistent,
    analytics.player_list,
    analytics.player_trend,
    analytics.team_comparison,
    streaming.stream_team_comparison,
}

EMPTY_INPUT_ROW_COUNTS = {
    plans.daily_refresh: 11,
    plans.daily_refresh_strict: 4,
    plans.init_tables: 54,
    plans.quarantine_summary: 15,
    plans.publish_dashboard_reports: 9,
    plans.reload_reference_data: 6,
    analytics.status_counts: 1,
}

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)


def query_futures(request, spark, data_dir):
    """Yield futures for the selected tests' queries. Small queries are latency-bound, so they run concurrently."""
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    queries = [item.callspec.params["query"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {query: pool.submit(query, spark, data_dir) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    yield from query_futures(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_hostile(request, spark, hostile_dir):
    isolated_session = spark.newSession()
    with settings(isolated_session, LARGE_SCALE_CONF):
        yield from query_futures(request, isolated_session, hostile_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    yield from query_futures(request, spark, empty_dir)


@parametrize_queries
def test_matches_sql_on_sample_season(on_sample, sample_dir, query, sql):
    assert_matches_sql(
        on_sample[query].result(), sql, sample_dir, ordered=query in ORDERED_QUERIES
    )


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_scale_plans(
    on_hostile, hostile_dir, query, sql
):
    assert_matches_sql(
        on_hostile[query].result(), sql, hostile_dir, ordered=query in ORDERED_QUERIES
    )


@pytest.mark.parametrize("query", available_queries().values(), ids=available_queries())
def test_row_count_on_empty_tables(on_empty, query):
    assert len(on_empty[query].result().collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        query, 0
    )
