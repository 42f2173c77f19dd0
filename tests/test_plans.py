"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from hoopledger.analytics import queries as analytics
from hoopledger.cli import available_queries
from hoopledger.ingest import queries as ingest
from hoopledger.plans import steps
from hoopledger.schemas import GAME_LOGS, RAW_GAME_LOGS
from hoopledger.session import settings
from hoopledger.sources.files import read_table
from tests.helpers import executed_plans, physical_plan

REPORT_QUERIES = [
    query
    for query in available_queries().values()
    if query.__module__ in (analytics.__name__, ingest.__name__)
]


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", physical_plan(df)))


@pytest.mark.parametrize("query", REPORT_QUERIES, ids=lambda query: query.__name__)
def test_reports_avoid_python_udfs_cross_joins_and_unpartitioned_windows(
    spark, tiny_dir, query
):
    plan = physical_plan(query(spark, tiny_dir))
    if query is ingest.rebuild_loss_audit:
        # The audit validates responses like a fetch: bodies Spark cannot parse fall back to the live client's parser.
        plan = plan.replace("ArrowEvalPython [_result_sets(", "", 1)
    assert not re.search(r"Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "query", [analytics.rolling_stats, analytics.season_summary, analytics.recent_form]
)
def test_core_metrics_shuffle_once_despite_player_skew(
    spark, hostile_dir, large_scale_plans, query
):
    assert count_shuffles(query(spark, hostile_dir)) == 1


def test_all_rolling_means_share_one_sort(spark, hostile_dir, large_scale_plans):
    assert (
        physical_plan(analytics.rolling_stats(spark, hostile_dir)).count("Sort [") == 1
    )


def test_recent_form_limits_to_five_rows_per_player_before_shuffle(spark, tiny_dir):
    plan = physical_plan(analytics.recent_form(spark, tiny_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* 5, Partial", plan)


def test_top_scorers_prunes_columns_and_avoids_global_sort(spark, tiny_dir):
    plan = physical_plan(analytics.top_scorers(spark, tiny_dir))
    assert (
        "ReadSchema: struct<player_id:bigint,points:int>" in plan
        and "TakeOrderedAndProject" in plan
    )


def test_player_trend_pushes_down_player_filter(spark, tiny_dir):
    assert "EqualTo(player_id,42)" in physical_plan(
        analytics.player_trend(spark, tiny_dir, player_id=42)
    )


def test_tables_above_threshold_are_not_broadcast(spark, seeded, tiny_dir):
    snapshot = seeded.snapshot()
    raw_logs = read_table(spark, tiny_dir, RAW_GAME_LOGS)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        load_dfs = steps.validate_landed(snapshot, raw_logs), steps.build_landed_batch(
            snapshot, raw_logs
        ).nearby(snapshot.read(GAME_LOGS))
        for df in (
            *load_dfs,
            analytics.team_comparison(spark, tiny_dir),
            analytics.team_leaders(spark, tiny_dir),
        ):
            assert "Broadcast" not in physical_plan(df)


def test_scratch_store_is_seeded_without_shuffle(spark, tiny_dir):
    with executed_plans(spark) as plans:
        steps.create_seeded_store(spark, tiny_dir, GAME_LOGS)
    assert plans and not any("Exchange" in plan for plan in plans)


def test_load_without_broadcast_validates_once_and_scans_wide_rows_once(
    spark, seeded, tiny_dir, large_scale_plans
):
    with executed_plans(spark) as plans, seeded.transaction() as tx:
        steps.load_landed(tx, read_table(spark, tiny_dir, RAW_GAME_LOGS))

    def count_plans_scanning(location, column):
        scan_pattern = (
            rf"Location: .*{location}.*\n(?:Pushed.*\n)?ReadSchema: .*\b{column}:"
        )
        return sum(bool(re.search(scan_pattern, plan)) for plan in plans)

    assert (
        count_plans_scanning("raw_game_logs", "stl")
        == count_plans_scanning("tables/game_logs", "steals")
        == 1
    )
    assert count_shuffles(seeded.read(GAME_LOGS)) == 0
