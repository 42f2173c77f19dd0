import json

from hoopledger.analytics import metrics, reports
from hoopledger.cli import main
from hoopledger.plans import dashboard
from hoopledger.schemas import GAME_LOGS, OUTLIERS, PLAYERS, RAW_GAME_LOGS
from hoopledger.sources.files import read_table
from hoopledger.sources.store import Store
from hoopledger.streaming import sql
from tests.helpers import assert_matches_sql, collect_sorted_rows


def test_init_follow_publish_and_export_end_to_end(spark, tiny_dir, tmp_path, capsys):
    store_dir, landing_dir, site_dir, db_config_path = (
        str(tmp_path / name) for name in ("store", "landing", "site", "db.json")
    )
    read_table(spark, tiny_dir, RAW_GAME_LOGS).write.parquet(landing_dir)
    (tmp_path / "db.json").write_text(
        json.dumps({"url": "jdbc:derby:memory:cli", "create": "true"})
    )

    assert main(["init", store_dir, "--copy-from", tiny_dir]) == 0
    assert main(["follow", store_dir, landing_dir]) == 0
    assert main(["publish", store_dir, site_dir]) == 0
    assert main(["export", store_dir, db_config_path, "teams", "player_outliers"]) == 0

    copied, published, exported = map(json.loads, capsys.readouterr().out.splitlines())
    assert list(published) == [report.table.name for report in dashboard.REPORTS]
    assert exported == {
        "teams": copied["teams"],
        "player_outliers": Store(spark, store_dir).read(OUTLIERS).count(),
    }
    assert_matches_sql(
        Store(spark, site_dir).read(dashboard.TEAM_COMPARISON),
        sql.INCREMENTAL_TEAM_COMPARISON,
        tiny_dir,
    )


def test_individual_commands_preserve_failed_player_history_and_return_trends(
    spark, seeded, tiny_dir, capsys
):
    def run_cli(command, *arguments):
        assert main([command, seeded.root, *arguments]) == 0
        return list(map(json.loads, capsys.readouterr().out.splitlines()))

    initial_logs = seeded.read(GAME_LOGS)
    run_cli("load-lists", tiny_dir)
    (load_summary,) = run_cli("load-games", tiny_dir)
    logs = seeded.read(GAME_LOGS)
    assert (
        load_summary["players_failed"] > 0
        and initial_logs.join(logs, list(GAME_LOGS.key), "left_anti").isEmpty()
    )
    assert (
        run_cli("compute-metrics")[0]["player_rolling_stats"]
        == logs.count()
        > initial_logs.count()
    )
    run_cli("detect-outliers")
    assert collect_sorted_rows(seeded.read(OUTLIERS)) == collect_sorted_rows(
        metrics.classify_form_from_games(logs)
    )
    assert [
        row["refused"] for row in run_cli("refusals") if row["reason"] == "failed"
    ] == [load_summary["players_failed"]]

    player = reports.resolve_players(logs, seeded.read(PLAYERS)).first()
    expected = [
        (row.game_id, row.pts_roll5)
        for row in reports.trend_from_games(logs, player.player_id).collect()
    ]
    for player_args in (
        ["--id", str(player.player_id)] * 2,
        ["--name", player.full_name, "--name", "nobody"],
    ):
        assert [
            (row["game_id"], row["pts_roll5"]) for row in run_cli("trend", *player_args)
        ] == expected


def test_failed_strict_refresh_exits_with_error(spark, tiny_dir, tmp_path, capsys):
    assert main(["refresh", str(tmp_path), tiny_dir, "--strict"]) == 1
    assert json.loads(capsys.readouterr().out)["outcome"] == "failed"


def test_query_writes_output_to_parquet(spark, tiny_dir, tmp_path):
    assert (
        main(["query", "top_scorers", tiny_dir, "--output", str(tmp_path / "top")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
