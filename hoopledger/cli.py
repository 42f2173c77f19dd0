"""The command line, for running the jobs from a scheduler. The exit status is non-zero if a job fails."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hoopledger.analytics import queries as analytics
from hoopledger.ingest import queries as ingest
from hoopledger.ingest.box_scores import read_landed
from hoopledger.models import queries as models
from hoopledger.plans import dashboard, database_sync, quarantine, steps, stepwise
from hoopledger.plans import queries as plans
from hoopledger.plans.refresh import Rebuild
from hoopledger.schemas import (
    API_RESPONSES,
    RAW_GAME_LOGS,
    RAW_PLAYERS,
    RAW_TEAMS,
    STORED_TABLES,
)
from hoopledger.session import build_session
from hoopledger.sources.database import Database
from hoopledger.sources.files import read_table, read_tables, table_path
from hoopledger.sources.service import (
    DEFAULT_SEASON,
    HttpTransport,
    LiveService,
    RecordedService,
    Service,
)
from hoopledger.sources.store import Store
from hoopledger.streaming import alerts, change_feed, incremental, monitors
from hoopledger.streaming import queries as streaming

_STREAMING_JOBS = {
    "tables": partial(incremental.follow_box_scores, views=incremental.ALL_VIEWS),
    "changes": change_feed.follow_changes,
    "alerts": alerts.follow_status_alerts,
    "feed-hours": monitors.follow_feed_hours,
    "fetch-health": monitors.follow_fetch_health,
}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the packages' ``queries`` modules, by name."""
    return {
        name: function
        for module in (plans, ingest, analytics, models, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("hoopledger").setLevel(logging.INFO)
    return args.command(build_session(), args) or 0


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a store's missing tables."""
    with Store(spark, args.store).transaction() as tx:
        if args.copy_from:
            print(json.dumps(steps.import_tables(tx, args.copy_from)))
        steps.create_tables(tx)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild all six tables and print the run's record."""
    store = Store(spark, args.store)
    raw_lists = read_tables(
        spark, args.data, RAW_TEAMS, RAW_PLAYERS, file_format=args.lists_format
    )
    if args.landed:
        rebuild = Rebuild.from_landed(store, *raw_lists, _read_landed_logs(spark, args))
    else:
        rebuild = Rebuild.from_service(
            store, *raw_lists, _create_service(spark, args), args.season
        )
    run = rebuild.run_strict(args.run_id) if args.strict else rebuild.run(args.run_id)
    print(json.dumps(asdict(run)))
    return int(run.outcome != "succeeded")


def _load_lists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the teams and players with the source's current lists."""
    raw_lists = read_tables(
        spark, args.data, RAW_TEAMS, RAW_PLAYERS, file_format=args.lists_format
    )
    print(
        json.dumps(
            stepwise.reload_dimensions(
                Store(spark, args.store), *raw_lists, args.cascade
            )
        )
    )


def _load_games(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge fetched or landed box scores into the stored ones, keeping all history."""
    store = Store(spark, args.store)
    if args.landed:
        print(json.dumps(stepwise.load_landed(store, _read_landed_logs(spark, args))))
    else:
        print(
            json.dumps(
                stepwise.load_game_logs(
                    store, _create_service(spark, args), args.season
                )
            )
        )


def _compute_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the rolling means and the season summary."""
    print(json.dumps(stepwise.compute_metrics(Store(spark, args.store))))


def _detect_outliers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the hot and cold statuses."""
    print(json.dumps(stepwise.detect_outliers(Store(spark, args.store))))


def _refusals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print what the latest lists and fetch refused, by stage and reason."""
    _print_rows(quarantine.summary(Store(spark, args.store).snapshot()))


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the quarantined landed rows that the current lists allow."""
    print(json.dumps(stepwise.replay_quarantine(Store(spark, args.store))))


def _trend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the stored trend of some players, game by game."""
    _print_rows(
        dashboard.read_player_trends(Store(spark, args.store), args.id, args.name)
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Handle newly landed files and stop."""
    _STREAMING_JOBS[args.job](Store(spark, args.store), args.landing)


def _close_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Declare the newest landed day complete, and raise its alerts."""
    alerts.close_pending_day(Store(spark, args.store))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard's reports from the store's current state."""
    print(
        json.dumps(
            dashboard.publish_reports(
                Store(spark, args.store).snapshot().read, Store(spark, args.site)
            )
        )
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace tables of a JDBC database with those of the store."""
    tables = [table for table in STORED_TABLES if table.name in args.tables]
    print(
        json.dumps(
            database_sync.export_tables(
                Store(spark, args.store).snapshot(),
                _load_database_config(spark, args),
                tables,
            )
        )
    )


def _summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a JDBC database's season summary with that of its own box scores."""
    print(
        json.dumps(
            database_sync.sync_season_summary(_load_database_config(spark, args))
        )
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a folder of Parquet tables, and show or save its result."""
    result = available_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _read_landed_logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_landed(spark, table_path(args.data, RAW_GAME_LOGS))


def _create_service(spark: SparkSession, args: argparse.Namespace) -> Service:
    if args.url:
        return LiveService(HttpTransport(args.url))
    return RecordedService(read_table(spark, args.data, API_RESPONSES))


def _print_rows(report: DataFrame) -> None:
    for row in report.toLocalIterator():
        print(json.dumps(row.asDict(), default=str))


def _load_database_config(spark: SparkSession, args: argparse.Namespace) -> Database:
    """Connection details come from a file, which keeps passwords out of the process list."""
    properties = json.loads(Path(args.connection).read_text())
    return Database(spark, properties.pop("url"), properties)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hoopledger", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(function: Callable, **positional: str) -> argparse.ArgumentParser:
        verb = function.__name__.lstrip("_").replace("_", "-")
        added = commands.add_parser(
            verb, help=function.__doc__, description=function.__doc__
        )
        added.set_defaults(command=function)
        for name, meaning in positional.items():
            added.add_argument(name, help=meaning)
        return added

    store = "the store's root folder"
    data = "a folder of <table>.parquet inputs"
    connection = "a JSON file with the JDBC url and other connection properties"

    init = command(_init, store=store)
    init.add_argument(
        "--copy-from",
        metavar="DATA",
        help="first replace teams, players and game_logs with a folder's",
    )

    refresh = command(_refresh, store=store, data=data)
    refresh.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing if any record breaks a constraint",
    )
    refresh.add_argument(
        "--run-id",
        help="name the run, such as by its date; repeating the name resumes it",
    )
    load_lists = command(_load_lists, store=store, data=data)
    load_lists.add_argument(
        "--cascade", action="store_true", help="also empty the box scores"
    )
    for reader in (refresh, load_lists):
        reader.add_argument(
            "--lists-format", choices=["parquet", "json"], default="parquet"
        )
    for loader in (refresh, command(_load_games, store=store, data=data)):
        source = loader.add_mutually_exclusive_group()
        source.add_argument(
            "--url",
            help="call this URL, with {player_id} and {season}, instead of replaying calls",
        )
        source.add_argument(
            "--landed",
            action="store_true",
            help="load raw_game_logs instead of replaying calls",
        )
        loader.add_argument("--season", default=DEFAULT_SEASON)

    for on_store in (
        _compute_metrics,
        _detect_outliers,
        _refusals,
        _replay,
        _close_day,
    ):
        command(on_store, store=store)

    trend = command(_trend, store=store)
    trend.add_argument(
        "--id",
        type=int,
        action="append",
        default=[],
        help="a player's id; may be repeated",
    )
    trend.add_argument(
        "--name",
        action="append",
        default=[],
        help="a player's exact name; may be repeated",
    )

    follow = command(
        _follow,
        store=store,
        landing="the folder in which box scores, or for fetch-health calls, land",
    )
    follow.add_argument(
        "--job", choices=_STREAMING_JOBS, default="tables", help="what to keep current"
    )

    command(_publish, store=store, site="the root folder of the published reports")

    export = command(_export, store=store, connection=connection)
    export.add_argument(
        "tables", nargs="+", choices=[table.name for table in STORED_TABLES]
    )

    command(_summarize, connection=connection)

    query = command(_query)
    query.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data", help=data)
    query.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    return parser
