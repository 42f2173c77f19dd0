"""A small synthetic season of edge cases, with null, skewed and malformed data wherever it can occur.

One player has over a third of the box scores, one game has unusually many players, one raw key is duplicated
hundreds of times, counts reach the limits of their type, and fetch times are out of order with the landing order.
"""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hoopledger.schemas import BOX_SCORE_FIELDS, COUNT_COLUMNS
from tests.helpers import INPUT_TABLES, day

CATCH_ALL_ID = 999
TEAM_ABBREVIATIONS = ["AAA", "BBB", "CCC", "DDD", "AAA", None, "", "ÉÉ", "GGG", "HHH"]
NAMES = ["Ada", "ada", "Ada ", "Zoë", "Zoë", "\U0001f3c0", "￮", "", None]
BAD_DATES = [
    None,
    "",
    "TBD",
    "2025-03-09",
    "FEB 30, 2025",
    "MAR 09 2025",
    "MAR 09, 2025\n",
    "ABC 01, 2025",
]
RAW_MINUTES_VALUES = [
    "31",
    "18.25",
    " 7 ",
    "+.5e1",
    "5.",
    "34:12",
    "12,5",
    "DNP",
    "NaN",
    "inf",
    "1e999",
    "1d",
    "",
    None,
]

_ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "date": "date32",
    "timestamp_ntz": "timestamp[us]",
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all seven input tables as Parquet; any missing from ``tables`` are written empty."""
    for table in INPUT_TABLES:
        schema = pa.schema(
            {
                name: _ARROW_TYPES.get(dtype, dtype)
                for name, dtype in table.types.items()
            }
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(table.name, []), schema),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    teams = [
        {
            "team_id": i - 1,
            "abbreviation": code,
            "full_name": rng.choice(["Owls", "Elks", f"Team {i}", None]),
        }
        for i, code in enumerate(TEAM_ABBREVIATIONS)
    ]
    players = [
        {
            "player_id": i,
            "full_name": rng.choice(NAMES),
            "is_active": rng.choice([True] * 6 + [False, None]),
        }
        for i in range(-1, 34)
    ]
    players.append(
        {"player_id": CATCH_ALL_ID, "full_name": "Everybody Else", "is_active": True}
    )
    logs = _generate_stored_game_logs(rng)
    return {
        "teams": teams,
        "players": players,
        "game_logs": logs,
        "raw_teams": _generate_raw_dimension_rows(rng, teams, "team_id"),
        "raw_players": _generate_raw_dimension_rows(rng, players, "player_id"),
        "raw_game_logs": _generate_raw_game_logs(rng, logs),
        "api_responses": _generate_api_responses(rng, players, logs),
    }


def _maybe_inject_edge_case(
    rng: random.Random, default, *edge_cases, chance: float = 0.05
):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _generate_game_log(
    rng: random.Random,
    game_id: str,
    date: datetime.date,
    player_id: int,
    team: int,
    opponent: int,
    won: bool,
):
    matchup = f"{TEAM_ABBREVIATIONS[team]} {'vs.' if team < opponent else '@'} {TEAM_ABBREVIATIONS[opponent]}"
    log = {
        "game_id": game_id,
        "player_id": player_id,
        "team_id": _maybe_inject_edge_case(
            rng, team - 1, None, None, None, None, 77, chance=0.1
        ),
        "game_date": _maybe_inject_edge_case(
            rng, date, None, None, date + datetime.timedelta(days=2)
        ),
        "matchup": _maybe_inject_edge_case(
            rng, matchup, None, "", f" {matchup}", matchup.lower(), "BBB"
        ),
        "win_loss": _maybe_inject_edge_case(
            rng, "W" if won else "L", None, "w", "L", ""
        ),
        "minutes": _maybe_inject_edge_case(
            rng, rng.randrange(160) / 4, None, float("nan"), -3.0
        ),
        **{
            name: _maybe_inject_edge_case(rng, rng.randrange(14), None, -2, chance=0.03)
            for name in COUNT_COLUMNS
        },
    }
    log["points"] = _maybe_inject_edge_case(
        rng, rng.randrange(20) + 12 * ((date.toordinal() // 30 + player_id) % 2), None
    )
    player_overrides = {
        0: {"points": 20},
        1: {"points": None},
        2: {
            "rebounds": None,
            "minutes": _maybe_inject_edge_case(rng, 30.0, float("inf")),
        },
        3: {"points": 2**31 - 1, "field_goals_made": 2**31 - 1},
        4: {"points": _maybe_inject_edge_case(rng, -1, -(2**31))},
    }
    return log | player_overrides.get(player_id, {})


def _generate_box_score(
    rng: random.Random, game_id: str, date: datetime.date
) -> list[dict]:
    home, away = rng.sample(rng.choice([range(6), range(6), range(6, 10)]), 2)
    home_won = rng.random() < 0.5
    logs = [_generate_game_log(rng, game_id, date, CATCH_ALL_ID, home, away, home_won)]
    for team, opponent, won in ((home, away, home_won), (away, home, not home_won)):
        roster = [i for i in range(3 * team, 3 * team + 3) if rng.random() < 0.85]
        logs += [
            _generate_game_log(rng, game_id, date, player_id, team, opponent, won)
            for player_id in roster
        ]
    return logs


def _generate_stored_game_logs(rng: random.Random) -> list[dict]:
    game_ids = [
        "",
        "é",
        "\U0001f3c0",
        "￮",
        "007",
        *map(str, rng.sample(range(5000), 1500)),
    ]
    logs = [
        log
        for game_id in game_ids[:300]
        for log in _generate_box_score(rng, game_id, day(rng.randrange(135)))
    ]
    logs += [
        _generate_game_log(
            rng,
            game_id,
            day(rng.choice([60, rng.randrange(135)])),
            CATCH_ALL_ID,
            1,
            2,
            True,
        )
        for game_id in game_ids[300:]
    ]
    logs += [
        _generate_game_log(rng, "crowd", day(70), player_id, 1, 0, True)
        for player_id in range(-1, 60)
    ]
    rng.shuffle(logs)
    return logs


def _generate_raw_dimension_rows(
    rng: random.Random, stored_rows: list[dict], key: str
) -> list[dict]:
    records = [
        {
            **row,
            "id": row[key],
            "full_name": _maybe_inject_edge_case(rng, row["full_name"], "Renamed"),
        }
        for row in stored_rows[1:]
    ]
    template = records[0]
    return [
        *records,
        *[records[1]] * 300,
        {**records[5], "full_name": "Somebody Else"},
        {**template, "id": None},
        {**template, "id": None},
        {**template, "id": 500, "full_name": "\U0001f3c0" * 100},
        {**template, "id": 501, "full_name": "x" * 101},
        {**template, "id": 502, "abbreviation": "TOOLONG"},
        {"id": 503},
    ]


def _to_raw_game_log(rng: random.Random, log: dict) -> dict:
    """Convert a game log to the raw source format, occasionally injecting corrections or malformed values."""
    date = _maybe_inject_edge_case(
        rng, log["game_date"] or day(3), day(rng.randrange(170)), chance=0.2
    )
    date_str = rng.choice(
        [f"{date:%b %d, %Y}".upper(), f"{date:%b} {date.day}, {date.year}".lower()]
    )
    return log | {
        "game_id": _maybe_inject_edge_case(
            rng, log["game_id"], None, "9" * 21, chance=0.02
        ),
        "player_id": _maybe_inject_edge_case(
            rng, log["player_id"], None, 12345, chance=0.02
        ),
        "team_id": _maybe_inject_edge_case(rng, None, log["team_id"], chance=0.3),
        "game_date": _maybe_inject_edge_case(rng, date_str, *BAD_DATES),
        "win_loss": _maybe_inject_edge_case(rng, log["win_loss"], "W ", chance=0.02),
        "minutes": _maybe_inject_edge_case(
            rng, str(log["minutes"]), *RAW_MINUTES_VALUES, chance=0.2
        ),
        "points": _maybe_inject_edge_case(rng, log["points"], None, 0, 55, chance=0.3),
        "steals": _maybe_inject_edge_case(rng, log["steals"], 9, chance=0.2),
    }


def _generate_raw_game_logs(rng: random.Random, logs: list[dict]) -> list[dict]:
    new_logs = [
        log
        for n in range(80)
        for log in _generate_box_score(rng, f"new{n}", day(135 + n // 3))
    ]
    feed_logs = (
        new_logs
        + rng.sample(new_logs, 200)
        + rng.sample(logs, 200)
        + [new_logs[0]] * 500
    )
    rng.shuffle(feed_logs)
    rows = []
    for position, log in enumerate(feed_logs):
        raw_log, hours = _to_raw_game_log(
            rng, log
        ), position // 8 + _maybe_inject_edge_case(rng, 0, -60, 60)
        # The time range includes the hour skipped by the North American daylight saving transition.
        fetched_at = datetime.datetime(2025, 3, 6) + datetime.timedelta(
            hours=hours, seconds=rng.randrange(3600)
        )
        rows.append({"seq": 3 * position - 50, "fetched_at": fetched_at})
        rows[-1] |= {f.landed: raw_log[f.name] for f in BOX_SCORE_FIELDS}
    return rows


def _generate_response_body(rng: random.Random, logs: list[dict]) -> str:
    fields = [
        f
        for f in BOX_SCORE_FIELDS
        if rng.random() > {"team_id": 0.5, "points": 0.1}.get(f.name, 0)
    ]
    rng.shuffle(fields)
    entries = []
    for log in _maybe_inject_edge_case(rng, logs + logs[:2], [], chance=0.1):
        raw_log = _to_raw_game_log(
            rng,
            log
            | {
                "game_id": _maybe_inject_edge_case(
                    rng, log["game_id"], f"x{log['game_id']}", chance=0.3
                )
            },
        )
        raw_log["minutes"] = _maybe_inject_edge_case(
            rng, raw_log["minutes"], 31, 18.25, True, [1], chance=0.5
        )
        cells = [
            _maybe_inject_edge_case(
                rng,
                raw_log[f.name],
                "12",
                12,
                1.5,
                True,
                2**31,
                2**64,
                [],
                chance=0.003,
            )
            for f in fields
        ]
        entries.append(
            _maybe_inject_edge_case(
                rng, [*cells, {"any": "thing"}, -5], cells, None, "row", {}, chance=0.03
            )
        )
    result_set = {
        "headers": [*(f.header for f in fields), "pts", "REB"],
        "rowSet": entries,
    }
    return json.dumps(
        {"resultSets": [result_set, {"headers": 1}]}, indent=rng.choice([None, 1])
    )


def _generate_api_responses(
    rng: random.Random, players: list[dict], logs: list[dict]
) -> list[dict]:
    calls = [
        {
            "player_id": CATCH_ALL_ID,
            "season": "2024-25",
            "http_status": 504,
            "body": "too large",
        }
    ] * 300
    for player in players[1:-1]:
        player_logs = [log for log in logs if log["player_id"] == player["player_id"]]
        for _ in range(rng.randrange(1, 6)):
            body = _generate_response_body(rng, player_logs)
            malformed_bodies = (
                None,
                "",
                "[]",
                body[:-9],
                f"{body} x",
                '{"resultSets":[]}',
                '{"resultSets":[{"rowSet":[]}]}',
            )
            calls.append(
                {
                    "player_id": player["player_id"],
                    "season": _maybe_inject_edge_case(
                        rng, "2024-25", "2023-24", chance=0.1
                    ),
                    "http_status": _maybe_inject_edge_case(
                        rng, 200, None, 429, 500, chance=0.2
                    ),
                    "elapsed_ms": rng.choice(
                        [120, 120, 120, 120, 120, None, 30000, 30001]
                    ),
                    "body": _maybe_inject_edge_case(
                        rng, body, *malformed_bodies, chance=0.2
                    ),
                }
            )
    rng.shuffle(calls)
    start = datetime.datetime(2025, 3, 9, 1, 30)
    return [
        call
        | {
            "request_id": 7 * n,
            "requested_at": start + datetime.timedelta(minutes=rng.randrange(120)),
        }
        for n, call in enumerate(calls)
    ]
