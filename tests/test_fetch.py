"""Tests for the API clients and response parsing. All URLs and responses are synthetic."""

import io
import json
import urllib.error
import urllib.request

import pytest

from hoopledger.ingest import answers
from hoopledger.plans import steps
from hoopledger.schemas import (
    API_RESPONSES,
    BOX_SCORE_FIELDS,
    GAME_LOGS,
    PLAYERS,
    TEAMS,
)
from hoopledger.session import settings
from hoopledger.sources.service import (
    DEFAULT_POLICY,
    HttpTransport,
    LiveService,
    RecordedService,
)
from tests.helpers import collect_sorted_rows, create_table_df

HEADERS = [f.header for f in BOX_SCORE_FIELDS if f.name != "team_id"]


def make_response_body(entries, headers=HEADERS):
    return json.dumps({"resultSets": [{"headers": headers, "rowSet": entries}]})


def make_response_row(**fields):
    fields = {
        "Game_ID": "01",
        "Player_ID": 1,
        "GAME_DATE": "MAR 09, 2025",
        "MATCHUP": "AAA @ BBB",
    } | fields
    return [fields.get(header) for header in HEADERS]


def test_live_requests_are_retried_and_responses_stored_once(spark, store, tmp_path):
    valid_body = make_response_body([make_response_row()])
    empty_body = make_response_body([])
    call_log_dir = tmp_path / "calls"
    call_log_dir.mkdir()

    def send(player_id, season, timeout):
        with open(call_log_dir / f"{player_id} {season} {timeout}", "a") as log_file:
            log_file.write("x")
            attempt = log_file.tell()
        if player_id == 0:
            raise TimeoutError
        responses_by_player = {
            1: [(200, empty_body)],
            2: [(429, valid_body), (200, valid_body[:-3]), (200, valid_body)],
            3: [(200, valid_body)],
        }
        return responses_by_player[player_id][attempt - 1]

    players_df = create_table_df(
        spark, PLAYERS, ({"player_id": n, "is_active": n < 4} for n in range(5))
    )
    with store.transaction() as tx:
        counts = steps.fetch_responses(
            tx,
            players_df,
            LiveService(send, workers=2, sleep=lambda _: None),
            "2030-31",
        )
    fetched_rows = collect_sorted_rows(
        store.read(answers.FETCHED_RESPONSES),
        "player_id",
        "attempts",
        "outcome",
        "row_count",
    )
    assert counts == {"players_failed": 1}
    assert fetched_rows == [
        (0, 3, "failed", 0),
        (1, 1, "empty", 0),
        (2, 3, "fetched", 1),
        (3, 1, "fetched", 1),
    ]
    logged_calls = {file.name: file.read_text() for file in call_log_dir.iterdir()}
    assert logged_calls == {
        f"{player_id} 2030-31 30.0": "x" * attempts
        for player_id, attempts, _, _ in fetched_rows
    }


def test_interrupted_fetch_resumes_without_refetching_completed_players(
    spark, store, tmp_path
):
    valid_body = make_response_body([make_response_row()])
    call_log = tmp_path / "calls"

    def send(player_id, season, timeout):
        with open(call_log, "a") as log_file:
            log_file.write(str(player_id))
        return 200, valid_body

    def raise_after_last_call(_):
        if call_log.exists() and len(call_log.read_text()) == 8:
            raise ConnectionError("made-up crash")

    players_df = create_table_df(
        spark, PLAYERS, ({"player_id": n, "is_active": True} for n in range(8))
    )
    with pytest.raises(Exception, match="made-up crash"), store.transaction() as tx:
        steps.fetch_responses(
            tx,
            players_df,
            LiveService(send, workers=1, chunk_players=2, sleep=raise_after_last_call),
        )
    for max_calls in (8 + 3, 8 + 3 + 8):
        with store.transaction() as tx:
            steps.fetch_responses(
                tx, players_df, LiveService(send, sleep=lambda _: None)
            )
        assert max_calls - 3 < len(call_log.read_text()) <= max_calls
        assert (
            collect_sorted_rows(
                store.read(answers.FETCHED_RESPONSES), "attempts", "outcome"
            )
            == [(1, "fetched")] * 8
        )


def test_live_and_recorded_services_accept_valid_json_and_reject_malformed_json(
    spark, store
):
    valid_body = make_response_body([make_response_row(PTS=12, MIN=18.25)])
    valid_bodies = [
        valid_body,
        '{"x":1,"x":2,' + valid_body[1:],
        '{"x":"' + "y" * 21_000_000 + '",' + valid_body[1:],
    ]
    malformed_bodies = [
        '{"x":NaN,' + valid_body[1:],
        valid_body + ',"end"',
        valid_body + ',"end"]',
        valid_body + valid_body,
        valid_body[:-1],
        "",
    ]
    bodies = valid_bodies + malformed_bodies
    live_service = LiveService(
        lambda player_id, *_: (200, bodies[player_id]), sleep=lambda _: None
    )
    attempts = [
        len(live_service.fetch_player(n, "2024-25", DEFAULT_POLICY))
        for n in range(len(bodies))
    ]
    assert attempts == [1] * len(valid_bodies) + [3] * len(malformed_bodies)

    common_fields = {"season": "2024-25", "http_status": 200, "is_active": True}
    responses = [
        {"request_id": n, "player_id": n, "body": body, **common_fields}
        for n, body in enumerate(bodies)
    ]
    with store.transaction() as tx:
        steps.fetch_responses(
            tx,
            create_table_df(spark, PLAYERS, responses),
            RecordedService(create_table_df(spark, API_RESPONSES, responses)),
        )
        assert collect_sorted_rows(
            tx.read(answers.FETCHED_RESPONSES), "player_id", "attempts"
        ) == list(enumerate(attempts))
        assert collect_sorted_rows(
            steps.parse_responses(tx), "points", "minutes", "reason"
        ) == [(12, 18.25, None)] * len(valid_bodies)


def test_live_requests_wait_between_retries_and_share_rate_limit():
    delays = []
    service = LiveService(lambda *_: (500, None), workers=5, sleep=delays.append)
    assert len(service.fetch_player(1, "2024-25", DEFAULT_POLICY)) == 3
    assert delays == pytest.approx([2, 2, 5 * 0.6], abs=0.2)


def test_http_transport_formats_url_and_returns_error_status(monkeypatch):
    def fake_urlopen(request, timeout):
        if "id=2" in request.full_url:
            raise urllib.error.HTTPError(request.full_url, 429, "slow down", {}, None)
        response = io.BytesIO(
            f"{request.full_url} {timeout} {request.headers}".encode()
        )
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport(
        "https://stats.invalid/log?id={player_id}&season={season}", {"Accept": "*/*"}
    )
    assert transport(1, "24/25", 30) == (
        200,
        "https://stats.invalid/log?id=1&season=24%2F25 30 {'Accept': '*/*'}",
    )
    assert transport(2, "24/25", 30) == (429, None)


def test_invalid_responses_and_entries_are_quarantined_with_reasons(spark, store):
    entries_by_reason = {
        None: make_response_row(PTS=12, MIN="34:12"),
        "bad_shape": make_response_row()[1:],
        "bad_date": make_response_row(GAME_DATE="TBD"),
        "bad_cell": make_response_row(PTS="12"),
        "null_key": make_response_row(Game_ID=None),
        "too_long": make_response_row(WL="WIN"),
        "unknown_player": make_response_row(Player_ID=9),
    }
    bodies = {
        1: make_response_body(list(entries_by_reason.values())),
        2: make_response_body([], [h for h in HEADERS if h not in ("PTS", "WL")]),
    }
    common_fields = {"season": "2024-25", "http_status": 200}
    responses = [
        {"request_id": n, "player_id": n, "body": body, **common_fields}
        for n, body in bodies.items()
    ]
    service = RecordedService(create_table_df(spark, API_RESPONSES, responses))
    with store.transaction() as tx:
        tx.create(GAME_LOGS)
        tx.replace(
            TEAMS,
            create_table_df(spark, TEAMS, [{"team_id": 5, "abbreviation": "AAA"}]),
        )
        tx.replace(
            PLAYERS,
            create_table_df(
                spark, PLAYERS, ({"player_id": n, "is_active": True} for n in bodies)
            ),
        )
        steps.fetch_responses(tx, tx.read(PLAYERS), service)
        counts = steps.load_answers(tx)

    assert counts == {"rows_applied": 1, "rows_backfilled": 1, "rows_rejected": 6}
    assert collect_sorted_rows(
        store.read(GAME_LOGS), "team_id", "points", "minutes"
    ) == [(5, 12, None)]
    assert collect_sorted_rows(store.read(answers.REJECTED_RESPONSES)) == [
        (2, 2, ["WL", "PTS"], bodies[2])
    ]
    rejected_rows = collect_sorted_rows(
        store.read(answers.REJECTED_ENTRIES), "row_no", "reason", "entry"
    )
    assert [reason for _, reason, _ in rejected_rows] == list(entries_by_reason)[1:]
    assert json.loads(rejected_rows[2][2]) == entries_by_reason["bad_cell"]

    folders = store.snapshot().folders(GAME_LOGS)
    with store.transaction() as tx:
        assert steps.load_answers(tx) == counts | {"rows_backfilled": 0}
    assert store.snapshot().folders(GAME_LOGS) == folders


def test_count_columns_are_parsed_as_one_array_with_strict_validation(spark, capsys):
    valid_values = [None, 0, -7, 2**31 - 1, -(2**31)]
    invalid_values = [
        2**31,
        -(2**31) - 1,
        2**70,
        12.0,
        1.5,
        1e30,
        "12",
        "",
        "1,2",
        "null",
        True,
        [],
        [1],
        {"n": 1},
    ]
    entries = [
        make_response_row(PTS=3, AST=value, PLUS_MINUS=-4)
        for value in (*valid_values, *invalid_values)
    ] + [make_response_row(GAME_DATE="TBD", PTS="x")]
    response_df = spark.createDataFrame(
        [(1, HEADERS, json.dumps(entries))], ["request_id", "headers", "text"]
    )
    parsed_df = answers.parse_entries(
        response_df.selectExpr(
            "*", "CAST(parse_json(text) AS array<variant>) AS entries"
        )
    )

    expected_reasons = (
        [None] * len(valid_values) + ["bad_cell"] * len(invalid_values) + ["bad_date"]
    )
    rows = parsed_df.orderBy("row_no").collect()
    assert [(row.game_id, row.player_id, row.reason) for row in rows] == [
        ("01", 1, reason) for reason in expected_reasons
    ]
    assert [
        (row.points, row.assists, row.plus_minus) for row in rows[: len(valid_values)]
    ] == [(3, n, -4) for n in valid_values]
    with settings(spark, {"spark.sql.debug.maxToStringFields": 1000}):
        parsed_df.explain()
    assert 0 < capsys.readouterr().out.count("variant_get(") < len(BOX_SCORE_FIELDS) / 2
