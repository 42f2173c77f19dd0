"""DuckDB SQL reference implementations of the ingestion rules and audits, used in tests to verify the Spark jobs."""

from hoopledger.schemas import (
    BOX_SCORE_FIELDS,
    UPDATABLE_COLUMNS,
    COUNT_COLUMNS,
    GAME_LOGS,
)

ACCEPTED_TEAMS = """
SELECT * FROM (
    SELECT * FROM (SELECT DISTINCT id AS team_id, abbreviation, nickname, city, full_name FROM raw_teams)
    QUALIFY count(*) OVER (PARTITION BY team_id) = 1
)
WHERE team_id IS NOT NULL
  AND (length(abbreviation) > 5 OR length(nickname) > 50 OR length(city) > 50 OR length(full_name) > 100) IS NOT TRUE
"""

ACCEPTED_PLAYERS = """
SELECT * FROM (
    SELECT * FROM (SELECT DISTINCT id AS player_id, full_name, is_active FROM raw_players)
    QUALIFY count(*) OVER (PARTITION BY player_id) = 1
)
WHERE player_id IS NOT NULL AND (length(full_name) > 100) IS NOT TRUE
"""

ACTIVE_PLAYERS = f"SELECT player_id FROM ({ACCEPTED_PLAYERS}) WHERE is_active"


def _parse_date(expr: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({expr}, '[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}') AND {expr} NOT LIKE '%0000'
             THEN try_strptime({expr}, '%b %d, %Y')::DATE END"""


def _parse_number(expr: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def _cast_text(expr: str, data_type: str) -> str:
    return {"date": _parse_date(expr), "double": _parse_number(expr)}.get(
        data_type, f"TRY_CAST({expr} AS {data_type})"
    )


_LANDED_COLUMNS = ", ".join(
    f"{_cast_text(f.landed, f.type)} AS {f.name}" for f in BOX_SCORE_FIELDS
)

TYPED_LANDED_ROWS = f"SELECT seq, fetched_at, {_LANDED_COLUMNS} FROM raw_game_logs"

NORMALIZED_GAME_LOGS = f"SELECT * EXCLUDE (fetched_at) FROM ({TYPED_LANDED_ROWS}) WHERE game_date IS NOT NULL"


def validate_rows(source_query: str = TYPED_LANDED_ROWS) -> str:
    """Return SQL that adds a ``reason`` column with each row's first validation failure, or NULL if it is valid."""
    return f"""
    SELECT *, CASE WHEN game_id IS NULL OR player_id IS NULL THEN 'null_key'
                   WHEN game_date IS NULL THEN 'bad_date'
                   WHEN length(game_id) > 20 OR length(matchup) > 20 OR length(win_loss) > 1 THEN 'too_long'
                   WHEN player_id NOT IN (SELECT player_id FROM players) THEN 'unknown_player'
                   WHEN team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams) THEN 'unknown_team'
              END AS reason
    FROM ({source_query})
    """


def accepted_rows(source_query: str = TYPED_LANDED_ROWS) -> str:
    """Return SQL that selects the rows of ``source_query`` that pass validation."""
    return f"SELECT * EXCLUDE (reason) FROM ({validate_rows(source_query)}) WHERE reason IS NULL"


REJECTED_GAME_LOGS = f"SELECT seq, player_id, game_id, reason FROM ({validate_rows()}) WHERE reason IS NOT NULL"

STORED_GAME_LOGS = (
    "SELECT * REPLACE (if(isnan(minutes), NULL, minutes) AS minutes) FROM game_logs"
)


def merge_rows(source_query: str, target_query: str = STORED_GAME_LOGS) -> str:
    """Return SQL for the result of upserting source rows into the target in ``seq`` order, with each key's ``outcome``."""
    columns = ", ".join(
        f"{'last' if name in UPDATABLE_COLUMNS else 'first'}({name} ORDER BY seq NULLS FIRST) AS {name}"
        for name in GAME_LOGS.columns[2:]
    )
    return f"""
    SELECT game_id, player_id, {columns},
           CASE count(seq) WHEN 0 THEN 'untouched' WHEN count(*) THEN 'inserted' ELSE 'matched' END AS outcome
    FROM (({target_query}) UNION ALL BY NAME ({source_query}))
    GROUP BY game_id, player_id
    """


def with_team_ids(source_query: str) -> str:
    """Return SQL that backfills null team ids from the matchup's team abbreviation and adds a ``backfilled`` flag."""
    return f"""
    SELECT r.* REPLACE (coalesce(r.team_id, found) AS team_id), r.team_id IS NULL AND found IS NOT NULL AS backfilled
    FROM ({source_query}) r
    LEFT JOIN (SELECT abbreviation, min(team_id) AS found FROM teams GROUP BY abbreviation)
           ON abbreviation = string_split(matchup, ' ')[1]
    """


BACKFILLED_TEAM_IDS = f"""
SELECT game_id, player_id, team_id, matchup, backfilled FROM ({with_team_ids(STORED_GAME_LOGS)})
"""

_FETCHED_RESPONSES = """
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY request_id) AS attempt,
           json_extract(if(json_valid(body), body, NULL), '$.resultSets[0]') AS result_set
    FROM api_responses
    WHERE season = '2024-25'
), successes AS (
    SELECT *, json_array_length(result_set, '$.rowSet')::INT AS entries
    FROM attempts
    WHERE attempt <= 3 AND http_status = 200 AND (elapsed_ms IS NULL OR elapsed_ms <= 30000)
      AND json_type(result_set, '$.headers') = 'ARRAY' AND json_type(result_set, '$.rowSet') = 'ARRAY'
    QUALIFY attempt = min(attempt) OVER (PARTITION BY player_id)
)
SELECT player_id, coalesce(attempt, 3)::INT AS attempts,
       CASE WHEN attempt IS NULL THEN 'failed' WHEN entries = 0 THEN 'empty' ELSE 'fetched' END AS outcome,
       request_id, coalesce(entries, 0) AS row_count, result_set
FROM players LEFT JOIN successes USING (player_id)
WHERE is_active
"""

FETCH_OUTCOMES = f"SELECT * EXCLUDE (result_set) FROM ({_FETCHED_RESPONSES})"

_MANDATORY_HEADERS = [f.header for f in BOX_SCORE_FIELDS if f.name != "team_id"]
_CELLS = ", ".join(
    f"cells[list_position(headers, '{f.header}')] AS {f.name}_cell"
    for f in BOX_SCORE_FIELDS
)
_CELL_VALUES = ", ".join(
    _cast_text(f"({f.name}_cell ->> '$')", f.type) + f" AS {f.name}"
    for f in BOX_SCORE_FIELDS
)
_CELLS_ARE_VALID = " AND ".join(
    f"(coalesce(json_type({f.name}_cell), 'NULL') = 'NULL' OR json_type({f.name}_cell) IN {kinds} AND {f.name} NOTNULL)"
    for f in BOX_SCORE_FIELDS
    if (
        kinds := {
            "string": ["VARCHAR"],
            "int": ["BIGINT", "UBIGINT"],
            "bigint": ["BIGINT", "UBIGINT"],
        }.get(f.type)
    )
)

VALIDATED_RESPONSES = f"""
SELECT player_id, CASE WHEN outcome = 'failed' THEN 'failed'
                       WHEN NOT list_has_all(result_set ->> '$.headers[*]', {_MANDATORY_HEADERS}) THEN 'missing_columns'
                  END AS reason
FROM ({_FETCHED_RESPONSES})
"""

VALIDATED_ENTRIES = f"""
WITH answers AS (
    SELECT request_id, result_set ->> '$.headers[*]' AS headers, result_set -> '$.rowSet[*]' AS row_set
    FROM ({_FETCHED_RESPONSES})
), entries AS (
    SELECT request_id, headers, generate_subscripts(row_set, 1)::INT AS row_no, unnest(row_set) -> '$[*]' AS cells
    FROM answers
    WHERE list_has_all(headers, {_MANDATORY_HEADERS})
), located AS (
    SELECT request_id, row_no, len(cells) = len(headers) AS well_shaped, {_CELLS} FROM entries
)
SELECT request_id, row_no, {", ".join(GAME_LOGS.columns)},
       CASE WHEN well_shaped IS NOT TRUE THEN 'bad_shape' WHEN game_date IS NULL THEN 'bad_date'
            WHEN ({_CELLS_ARE_VALID}) IS NOT TRUE THEN 'bad_cell' END AS fault
FROM (SELECT *, {_CELL_VALUES} FROM located)
"""

PARSED_RESPONSES = (
    f"SELECT * EXCLUDE (fault) FROM ({VALIDATED_ENTRIES}) WHERE fault IS NULL"
)

KEY_VIOLATIONS = """
WITH keys AS (
    SELECT 'raw_teams' AS table_name, id, NULL::VARCHAR AS detail, id IS NULL AS has_null FROM raw_teams
    UNION ALL SELECT 'raw_players', id, NULL, id IS NULL FROM raw_players
    UNION ALL SELECT 'raw_game_logs', player_id, game_id, player_id IS NULL OR game_id IS NULL FROM raw_game_logs
    UNION ALL SELECT 'game_logs', player_id, game_date::VARCHAR, game_date IS NULL FROM game_logs
)
SELECT table_name, id, detail, if(has_null, 'null_key', 'duplicate') AS problem, count(*) AS row_count
FROM keys
GROUP BY table_name, id, detail, has_null
HAVING has_null OR count(*) > 1
"""

LENGTH_VIOLATIONS = """
SELECT table_name, record_id, column_name, length(text)::INT AS char_count, max_chars
FROM (
    SELECT 'raw_teams', id, 'abbreviation', abbreviation, 5 FROM raw_teams
    UNION ALL SELECT 'raw_teams', id, 'nickname', nickname, 50 FROM raw_teams
    UNION ALL SELECT 'raw_teams', id, 'city', city, 50 FROM raw_teams
    UNION ALL SELECT 'raw_teams', id, 'full_name', full_name, 100 FROM raw_teams
    UNION ALL SELECT 'raw_players', id, 'full_name', full_name, 100 FROM raw_players
    UNION ALL SELECT 'raw_game_logs', seq, 'game_id', game_id, 20 FROM raw_game_logs
    UNION ALL SELECT 'raw_game_logs', seq, 'matchup', matchup, 20 FROM raw_game_logs
    UNION ALL SELECT 'raw_game_logs', seq, 'wl', wl, 1 FROM raw_game_logs
) texts(table_name, record_id, column_name, text, max_chars)
WHERE length(text) > max_chars
"""

ORPHAN_ROWS = """
WITH used(table_name, column_name, missing_id) AS (
    SELECT 'game_logs', 'player_id', player_id FROM game_logs
    UNION ALL SELECT 'game_logs', 'team_id', team_id FROM game_logs
    UNION ALL SELECT 'raw_game_logs', 'player_id', player_id FROM raw_game_logs
    UNION ALL SELECT 'raw_game_logs', 'team_id', team_id FROM raw_game_logs
), listed(column_name, missing_id) AS (
    SELECT 'player_id', id FROM raw_players UNION ALL SELECT 'team_id', id FROM raw_teams
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM used ANTI JOIN listed USING (column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
"""

_CORRECTED_COLUMNS = " UNION ALL ".join(
    f"""SELECT game_id, player_id, '{name}' AS column_name, s.{name}::DOUBLE AS stored_value,
               l.{name}::DOUBLE AS landed_value, seq, {name in UPDATABLE_COLUMNS} AS applied
        FROM kept s JOIN latest l USING (game_id, player_id)
        WHERE s.{name} IS DISTINCT FROM l.{name}"""
    for name in ("minutes", *COUNT_COLUMNS)
)

CORRECTION_AUDIT = f"""
WITH kept AS ({STORED_GAME_LOGS}),
     latest AS (SELECT * FROM ({accepted_rows()}) QUALIFY seq = max(seq) OVER (PARTITION BY game_id, player_id))
{_CORRECTED_COLUMNS}
"""

PLAYER_LIST_CHANGES = f"""
SELECT coalesce(o.player_id, n.player_id) AS player_id,
       CASE WHEN o.player_id IS NULL THEN 'added' WHEN n.player_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       o.full_name AS old_name, n.full_name AS new_name, o.is_active AS old_active, n.is_active AS new_active
FROM players o FULL JOIN ({ACCEPTED_PLAYERS}) n ON o.player_id = n.player_id
WHERE o.player_id IS DISTINCT FROM n.player_id
   OR o.full_name IS DISTINCT FROM n.full_name
   OR o.is_active IS DISTINCT FROM n.is_active
"""

REBUILD_LOSS_AUDIT = f"""
WITH players AS ({ACCEPTED_PLAYERS})
SELECT g.player_id,
       CASE WHEN p.player_id IS NULL THEN 'unlisted' WHEN is_active IS NOT TRUE THEN 'inactive' ELSE outcome END
           AS reason,
       count(*) AS stored_rows, max(game_date) AS last_game_date
FROM game_logs g
LEFT JOIN players p ON g.player_id = p.player_id
LEFT JOIN ({FETCH_OUTCOMES}) f ON g.player_id = f.player_id
WHERE outcome IS DISTINCT FROM 'fetched'
GROUP BY ALL
"""

TEAM_CODE_AUDIT = """
WITH lines AS (
    SELECT code, team_id,
           (SELECT count(*) FROM teams WHERE abbreviation = code) AS holders,
           (SELECT abbreviation FROM teams t WHERE t.team_id = g.team_id) AS own_code
    FROM (SELECT string_split(matchup, ' ')[1] AS code, team_id FROM game_logs) g
)
SELECT code,
       CASE WHEN team_id IS NULL AND holders = 0 THEN 'unknown' WHEN team_id IS NULL AND holders > 1 THEN 'shared'
            WHEN code != own_code THEN 'contradicted' END AS problem,
       count(*) AS row_count
FROM lines
WHERE problem IS NOT NULL
GROUP BY ALL
"""

BOX_SCORE_CHECKS = """
SELECT game_id, player_id, 'negative' AS rule FROM game_logs
WHERE minutes < 0 OR least(points, rebounds, assists, steals, blocks, turnovers, field_goals_made, field_goals_att,
                           three_pointers_made, three_pointers_att, free_throws_made, free_throws_att) < 0
UNION ALL
SELECT game_id, player_id, 'made_over_attempted' FROM game_logs
WHERE field_goals_made > field_goals_att OR three_pointers_made > three_pointers_att
   OR free_throws_made > free_throws_att
UNION ALL
SELECT game_id, player_id, 'threes_over_field_goals' FROM game_logs
WHERE three_pointers_made > field_goals_made OR three_pointers_att > field_goals_att
UNION ALL
SELECT game_id, player_id, 'points_mismatch' FROM game_logs
WHERE points != 2 * field_goals_made::BIGINT + three_pointers_made + free_throws_made
"""
