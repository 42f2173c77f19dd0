"""Reference DuckDB SQL for the batch jobs' stored output. The tests compare job results against these queries."""

from hoopledger.analytics import sql as analytics
from hoopledger.ingest import sql as ingest
from hoopledger.plans.quarantine import REASONS
from hoopledger.schemas import UPDATABLE_COLUMNS, GAME_LOGS

_EMPTY_GAME_LOGS = f"SELECT * FROM ({ingest.NORMALIZED_GAME_LOGS}) LIMIT 0"
_NEW_DIMENSION_CTES = (
    f"teams AS ({ingest.ACCEPTED_TEAMS}), players AS ({ingest.ACCEPTED_PLAYERS})"
)

_FETCHED_ROWS = ingest.accepted_rows(
    f"SELECT *, row_number() OVER (ORDER BY request_id, row_no) AS seq FROM ({ingest.PARSED_RESPONSES})"
)

_ACTIVE_LANDED_ROWS = f"""
SELECT * FROM ({ingest.TYPED_LANDED_ROWS}) WHERE player_id IN (SELECT player_id FROM players WHERE is_active)
"""

_REBUILT_FROM_LANDED = f"""
{_NEW_DIMENSION_CTES}, game_logs AS ({ingest.merge_rows(ingest.accepted_rows(_ACTIVE_LANDED_ROWS), _EMPTY_GAME_LOGS)})
"""

UPSERTED_GAME_LOGS = ingest.merge_rows(ingest.accepted_rows())

LOADED_GAME_LOGS = f"""
SELECT * EXCLUDE (outcome, backfilled) FROM ({ingest.with_team_ids(ingest.merge_rows(_FETCHED_ROWS))})
"""

PLAYER_OVERVIEW = f"""
SELECT s.*, pts_recent5, pts_zscore, status
FROM ({analytics.SEASON_SUMMARY}) s LEFT JOIN ({analytics.PLAYER_OUTLIERS}) USING (player_id)
"""

REBUILT_PLAYER_OVERVIEW = f"WITH {_REBUILT_FROM_LANDED} {PLAYER_OVERVIEW}"

REFRESH_COUNTS = f"""
WITH {_NEW_DIMENSION_CTES},
     fetched AS ({_FETCHED_ROWS}),
     game_logs AS ({ingest.with_team_ids(ingest.merge_rows("FROM fetched", "FROM fetched LIMIT 0"))}),
     outliers AS ({analytics.PLAYER_OUTLIERS})
SELECT 'teams' AS item, count(*) AS row_count FROM teams
UNION ALL SELECT 'players', count(*) FROM players
UNION ALL SELECT 'game_logs', count(*) FROM game_logs
UNION ALL SELECT 'player_rolling_stats', count(*) FROM game_logs
UNION ALL SELECT 'player_season_summary', count(DISTINCT player_id) FROM game_logs
UNION ALL SELECT 'player_outliers', count(*) FROM outliers
UNION ALL SELECT 'rows_applied', count(*) FROM fetched
UNION ALL SELECT 'rows_backfilled', count(*) FROM game_logs WHERE backfilled
UNION ALL SELECT 'players_failed', count(*) FROM ({ingest.FETCH_OUTCOMES}) WHERE outcome = 'failed'
UNION ALL SELECT 'hot', count(*) FROM outliers WHERE status = 'hot'
UNION ALL SELECT 'cold', count(*) FROM outliers WHERE status = 'cold'
"""

STRICT_REFRESH_STEPS = f"""
WITH {_REBUILT_FROM_LANDED}, sound AS (
    SELECT id FROM raw_teams WHERE id IN (SELECT team_id FROM teams) GROUP BY id HAVING count(*) = 1
    UNION ALL SELECT id FROM raw_players WHERE id IN (SELECT player_id FROM players) GROUP BY id HAVING count(*) = 1
), steps(step_no, step, bad_rows) AS (
    SELECT 1, 'load_reference', (SELECT count(*) FROM raw_teams) + (SELECT count(*) FROM raw_players) - count(*)
    FROM sound
    UNION ALL
    SELECT 2, 'load_game_logs', count(reason) FROM ({ingest.validate_rows(_ACTIVE_LANDED_ROWS)})
    UNION ALL
    SELECT 3, 'compute_metrics', count(*)
    FROM (FROM game_logs QUALIFY game_date IS NULL OR count(*) OVER (PARTITION BY player_id, game_date) > 1)
    UNION ALL
    SELECT 4, 'detect_outliers', 0
)
SELECT step_no, step,
       CASE WHEN sum(bad_rows) OVER (ORDER BY step_no) > bad_rows THEN 'skipped'
            WHEN bad_rows > 0 THEN 'failed' ELSE 'ok' END AS status,
       bad_rows
FROM steps
"""

STORED_METRICS = f"""
WITH latest AS (
    SELECT player_id, count(*) OVER (PARTITION BY player_id) AS rolling_rows, COLUMNS('_roll')
    FROM ({analytics.ROLLING_STATS})
    QUALIFY row_number() OVER (PARTITION BY player_id {analytics.LATEST_FIRST}) = 1
)
SELECT * FROM ({analytics.SEASON_SUMMARY}) JOIN latest USING (player_id)
"""

STORED_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, column_name, (row_number() OVER ())::INT AS ordinal,
               CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
                   AS data_type,
               (SELECT count(*) FROM ({query})) AS row_count
        FROM (DESCRIBE {query})"""
    for name, query in {
        "teams": "SELECT * FROM teams",
        "players": "SELECT * FROM players",
        "game_logs": "SELECT * FROM game_logs",
        "player_rolling_stats": f"{analytics.ROLLING_STATS} LIMIT 0",
        "player_season_summary": f"{analytics.SEASON_SUMMARY} LIMIT 0",
        "player_outliers": f"{analytics.PLAYER_OUTLIERS} LIMIT 0",
    }.items()
)

PUBLISHED_REPORTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, (SELECT count(*) FROM ({query})) AS row_count,
               (SELECT {label_expr}::VARCHAR FROM ({query}) LIMIT 1) AS first_entry"""
    for name, query, label_expr in (
        ("leaderboard", analytics.LEADERBOARD, "NULL"),
        ("top_scorers", analytics.TOP_SCORERS, "full_name"),
        ("top_rebounders", analytics.TOP_REBOUNDERS, "full_name"),
        ("top_playmakers", analytics.TOP_PLAYMAKERS, "full_name"),
        ("most_consistent", analytics.MOST_CONSISTENT, "full_name"),
        ("player_list", analytics.PLAYER_LIST, "full_name"),
        ("player_trend", analytics.PLAYER_TREND, "NULL"),
        ("hot_cold_players", analytics.HOT_COLD_PLAYERS, "full_name"),
        ("team_comparison", analytics.TEAM_COMPARISON, "team"),
    )
)

RELOAD_EFFECTS = f"""
WITH new_teams AS ({ingest.ACCEPTED_TEAMS}), new_players AS ({ingest.ACCEPTED_PLAYERS}), lists AS (
    SELECT 'teams' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM new_teams) AS rows_after FROM teams
    UNION ALL SELECT 'players', count(*), (SELECT count(*) FROM new_players) FROM players
)
SELECT unnest([true, false]) AS cascaded, *, 0::BIGINT AS orphaned FROM lists
UNION ALL
SELECT true, 'game_logs', count(*), 0, 0 FROM game_logs
UNION ALL
SELECT false, 'game_logs', count(*), count(*),
       count(*) FILTER (player_id NOT IN (SELECT player_id FROM new_players)
                        OR team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM new_teams))
FROM game_logs
"""


def _substitute_tables(ctes: str, query: str) -> str:
    """Wrap ``query`` so that ``ctes`` shadow the tables with the same names."""
    return f"WITH {ctes} SELECT * FROM ({query})"


STEPWISE_PLAYERS = f"""
WITH {_NEW_DIMENSION_CTES}, loaded AS ({LOADED_GAME_LOGS})
SELECT player_id, coalesce(outcome, 'not_asked') AS outcome, coalesce(rows_before, 0) AS rows_before, rows_after,
       games_played, pts_avg, reb_avg, ast_avg, pts_recent5, pts_zscore, status
FROM (SELECT player_id, count(*) AS rows_after FROM loaded GROUP BY 1)
JOIN ({analytics.over("FROM loaded", PLAYER_OVERVIEW)}) USING (player_id)
LEFT JOIN (SELECT player_id, count(*) AS rows_before FROM game_logs GROUP BY 1) USING (player_id)
LEFT JOIN ({ingest.FETCH_OUTCOMES}) USING (player_id)
"""

REJECTIONS_BY_STAGE = f"""
WITH {_NEW_DIMENSION_CTES}, entries AS ({ingest.VALIDATED_ENTRIES}), records(stage, reason) AS (
    SELECT 'teams', CASE WHEN id IS NULL THEN 'null_key' WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'conflict'
                         WHEN id NOT IN (SELECT team_id FROM teams) THEN 'too_long' END
    FROM (SELECT DISTINCT id, abbreviation, nickname, city, full_name FROM raw_teams)
    UNION ALL
    SELECT 'players', CASE WHEN id IS NULL THEN 'null_key' WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'conflict'
                           WHEN id NOT IN (SELECT player_id FROM players) THEN 'too_long' END
    FROM (SELECT DISTINCT id, full_name, is_active FROM raw_players)
    UNION ALL SELECT 'answers', reason FROM ({ingest.VALIDATED_RESPONSES})
    UNION ALL SELECT 'entries', fault FROM entries
    UNION ALL SELECT 'game_logs', reason FROM ({ingest.validate_rows("FROM entries WHERE fault IS NULL")})
), listed(stage, reason) AS (
    VALUES {", ".join(f"('{stage}', '{reason}')" for stage, reasons in REASONS.items() for reason in reasons)}
)
SELECT l.stage, l.reason, count(*) FILTER (r.reason = l.reason) AS refused, count(r.stage) AS examined
FROM listed l LEFT JOIN records r ON r.stage = l.stage
GROUP BY l.stage, l.reason
"""

UPSERTED_AND_BACKFILLED = f"SELECT * EXCLUDE (outcome, backfilled) FROM ({ingest.with_team_ids(UPSERTED_GAME_LOGS)})"

_REPAIRED_DIMENSION_CTES = (
    "teams AS (FROM mended_teams), players AS (FROM mended_players)"
)

REPLAYED_QUARANTINE = f"""
WITH new_teams AS ({ingest.ACCEPTED_TEAMS}), new_players AS ({ingest.ACCEPTED_PLAYERS}),
     mended_teams AS (FROM new_teams UNION ALL FROM teams ANTI JOIN new_teams USING (team_id)),
     mended_players AS (FROM new_players UNION ALL FROM players ANTI JOIN new_players USING (player_id))
SELECT seq, o.game_id, o.player_id, o.reason AS old_reason, n.reason AS new_reason, g.* EXCLUDE (game_id, player_id)
FROM ({_substitute_tables(_NEW_DIMENSION_CTES, ingest.REJECTED_GAME_LOGS)}) o
LEFT JOIN ({_substitute_tables(_REPAIRED_DIMENSION_CTES, ingest.REJECTED_GAME_LOGS)}) n USING (seq)
LEFT JOIN ({_substitute_tables(_REPAIRED_DIMENSION_CTES, UPSERTED_AND_BACKFILLED)}) g ON g.game_id = o.game_id AND g.player_id = o.player_id
"""

_COLUMN_DIFF_EXPRS = ", ".join(
    f"if(o.{name} IS DISTINCT FROM t.{name}, '{name}', NULL)"
    for name in GAME_LOGS.columns[2:]
)

GAME_LOG_MISMATCHES = f"""
WITH ours AS ({UPSERTED_AND_BACKFILLED}),
     theirs AS ({analytics.over("FROM game_logs LIMIT 0", LOADED_GAME_LOGS)}),
     compared AS (
         SELECT game_id, player_id, concat_ws(',', {_COLUMN_DIFF_EXPRS}) AS names,
                CASE WHEN o.game_id IS NULL THEN 'missing' WHEN t.game_id IS NULL THEN 'surplus'
                     WHEN names != '' THEN 'differs' END AS finding
         FROM ours o FULL JOIN theirs t USING (game_id, player_id)
     )
SELECT game_id, player_id, finding, if(finding = 'differs', names, NULL) AS differing_columns,
       finding = 'missing' OR finding = 'differs' AND list_has_all({list(UPDATABLE_COLUMNS)}, string_split(names, ','))
           AS merge_repairs
FROM compared SEMI JOIN theirs USING (player_id)
WHERE finding IS NOT NULL
"""

SELECTED_PLAYER_TRENDS = f"""
SELECT player_id, p.full_name, if(r.namesakes IS NULL, 'id', 'name') AS chosen_by,
       game_id, game_date, points, pts_roll5, pts_roll10
FROM ({analytics.ROLLING_STATS}) JOIN players p USING (player_id)
LEFT JOIN ({analytics.RESOLVED_PLAYERS}) r USING (player_id)
ORDER BY player_id, game_date NULLS LAST, game_id
"""
