"""Schemas, keys and string length limits of the input and stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their Spark SQL types, key and maximum string lengths in code points.

    A store sorts the table's files by ``clustered_by``, which enables Parquet data skipping for filters on those
    columns. A row whose ``removed_if_null`` column is null is a tombstone for its key and is excluded from reads.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    max_chars: Mapping[str, int] = field(default_factory=dict)
    clustered_by: tuple[str, ...] = ()
    removed_if_null: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def pick(self, *columns: str) -> dict[str, str]:
        """Return the types of the given columns, for reuse in another table definition."""
        return {name: self.types[name] for name in columns}


@dataclass(frozen=True)
class BoxScoreField:
    """One box-score column, with its name in landed files and its header in API responses."""

    name: str
    type: str
    landed: str
    header: str


# The twenty box-score columns and their source field names.
BOX_SCORE_FIELDS = (
    BoxScoreField("game_id", "string", "game_id", "Game_ID"),
    BoxScoreField("player_id", "bigint", "player_id", "Player_ID"),
    BoxScoreField("team_id", "bigint", "team_id", "Team_ID"),
    BoxScoreField("game_date", "date", "game_date", "GAME_DATE"),
    BoxScoreField("matchup", "string", "matchup", "MATCHUP"),
    BoxScoreField("win_loss", "string", "wl", "WL"),
    BoxScoreField("minutes", "double", "min", "MIN"),
    BoxScoreField("points", "int", "pts", "PTS"),
    BoxScoreField("rebounds", "int", "reb", "REB"),
    BoxScoreField("assists", "int", "ast", "AST"),
    BoxScoreField("steals", "int", "stl", "STL"),
    BoxScoreField("blocks", "int", "blk", "BLK"),
    BoxScoreField("turnovers", "int", "tov", "TOV"),
    BoxScoreField("field_goals_made", "int", "fgm", "FGM"),
    BoxScoreField("field_goals_att", "int", "fga", "FGA"),
    BoxScoreField("three_pointers_made", "int", "fg3m", "FG3M"),
    BoxScoreField("three_pointers_att", "int", "fg3a", "FG3A"),
    BoxScoreField("free_throws_made", "int", "ftm", "FTM"),
    BoxScoreField("free_throws_att", "int", "fta", "FTA"),
    BoxScoreField("plus_minus", "int", "plus_minus", "PLUS_MINUS"),
)

# The only column that the source may omit entirely.
OPTIONAL_FIELDS = ("team_id",)

# The columns that an upsert overwrites for an existing key; all others keep their first value.
UPDATABLE_COLUMNS = ("points", "rebounds", "assists", "minutes", "plus_minus")

COUNT_COLUMNS = tuple(f.name for f in BOX_SCORE_FIELDS if f.type == "int")

TEAMS = Table(
    "teams",
    {
        "team_id": "bigint",
        "abbreviation": "string",
        "nickname": "string",
        "city": "string",
        "full_name": "string",
    },
    key=("team_id",),
    max_chars={"abbreviation": 5, "nickname": 50, "city": 50, "full_name": 100},
)

PLAYERS = Table(
    "players",
    {"player_id": "bigint", "full_name": "string", "is_active": "boolean"},
    key=("player_id",),
    max_chars={"full_name": 100},
)

GAME_LOGS = Table(
    "game_logs",
    {f.name: f.type for f in BOX_SCORE_FIELDS},
    key=("game_id", "player_id"),
    max_chars={"game_id": 20, "matchup": 20, "win_loss": 1},
    clustered_by=("player_id", "game_id"),
)

ROLLING_STATS = Table(
    "player_rolling_stats",
    {
        **GAME_LOGS.pick(
            "player_id", "game_id", "game_date", "points", "rebounds", "assists"
        ),
        **dict.fromkeys(
            [
                "pts_roll5",
                "reb_roll5",
                "ast_roll5",
                "pts_roll10",
                "reb_roll10",
                "ast_roll10",
            ],
            "double",
        ),
    },
    key=("player_id", "game_id"),
    clustered_by=("player_id",),
)

SEASON_SUMMARY = Table(
    "player_season_summary",
    {
        "player_id": "bigint",
        "games_played": "int",
        **dict.fromkeys(
            ["pts_avg", "reb_avg", "ast_avg", "pts_std", "pts_consistency", "min_avg"],
            "double",
        ),
    },
    key=("player_id",),
)

OUTLIERS = Table(
    "player_outliers",
    {
        **SEASON_SUMMARY.pick("player_id", "games_played", "pts_avg"),
        "pts_recent5": "double",
        "pts_zscore": "double",
        "status": "string",
    },
    key=("player_id",),
    max_chars={"status": 10},
    removed_if_null="status",
)

STORED_TABLES = (TEAMS, PLAYERS, GAME_LOGS, ROLLING_STATS, SEASON_SUMMARY, OUTLIERS)

RAW_TEAMS = Table(
    "raw_teams",
    {
        "id": "bigint",
        **TEAMS.pick("full_name", "abbreviation", "nickname", "city"),
        "province": "string",
        "year_founded": "int",
    },
    key=("id",),
    max_chars=TEAMS.max_chars,
)

RAW_PLAYERS = Table(
    "raw_players",
    {
        "id": "bigint",
        "full_name": "string",
        "first_name": "string",
        "last_name": "string",
        "is_active": "boolean",
    },
    key=("id",),
    max_chars=PLAYERS.max_chars,
)

# Dates and minutes land as unparsed strings from the source.
RAW_GAME_LOGS = Table(
    "raw_game_logs",
    {
        "seq": "bigint",
        "fetched_at": "timestamp_ntz",
        "season_id": "string",
        "player_id": "bigint",
        **{
            f.landed: "string" if f.type in ("date", "double") else f.type
            for f in BOX_SCORE_FIELDS
        },
        "fg_pct": "double",
    },
    key=("seq",),
    max_chars={
        f.landed: GAME_LOGS.max_chars[f.name]
        for f in BOX_SCORE_FIELDS
        if f.name in GAME_LOGS.max_chars
    },
)

API_RESPONSES = Table(
    "api_responses",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "player_id": "bigint",
        "season": "string",
        "http_status": "int",
        "elapsed_ms": "int",
        "body": "string",
    },
    key=("request_id",),
)
