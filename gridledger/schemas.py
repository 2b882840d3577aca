"""Explicit schemas for the input tables. The library never uses schema inference."""

GAMES = (
    "game_id bigint, season_id bigint, home_team_id bigint, away_team_id bigint, "
    "home_score int, away_score int, game_date timestamp, week_number int, round_name string"
)
TEAMS = "team_id bigint, team_name string"
SEASONS = "season_id bigint, season_year int, season_type string"
TEAM_ALIASES = "old_name string, new_name string"

SCOREBOARDS = "payload_id bigint, calendar_year int, fetched_at timestamp, http_status int, body string"

RECORD = (
    "season_year string, season_type string, home_team string, away_team string, "
    "home_score string, away_score string, week_number string, round_type string, game_date string"
)
BUNDLE_GAMES = f"record_id bigint, bundle_id bigint, {RECORD}"
BUNDLE_TEAMS = "bundle_id bigint, team_name string"
BUNDLE_SEASONS = "bundle_id bigint, season_year string, season_type string"

STAGED_GAMES = f"stage_id bigint, changed_at timestamp, {GAMES}"
REMOVALS = "removal_id bigint, team_id bigint, season_id bigint"

SCORE_POLLS = (
    "poll_id bigint, event_id bigint, polled_at timestamp, arrived_at timestamp, "
    "season_year int, season_type string, week_number int, "
    "competitors array<struct<team_name: string, score: string>>, completed boolean"
)
SCORE_LOOKUPS = "lookup_id bigint, asked_at timestamp, home_score int, away_score int"
POLL_CLOCKS = "poll_id bigint, quarter_no int, seconds_left int"

SCHEMAS_BY_TABLE = {
    "games": GAMES,
    "teams": TEAMS,
    "seasons": SEASONS,
    "team_aliases": TEAM_ALIASES,
    "scoreboards": SCOREBOARDS,
    "bundle_games": BUNDLE_GAMES,
    "bundle_teams": BUNDLE_TEAMS,
    "bundle_seasons": BUNDLE_SEASONS,
    "staged_games": STAGED_GAMES,
    "removals": REMOVALS,
    "score_polls": SCORE_POLLS,
    "score_lookups": SCORE_LOOKUPS,
    "poll_clocks": POLL_CLOCKS,
    "dump_games": f"row_id bigint, {GAMES}",
    "dump_teams": f"row_id bigint, {TEAMS}",
    "dump_seasons": f"row_id bigint, {SEASONS}",
}
