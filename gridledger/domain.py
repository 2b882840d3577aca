"""Domain constants and types: season types, rounds, and containers for related tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Stored season types. The values match the results feed.
REGULAR_SEASON = "regular-season"
POST_SEASON = "post-season"
SEASON_TYPES = (REGULAR_SEASON, POST_SEASON)

# Valid round names for stored games.
REGULAR_ROUND = "Regular Season"
WILD_CARD_ROUND = "Wild Card Round"
DIVISIONAL_ROUND = "Divisional Round"
CHAMPIONSHIP_ROUND = "Championship Round"
SUPER_BOWL = "Super Bowl"
PRO_BOWL = "Pro Bowl"
PLAYOFF_ROUNDS = (WILD_CARD_ROUND, DIVISIONAL_ROUND, CHAMPIONSHIP_ROUND, SUPER_BOWL)
POST_SEASON_ROUNDS = (*PLAYOFF_ROUNDS, PRO_BOWL)
ROUNDS = (REGULAR_ROUND, *POST_SEASON_ROUNDS)

# The championship round's label in feed headlines. The store does not accept this label.
CONFERENCE_CHAMPIONSHIP = "Conference Championship"

# From this season on, the Pro Bowl is played in the week before the Super Bowl instead of after it.
EARLY_PRO_BOWL_SINCE = 2009

# Season report section titles.
REGULAR_SECTION = "Regular Season"
PLAYOFF_SECTION = "Playoffs"

# Placeholders for missing values in bundles and reports.
UNKNOWN_WEEK = "Unknown Week"
UNKNOWN_DATE = "1970-01-01"
UNKNOWN_VALUE = "None"

# Default season ranges for jobs, and the maximum number of events the feed returns per request.
EXTRACTED_SEASONS = range(1946, 2025)
REPORTED_SEASONS = range(2022, 2025)
FEED_EVENT_LIMIT = 1000

# Well-known team renames (old name -> current name), for callers without their own alias list.
DEFAULT_ALIASES = {
    "San Diego Chargers": "Los Angeles Chargers",
    "St Louis Rams": "Los Angeles Rams",
    "Oakland Raiders": "Las Vegas Raiders",
    "Washington Redskins": "Washington Commanders",
    "Washington": "Washington Commanders",
}

# Column groups. A scoreline is ordered: 20-17 is not 17-20.
SCORELINE_COLUMNS = ["home_score", "away_score"]
TEAM_ID_COLUMNS = ["home_team_id", "away_team_id"]
SEASON_KEY = ["season_year", "season_type"]
GAME_VALUE_COLUMNS = [
    "season_id",
    "home_team_id",
    "away_team_id",
    "home_score",
    "away_score",
    "game_date",
    "week_number",
    "round_name",
]
# A fixture identifies a game regardless of its result. Records use natural keys; the store uses surrogate keys.
FIXTURE_KEY = [*SEASON_KEY, "week_number", "home_team", "away_team"]
STORED_FIXTURE_KEY = ["season_id", "week_number", "home_team_id", "away_team_id"]
RECORD_VALUE_COLUMNS = [
    *SEASON_KEY,
    "home_team",
    "away_team",
    *SCORELINE_COLUMNS,
    "week_number",
    "round_type",
]
NAMED_GAME_VALUE_COLUMNS = [
    *SEASON_KEY,
    "home_team",
    "away_team",
    *SCORELINE_COLUMNS,
    "game_date",
    "week_number",
    "round_name",
]


@dataclass(frozen=True)
class StarSchema:
    """The stored games fact table and the team and season dimensions it references by id."""

    games: DataFrame
    teams: DataFrame
    seasons: DataFrame


@dataclass(frozen=True)
class Bundles:
    """Exports staged for loading. Values are unvalidated strings, and `bundle_id` identifies each export."""

    games: DataFrame
    teams: DataFrame
    seasons: DataFrame
