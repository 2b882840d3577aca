"""Queries for the franchise pages: menu, summary card, charts and game log.

All games are included, even unscored games and games with the same franchise on both sides.
Arguments named `games` are rows of `enrich.franchise_games`. Windows over a franchise's seasons
run on data pre-aggregated to one row per season, so a franchise with many games does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import (
    CHAMPIONSHIP_ROUND,
    DIVISIONAL_ROUND,
    PLAYOFF_ROUNDS,
    REGULAR_ROUND,
    SCORELINE_COLUMNS,
    SUPER_BOWL,
    TEAM_ID_COLUMNS,
    WILD_CARD_ROUND,
    StarSchema,
)
from gridledger.functions.lines import format_years
from gridledger.operators.enrich import (
    scored,
    map_teams_to_franchises,
    with_franchises,
    with_season,
)
from gridledger.operators.history import get_first_game_per_scoreline
from gridledger.operators.joins import matches_any_key, attach
from gridledger.operators.sequences import number_rows
from gridledger.operators.sides import explode_game_sides

FRANCHISE_SEASON_KEY = ["franchise", "season_year"]

_ROUND_WINS = {
    "wild_card_wins": WILD_CARD_ROUND,
    "divisional_wins": DIVISIONAL_ROUND,
    "championship_wins": CHAMPIONSHIP_ROUND,
    "super_bowl_wins": SUPER_BOWL,
}


def build_directory(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Build the franchise menu, ordered by lowest team id. That team's name is displayed, even if outdated."""
    franchises = (
        map_teams_to_franchises(teams, aliases)
        .groupBy("franchise")
        .agg(
            F.min("team_id").alias("first_team_id"),
            F.expr(
                "sort_array(collect_list(struct(team_id, team_name))).team_name AS stored_names"
            ),
        )
    )
    return number_rows(franchises, ["first_team_id"], "menu_no").selectExpr(
        "franchise",
        "menu_no",
        "first_team_id",
        "stored_names[0] AS shown_name",
        "stored_names",
    )


def get_featured_franchises(teams: DataFrame, aliases: DataFrame) -> list[str]:
    """Return the first franchise in the menu and the one with the most stored names, deduplicated."""
    teams_by_franchise = map_teams_to_franchises(teams, aliases).groupBy("franchise")
    featured = teams_by_franchise.agg(
        F.min("team_id").alias("first_id"), F.count("*").alias("names")
    ).selectExpr(
        "min_by(franchise, first_id)", "min_by(franchise, struct(-names, first_id))"
    )
    return [name for name in dict.fromkeys(featured.first()) if name is not None]


def games_of(star: StarSchema, aliases: DataFrame, *chosen: str) -> DataFrame:
    """Return each `chosen` franchise's games under any of its names, with both sides' franchises and a win flag."""
    teams = map_teams_to_franchises(star.teams, aliases)
    games = with_franchises(
        with_season(
            _filter_games_by_franchise(star.games, teams, chosen), star.seasons
        ),
        teams,
    )
    franchise_sides = explode_game_sides(games).filter(F.col("franchise").isin(*chosen))
    return franchise_sides.select(
        "franchise",
        "game_id",
        "season_year",
        "round_name",
        "home_franchise",
        "away_franchise",
        *SCORELINE_COLUMNS,
        "win",
    )


def compute_season_totals(
    star: StarSchema, aliases: DataFrame, franchise: str | None = None
) -> DataFrame:
    """Count games and wins per franchise and season year, overall and by round.

    `regular_wins` is null for a year without regular-season games. If `franchise` is given, games are
    filtered to that franchise before any other processing.
    """
    games = star.games
    teams = map_teams_to_franchises(star.teams, aliases)
    if franchise is not None:
        games = _filter_games_by_franchise(games, teams, [franchise])
        teams = teams.filter(F.col("franchise") == franchise)
    sides = explode_game_sides(with_franchises(with_season(games, star.seasons), teams))
    return (
        sides.filter("franchise IS NOT NULL")
        .groupBy(*FRANCHISE_SEASON_KEY)
        .agg(
            F.count("*").alias("games"),
            F.sum("win").alias("wins"),
            F.expr(
                f"sum(if(round_name = '{REGULAR_ROUND}', win, NULL)) AS regular_wins"
            ),
            F.expr(f"count_if(round_name = '{SUPER_BOWL}') AS super_bowls"),
            F.count_if(F.col("round_name").isin(*PLAYOFF_ROUNDS)).alias(
                "playoff_games"
            ),
            *(
                F.expr(f"sum(if(round_name = '{name}', win, 0)) AS {column}")
                for column, name in _ROUND_WINS.items()
            ),
        )
    )


def summary(
    star: StarSchema, aliases: DataFrame, franchise: str | None = None
) -> DataFrame:
    """Summarize every franchise that has played, or only `franchise`. Ties for best season go to the earliest."""
    best_season_sort_key = (
        "if(regular_wins IS NULL, NULL, struct(-regular_wins, season_year))"
    )
    return (
        compute_season_totals(star, aliases, franchise)
        .groupBy("franchise")
        .agg(
            F.sum("games").alias("games_played"),
            F.sum("wins").alias("total_wins"),
            F.expr(f"min_by(season_year, {best_season_sort_key}) AS best_season"),
            F.max("regular_wins").alias("best_season_wins"),
            F.sum("super_bowls").alias("super_bowl_appearances"),
            format_years("super_bowls").alias("appearance_years"),
            F.sum("super_bowl_wins").alias("super_bowl_wins"),
            format_years("super_bowl_wins").alias("win_years"),
        )
    )


def season_series(
    star: StarSchema, aliases: DataFrame, franchise: str | None = None
) -> DataFrame:
    """The data of the two charts: win rate over all rounds, and regular-season wins, per season year."""
    return compute_season_totals(star, aliases, franchise).selectExpr(
        *FRANCHISE_SEASON_KEY,
        "games",
        "wins",
        "wins / games AS win_percentage",
        "regular_wins",
    )


def playoff_record(
    star: StarSchema, aliases: DataFrame, franchise: str | None = None
) -> DataFrame:
    """Compute playoff games, wins by round, and the longest streak of played seasons without a playoff game."""
    season_window = "OVER (PARTITION BY franchise ORDER BY season_year)"
    seasons = (
        compute_season_totals(star, aliases, franchise)
        .selectExpr("*", f"row_number() {season_window} AS season_no")
        .selectExpr(
            "*",
            f"season_no - max(if(playoff_games > 0, season_no, 0)) {season_window} AS drought",
        )
    )
    return seasons.groupBy("franchise").agg(
        F.sum("playoff_games").alias("playoff_games"),
        F.expr(f"sum({' + '.join(_ROUND_WINS)}) AS playoff_wins"),
        *(F.sum(column).alias(column) for column in _ROUND_WINS),
        F.expr("max(if(playoff_games > 0, season_year, NULL)) AS last_playoff_year"),
        F.max("drought").alias("longest_drought"),
    )


def build_game_log(games: DataFrame) -> DataFrame:
    """Return one row per game and side, with the franchise's win rate for that whole season.

    The rate is aggregated and joined back, because a window would put a franchise's season in one task.
    """
    sides = explode_game_sides(games)
    win_rates = sides.groupBy(*FRANCHISE_SEASON_KEY).agg(
        F.avg("win").alias("win_percentage")
    )
    return attach(sides, win_rates, FRANCHISE_SEASON_KEY, "left").select(
        "franchise",
        "game_id",
        "season_year",
        "round_name",
        "opponent",
        "at_home",
        "points_for",
        "points_against",
        "win",
        "win_percentage",
    )


def build_scoreline_profile(star: StarSchema, aliases: DataFrame) -> DataFrame:
    """Return each franchise's most common result and its counts of distinct results and first-ever scorelines."""
    first_games = get_first_game_per_scoreline(star.games, star.seasons).selectExpr(
        "game_id", "true AS first_ever"
    )
    games = with_franchises(
        scored(star.games), map_teams_to_franchises(star.teams, aliases)
    )
    result_counts = (
        explode_game_sides(games.join(first_games, "game_id", "left"))
        .groupBy("franchise", "points_for", "points_against")
        .agg(
            F.count("*").alias("games"), F.count("first_ever").alias("first_ever_games")
        )
    )
    most_common_result = "min(struct(-games, points_for, points_against))"
    return result_counts.groupBy("franchise").agg(
        F.sum("games").alias("games"),
        F.count("*").alias("distinct_results"),
        F.expr(f"{most_common_result}.points_for AS usual_for"),
        F.expr(f"{most_common_result}.points_against AS usual_against"),
        F.max("games").alias("usual_games"),
        F.sum("first_ever_games").alias("first_ever_games"),
    )


def summarize_team_eras(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return the first and last season year, games and wins of each stored team that has played."""
    return (
        explode_game_sides(with_season(games, seasons), "team_id")
        .groupBy("team_id")
        .agg(
            F.min("season_year").alias("first_season"),
            F.max("season_year").alias("last_season"),
            F.count("*").alias("games"),
            F.sum("win").alias("wins"),
        )
    )


def summarize_name_eras(star: StarSchema, aliases: DataFrame) -> DataFrame:
    """Summarize results per team name for franchises with multiple stored names."""
    teams = map_teams_to_franchises(star.teams, aliases)
    renamed_franchises = teams.groupBy("franchise").count().filter("count > 1")
    return (
        attach(teams, renamed_franchises, ["franchise"], "left_semi")
        .join(summarize_team_eras(star.games, star.seasons), "team_id", "left")
        .selectExpr("*", "wins / games AS win_rate")
        .fillna(0, ["games", "wins"])
    )


def _filter_games_by_franchise(
    games: DataFrame, teams: DataFrame, chosen: Sequence[str]
) -> DataFrame:
    """Keep games whose home or away team belongs to one of the `chosen` franchises."""
    return games.filter(
        matches_any_key(
            TEAM_ID_COLUMNS,
            teams.filter(F.col("franchise").isin(*chosen)).select("team_id"),
        )
    )
