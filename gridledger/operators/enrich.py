"""Join games to their seasons, team names and franchises.

The seasons table has at most two rows per year and is always broadcast. The teams table grows with the
data, so it has no broadcast hint: Spark broadcasts it while it is below the size threshold, and otherwise
shuffles and splits skewed partitions. Games bucketed by home team are only shuffled for the away team join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import StarSchema
from gridledger.functions.seasons import matchday
from gridledger.operators.joins import is_bucketed_by, join_bucketed

SIDES = ("home", "away")


def scored(games: DataFrame) -> DataFrame:
    """Return games where both scores are non-null."""
    return games.filter("home_score IS NOT NULL AND away_score IS NOT NULL")


def with_season(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Add `season_year` and `season_type`, unless `games` already has a `season_year` column."""
    return (
        games
        if "season_year" in games.columns
        else games.join(F.broadcast(seasons), "season_id", "left")
    )


def with_game_order(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Add the season and `matchday` columns that `GAME_ORDER` sorts by."""
    return with_season(games, seasons).withColumn("matchday", matchday())


def with_team_names(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the stored team names as `home_team` and `away_team`."""
    return _with_home_away_column(games, teams, "team_name", "team")


def enriched_games(star: StarSchema) -> DataFrame:
    """Join every game to its season and both stored team names. Unmatched ids produce nulls."""
    return with_team_names(with_season(star.games, star.seasons), star.teams)


def map_teams_to_franchises(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each team to its `franchise`: the alias for an exact name match, otherwise the team name.

    Aliases are applied once, not transitively. The lookup uses a union and a window because Spark would
    estimate a join's size as the product of its inputs, and then shuffle all games to join them to a
    table that it could have broadcast.
    """
    teams_and_aliases = teams.unionByName(
        aliases.selectExpr("old_name AS team_name", "new_name"),
        allowMissingColumns=True,
    )
    franchise_expr = (
        "nvl(max(new_name) OVER (PARTITION BY team_name), team_name) AS franchise"
    )
    return teams_and_aliases.selectExpr("team_id", "team_name", franchise_expr).filter(
        "team_id IS NOT NULL"
    )


def with_franchises_by_name(games: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `home_franchise` and `away_franchise` by looking up `home_team` and `away_team` in `aliases`."""
    for side in SIDES:
        side_aliases = aliases.selectExpr(f"old_name AS {side}_team", "new_name")
        games = games.join(side_aliases, f"{side}_team", "left").selectExpr(
            *games.columns, f"nvl(new_name, {side}_team) AS {side}_franchise"
        )
    return games


def with_franchises(games: DataFrame, franchises: DataFrame) -> DataFrame:
    """Add `home_franchise` and `away_franchise` from a (team_id, franchise) lookup table."""
    return _with_home_away_column(games, franchises, "franchise", "franchise")


def franchise_games(star: StarSchema, aliases: DataFrame) -> DataFrame:
    """Build the input for franchise analytics: every game with its `GAME_ORDER` columns and both franchises."""
    return with_franchises(
        with_game_order(star.games, star.seasons),
        map_teams_to_franchises(star.teams, aliases),
    )


def _with_home_away_column(
    games: DataFrame, teams: DataFrame, column: str, suffix: str
) -> DataFrame:
    for side in SIDES:
        join_key = f"{side}_team_id"
        join_fn = join_bucketed if is_bucketed_by(games, [join_key]) else DataFrame.join
        games = join_fn(
            games,
            teams.selectExpr(f"team_id AS {join_key}", f"{column} AS {side}_{suffix}"),
            [join_key],
            "left",
        )
    return games
