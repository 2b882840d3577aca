"""Reshape games into per-participant rows and head-to-head season pairings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.enrich import scored


def explode_game_sides(
    games: DataFrame, participant_col: str = "franchise"
) -> DataFrame:
    """Return one row per game and participant, using `home_<participant_col>` and `away_<participant_col>`.

    Adds the participant column, `opponent`, `at_home`, `points_for`, `points_against`, `margin` and a 0/1 `win`.
    Ties and null scores do not count as wins. A participant listed as both home and away gets a single
    home row, which counts as a win if either side won.
    """
    home_col = f"home_{participant_col}"
    away_col = f"away_{participant_col}"
    at_home_flags = f"if({home_col} = {away_col}, array(true), array(true, false))"
    home_won = "at_home AND home_score > away_score"
    away_won = f"(NOT at_home OR {home_col} = {away_col}) AND away_score > home_score"
    return games.selectExpr("*", f"explode({at_home_flags}) AS at_home").selectExpr(
        "*",
        f"if(at_home, {home_col}, {away_col}) AS {participant_col}",
        f"if(at_home, {away_col}, {home_col}) AS opponent",
        "if(at_home, home_score, away_score) AS points_for",
        "if(at_home, away_score, home_score) AS points_against",
        "if(at_home, 1, -1) * (bigint(home_score) - away_score) AS margin",
        f"if(({home_won}) OR ({away_won}), 1, 0) AS win",
    )


def filter_contested_games(games: DataFrame) -> DataFrame:
    """Keep games usable for strength ratings: those with both scores and two distinct franchises."""
    return scored(games).filter("home_franchise <> away_franchise")


def get_contested_sides(games: DataFrame) -> DataFrame:
    """Return a home row and an away row for each contested game."""
    return explode_game_sides(filter_contested_games(games))


def aggregate_season_pairings(games: DataFrame, lead: str) -> DataFrame:
    """Group contested games by season year and franchise pair (`first` < `second`), counting them as `meetings`.

    `lead` is a SQL expression over `margin`, measured from the perspective of `first`, and is summed per group.
    Negating `margin` must negate the expression.
    """
    normalized_games = filter_contested_games(games).selectExpr(
        "season_year",
        "least(home_franchise, away_franchise) AS first",
        "greatest(home_franchise, away_franchise) AS second",
        "if(home_franchise < away_franchise, 1, -1) * (bigint(home_score) - away_score) AS margin",
    )
    return normalized_games.groupBy("season_year", "first", "second").agg(
        F.count("*").alias("meetings"), F.expr(f"sum({lead}) AS lead")
    )


def symmetrize_pairings(pairings: DataFrame) -> DataFrame:
    """Unpivot each `aggregate_season_pairings` row into one per `franchise`, with its `lead` over the `opponent`."""
    stack_expr = "stack(2, first, second, lead, second, first, -lead) AS (franchise, opponent, lead)"
    return pairings.selectExpr("season_year", "meetings", stack_expr)
