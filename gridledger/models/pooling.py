"""Aggregate statistics by franchise and season as features for game-level models.

Games are pre-aggregated by team id before any join, and the results are joined back on team id.
This limits the games table to two joins, with no extra join to look up franchises.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.enrich import SIDES
from gridledger.operators.sides import explode_game_sides
from gridledger.sources.scratch import materialize


def sum_by_franchise_season(
    games: DataFrame, teams: DataFrame, metrics: Mapping[str, str]
) -> DataFrame:
    """Sum the SQL expressions in `metrics` over both sides of `games`, by franchise and season year."""
    return (
        explode_game_sides(games, "team_id")
        .groupBy("team_id", "season_year")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items()))
        .join(teams, "team_id")
        .groupBy("franchise", "season_year")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in metrics))
    )


def with_home_away_columns(
    games: DataFrame, teams: DataFrame, stats: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `home_<column>` and `away_<column>` to games from `stats`, which is keyed by franchise and season year."""
    team_stats = materialize(
        teams.join(stats, "franchise").select("team_id", "season_year", *columns)
    )
    for side in SIDES:
        side_stats = team_stats.withColumnsRenamed(
            {column: f"{side}_{column}" for column in ("team_id", *columns)}
        )
        games = games.join(side_stats, [f"{side}_team_id", "season_year"], "left")
    return games
