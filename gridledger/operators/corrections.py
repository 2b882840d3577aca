"""Apply upserts and cascading deletes to stored tables."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import GAME_VALUE_COLUMNS, TEAM_ID_COLUMNS, StarSchema
from gridledger.operators import constraints
from gridledger.operators.joins import attach


def validate_staged_games(staged_games: DataFrame, star: StarSchema) -> DataFrame:
    """Add `violations` to staged games. Uniqueness is not checked because a game may have several edits."""
    return constraints.with_violations(
        staged_games, replace(constraints.GAME_CONSTRAINTS, unique=()), star
    )


def game_changes(edits: DataFrame, games: DataFrame) -> DataFrame:
    """Diff valid `edits` against `games`, returning `before`, `after` and `outcome` for each changed game.

    Only the latest edit per game is used. No-op edits are omitted.
    """
    value_struct = F.struct(*GAME_VALUE_COLUMNS)
    latest_edits = edits.groupBy("game_id").agg(
        F.max_by(value_struct, F.struct("changed_at", "stage_id")).alias("after")
    )
    # Semi-join to the edited games first to avoid shuffling the whole table for a few edits.
    existing_games = games.join(
        latest_edits.select("game_id"), "game_id", "left_semi"
    ).select("game_id", value_struct.alias("before"))
    return (
        latest_edits.join(existing_games, "game_id", "left")
        .filter("NOT (before <=> after)")
        .selectExpr(
            "game_id",
            "before",
            "after",
            "if(before IS NULL, 'inserted', 'updated') AS outcome",
        )
    )


def apply_changes(games: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the output of `game_changes` into `games`. Edited games lose the reference to their source record."""
    unchanged_games = games.join(changes, "game_id", "left_anti")
    return unchanged_games.unionByName(
        changes.select("game_id", "after.*"), allowMissingColumns=True
    )


def cascade_delete(star: StarSchema, delete_requests: DataFrame) -> StarSchema:
    """Return the star schema without the requested teams and seasons or any games that reference them."""
    team_ids, season_ids = (
        delete_requests.select(key).dropna().distinct()
        for key in ("team_id", "season_id")
    )
    games = star.games.join(season_ids, "season_id", "left_anti")
    for column in TEAM_ID_COLUMNS:
        games = attach(games, team_ids.toDF(column), [column], "left_anti")
    return StarSchema(
        games.select(*star.games.columns),
        star.teams.join(team_ids, "team_id", "left_anti"),
        star.seasons.join(season_ids, "season_id", "left_anti"),
    )
