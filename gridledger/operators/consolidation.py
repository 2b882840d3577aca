"""Merge duplicate teams stored under different spellings of the same name."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import TEAM_ID_COLUMNS
from gridledger.functions.names import match_key
from gridledger.operators.enrich import SIDES
from gridledger.operators.joins import attach
from gridledger.operators.sides import explode_game_sides
from gridledger.sources.scratch import materialize


def find_team_merges(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Map each duplicate team to the canonical team for its `match_key`, chosen by most games, then lowest id."""
    game_counts = explode_game_sides(games, "team_id").groupBy("team_id").count()
    keyed_teams = materialize(
        teams.withColumn("key", match_key(F.col("team_name"))).join(
            game_counts, "team_id", "left"
        )
    )
    canonical_id = F.expr(
        "min_by(team_id, struct(-nvl(count, 0), team_id)) AS kept_team_id"
    )
    merges = attach(
        keyed_teams,
        keyed_teams.filter("key <> ''").groupBy("key").agg(canonical_id),
        ["key"],
    )
    return merges.filter("team_id <> kept_team_id").select(
        "team_id", "team_name", "kept_team_id"
    )


def affected_games(
    games: DataFrame, merges: DataFrame, surplus: DataFrame
) -> DataFrame:
    """Return games that are in `surplus` or reference a merged team, with one row per matching key column."""
    ids_by_key = {
        "game_id": surplus.select("game_id"),
        **dict.fromkeys(TEAM_ID_COLUMNS, merges.select("team_id")),
    }
    return reduce(
        DataFrame.unionByName,
        (
            games.join(ids.toDF(key), key, "left_semi")
            for key, ids in ids_by_key.items()
        ),
    )


def apply_team_merges(games: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each merged team id in `games` with its canonical team id."""
    remapped_games = games
    for column in (f"{side}_team_id" for side in SIDES):
        remapped_games = remapped_games.join(
            merges.selectExpr(f"team_id AS {column}", "kept_team_id"), column, "left"
        )
        remapped_games = remapped_games.withColumn(
            column, F.coalesce("kept_team_id", column)
        ).select(*games.columns)
    return remapped_games
