"""Reconstruct playoff brackets from game results.

The store records each game's round, but not the winner's next game. A season contains brackets from many leagues,
and mislabelled or missing games leave some of them inconsistent. Those brackets are returned as is.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import PLAYOFF_ROUNDS, POST_SEASON, StarSchema
from gridledger.operators.audit import find_duplicate_games
from gridledger.operators.competition import decided
from gridledger.operators.enrich import franchise_games
from gridledger.operators.joins import attach
from gridledger.sources.scratch import materialize

_FINAL_ROUND = len(PLAYOFF_ROUNDS)


def build_playoff_brackets(star: StarSchema, aliases: DataFrame) -> DataFrame:
    """Return deduplicated, decided post-season playoff games with the winner's next game and the bracket's last game.

    A bracket is all games with the same `final_game_id`. It has a `champion` only if it ends in a Super Bowl.
    `loser_plays_on` flags a game whose loser appears in a later round, which never happens in a valid bracket.
    """
    games = materialize(_get_playoff_games(star, aliases))
    linked = _with_next_game(
        _with_next_game(games, games, "winner", "next_game_id"),
        games,
        "loser",
        "comeback",
    )
    linked = materialize(linked.withColumn("loser_plays_on", F.isnotnull("comeback")))
    resolved = materialize(_with_final_game(linked))
    brackets = resolved.groupBy("final_game_id").agg(
        F.count("*").alias("bracket_games"),
        F.expr(f"max(if(round_no = {_FINAL_ROUND}, winner, NULL)) AS champion"),
    )
    return attach(resolved, brackets, ["final_game_id"]).select(
        *games.columns,
        "next_game_id",
        "final_game_id",
        "bracket_games",
        "champion",
        "loser_plays_on",
    )


def _get_playoff_games(star: StarSchema, aliases: DataFrame) -> DataFrame:
    playoffs = star.games.filter(F.col("round_name").isin(*PLAYOFF_ROUNDS))
    deduped = playoffs.join(find_duplicate_games(playoffs), "game_id", "left_anti")
    round_no = F.array_position(F.lit(list(PLAYOFF_ROUNDS)), F.col("round_name")).cast(
        "int"
    )
    games = decided(franchise_games(replace(star, games=deduped), aliases)).filter(
        F.col("season_type") == POST_SEASON
    )
    return games.select(
        "game_id", "season_year", round_no.alias("round_no"), "winner", "loser"
    )


def _with_next_game(
    df: DataFrame, games: DataFrame, franchise_col: str, output_col: str
) -> DataFrame:
    """Add the id of the first game in the next round that the franchise in `franchise_col` played that season.

    Each franchise season is pre-aggregated to one game per round to avoid a many-to-many join.
    """
    first_ids = ", ".join(
        f"min(if(round_no = {round_no}, game_id, NULL))"
        for round_no in range(1, _FINAL_ROUND + 1)
    )
    sides = games.selectExpr(
        "season_year",
        "round_no",
        "game_id",
        f"explode(array(winner, loser)) AS {franchise_col}",
    )
    playoff_runs = sides.groupBy("season_year", franchise_col).agg(
        F.expr(f"array({first_ids}) AS run")
    )
    next_game_expr = f"get(array_compact(slice(run, round_no + 1, {_FINAL_ROUND})), 0) AS {output_col}"
    return attach(df, playoff_runs, ["season_year", franchise_col]).selectExpr(
        *df.columns, next_game_expr
    )


def _with_final_game(linked: DataFrame) -> DataFrame:
    """Resolve `next_game_id` chains by pointer jumping. Each join doubles the hops; the round count bounds the depth."""
    resolved = linked.withColumn("final_game_id", F.coalesce("next_game_id", "game_id"))
    hops = 1
    while hops < _FINAL_ROUND - 1:
        pointers = resolved.selectExpr(
            "game_id AS final_game_id", "final_game_id AS further"
        )
        resolved = attach(resolved, pointers, ["final_game_id"]).selectExpr(
            *linked.columns, "further AS final_game_id"
        )
        hops *= 2
    return resolved
