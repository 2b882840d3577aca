"""Shortest paths in the win graph from each season's leader."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import StarSchema
from gridledger.graphs.codes import FranchiseCodes
from gridledger.operators.enrich import with_season
from gridledger.operators.joins import attach
from gridledger.operators.sides import get_contested_sides
from gridledger.sources.scratch import (
    IterationState,
    leaving_only_the_result,
    materialize,
)

_FRANCHISE_SEASON_KEY = ["season_year", "franchise"]
_CHECKPOINT_INTERVAL = 5


@leaving_only_the_result
def win_chain_distances(star: StarSchema, aliases: DataFrame) -> DataFrame:
    """Return the shortest win-chain length from each season's `leader` to each franchise, or null if unreachable.

    The leader is the franchise with the most wins, with ties broken by ascending name. Breadth-first
    search runs on all seasons in parallel until no new franchise is reached.
    """
    codes = FranchiseCodes.of(star.teams, aliases)
    pairings = materialize(
        get_contested_sides(codes.encode(with_season(star.games, star.seasons)))
        .groupBy(
            *_FRANCHISE_SEASON_KEY, F.expr("if(win = 1, opponent, NULL) AS beaten")
        )
        .agg(F.sum("win").alias("wins"))
    )
    win_totals = codes.with_names(
        pairings.groupBy(*_FRANCHISE_SEASON_KEY).agg(F.sum("wins").alias("wins"))
    )
    leaders = materialize(
        win_totals.groupBy("season_year")
        .agg(F.expr("min(struct(-wins, name, franchise)) AS best"))
        .selectExpr("season_year", "best.franchise", "best.name AS leader")
    )
    # Zero-length self-loops retain visited franchises, so the search needs only inner joins.
    edges = materialize(
        pairings.filter("beaten IS NOT NULL")
        .selectExpr(*_FRANCHISE_SEASON_KEY, "1 AS steps", "beaten AS target")
        .union(win_totals.selectExpr(*_FRANCHISE_SEASON_KEY, "0", "franchise"))
    )

    state = IterationState(
        leaders.selectExpr(*_FRANCHISE_SEASON_KEY, "0 AS chain_length")
    )
    depth = max_distance = 0
    while max_distance == depth:
        visited = state.rows
        for _ in range(_CHECKPOINT_INTERVAL):
            visited = _expand_frontier(visited, edges, depth)
            depth += 1
        max_distance = state.advance(visited, deepest="max(chain_length)")["deepest"]
    return (
        win_totals.join(state.rows, _FRANCHISE_SEASON_KEY, "left")
        .join(leaders.drop("franchise"), "season_year")
        .selectExpr("season_year", "name AS franchise", "leader", "chain_length")
    )


def _expand_frontier(visited: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """Add the franchises beaten by those at distance `depth`. Spark can split the edges of a skewed join key."""
    expanded = visited.selectExpr(
        "*", f"explode(if(chain_length = {depth}, array(0, 1), array(0))) AS steps"
    )
    return (
        attach(expanded, edges, [*_FRANCHISE_SEASON_KEY, "steps"])
        .groupBy("season_year", F.col("target").alias("franchise"))
        .agg(F.expr("min(chain_length + steps) AS chain_length"))
    )
