"""Infer league membership, which the store does not record, by community detection on the schedule graph.

Every team starts as its own community. In each iteration all communities merge with their closest neighbour in
parallel, as in Boruvka's algorithm, so few iterations are needed regardless of league size. A community stops merging
when no merge would increase modularity, or when its affinity to each neighbour is small relative to its internal
affinity. Without the second rule, modularity would merge more and more leagues as the number of leagues grows.

A pairing's `affinity` is its game count divided by the larger of the two teams' total games. A team that hosts
opponents from many leagues therefore has low affinity to all of them and does not cause their leagues to merge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import REGULAR_SEASON
from gridledger.graphs.components import with_component_roots
from gridledger.operators.enrich import with_season
from gridledger.operators.joins import attach
from gridledger.sources.scratch import (
    IterationState,
    leaving_only_the_result,
    materialize,
)

MIN_LINK_STRENGTH = 0.15


@leaving_only_the_result
def infer_leagues(
    games: DataFrame, seasons: DataFrame, least_tie: float = MIN_LINK_STRENGTH
) -> DataFrame:
    """Every team with a regular-season game against another: its games, its league, and its games within that.

    A league is named by its smallest team id. A group joins another only if their affinity is at least
    `least_tie` times its own. Post-season games play no part, so they can be used to test the result.
    """
    regular_games = with_season(games, seasons).filter(
        f"season_type = '{REGULAR_SEASON}' AND home_team_id <> away_team_id"
    )
    directed_games = regular_games.selectExpr(
        "stack(2, home_team_id, away_team_id, away_team_id, home_team_id) AS (a, b)"
    )
    pairings = materialize(
        directed_games.groupBy("a", "b").agg(F.count("*").alias("games"))
    )
    teams = materialize(
        pairings.groupBy(F.col("a").alias("node")).agg(F.sum("games").alias("games"))
    )
    edges = IterationState(pairings)
    edges.advance(
        _join_node_attributes(pairings, teams).selectExpr(
            "*", "games / greatest(a_games, b_games) AS affinity"
        )
    )

    members = IterationState(teams.selectExpr("node AS team_id", "games", "node"))
    while not (
        merge_edges := materialize(_find_closest_neighbours(edges.rows, least_tie))
    ).isEmpty():
        roots = materialize(
            with_component_roots(
                members.rows.select("node").distinct(), "node", merge_edges
            )
        )
        members.advance(
            attach(members.rows, roots, ["node"]).selectExpr(
                "team_id", "games", "root AS node"
            )
        )
        grouped_edges = _join_node_attributes(edges.rows, roots).groupBy(
            F.col("a_root").alias("a"), F.col("b_root").alias("b")
        )
        edges.advance(
            grouped_edges.agg(
                F.sum("games").alias("games"), F.sum("affinity").alias("affinity")
            )
        )
    return _with_league_stats(members.rows, pairings)


def _find_closest_neighbours(edges: DataFrame, least_tie: float) -> DataFrame:
    """Return the best merge target `b` for each eligible community `a`, breaking ties by smallest id."""
    community_stats = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("games").alias("played"),
        F.sum("affinity").alias("all_ties"),
        F.expr("sum(if(a = b, affinity, 0)) AS own_ties"),
    )
    total_games = edges.agg(F.sum("games")).scalar()
    increases_modularity = (
        F.col("games") / F.col("a_played") > F.col("b_played") / total_games
    )
    candidates = _join_node_attributes(edges.filter("a <> b"), community_stats).filter(
        increases_modularity & (F.col("affinity") >= least_tie * F.col("a_own_ties"))
    )
    # Round to single precision so that floating-point summation order cannot affect tie-breaking.
    closeness_sql = "float(affinity / sqrt(b_all_ties))"
    return candidates.groupBy("a").agg(
        F.expr(f"min(struct(-{closeness_sql}, b)).b AS b")
    )


def _join_node_attributes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join node columns onto both endpoints of each edge (a, b), as `a_<column>` and `b_<column>`."""
    for endpoint in "ab":
        prefixed_nodes = nodes.toDF(
            *(
                endpoint if name == "node" else f"{endpoint}_{name}"
                for name in nodes.columns
            )
        )
        edges = attach(edges, prefixed_nodes, [endpoint])
    return edges


def _with_league_stats(members: DataFrame, pairings: DataFrame) -> DataFrame:
    leagues = members.groupBy("node").agg(
        F.min("team_id").alias("league_id"), F.count("*").alias("league_size")
    )
    intra_league_games = (
        _join_node_attributes(
            pairings, members.selectExpr("team_id AS node", "node AS league")
        )
        .groupBy(F.col("a").alias("team_id"))
        .agg(F.expr("sum(if(a_league = b_league, games, 0)) AS league_games"))
    )
    enriched_members = attach(members, leagues, ["node"]).join(
        intra_league_games, "team_id"
    )
    return enriched_members.select(
        "team_id", "games", "league_id", "league_size", "league_games"
    )
