"""Connected components, used to group teams that are connected by games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.joins import attach
from gridledger.sources.scratch import (
    IterationState,
    leaving_only_the_result,
    materialize,
)


@leaving_only_the_result
def schedule_components(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team with the id (smallest team id) and size of its connected component."""
    edges = games.selectExpr("home_team_id AS a", "away_team_id AS b")
    roots = materialize(with_component_roots(teams.select("team_id"), "team_id", edges))
    components = roots.groupBy("root").agg(
        F.min("team_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return attach(roots, components, ["root"]).drop("root")


def with_component_roots(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add `root`, the representative of the component containing `node_col`, given undirected `edges` (a, b).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node targets the node with the
    lowest hash in its neighbourhood and merges into that node's target. Edges within a merged node
    are dropped. The graph shrinks by a constant factor per iteration regardless of its diameter, so even
    a long path converges in few iterations.
    """
    state = IterationState(edges)
    mappings = []
    while state.advance(_deduplicate_edges(edges), links="count(*)")["links"]:
        targets = _choose_contraction_targets(state.rows, seed=len(mappings))
        mappings.append(materialize(_relabel_nodes(targets, "target", targets)))
        edges = _relabel_nodes(
            _relabel_nodes(state.rows, "a", mappings[-1]), "b", mappings[-1]
        )

    df = df.withColumn("root", F.col(node_col))
    if not mappings:
        return df
    # Compose the mappings in reverse, starting with the smallest, to keep all but the final joins small.
    composed_mapping = mappings.pop()
    for mapping in reversed(mappings):
        composed_mapping = _relabel_nodes(mapping, "target", composed_mapping)
    return _relabel_nodes(df, "root", composed_mapping)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidate_sql = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{candidate_sql} AS candidate"
    )
    return endpoints.groupBy("node").agg(
        F.expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS target")
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its target in `mapping`, leaving unmapped nodes unchanged."""
    joined = attach(
        df,
        mapping.selectExpr(f"node AS {node_col}", "target AS merged"),
        [node_col],
        "left",
    )
    return joined.withColumn(node_col, F.coalesce("merged", node_col)).drop("merged")
