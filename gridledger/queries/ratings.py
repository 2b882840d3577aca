"""Queries that compute team ratings and connectivity from the game graph."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.graphs import components, elo, leagues, margins, win_chains, win_rank
from gridledger.sources.tables import Tables


def schedule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the game graph, within which team records and ratings are comparable."""
    tables = Tables(spark, data_dir)
    return components.schedule_components(tables.read("games"), tables.read("teams"))


def infer_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each team's league from its most frequent regular-season opponents."""
    tables = Tables(spark, data_dir)
    return leagues.infer_leagues(tables.read("games"), tables.read("seasons"))


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank franchises across all seasons, weighting wins by opponent strength."""
    tables = Tables(spark, data_dir)
    return win_rank.win_graph_rank(
        tables.read("games"), tables.read("teams"), tables.aliases()
    )


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each franchise season by point margin, adjusted for strength of schedule."""
    tables = Tables(spark, data_dir)
    return margins.adjusted_ratings(tables.star(), tables.aliases())


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each franchise's Elo rating history, updated once per season."""
    tables = Tables(spark, data_dir)
    return elo.elo_ratings(tables.star(), tables.aliases())


def win_chain_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths in the win graph from each season's top franchise to every other franchise."""
    tables = Tables(spark, data_dir)
    return win_chains.win_chain_distances(tables.star(), tables.aliases())
