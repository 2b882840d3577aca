"""Publish the stored games as a table for dashboards, as bucketed tables for analysts, or as a bundle for backup."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.domain import NAMED_GAME_VALUE_COLUMNS, StarSchema
from gridledger.operators.bundles import star_to_bundle
from gridledger.operators.enrich import enriched_games
from gridledger.session import get_shuffle_partitions
from gridledger.sources.buckets import write_bucketed
from gridledger.sources.bundles import write_bundles
from gridledger.sources.tables import Tables

_TABLE = "enriched_games"
_SCHEMA = (
    "game_id bigint, season_year int, season_type string, home_team string, away_team string, "
    "home_score int, away_score int, game_date timestamp, week_number int, round_name string"
)
# Fact tables that join to teams twice, mapped to their (home team, id) columns. Their dimension tables are not bucketed.
_BUCKETED_TABLES = {
    "games": ("home_team_id", "game_id"),
    "bundle_games": ("home_team", "record_id"),
}
_UNBUCKETED_TABLES = (
    "teams",
    "seasons",
    "team_aliases",
    "bundle_teams",
    "bundle_seasons",
)


def publish_games(star: StarSchema, folder: str) -> None:
    """Overwrite `<folder>/enriched_games` with all games, denormalized and partitioned by season year.

    Rebalancing writes a small season to one file and spreads a large one over several tasks.
    """
    games = (
        enriched_games(star)
        .select("game_id", *NAMED_GAME_VALUE_COLUMNS)
        .hint("rebalance", "season_year")
    )
    games.write.option("partitionOverwriteMode", "static").parquet(
        f"{folder}/{_TABLE}", mode="overwrite", partitionBy="season_year"
    )


def read_published_games(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published table. Filtering on `season_year` prunes partitions."""
    return (
        spark.read.schema(_SCHEMA)
        .parquet(f"{folder}/{_TABLE}")
        .select("game_id", *NAMED_GAME_VALUE_COLUMNS)
    )


def publish_bucketed(tables: Tables, folder: str, buckets: int | None = None) -> None:
    """Copy the stored tables and any pending bundles to a new folder, with their games bucketed by home team.

    This helps once the teams table is too large to broadcast: queries on the copy then shuffle the games once instead
    of twice to join both team names. `buckets` defaults to the number of shuffle partitions.
    """
    buckets = get_shuffle_partitions(tables.spark) if buckets is None else buckets
    for table in filter(tables.has, _BUCKETED_TABLES):
        write_bucketed(
            tables.read(table),
            f"{folder}/{table}.parquet",
            *_BUCKETED_TABLES[table],
            buckets,
        )
    for table in filter(tables.has, _UNBUCKETED_TABLES):
        tables.read(table).write.parquet(f"{folder}/{table}.parquet")


def export_bundle(star: StarSchema, bundle_folder: str) -> None:
    """Overwrite a bundle with all stored data, in the format that `load.load_bundle_folder` accepts.

    Bundles omit ids and times of day, so loading one assigns new game ids in a nondeterministic order.
    """
    write_bundles(star_to_bundle(star), bundle_folder)
