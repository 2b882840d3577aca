"""Physical layout of the store's games table, designed for partition pruning and data skipping.

- Each part is partitioned by season. A season filter prunes the other partitions, and a season can be removed or
  corrected without rewriting them.
- Within a season, games are sorted by scoreline across all files. Each row group's min/max statistics then cover a
  narrow range of scores, so a lookup reads only the few row groups that could match.
- That order scatters a team's games, so each row group has Bloom filters on its home and away team ids.

Tables in any other layout, such as adopted ones, are read as is alongside these.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.domain import SCORELINE_COLUMNS, TEAM_ID_COLUMNS
from gridledger.session import get_shuffle_partitions
from gridledger.sources.files import Location
from gridledger.sources.snapshots import read_parts

ROW_GROUP_CONFIG_KEY = "spark.gridledger.gamesPerRowGroup"

_CLUSTERING_COLUMNS = ["season_id", *SCORELINE_COLUMNS, "game_id"]
_GAMES_PER_ROW_GROUP = 500_000
# Creating a file for every season in one task is slow, however small the files. Up to this many shuffle partitions
# add hardly any files, so the partition count is pinned to stop AQE from coalescing them.
_SMALL_TASK_COUNT = 32
_BLOOM_FILTER_OPTIONS = {
    # Each filter uses the smallest candidate size that fits its row group, so small files stay small.
    "parquet.bloom.filter.adaptive.enabled": True,
    **{f"parquet.bloom.filter.enabled#{column}": True for column in TEAM_ID_COLUMNS},
    **{
        f"parquet.bloom.filter.candidates.number#{column}": 11
        for column in TEAM_ID_COLUMNS
    },
    # Parquet omits the Bloom filter for a fully dictionary-encoded column, and checks the two in separate passes.
    # A "home or away" predicate could never skip a row group with a dictionary on one id and a filter on the other.
    **{f"parquet.enable.dictionary#{column}": False for column in TEAM_ID_COLUMNS},
}
# Parts use Hive-style partition names, which lets one scan discover the season partitions of all parts.
_LAYOUT_PATH_PATTERN = re.compile(
    r"(?P<table>.*)/(?P<folder>part=[^/]+(/season_id=(?P<season>[^/]+))?)"
)


def write_games(games: DataFrame, table_folder: str, part_name: str) -> str:
    """Write a new part of the table and return its folder name. Large seasons are written by multiple tasks."""
    games_per_row_group = games.sparkSession.conf.get(
        ROW_GROUP_CONFIG_KEY, str(_GAMES_PER_ROW_GROUP)
    )
    num_partitions = get_shuffle_partitions(games.sparkSession)
    repartition_args = (
        [num_partitions, *_CLUSTERING_COLUMNS]
        if num_partitions <= _SMALL_TASK_COUNT
        else _CLUSTERING_COLUMNS
    )
    clustered = games.repartitionByRange(*repartition_args).sortWithinPartitions(
        *_CLUSTERING_COLUMNS
    )
    writer = clustered.write.options(**_BLOOM_FILTER_OPTIONS).option(
        "parquet.block.row.count.limit", games_per_row_group
    )
    writer.parquet(f"{table_folder}/part={part_name}", partitionBy="season_id")
    return f"part={part_name}"


def read_games(
    spark: SparkSession, schema: StructType, paths: Iterable[str], *more: Column
) -> DataFrame:
    """Read parts, season partitions and other Parquet paths as one table, adding any extra columns in `more`."""
    paths_by_table = defaultdict(list)
    for path in paths:
        paths_by_table[
            (match := _LAYOUT_PATH_PATTERN.fullmatch(path)) and match["table"]
        ].append(path)
    scans = (
        [read_parts(spark, schema, paths_by_table.pop(None, []))]
        if None in paths_by_table or not paths_by_table
        else []
    )
    scans += [
        spark.read.schema(schema).option("basePath", base_path).parquet(*table_paths)
        for base_path, table_paths in paths_by_table.items()
    ]
    return reduce(
        DataFrame.union, (scan.select(*schema.names, *more) for scan in scans)
    )


def is_layout_path(path: str) -> bool:
    return _LAYOUT_PATH_PATTERN.fullmatch(path) is not None


def list_season_partitions(spark: SparkSession, path: str) -> list[str]:
    """List the smallest replaceable units of `path`: a part's season partitions, or otherwise the path itself."""
    if not is_layout_path(path) or parse_season_id(path) is not None:
        return [path]
    return [
        f"{path}/{name}"
        for name in Location(spark, path).names()
        if name.startswith("season_id=")
    ]


def parse_season_id(path: str) -> str | None:
    """Return the season id from a season partition path, or None for any other path."""
    return (match := _LAYOUT_PATH_PATTERN.fullmatch(path)) and match["season"]


def folder_key(path: str) -> str:
    """Return the unique key of a season partition, or an empty string for paths in other layouts."""
    return match["folder"] if (match := _LAYOUT_PATH_PATTERN.fullmatch(path)) else ""


def folder_key_column() -> Column:
    """Return a column with the `folder_key` of the partition each game was read from."""
    return F.regexp_extract(
        "_metadata.file_path", r"/(part=[^/]+/season_id=[^/]+)/[^/]+$", 1
    )
