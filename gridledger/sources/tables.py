"""Input tables stored as `<folder>/<table>.parquet`, each a Parquet file or a folder of Parquet files.

The folder may also be a store, in which case games, teams and seasons are read from its latest version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger import schemas
from gridledger.domain import DEFAULT_ALIASES, Bundles, StarSchema
from gridledger.sources.buckets import is_bucketed, read_bucketed
from gridledger.sources.files import Location
from gridledger.sources.layout import read_games
from gridledger.sources.snapshots import Snapshot, read_parts


def default_aliases(spark: SparkSession) -> DataFrame:
    """Return `DEFAULT_ALIASES` as a DataFrame, built from literals so that Spark estimates it as small."""
    alias_map = F.map_from_arrays(
        F.lit(list(DEFAULT_ALIASES)), F.lit(list(DEFAULT_ALIASES.values()))
    )
    return spark.range(1).select(F.explode(alias_map).alias("old_name", "new_name"))


class Tables:
    """A folder of input tables, read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._stored = Snapshot(spark, folder)

    def paths(self, table: str) -> list[str]:
        return (
            self._stored.parts(table)
            if self._stored.has(table)
            else [f"{self.folder}/{table}.parquet"]
        )

    def has(self, table: str) -> bool:
        return all(Location(self.spark, path).exists() for path in self.paths(table))

    def read(self, table: str) -> DataFrame:
        reader = read_games if table == "games" else read_parts
        return reader(
            self.spark,
            StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[table]),
            self.paths(table),
        )

    def star(self) -> StarSchema:
        return StarSchema(
            self._read_for_joins("games"), self.read("teams"), self.read("seasons")
        )

    def aliases(self) -> DataFrame:
        """Read `team_aliases`. The table is required because results would be silently wrong without it."""
        if not self.has("team_aliases"):
            raise FileNotFoundError(
                f"{self.folder} has no team_aliases; `gridledger init-aliases` starts a list"
            )
        return self.read("team_aliases")

    def bundles(self) -> Bundles:
        return Bundles(
            self._read_for_joins("bundle_games"),
            self.read("bundle_teams"),
            self.read("bundle_seasons"),
        )

    def _read_for_joins(self, table: str) -> DataFrame:
        """Read a table, preserving its buckets and lanes if it is bucketed."""
        paths = self.paths(table)
        if len(paths) == 1 and is_bucketed(self.spark, paths[0]):
            return read_bucketed(self.spark, paths[0], schemas.SCHEMAS_BY_TABLE[table])
        return self.read(table)
