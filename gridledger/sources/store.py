"""Versioned storage for games, teams and seasons, plus the log and summary tables that jobs maintain."""

from collections import Counter
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from gridledger import schemas
from gridledger.domain import StarSchema
from gridledger.sources import layout
from gridledger.sources.footers import get_max_id
from gridledger.sources.scratch import new_scratch_path
from gridledger.sources.snapshots import Snapshot
from gridledger.sources.tables import Tables

# `bundle_id` and `record_id` identify a game's source record. They are null for games added any other way.
_SCHEMAS = {
    "games": f"{schemas.GAMES}, bundle_id bigint, record_id bigint",
    "teams": schemas.TEAMS,
    "seasons": schemas.SEASONS,
}
_LOAD_LOG_SCHEMA = "bundle_id bigint, status string, faults array<string>, games_read bigint, games_skipped bigint"


class Store(Snapshot):
    """A snapshot of the star schema, with games partitioned as defined in `layout`."""

    @classmethod
    def open_or_create(cls, spark: SparkSession, root: str) -> "Store":
        store = cls(spark, root)
        if store.version == 0:
            store.reset()
            store.commit()
        return store

    @classmethod
    def copy_of(cls, tables: Tables, root: str) -> "Store":
        """Create a store as a shallow clone of existing tables. Their files are never copied or modified."""
        store = cls(tables.spark, root, version=0)
        store.reset()
        for table, schema in _SCHEMAS.items():
            store.declare(table, schema, *tables.paths(table))
        store.commit()
        return store

    @classmethod
    def trial_copy(cls, tables: Tables) -> "Store":
        """Create a shallow clone in the cluster's shared folder for a trial run."""
        return cls.copy_of(tables, new_scratch_path(tables.spark, "store"))

    def newest(self) -> "Store":
        """Return the latest committed version of this store, including commits by other jobs."""
        return Store(self.spark, self.root)

    def reset(self) -> None:
        """Drop every table, and recreate games, teams, seasons and the load log empty. Takes effect on commit."""
        self.clear()
        self.declare("load_log", _LOAD_LOG_SCHEMA)
        for table, schema in _SCHEMAS.items():
            self.declare(table, schema)

    def star(self, appended_since: "Store | None" = None) -> StarSchema:
        """Return the star schema, optionally with only the games appended since an earlier version."""
        first_part = len(appended_since.parts("games")) if appended_since else 0
        return StarSchema(
            self.read("games", first_part), self.read("teams"), self.read("seasons")
        )

    def highest_game_id(self) -> int:
        """Return the maximum game id, from which new ids continue. Uses Parquet footers to avoid a scan."""
        return get_max_id(self.spark, self.parts("games"), "game_id")

    def take_out_seasons(self, season_ids: Collection[int]) -> DataFrame:
        """Detach these seasons' partitions without opening a file, and return their games. Other layouts are unaffected."""
        partition_values = set(map(str, season_ids))
        return self._take_out(
            lambda partition: layout.parse_season_id(partition) in partition_values
        )

    def take_out_games(
        self, filter_games: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Detach the season partitions with a game matching `filter_games`, and return all their games to re-append.

        All games stored in another layout are treated as a single partition.
        """
        if not self.parts("games"):
            return self.read("games")
        key_column = layout.folder_key_column().alias("folder_key")
        matched_games = filter_games(
            layout.read_games(
                self.spark, self._schema("games"), self.parts("games"), key_column
            )
        )
        affected_keys = {
            row.folder_key
            for row in matched_games.select("folder_key").distinct().collect()
        }
        return self._take_out(
            lambda partition: layout.folder_key(partition) in affected_keys
        )

    def take_out_scattered_games(self) -> DataFrame:
        """Detach the seasons fragmented across multiple folders, and return their games to re-append.

        Games stored in another layout may belong to any season, so if any exist, all games are detached.
        """
        parts = self.parts("games")
        folder_counts = Counter(
            layout.parse_season_id(path)
            for part in parts
            for path in layout.list_season_partitions(self.spark, part)
        )
        return self._take_out(
            lambda partition: None in folder_counts
            or folder_counts[layout.parse_season_id(partition)] > 1
        )

    def _take_out(self, should_detach: Callable[[str], bool]) -> DataFrame:
        """Detach matching partitions from the manifest and return their games.

        A part that loses a partition is replaced by its remaining partitions. Empty parts are dropped from the manifest.
        """
        retained_paths, detached_paths = [], []
        for part in self.parts("games"):
            partitions = layout.list_season_partitions(self.spark, part)
            matched = [path for path in partitions if should_detach(path)]
            retained_paths += (
                [path for path in partitions if path not in matched]
                if matched or not partitions
                else [part]
            )
            detached_paths += matched
        self._tables["games"]["parts"] = [
            path.removeprefix(f"{self.root}/") for path in retained_paths
        ]
        return self._read_parts("games", detached_paths)

    def _read_parts(self, table: str, parts: list[str]) -> DataFrame:
        if table == "games":
            return layout.read_games(self.spark, self._schema(table), parts)
        return super()._read_parts(table, parts)

    def _write_part(self, table: str, rows: DataFrame, part_name: str) -> str:
        if table == "games":
            return (
                f"{table}/{layout.write_games(rows, f'{self.root}/{table}', part_name)}"
            )
        return super()._write_part(table, rows, part_name)
