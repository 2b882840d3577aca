"""Load teams, seasons and games into the store. Loads are append-only: existing rows and ids never change."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.domain import Bundles
from gridledger.functions.labels import first_matching_label
from gridledger.operators import loading
from gridledger.operators.bundles import (
    parse_seasons,
    season_list_rules,
    team_list_rules,
)
from gridledger.operators.extract import get_team_names
from gridledger.operators.sequences import split_by_range
from gridledger.plans.summaries import update_summaries
from gridledger.session import run_concurrently
from gridledger.sources.bundles import read_bundles
from gridledger.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from gridledger.sources.store import Store

# Records the store version that an in-progress load validates its bundles against.
_BASELINE_MARKER = "load_baseline"


@dataclass(frozen=True)
class _CheckedBundles:
    """Validated bundles with their commit or rollback outcomes, ready to be written."""

    bundles: Bundles
    games: DataFrame
    outcomes: DataFrame
    baseline: Store

    @classmethod
    def against(cls, bundles: Bundles, baseline: Store) -> "_CheckedBundles":
        games = materialize(loading.validate_bundle_games(bundles, baseline.star()))
        return cls(
            bundles,
            games,
            materialize(loading.compute_bundle_outcomes(bundles, games)),
            baseline,
        )

    def add_dimensions(self, store: Store) -> None:
        add_dimensions(
            store,
            self._committed(self.bundles.teams),
            parse_seasons(self._committed(self.bundles.seasons)),
        )

    def add_games(self, store: Store) -> None:
        games = self._committed(self.games)
        log_tables = {
            "load_log": self.outcomes,
            "skipped_games": loading.skipped_games(games),
        }
        # Ids of baseline teams are already resolved, so join only the teams added since the baseline.
        added_teams = store.read("teams").join(
            self.baseline.read("teams"), "team_id", "left_anti"
        )
        star = replace(store.star(), teams=added_teams)
        _append_games(
            store,
            loading.build_game_rows(
                games.filter("NOT skipped"), star, store.highest_game_id()
            ),
            **log_tables,
        )

    def _committed(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            self.outcomes.filter(F.col("status") == loading.COMMITTED),
            "bundle_id",
            "left_semi",
        )


def load_bundle_folder(
    spark: SparkSession, bundle_folder: str, store_folder: str
) -> None:
    """Run `load_bundles` on the JSON files under `bundle_folder`."""
    load_bundles(read_bundles(spark, bundle_folder), store_folder)


@scratch_scope()
def load_bundles(bundles: Bundles, store_folder: str) -> None:
    """Load bundles in one commit. A bundle that fails validation writes no teams, seasons or games.

    Every bundle's outcome is appended to `load_log`, and games with an unresolved team or season to
    `skipped_games`. Not idempotent: games have no natural key, so reloading a bundle duplicates them.
    """
    store = Store.open_or_create(bundles.games.sparkSession, store_folder)
    validated = _CheckedBundles.against(bundles, store.newest())
    validated.add_dimensions(store)
    validated.add_games(store)
    store.commit()


@scratch_scope()
def resume_load(bundles: Bundles, store_folder: str, waves: int = 1) -> None:
    """Load the bundles that are not yet in `load_log`. Safe to rerun after an interruption at any point.

    A rolled-back bundle counts as processed, so submit its correction under a new id.
    """
    for _ in load_in_waves(bundles, store_folder, waves):
        pass


def load_in_waves(bundles: Bundles, store_folder: str, waves: int) -> Iterator[str]:
    """Run the steps of `resume_load`, yielding a description after each commit. Safe to stop at any yield.

    Bundles are split by id into `waves` batches, so an interruption loses at most one wave's work. Each
    wave first commits its teams and seasons, which is idempotent, and then its games together with its
    `load_log` entries. All runs validate against the store snapshot from before the first run, so a
    name added by one bundle never resolves a reference in another bundle's games.
    """
    store = Store.open_or_create(bundles.games.sparkSession, store_folder)
    baseline = Store(
        store.spark,
        store_folder,
        store.marks.setdefault(_BASELINE_MARKER, store.version),
    )
    validated = _CheckedBundles.against(
        _exclude_logged_bundles(bundles, store), baseline
    )
    wave_outcomes, metrics = materialize_with_metrics(
        split_by_range(validated.outcomes, "bundle_id", waves, "wave"),
        waves="sort_array(collect_set(wave))",
    )
    for wave_id in metrics["waves"]:
        wave = replace(
            validated,
            outcomes=wave_outcomes.filter(F.col("wave") == wave_id).drop("wave"),
        )
        wave.add_dimensions(store)
        store.commit()
        yield f"teams and seasons of wave {wave_id}"
        wave.add_games(store)
        if wave_id == metrics["waves"][-1]:
            del store.marks[_BASELINE_MARKER]
        store.commit()
        yield f"games of wave {wave_id}"


def build_load_report(spark: SparkSession, store_folder: str) -> DataFrame:
    """Return one row per logged bundle, aggregated over its `attempts`, with its current count of stored games.

    A bundle counts as committed if any attempt was.
    """
    store = Store(spark, store_folder)
    loaded_counts = (
        store.read("games").groupBy("bundle_id").agg(F.count("*").alias("games_loaded"))
    )
    return (
        store.read("load_log")
        .join(loaded_counts, "bundle_id", "left")
        .groupBy("bundle_id")
        .agg(
            F.max_by("status", F.col("status") == loading.COMMITTED).alias("status"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(faults)))) AS faults"
            ),
            F.sum("games_read").alias("games_read"),
            F.sum("games_skipped").alias("games_skipped"),
            F.expr("nvl(max(games_loaded), 0) AS games_loaded"),
            F.count("*").alias("attempts"),
        )
    )


def load_records(records: DataFrame, store_folder: str) -> None:
    """Run `add_records` and commit. Unlike a bundle load, this rejects invalid records individually."""
    store = Store.open_or_create(records.sparkSession, store_folder)
    add_records(store, records)
    store.commit()


@scratch_scope()
def add_records(store: Store, records: DataFrame) -> None:
    """Append the valid game records and any missing teams and seasons they reference. The caller commits.

    Invalid records go to `quarantined_records` with their rejection reason.
    """
    validated = materialize(loading.validate_records(records))
    accepted = validated.filter("reason IS NULL")
    add_dimensions(store, get_team_names(accepted), accepted)
    rejected = validated.filter("reason IS NOT NULL").select(
        *loading.LOAD_ORDER, "reason", "record.*"
    )
    _append_games(
        store,
        loading.build_game_rows(accepted, store.star(), store.highest_game_id()),
        quarantined_records=rejected,
    )


def add_dimensions(store: Store, teams: DataFrame, seasons: DataFrame) -> None:
    """Insert the distinct team names and seasons that are not yet stored. The caller commits."""
    star = store.star()
    tasks = [
        partial(loading.new_teams, teams, star.teams),
        partial(loading.new_seasons, seasons, star.seasons),
    ]
    new_teams, new_seasons = run_concurrently(store.spark, tasks)
    store.append(teams=new_teams, seasons=new_seasons)


@scratch_scope()
def upsert_teams(listed: DataFrame, store_folder: str) -> None:
    """Insert the listed teams that are not yet stored. Overwrite `rejected_teams` with this run's null names."""
    store = Store.open_or_create(listed.sparkSession, store_folder)
    validated = listed.withColumn("reason", first_matching_label(team_list_rules()))
    store.append(
        teams=loading.new_teams(validated.filter("reason IS NULL"), store.read("teams"))
    )
    store.replace(rejected_teams=validated.filter("reason IS NOT NULL"))
    store.commit()


@scratch_scope()
def upsert_seasons(listed: DataFrame, store_folder: str) -> None:
    """Insert the listed seasons that are not yet stored. Overwrite `rejected_seasons` with this run's malformed rows."""
    store = Store.open_or_create(listed.sparkSession, store_folder)
    validated = listed.withColumn("reason", first_matching_label(season_list_rules()))
    store.append(
        seasons=loading.new_seasons(
            parse_seasons(validated.filter("reason IS NULL")), store.read("seasons")
        )
    )
    store.replace(rejected_seasons=validated.filter("reason IS NOT NULL"))
    store.commit()


def _append_games(store: Store, games: DataFrame, **log_tables: DataFrame) -> None:
    store.append(games=games, **log_tables)
    update_summaries(store, added=store.read("games", first_part=-1))


def _exclude_logged_bundles(bundles: Bundles, store: Store) -> Bundles:
    logged_ids = store.read("load_log").select("bundle_id")
    return Bundles(
        **{
            name: rows.join(logged_ids, "bundle_id", "left_anti")
            for name, rows in vars(bundles).items()
        }
    )
