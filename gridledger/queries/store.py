"""Queries that load, update, publish and export the store."""

from dataclasses import replace
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from gridledger.domain import (
    FIXTURE_KEY,
    GAME_VALUE_COLUMNS,
    NAMED_GAME_VALUE_COLUMNS,
    RECORD_VALUE_COLUMNS,
    SCORELINE_COLUMNS,
    SEASON_KEY,
)
from gridledger.operators.constraints import KEPT, PRIMARY_KEYS
from gridledger.operators.enrich import enriched_games, with_season
from gridledger.operators.sequences import split_by_range
from gridledger.plans import load, maintenance, publish, sync
from gridledger.plans.rebuild import rebuild_store
from gridledger.plans.restore import restore_store
from gridledger.plans.update import backfill_dates, update_store
from gridledger.sources.bundles import (
    read_bundles,
    read_documents,
    write_bundles,
    write_documents,
)
from gridledger.sources.database import trial_database
from gridledger.sources.footers import get_max_id
from gridledger.sources.landing import land_scoreboards
from gridledger.sources.scratch import new_scratch_path
from gridledger.sources.store import Store
from gridledger.sources.tables import Tables


def load_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each bundle atomically from JSON files and return the appended games."""
    tables = Tables(spark, data_dir)
    bundle_folder = new_scratch_path(spark, "bundles")
    store = Store.trial_copy(tables)
    write_bundles(tables.bundles(), bundle_folder)
    load.load_bundle_folder(spark, bundle_folder, store.root)
    appended = enriched_games(store.newest().star(appended_since=store))
    return appended.select(
        "record_id", "bundle_id", "game_id", *NAMED_GAME_VALUE_COLUMNS
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between its second batch's teams and games, resume it, and return each bundle's status."""
    tables = Tables(spark, data_dir)
    store = Store.trial_copy(tables)
    list(islice(load.load_in_waves(tables.bundles(), store.root, waves=2), 3))
    load.resume_load(tables.bundles(), store.root)
    report = load.build_load_report(spark, store.root)
    return report.select(
        "bundle_id", "status", "games_read", "games_loaded", "games_skipped"
    )


def rebuild_store_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store entirely from the feed and return its games."""
    folder = new_scratch_path(spark, "rebuild")
    rebuild_store(
        Tables(spark, data_dir).read("scoreboards"),
        f"{folder}/bundle",
        f"{folder}/store",
    )
    return enriched_games(Store(spark, f"{folder}/store").star()).select(
        "game_id", *NAMED_GAME_VALUE_COLUMNS
    )


def update_store_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert games from the landed feed into the store and return the inserted or updated games."""
    tables = Tables(spark, data_dir)
    landing_folder = new_scratch_path(spark, "landing")
    store = Store.trial_copy(tables)
    land_scoreboards(tables.read("scoreboards"), landing_folder)
    update_store(spark, landing_folder, store.root)
    updated_store = store.newest()
    changed_games = updated_store.read("games").join(
        updated_store.read("game_changes"), "game_id"
    )
    return enriched_games(replace(updated_store.star(), games=changed_games)).select(
        "game_id", *FIXTURE_KEY, *SCORELINE_COLUMNS, "round_name", "outcome"
    )


def backfill_game_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill undated games from the landed feed and return the outcome and resulting date for each."""
    tables = Tables(spark, data_dir)
    landing_folder = new_scratch_path(spark, "landing")
    store = Store.trial_copy(tables)
    land_scoreboards(tables.read("scoreboards"), landing_folder)
    backfill_dates(spark, landing_folder, store.root)
    updated_store = store.newest()
    games = updated_store.read("date_repairs").join(
        updated_store.read("games"), "game_id"
    )
    return games.select("game_id", "feed_days", "outcome", "game_date")


def restore_store_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a store from the unvalidated dump and return each row's outcome: kept, or its quarantine reason."""
    dump = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "store")
    restore_store(spark, data_dir, folder)
    restored_store = Store(spark, folder)
    games, teams, seasons = (
        dump.read(f"dump_{table}")
        .join(restored_store.read(f"quarantined_{table}"), "row_id", "left")
        .selectExpr(
            f"'{table}' AS table_name", "row_id", f"nvl(outcome, '{KEPT}') AS outcome"
        )
        for table in PRIMARY_KEYS
    )
    return games.union(teams).union(seasons)


def consolidate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge team name variants, deduplicate games, and return each remaining game with its original row count."""
    store = Store.trial_copy(Tables(spark, data_dir))
    maintenance.consolidate_store(spark, store.root)
    updated_store = store.newest()
    copy_counts = (
        updated_store.read("merged_games")
        .selectExpr("kept_game_id AS game_id", "copies")
        .distinct()
    )
    matchup_columns = (
        "home_team_id",
        "away_team_id",
        "home_team",
        "away_team",
        *SCORELINE_COLUMNS,
    )
    games = enriched_games(updated_store.star()).join(copy_counts, "game_id", "left")
    return games.selectExpr(
        "game_id", "season_year", *matchup_columns, "nvl(copies, 1) AS copies"
    )


def upsert_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing teams from the bundles and return all teams with their current and previous IDs."""
    tables = Tables(spark, data_dir)
    store = Store.trial_copy(tables)
    load.upsert_teams(tables.read("bundle_teams"), store.root)
    return _with_stored_ids(store, "teams", ["team_name"])


def upsert_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing seasons from the bundles and return all seasons with their current and previous IDs."""
    tables = Tables(spark, data_dir)
    store = Store.trial_copy(tables)
    load.upsert_seasons(tables.read("bundle_seasons"), store.root)
    return _with_stored_ids(store, "seasons", SEASON_KEY)


def merge_staged_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged corrections into the games table and return every game with its merge outcome."""
    tables = Tables(spark, data_dir)
    store = Store.trial_copy(tables)
    maintenance.merge_staged_games(tables.read("staged_games"), store.root)
    updated_store = store.newest()
    games = updated_store.read("games").join(
        updated_store.read("game_changes"), "game_id", "left"
    )
    return games.selectExpr(
        "game_id", *GAME_VALUE_COLUMNS, "nvl(outcome, 'unchanged') AS outcome"
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested teams and seasons, cascading to their games, and return the remaining row IDs."""
    tables = Tables(spark, data_dir)
    store = Store.trial_copy(tables)
    maintenance.remove_teams_and_seasons(tables.read("removals"), store.root)
    updated_store = store.newest()
    games, teams, seasons = (
        updated_store.read(table).selectExpr(
            f"'{table}' AS table_name", f"{key} AS row_id"
        )
        for table, key in PRIMARY_KEYS.items()
    )
    return games.union(teams).union(seasons)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite games partitioned by season and clustered by scoreline, with team filters, and read them back."""
    store = Store.trial_copy(Tables(spark, data_dir))
    maintenance.compact_store(spark, store.root)
    return Tables(spark, store.root).read("games")


def retire_old_seasons(
    spark: SparkSession, data_dir: str, first_retained_year: int = 1970
) -> DataFrame:
    """Partition games by season, drop partitions before `first_retained_year`, and count games per remaining season."""
    store = Store.trial_copy(Tables(spark, data_dir))
    maintenance.compact_store(spark, store.root)
    maintenance.delete_seasons_before(spark, store.root, first_retained_year)
    retained = store.newest().star()
    return with_season(
        retained.games.groupBy("season_id").count(), retained.seasons
    ).selectExpr(*SEASON_KEY, "count AS games")


def next_free_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next available game, team and season IDs using only file footer metadata."""
    tables = Tables(spark, data_dir)
    next_id_dfs = (
        spark.sql(
            f"SELECT '{table}' AS table_name, {get_max_id(spark, tables.paths(table), key)}L + 1 AS next_id"
        )
        for table, key in PRIMARY_KEYS.items()
    )
    return reduce(DataFrame.union, next_id_dfs)


def export_store_as_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as a loader-compatible JSON bundle and read its games back."""
    folder = new_scratch_path(spark, "export")
    publish.export_bundle(Tables(spark, data_dir).star(), folder)
    return read_bundles(spark, folder).games.select(*RECORD_VALUE_COLUMNS, "game_date")


def read_bundle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each bundle as a pretty-printed JSON document and read the games back."""
    folder = new_scratch_path(spark, "documents")
    write_documents(Tables(spark, data_dir).bundles(), folder)
    return read_documents(spark, folder).games.selectExpr(
        "bundle_id",
        "int(record_id) AS game_no",
        *RECORD_VALUE_COLUMNS,
        "game_date",
        "listed_teams",
        "listed_seasons",
    )


def publish_enriched_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all games with season and team names, partitioned by season year, and read them back."""
    folder = new_scratch_path(spark, "published")
    publish.publish_games(Tables(spark, data_dir).star(), folder)
    return publish.read_published_games(spark, folder)


def publish_bucketed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the games bucketed by home team, then read them back joined to both team names."""
    folder = new_scratch_path(spark, "bucketed")
    publish.publish_bucketed(Tables(spark, data_dir), folder)
    return enriched_games(Tables(spark, folder).star()).select(
        "game_id", *SEASON_KEY, "home_team", "away_team", *SCORELINE_COLUMNS
    )


def sync_store_with_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a database with older games, incrementally load the rest, and read all games back in parallel."""
    star = Tables(spark, data_dir).star()
    folder = new_scratch_path(spark, "store")
    seed_games = (
        split_by_range(star.games, "game_id", 10, "tenth")
        .filter("tenth < 9")
        .drop("tenth")
    )
    with trial_database(spark) as database:
        database.create_tables()
        database.insert(replace(star, games=seed_games))
        sync.push_to_database(star, database)
        sync.pull_from_database(database, folder)
    return enriched_games(Store(spark, folder).star()).select(
        "game_id", *NAMED_GAME_VALUE_COLUMNS
    )


def _with_stored_ids(
    previous_store: Store, table: str, natural_key: list[str]
) -> DataFrame:
    key = PRIMARY_KEYS[table]
    previous_rows = previous_store.read(table).selectExpr("*", f"{key} AS stored_{key}")
    joined = (
        previous_store.newest()
        .read(table)
        .join(previous_rows, [key, *natural_key], "left")
    )
    return joined.selectExpr(
        *natural_key, key, f"stored_{key}", f"stored_{key} IS NULL AS is_new"
    )
