"""Data quality queries for bundles, staged edits, stored games and team names."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.graphs.aliases import resolve_chains
from gridledger.models.renames import suggest_aliases
from gridledger.models.typos import rank_typos
from gridledger.operators import audit, bundles, constraints, loading, spellings
from gridledger.operators.enrich import franchise_games
from gridledger.operators.extract import get_game_records
from gridledger.operators.feed import parse_feed
from gridledger.plans import summaries
from gridledger.sources.store import Store
from gridledger.sources.tables import Tables


def bundle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type and domain violations by bundle and rule."""
    return bundles.violations(Tables(spark, data_dir).bundles())


def skipped_bundle_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bundle games that a load would skip because of an unresolved team or season."""
    tables = Tables(spark, data_dir)
    return loading.skipped_games(
        loading.validate_bundle_games(tables.bundles(), tables.star())
    )


def new_games_in_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated bundle games that are not yet in the store."""
    tables = Tables(spark, data_dir)
    return audit.find_missing_records(tables.read("bundle_games"), tables.star())


def approx_already_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an approximate membership filter of stored games and use it to flag possible duplicates in bundles."""
    tables = Tables(spark, data_dir)
    store = Store.trial_copy(tables)
    summaries.save_game_filter(spark, store.root)
    return summaries.flag_possible_duplicates(tables.read("bundle_games"), store.root)


def game_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-null, domain, unique and foreign-key constraint violations for each staged game."""
    tables = Tables(spark, data_dir)
    return constraints.violations(
        tables.read("staged_games"),
        "stage_id",
        constraints.GAME_CONSTRAINTS,
        tables.star(),
    )


def store_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each constraint on games, teams and seasons."""
    return constraints.build_integrity_report(Tables(spark, data_dir).star())


def reconcile_feed_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed results that are missing from the store or stored with a different score."""
    tables = Tables(spark, data_dir)
    return audit.reconcile(
        get_game_records(parse_feed(tables.read("scoreboards"))), tables.star()
    )


def double_loaded_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate rows of stored games, excluding the originals."""
    return audit.find_duplicate_games(Tables(spark, data_dir).read("games"))


def stored_game_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored games that satisfy the constraints but distort scoreline or franchise statistics."""
    tables = Tables(spark, data_dir)
    return audit.audit_games(franchise_games(tables.star(), tables.aliases()))


def flag_implausible_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored results by typo probability and suggest likely corrections."""
    tables = Tables(spark, data_dir)
    return rank_typos(tables.star(), tables.aliases())


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names that differ only in case, punctuation, whitespace or accents."""
    tables = Tables(spark, data_dir)
    return spellings.find_name_variants(tables.read("teams"), tables.aliases())


def near_duplicate_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of team names that differ by a single typo, with the game count for each name."""
    tables = Tables(spark, data_dir)
    return spellings.find_near_duplicates(tables.read("teams"), tables.read("games"))


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve aliases transitively to each team's current name and detect alias cycles."""
    tables = Tables(spark, data_dir)
    return resolve_chains(tables.read("teams"), tables.aliases())


def suggest_missing_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing aliases for renames and misspellings, with the evidence for each."""
    tables = Tables(spark, data_dir)
    return suggest_aliases(tables.star(), tables.aliases())
