"""Maintain the summary tables stored alongside the games."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators.scorelines import apply_count_deltas, scoreline_counts
from gridledger.operators.screening import (
    extend_bloom_filter,
    probe_bloom_filter,
    build_bloom_filter,
)
from gridledger.sources.store import Store

SCORELINE_COUNTS = "scoreline_counts"
GAME_FILTER = "game_filter"


def initialize_scoreline_counts(spark: SparkSession, store_folder: str) -> None:
    """Compute and save the scoreline counts. Subsequent jobs that change games keep them up to date."""
    store = Store(spark, store_folder)
    store.replace(**{SCORELINE_COUNTS: scoreline_counts(store.read("games"))})
    store.commit()


def update_summaries(
    store: Store, added: DataFrame, removed: DataFrame | None = None
) -> None:
    """Update any existing summary tables after a change to the stored games. The caller commits."""
    if store.has(SCORELINE_COUNTS):
        store.replace(
            **{
                SCORELINE_COUNTS: apply_count_deltas(
                    store.read(SCORELINE_COUNTS), added, removed
                )
            }
        )
    if store.has(GAME_FILTER):
        store.replace(
            **{
                GAME_FILTER: extend_bloom_filter(
                    store.read(GAME_FILTER), store.star(), added
                )
            }
        )


def remove_from_summaries(store: Store, removed: DataFrame) -> None:
    """Remove newly deleted games from any existing summary tables. The caller commits.

    Counts are updated incrementally. Bloom filters do not support deletion, so the filter is rebuilt from the remaining games.
    """
    if store.has(SCORELINE_COUNTS):
        store.replace(
            **{
                SCORELINE_COUNTS: apply_count_deltas(
                    store.read(SCORELINE_COUNTS), None, removed
                )
            }
        )
    if store.has(GAME_FILTER):
        store.replace(**{GAME_FILTER: build_bloom_filter(store.star())})


def save_game_filter(spark: SparkSession, store_folder: str) -> None:
    """Build and save a Bloom filter of the stored games. Subsequent jobs that change games keep it up to date."""
    store = Store(spark, store_folder)
    store.replace(**{GAME_FILTER: build_bloom_filter(store.star())})
    store.commit()


def flag_possible_duplicates(records: DataFrame, store_folder: str) -> DataFrame:
    """Flag bundle games that may already be stored, using the saved Bloom filter without scanning the games table."""
    return probe_bloom_filter(
        records, Store(records.sparkSession, store_folder).read(GAME_FILTER)
    )
