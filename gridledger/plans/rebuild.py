"""Truncate the store, or rebuild it from the feed."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from gridledger.domain import EXTRACTED_SEASONS
from gridledger.operators.constraints import verify_store
from gridledger.plans.extract import extract_scoreboards
from gridledger.plans.load import add_records
from gridledger.sources.bundles import read_bundles
from gridledger.sources.store import Store


def reset_store(spark: SparkSession, store_folder: str) -> None:
    """Commit a version of the store with empty games, teams and seasons tables."""
    store = Store(spark, store_folder)
    store.reset()
    store.commit()


def rebuild_store(
    scoreboards: DataFrame,
    bundle_folder: str,
    store_folder: str,
    years: Collection[int] = EXTRACTED_SEASONS,
) -> None:
    """Reset the store, extract the feed to a bundle, load the bundle and verify the result.

    The rebuild is one atomic commit: readers see the previous version until the new one passes validation.
    """
    spark = scoreboards.sparkSession
    store = Store(spark, store_folder)
    store.reset()
    extract_scoreboards(scoreboards, bundle_folder, years)
    # Record ids are already in load order and the store is empty, so reuse them as game ids to avoid a second sort.
    add_records(
        store,
        read_bundles(spark, bundle_folder).games.selectExpr(
            "*", "record_id AS game_id"
        ),
    )
    verify_store(store.star())
    store.commit()
