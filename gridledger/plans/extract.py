"""Extract games from the landing area into a bundle."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridledger.domain import EXTRACTED_SEASONS
from gridledger.operators.bundles import records_to_bundle
from gridledger.operators.extract import get_game_records
from gridledger.operators.feed import parse_feed, rejected_documents
from gridledger.operators.sequences import assign_ids
from gridledger.session import run_concurrently
from gridledger.sources.bundles import write_bundles
from gridledger.sources.landing import (
    append_responses,
    read_landed_metadata,
    read_landing,
    read_saved_documents,
)
from gridledger.sources.scratch import scratch_scope

REJECTED_DOCUMENTS = "rejected_documents"


@scratch_scope()
def land_documents(
    spark: SparkSession, documents_folder: str, landing_folder: str
) -> None:
    """Ingest scoreboard documents (one per file) into the landing area, ordered by year and file name.

    Files that were already ingested are skipped unless they have been modified since.
    """
    landed_metadata = read_landed_metadata(spark, landing_folder)
    file_key = ["calendar_year", "file_name"]
    new_documents = read_saved_documents(spark, documents_folder).join(
        landed_metadata, [*file_key, "fetched_at"], "left_anti"
    )
    append_responses(
        assign_ids(new_documents, "payload_id", file_key, above=landed_metadata),
        landing_folder,
    )


def extract_landing(
    spark: SparkSession,
    landing_folder: str,
    bundle_folder: str,
    years: Collection[int] = EXTRACTED_SEASONS,
) -> None:
    """Run `extract_scoreboards` on a landing area, reading only the required year partitions."""
    extract_scoreboards(read_landing(spark, landing_folder), bundle_folder, years)


@scratch_scope()
def extract_scoreboards(
    scoreboards: DataFrame,
    bundle_folder: str,
    years: Collection[int] = EXTRACTED_SEASONS,
) -> None:
    """Overwrite a bundle with the games of `years` and their distinct teams and seasons.

    Failed or unparseable responses do not fail the job. They are listed in `<bundle_folder>/rejected_documents`.
    """
    feed = parse_feed(scoreboards, years)
    rejected_writer = rejected_documents(feed).write.mode("overwrite")
    run_concurrently(
        scoreboards.sparkSession,
        [
            partial(rejected_writer.json, f"{bundle_folder}/{REJECTED_DOCUMENTS}"),
            partial(
                write_bundles,
                records_to_bundle(get_game_records(feed, years)),
                bundle_folder,
            ),
        ],
    )
