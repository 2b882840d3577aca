"""Compute upserts to the stored games from newer feed results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import (
    FIXTURE_KEY,
    GAME_VALUE_COLUMNS,
    SCORELINE_COLUMNS,
    STORED_FIXTURE_KEY,
    StarSchema,
)
from gridledger.operators.enrich import scored
from gridledger.operators.joins import attach
from gridledger.operators.loading import fill_missing_ids
from gridledger.operators.sequences import assign_ids
from gridledger.sources.scratch import materialize

_LANDING_ORDER = ["payload_id", "event_index"]


def get_latest_per_fixture(records: DataFrame) -> DataFrame:
    """Deduplicate parsed feed records, keeping the most recently fetched record for each fixture."""
    value_struct = F.struct(
        *_LANDING_ORDER, *SCORELINE_COLUMNS, "game_date", "round_name"
    )
    latest = records.groupBy(*FIXTURE_KEY).agg(
        F.max_by(value_struct, F.struct("fetched_at", *_LANDING_ORDER)).alias("newest")
    )
    return latest.select(*FIXTURE_KEY, "newest.*")


def compute_fixture_upserts(
    records: DataFrame, star: StarSchema, max_game_id: int
) -> DataFrame:
    """Compute inserts and score updates from the output of `get_latest_per_fixture`.

    New fixtures are inserted with ids above `max_game_id`, in landing order. If a fixture is stored but
    none of its games has the record's complete score, all of its games are updated to that score.
    The result has the schema of `corrections.game_changes`.
    """
    incoming = materialize(
        fill_missing_ids(records, star).select(*GAME_VALUE_COLUMNS, *_LANDING_ORDER)
    )
    existing = materialize(
        attach(
            star.games,
            incoming.select(*STORED_FIXTURE_KEY),
            STORED_FIXTURE_KEY,
            "left_semi",
        )
    )

    def exclude_existing(rows: DataFrame, join_keys: list[str]) -> DataFrame:
        return attach(
            rows, existing.select(*join_keys).distinct(), join_keys, "left_anti"
        )

    value_struct = F.struct(*GAME_VALUE_COLUMNS)
    new_games = assign_ids(
        exclude_existing(incoming, STORED_FIXTURE_KEY),
        "game_id",
        _LANDING_ORDER,
        above=max_game_id,
    )
    inserts = new_games.select(
        "game_id", value_struct.alias("after"), F.lit("inserted").alias("outcome")
    )
    changed_scores = exclude_existing(
        scored(incoming), [*STORED_FIXTURE_KEY, *SCORELINE_COLUMNS]
    ).select(*STORED_FIXTURE_KEY, *SCORELINE_COLUMNS)
    updates = attach(
        existing.withColumn("before", value_struct).drop(*SCORELINE_COLUMNS),
        changed_scores,
        STORED_FIXTURE_KEY,
    ).select(
        "game_id",
        "before",
        value_struct.alias("after"),
        F.lit("corrected").alias("outcome"),
    )
    return updates.unionByName(inserts, allowMissingColumns=True)
