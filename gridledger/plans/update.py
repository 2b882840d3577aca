"""Incrementally update the store from the feed, without a full rebuild."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.domain import EXTRACTED_SEASONS, RECORD_VALUE_COLUMNS
from gridledger.operators import dates
from gridledger.operators.extract import classify_events, get_team_names
from gridledger.operators.feed import parse_feed
from gridledger.operators.loading import validate_records
from gridledger.operators.updates import compute_fixture_upserts, get_latest_per_fixture
from gridledger.plans.load import add_dimensions
from gridledger.plans.maintenance import write_game_changes
from gridledger.sources.landing import read_landing
from gridledger.sources.scratch import materialize, scratch_scope
from gridledger.sources.store import Store


@scratch_scope()
def update_store(
    spark: SparkSession,
    landing_folder: str,
    store_folder: str,
    years: Collection[int] = EXTRACTED_SEASONS,
) -> None:
    """Upsert the games for `years` in one commit, inserting missing games and updating revised scores.

    Idempotent for games, teams and seasons. This run's changes are written to the `game_changes` table,
    and invalid records are written to `quarantined_feed_records` with their rejection reasons.
    """
    store = Store.open_or_create(spark, store_folder)
    events = _read_valid_events(spark, landing_folder, years)
    string_columns = (F.col(name).cast("string") for name in RECORD_VALUE_COLUMNS)
    records = events.select(
        "payload_id",
        "event_index",
        "fetched_at",
        *string_columns,
        F.expr("string(NULL) AS game_date"),
    )
    validated = materialize(validate_records(records))
    latest_records = materialize(
        get_latest_per_fixture(validated.filter("reason IS NULL"))
    )
    add_dimensions(store, get_team_names(latest_records), latest_records)
    rejected = validated.filter("reason IS NOT NULL").select(
        "payload_id", "event_index", "reason", "record.*"
    )
    changes = compute_fixture_upserts(
        latest_records, store.star(), store.highest_game_id()
    )
    store.replace(game_changes=changes, quarantined_feed_records=rejected)
    write_game_changes(store, store.read("game_changes"))
    store.commit()


@scratch_scope()
def backfill_dates(
    spark: SparkSession,
    landing_folder: str,
    store_folder: str,
    years: Collection[int] = EXTRACTED_SEASONS,
) -> None:
    """Backfill missing game dates in one commit, where the feed has exactly one date for the fixture.

    Idempotent for games. The outcome for each undated game is written to the `date_repairs` table, and
    events without a parseable date are written to `undated_events`.
    """
    store = Store(spark, store_folder)
    events = _read_valid_events(spark, landing_folder, years)
    store.replace(
        date_repairs=dates.date_repairs(events, store.star()),
        undated_events=dates.undated_events(events),
    )
    if not (repairs := store.read("date_repairs").filter("day IS NOT NULL")).isEmpty():
        affected_games = store.take_out_games(
            lambda games: games.join(repairs, "game_id", "left_semi")
        )
        store.append(games=dates.with_repaired_dates(affected_games, repairs))
    store.commit()


def _read_valid_events(
    spark: SparkSession, landing_folder: str, years: Collection[int]
) -> DataFrame:
    return classify_events(
        parse_feed(read_landing(spark, landing_folder), years), years
    ).filter("reason IS NULL")
