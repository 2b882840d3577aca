"""Streaming extract and load jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gridledger.domain import RECORD_VALUE_COLUMNS
from gridledger.operators.corrections import game_changes
from gridledger.operators.extract import classify_events, get_team_names
from gridledger.operators.feed import FEED_ORDER, flatten_feed, rejected_documents
from gridledger.operators.loading import fill_missing_ids
from gridledger.operators.polls import POLL_ORDER, get_valid_finals, get_newer_polls
from gridledger.operators.sequences import assign_ids, build_range_filter
from gridledger.plans.load import add_dimensions, add_records
from gridledger.plans.maintenance import write_game_changes
from gridledger.sources.scratch import materialize
from gridledger.sources.store import Store
from gridledger.streaming.sinks import LiveTable, commit_batches

LIVE_GAMES = LiveTable("live_games", ["event_id"])

_LIVE_GAME_SCHEMA = (
    "event_id bigint, game_id bigint, polled_at timestamp, poll_id bigint, _version int"
)
_EXTRACTED_SCHEMA = (
    "calendar_year int, payload_id bigint, event_index int, http_status int, season_type string, "
    "home_team string, away_team string, home_score string, away_score string, week_number int, "
    "round_type string, state string, season_year int"
)


def extract_records(scoreboards: DataFrame, folder: str) -> DataStreamWriter:
    """Append game records under `extracted/state=usable/season_year=<year>/` as responses land.

    Failed and unreadable responses are set aside under their own `state`. Sharing one file sink lets
    both come from a single parse and a single commit.
    """
    extracted = classify_events(flatten_feed(scoreboards), years=None).filter(
        "reason IS NULL OR state <> 'usable'"
    )
    return (
        extracted.select(*FEED_ORDER, "http_status", "state", *RECORD_VALUE_COLUMNS)
        .hint("rebalance", "season_year")
        .writeStream.format("parquet")
        .partitionBy("state", "season_year")
        .options(
            path=f"{folder}/extracted",
            checkpointLocation=f"{folder}/_checkpoints/extracted",
        )
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the game records committed by `extract_records`."""
    return (
        _read_extracted(spark, folder)
        .filter("state = 'usable'")
        .select("payload_id", "event_index", *RECORD_VALUE_COLUMNS)
    )


def read_rejected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses quarantined by `extract_records`."""
    return rejected_documents(_read_extracted(spark, folder))


def load_records(records: DataFrame, store_folder: str) -> DataStreamWriter:
    """Load game records as they arrive, committing each batch's teams, seasons, games and rejects atomically."""
    return commit_batches(
        records, store_folder, "loaded_records", add_records, Store.open_or_create
    )


def load_finals(polls: DataFrame, store_folder: str) -> DataStreamWriter:
    """Upsert live games into the store as they finish. A revised final updates the game under the same id.

    `LIVE_GAMES` tracks each event's game id and source poll, so stale polls that arrive late are ignored.
    """
    return commit_batches(
        get_valid_finals(polls),
        store_folder,
        LIVE_GAMES.name,
        _upsert_final_games,
        Store.open_or_create,
    )


def _upsert_final_games(store: Store, batch: DataFrame) -> None:
    if not store.has(LIVE_GAMES.name):
        store.declare(LIVE_GAMES.name, _LIVE_GAME_SCHEMA)
    polls = materialize(batch, reader=store.spark)
    existing = LIVE_GAMES.read(store, among=polls.select("event_id").distinct())
    newer_polls = materialize(
        get_newer_polls(polls, existing).join(
            existing.select("event_id", "game_id"), "event_id", "left"
        )
    )
    if newer_polls.isEmpty():
        return
    add_dimensions(store, get_team_names(newer_polls), newer_polls)
    star = store.star()
    new_games = assign_ids(
        newer_polls.filter("game_id IS NULL").drop("game_id"),
        "game_id",
        POLL_ORDER,
        store.highest_game_id(),
    )
    games = materialize(
        fill_missing_ids(
            newer_polls.filter("game_id IS NOT NULL").unionByName(new_games), star
        )
    )
    LIVE_GAMES.upsert(store, games.select("event_id", "game_id", *POLL_ORDER))
    upserts = games.selectExpr("*", "polled_at AS changed_at", "poll_id AS stage_id")
    write_game_changes(
        store,
        materialize(
            game_changes(
                upserts, star.games.filter(build_range_filter(upserts, "game_id"))
            )
        ),
    )


def _read_extracted(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_EXTRACTED_SCHEMA).parquet(f"{folder}/extracted")
