"""Queries that replay a table through a streaming job, including restarts, and return its final output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gridledger.domain import FIXTURE_KEY, NAMED_GAME_VALUE_COLUMNS, SCORELINE_COLUMNS
from gridledger.operators.enrich import enriched_games
from gridledger.operators.scorelines import get_seen_scorelines
from gridledger.sources.scratch import materialize, new_scratch_path
from gridledger.sources.store import Store
from gridledger.sources.tables import Tables
from gridledger.streaming import ingest, live, scorelines
from gridledger.streaming.inbox import replay
from gridledger.streaming.sinks import LiveTable


def stream_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract game records from a stream of feed responses."""
    folder = new_scratch_path(spark, "records")
    scoreboards = Tables(spark, data_dir).read("scoreboards")
    replay(
        scoreboards, "payload_id", lambda stream: ingest.extract_records(stream, folder)
    )
    return ingest.read_records(spark, folder)


def stream_load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream game records into the store and return the appended games."""
    tables = Tables(spark, data_dir)
    store = Store.trial_copy(tables)
    replay(
        tables.read("bundle_games"),
        "record_id",
        lambda stream: ingest.load_records(stream, store.root),
    )
    appended = enriched_games(store.newest().star(appended_since=store))
    return appended.select("record_id", "game_id", *NAMED_GAME_VALUE_COLUMNS)


def stream_finals_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert live games into the store as they finish, applying score revisions, and return the added games."""
    store = Store.trial_copy(Tables(spark, data_dir))
    replay(
        _read_polls(spark, data_dir),
        "poll_id",
        lambda stream: ingest.load_finals(stream, store.root),
    )
    updated_store = store.newest()
    games = ingest.LIVE_GAMES.read(updated_store).join(
        enriched_games(updated_store.star(appended_since=store)), "game_id"
    )
    return games.select(
        "event_id", "game_id", *FIXTURE_KEY, *SCORELINE_COLUMNS, "round_name"
    )


def stream_scoreline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count per scoreline as games are appended."""
    games = Tables(spark, data_dir).read("games")
    return _run_stream_to_table(
        scorelines.COUNTS, games, "game_id", scorelines.count_scorelines
    )


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each live game, handling duplicate and late polls."""
    return _run_stream_to_table(
        live.LATEST_SCORES,
        _read_polls(spark, data_dir),
        "poll_id",
        live.keep_latest_scores,
    )


def stream_new_scoreline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each previously unseen final scoreline in live games."""
    polls = _read_polls(spark, data_dir)
    seen_scorelines = _read_seen_scorelines(spark, data_dir)
    return _run_stream_to_table(
        scorelines.ALERTS,
        polls,
        "poll_id",
        scorelines.alert_new_scorelines,
        seen_scorelines,
    )


def stream_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain franchise standings from live final scores, retracting results superseded by corrections."""
    aliases = Tables(spark, data_dir).aliases()
    return _run_stream_to_table(
        live.STANDINGS,
        _read_polls(spark, data_dir),
        "poll_id",
        live.keep_standings,
        aliases,
    )


def stream_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track lead changes in each live game, handling out-of-order polls."""
    return _run_stream_to_table(
        live.LEAD_CHANGES,
        _read_polls(spark, data_dir),
        "poll_id",
        live.keep_lead_changes,
    )


def stream_polling_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each game's polls and count late arrivals."""
    return _run_stream_to_table(
        live.SESSIONS,
        _read_polls(spark, data_dir),
        "poll_id",
        live.keep_polling_sessions,
    )


def stream_lookup_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total lookups and lookups for unseen scorelines per hour."""
    lookups = Tables(spark, data_dir).read("score_lookups")
    seen_scorelines = _read_seen_scorelines(spark, data_dir)
    return _run_stream_to_table(
        scorelines.TRAFFIC,
        lookups,
        "lookup_id",
        scorelines.count_lookup_traffic,
        seen_scorelines,
    )


def _run_stream_to_table(
    table: LiveTable,
    source_df: DataFrame,
    order_column: str,
    job: Callable[..., DataStreamWriter],
    *static_dfs: DataFrame
) -> DataFrame:
    folder = new_scratch_path(source_df.sparkSession, table.name)
    replay(source_df, order_column, lambda stream: job(stream, *static_dfs, folder))
    return table.settle(source_df.sparkSession, folder)


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("score_polls")


def _read_seen_scorelines(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(get_seen_scorelines(Tables(spark, data_dir).read("games")))
