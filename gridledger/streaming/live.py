"""Tables maintained incrementally from the polls of games in progress."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridledger.domain import SCORELINE_COLUMNS
from gridledger.operators.competition import RECORD_EXPRESSIONS
from gridledger.operators.copies import deduplicate
from gridledger.operators.enrich import scored, with_franchises_by_name
from gridledger.operators.polls import (
    POLL_ORDER,
    finals,
    lead_changes,
    parse_poll_scores,
    polling_sessions,
    aggregate_polls_by_period,
    get_newer_polls,
)
from gridledger.operators.sides import filter_contested_games, explode_game_sides
from gridledger.sources.scratch import materialize
from gridledger.sources.snapshots import Snapshot
from gridledger.streaming.sinks import LiveTable, commit_batches

LATEST_SCORES = LiveTable("latest_scores", ["event_id"])
STANDINGS = LiveTable(
    "standings", ["season_year", "franchise"], exists="wins + losses + ties > 0"
)
LEAD_CHANGES = LiveTable("lead_changes", ["event_id"])
SESSIONS = LiveTable("polling_sessions", ["event_id"])

_COUNTED_FINALS = LiveTable("counted_finals", ["event_id"])
_RESULT_COLUMNS = [
    "season_year",
    "home_franchise",
    "away_franchise",
    *SCORELINE_COLUMNS,
]


def keep_latest_scores(polls: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain `LATEST_SCORES` with each game's latest poll. A late-arriving poll never overwrites a newer one."""
    fields = F.struct(
        "poll_id",
        "polled_at",
        "home_team",
        "away_team",
        *SCORELINE_COLUMNS,
        "completed",
    )
    latest = (
        deduplicate(parse_poll_scores(polls), "poll_id")
        .groupBy("event_id")
        .agg(
            F.max_by(fields, F.struct(*POLL_ORDER)).alias("newest"),
            F.count("*").alias("polls"),
        )
    )
    return LATEST_SCORES.writer(latest.select("event_id", "newest.*", "polls"), folder)


def keep_standings(
    polls: DataFrame, aliases: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain `STANDINGS` from each game's latest final, retracting the previous result when it is corrected."""
    results = finals(polls).filter("season_year IS NOT NULL")
    return commit_batches(
        results, folder, STANDINGS.name, partial(_update_standings, aliases)
    )


def keep_lead_changes(polls: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain `LEAD_CHANGES`. Polls can arrive out of order, so each affected game is recomputed."""
    scores = deduplicate(
        scored(parse_poll_scores(polls)).select(
            "event_id", *POLL_ORDER, *SCORELINE_COLUMNS
        ),
        "poll_id",
    )
    return LEAD_CHANGES.rollup_writer(scores, ["poll_id"], lead_changes, folder)


def keep_polling_sessions(polls: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain `SESSIONS`, including open sessions. A late poll that closes a gap merges two sessions.

    Spark's built-in session windows could do this only by rewriting every session in every batch.
    """
    return SESSIONS.rollup_writer(
        aggregate_polls_by_period(polls), ["period"], polling_sessions, folder
    )


def _update_standings(aliases: DataFrame, snapshot: Snapshot, batch: DataFrame) -> None:
    def compute_deltas(games: DataFrame, sign: int) -> DataFrame:
        delta_exprs = (
            f"{sign} * {expr} AS {name}" for name, expr in RECORD_EXPRESSIONS.items()
        )
        return explode_game_sides(games).selectExpr(*STANDINGS.keys, *delta_exprs)

    # Read the batch outside the streaming session so that AQE can handle skewed teams in the alias joins.
    enriched_polls = with_franchises_by_name(
        materialize(batch, reader=snapshot.spark), aliases
    )
    results = materialize(
        filter_contested_games(enriched_polls).select(
            "event_id", *POLL_ORDER, *_RESULT_COLUMNS
        )
    )
    event_ids = results.select("event_id").distinct()
    existing = (
        _COUNTED_FINALS.read(snapshot, among=event_ids)
        if snapshot.has(_COUNTED_FINALS.name)
        else None
    )
    upserted = _COUNTED_FINALS.upsert(snapshot, get_newer_polls(results, existing))
    rows = compute_deltas(upserted, 1).union(
        compute_deltas(_COUNTED_FINALS.replaced_by(snapshot, upserted), -1)
    )
    if snapshot.has(STANDINGS.name):
        rows = rows.unionByName(
            STANDINGS.read(snapshot, among=rows.select(*STANDINGS.keys).distinct())
        )
    STANDINGS.upsert(
        snapshot,
        rows.groupBy(*STANDINGS.keys).agg(
            *(F.sum(name).alias(name) for name in RECORD_EXPRESSIONS)
        ),
    )
