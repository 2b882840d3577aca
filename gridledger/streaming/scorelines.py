"""Scoreline statistics maintained from streams of games, polls and lookups.

The `seen` arguments are a static table of the scorelines that have occurred, as returned by
`scorelines.get_seen_scorelines`. Every batch reads it, so pass a materialized table rather than a query.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridledger.domain import SCORELINE_COLUMNS
from gridledger.operators.copies import deduplicate
from gridledger.operators.enrich import scored
from gridledger.operators.polls import POLL_ORDER, finals
from gridledger.streaming.sinks import LiveTable

COUNTS = LiveTable("scoreline_counts", SCORELINE_COLUMNS)
ALERTS = LiveTable("new_scoreline_alerts", SCORELINE_COLUMNS)
TRAFFIC = LiveTable("lookup_traffic", ["hour_start"])


def count_scorelines(games: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain `COUNTS` with the game count and maximum game id for each scoreline."""
    counts = (
        scored(games)
        .groupBy(*SCORELINE_COLUMNS)
        .agg(F.count("*").alias("games"), F.max("game_id").alias("last_game_id"))
    )
    return COUNTS.writer(counts, folder)


def alert_new_scorelines(
    polls: DataFrame, seen: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain `ALERTS` with each previously unseen final scoreline of a live game and its earliest poll.

    A later score correction does not retract an alert.
    """
    unseen_finals = (
        finals(polls)
        .join(seen, SCORELINE_COLUMNS, "left_anti")
        .groupBy(*SCORELINE_COLUMNS, "event_id")
        .agg(
            F.min(F.struct(*POLL_ORDER, "event_id", "home_team", "away_team")).alias(
                "earliest"
            )
        )
    )

    def build_alerts(rows: DataFrame) -> DataFrame:
        fields = ("poll_id", "event_id", "polled_at", "home_team", "away_team")
        earliest_exprs = (
            F.expr(f"min(earliest).{field} AS {field}") for field in fields
        )
        return rows.groupBy(*SCORELINE_COLUMNS).agg(
            *earliest_exprs, F.count("*").alias("events")
        )

    return ALERTS.rollup_writer(unseen_finals, ["event_id"], build_alerts, folder)


def count_lookup_traffic(
    lookups: DataFrame, seen: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain `TRAFFIC` with counts per UTC hour of lookups, distinct scorelines, and lookups of unseen scorelines."""
    hour_start = F.expr(
        "timestamp_seconds(unix_seconds(asked_at) - pmod(unix_seconds(asked_at), 3600)) AS hour_start"
    )
    lookup_counts = (
        deduplicate(lookups, "lookup_id")
        .groupBy(hour_start, *SCORELINE_COLUMNS)
        .agg(F.count("*").alias("lookups"))
    )

    def aggregate_by_hour(rows: DataFrame) -> DataFrame:
        flagged_counts = rows.join(
            seen.selectExpr(*SCORELINE_COLUMNS, "true AS happened"),
            SCORELINE_COLUMNS,
            "left",
        )
        return flagged_counts.groupBy("hour_start").agg(
            F.sum("lookups").alias("lookups"),
            F.count("*").alias("scorelines"),
            F.expr("sum(if(happened, 0, lookups)) AS never_happened"),
        )

    return TRAFFIC.rollup_writer(
        lookup_counts, SCORELINE_COLUMNS, aggregate_by_hour, folder
    )
