"""Transforms for live scoreboard polls. `parse_poll_scores`, `finals` and `get_valid_finals` also support streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import (
    NAMED_GAME_VALUE_COLUMNS,
    PRO_BOWL,
    SEASON_TYPES,
    UNKNOWN_DATE,
)
from gridledger.functions.parsing import parse_utc_date, parse_integer
from gridledger.functions.rounds import event_round
from gridledger.operators.copies import deduplicate
from gridledger.operators.enrich import SIDES, scored
from gridledger.operators.sequences import LastNonNull, with_running_aggregates

POLL_ORDER = ["polled_at", "poll_id"]

SESSION_GAP_MINUTES = 60
LATE_AFTER_SECONDS = 60

_SESSION_GAP_MICROS = SESSION_GAP_MINUTES * 60_000_000


def parse_poll_scores(polls: DataFrame) -> DataFrame:
    """Flatten `competitors` into each side's team and integer score. The first competitor is the home team."""
    columns = {}
    for index, side in enumerate(SIDES):
        columns[f"{side}_team"] = F.expr(f"get(competitors, {index}).team_name")
        columns[f"{side}_score"] = parse_integer(
            F.expr(f"get(competitors, {index}).score")
        )
    return polls.withColumns(columns).drop("competitors")


def finals(polls: DataFrame) -> DataFrame:
    """The polls that report the full score of a finished regular-season or post-season game."""
    return scored(
        parse_poll_scores(
            polls.filter(F.col("completed") & F.col("season_type").isin(*SEASON_TYPES))
        )
    )


def get_valid_finals(polls: DataFrame) -> DataFrame:
    """Return `finals` as parsed game records, excluding Pro Bowls and rows with a null season or team."""
    complete_finals = finals(polls).dropna(
        subset=["season_year", "home_team", "away_team"]
    )
    records = complete_finals.withColumn("headline_round", F.lit(None)).withColumns(
        {"round_name": event_round(), "game_date": parse_utc_date(F.lit(UNKNOWN_DATE))}
    )
    return records.filter(F.col("round_name") != PRO_BOWL).select(
        "event_id", *POLL_ORDER, *NAMED_GAME_VALUE_COLUMNS
    )


def get_newer_polls(polls: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return the latest poll for each game, unless `existing` (one row per game) has one at least as recent."""
    latest_poll_expr = F.max_by(F.struct(*polls.columns), F.struct(*POLL_ORDER))
    latest_polls = (
        polls.groupBy("event_id").agg(latest_poll_expr.alias("poll")).select("poll.*")
    )
    if existing is None:
        return latest_polls
    joined = latest_polls.join(
        existing.select("event_id", F.struct(*POLL_ORDER).alias("known")),
        "event_id",
        "left",
    )
    return joined.filter(
        F.isnull("known") | (F.struct(*POLL_ORDER) > F.col("known"))
    ).drop("known")


def lead_changes(scores: DataFrame) -> DataFrame:
    """Summarize score changes, lead changes and largest leads per game, given all its distinct, fully scored polls."""
    leads = scores.selectExpr("*", "bigint(home_score) - away_score AS lead")
    with_previous = with_running_aggregates(
        leads,
        ["event_id"],
        POLL_ORDER,
        last_home_score=LastNonNull("home_score"),
        last_away_score=LastNonNull("away_score"),
        last_lead=LastNonNull("nullif(lead, 0)"),
    )
    return with_previous.groupBy("event_id").agg(
        F.count("*").alias("polls"),
        F.expr(
            "count_if(home_score <> last_home_score OR away_score <> last_away_score) AS score_changes"
        ),
        F.expr("count_if(sign(lead) = -sign(last_lead)) AS lead_changes"),
        F.expr("greatest(max(lead), 0) AS biggest_home_lead"),
        F.expr("greatest(-min(lead), 0) AS biggest_away_lead"),
    )


def aggregate_polls_by_period(polls: DataFrame) -> DataFrame:
    """Aggregate deduplicated polls by game and `period`, a tumbling window too short to contain a session break."""
    is_late = f"unix_micros(arrived_at) - unix_micros(polled_at) > {LATE_AFTER_SECONDS * 1_000_000}"
    period_start = (
        f"unix_micros(polled_at) - pmod(unix_micros(polled_at), {_SESSION_GAP_MICROS})"
    )
    return (
        deduplicate(
            polls.select("poll_id", "event_id", "polled_at", "arrived_at"), "poll_id"
        )
        .groupBy("event_id", F.expr(f"{period_start} AS period"))
        .agg(
            F.min("polled_at").alias("first_poll"),
            F.max("polled_at").alias("last_poll"),
            F.count("*").alias("polls"),
            F.expr(f"count_if({is_late}) AS late_polls"),
        )
    )


def polling_sessions(stretches: DataFrame) -> DataFrame:
    """Sessionize `aggregate_polls_by_period` output, splitting where a game's polls are more than the session gap apart."""
    period_window = "OVER (PARTITION BY event_id ORDER BY period)"
    gap_micros = (
        f"unix_micros(first_poll) - unix_micros(lag(last_poll) {period_window})"
    )
    return (
        stretches.selectExpr(
            "*", f"{gap_micros} > {_SESSION_GAP_MICROS} AS after_break"
        )
        .selectExpr("*", f"count_if(after_break) {period_window} AS session")
        .groupBy("event_id", "session")
        .agg(
            F.min("first_poll").alias("session_start"),
            F.max("last_poll").alias("session_end"),
            F.sum("polls").alias("polls"),
            F.sum("late_polls").alias("late_polls"),
        )
        .drop("session")
    )
