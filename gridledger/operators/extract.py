"""Extract game records from feed events. Arguments named `feed` are the output of `feed.flatten_feed`."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import (
    EXTRACTED_SEASONS,
    POST_SEASON,
    PRO_BOWL,
    RECORD_VALUE_COLUMNS,
    SEASON_TYPES,
)
from gridledger.functions.labels import first_matching_label
from gridledger.functions.rounds import (
    event_round,
    post_season_round,
    post_season_round_no,
)
from gridledger.functions.seasons import year_in
from gridledger.operators.feed import FEED_ORDER, get_landed_seasons

_DROPPED = "dropped"


def classify_events(feed: DataFrame, years: Collection[int] | None) -> DataFrame:
    """Add each event's `round_type` and the first `reason`, if any, for excluding it from the game records.

    A season is included only if it is in `years` and data for its own calendar year has landed. A streaming
    query cannot know what will land later, so it passes None to include every season.
    """
    is_requested = has_landed = F.lit(True)
    if years is not None:
        landed_seasons = get_landed_seasons(feed, years).selectExpr(
            "season_year", "true AS season_landed"
        )
        feed = feed.join(F.broadcast(landed_seasons), "season_year", "left")
        is_requested = year_in("season_year", years)
        has_landed = F.expr("season_landed IS NOT NULL")
    drop_conditions = {
        "no_season": F.expr("season_year IS NULL"),
        "year_out_of_range": ~is_requested,
        "outside_window": F.expr("bigint(calendar_year) - season_year NOT IN (0, 1)"),
        "season_not_landed": ~has_landed,
        "season_type": ~F.expr("nvl(season_type, '')").isin(*SEASON_TYPES),
        "pro_bowl": F.col("round_type") == PRO_BOWL,
    }
    return feed.withColumn("round_type", event_round()).withColumn(
        "reason", first_matching_label(drop_conditions)
    )


def get_season_events(feed: DataFrame, years: Collection[int]) -> DataFrame:
    """The regular-season and post-season events of `years`: the game records and the Pro Bowls."""
    return classify_events(feed, years).filter("nvl(reason, 'pro_bowl') = 'pro_bowl'")


def get_game_records(
    feed: DataFrame, years: Collection[int] = EXTRACTED_SEASONS
) -> DataFrame:
    """Return one flat record per accepted event, including duplicates. Names and scores keep their raw values."""
    return (
        classify_events(feed, years)
        .filter("reason IS NULL")
        .select(*FEED_ORDER, *RECORD_VALUE_COLUMNS)
    )


def get_dropped_events(
    feed: DataFrame, years: Collection[int] = EXTRACTED_SEASONS
) -> DataFrame:
    """Return every event that `get_game_records` filters out, with the reason."""
    dropped_events = classify_events(feed, years).filter(
        "event_index IS NOT NULL AND reason IS NOT NULL"
    )
    return dropped_events.select("payload_id", "event_index", "season_year", "reason")


def get_team_names(records: DataFrame) -> DataFrame:
    """Return the distinct home and away team names in `records`."""
    return (
        records.selectExpr("explode(array(home_team, away_team)) AS team_name")
        .dropna()
        .distinct()
    )


def get_teams_and_seasons(records: DataFrame) -> DataFrame:
    """Return each distinct team and season in `records` with its record count."""
    entries = records.selectExpr(
        """stack(3, 'teams', home_team,
                    'teams', nullif(away_team, home_team),
                    'seasons', concat(season_year, ' ', season_type)) AS (collection, entry)"""
    )
    return (
        entries.filter("entry IS NOT NULL")
        .groupBy("collection", "entry")
        .agg(F.count("*").alias("records"))
    )


def count_label_conflicts(
    feed: DataFrame, years: Collection[int] = EXTRACTED_SEASONS
) -> DataFrame:
    """Count post-season events whose round label differs between the extract and the season report."""
    round_from_week = post_season_round(post_season_round_no(era_aware=False))
    return (
        get_season_events(feed, years)
        .filter(F.col("season_type") == POST_SEASON)
        .groupBy(
            "season_year",
            F.expr(f"if(reason IS NULL, round_type, '{_DROPPED}') AS extract_round"),
            F.coalesce(round_from_week, F.lit(_DROPPED)).alias("report_bucket"),
        )
        .agg(F.count("*").alias("events"))
        .filter("extract_round <> report_bucket")
    )
