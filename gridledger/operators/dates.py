"""Backfill missing game dates from the feed's event dates, which game records do not include."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import FIXTURE_KEY, STORED_FIXTURE_KEY, UNKNOWN_DATE, StarSchema
from gridledger.functions.parsing import parse_utc_date, parse_utc_date_from_timestamp
from gridledger.operators.joins import attach
from gridledger.operators.loading import with_stored_ids


def undated_events(events: DataFrame) -> DataFrame:
    """Return events whose date is missing or unparseable, along with the raw `event_date`."""
    invalid_events = events.filter(
        parse_utc_date_from_timestamp(F.col("event_date")).isNull()
    )
    return invalid_events.select("payload_id", "event_index", "event_date")


def date_repairs(events: DataFrame, star: StarSchema) -> DataFrame:
    """Look up feed dates for games whose date is null or the loader's default.

    `feed_days` counts the distinct dates in the feed for the game's fixture. With exactly one, the outcome is
    `filled` and `day` is set. Otherwise it is `unmatched` or `ambiguous`.
    Fixtures are resolved to ids, rather than games to names, so the games table is only joined once.
    """
    dated_events = events.select(
        *FIXTURE_KEY, parse_utc_date_from_timestamp(F.col("event_date")).alias("day")
    ).dropna(subset="day")
    fixtures = dated_events.groupBy(*FIXTURE_KEY).agg(
        F.count_distinct("day").alias("feed_days"), F.min("day").alias("day")
    )
    date_lookup = with_stored_ids(fixtures, star.teams, star.seasons).select(
        *STORED_FIXTURE_KEY, "feed_days", "day"
    )
    undated_games = star.games.filter(
        F.isnull("game_date")
        | (F.col("game_date") == parse_utc_date(F.lit(UNKNOWN_DATE)))
    )
    return attach(undated_games, date_lookup, STORED_FIXTURE_KEY, "left").selectExpr(
        "game_id",
        "nvl(feed_days, 0) AS feed_days",
        "CASE nvl(feed_days, 0) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'filled' ELSE 'ambiguous' END AS outcome",
        "if(feed_days = 1, day, NULL) AS day",
    )


def with_repaired_dates(games: DataFrame, filled_repairs: DataFrame) -> DataFrame:
    """Update `game_date` from the `filled` rows of `date_repairs`, leaving all other columns unchanged."""
    joined_games = games.join(
        filled_repairs.select("game_id", "day"), "game_id", "left"
    )
    return joined_games.withColumn("game_date", F.coalesce("day", "game_date")).select(
        games.columns
    )
