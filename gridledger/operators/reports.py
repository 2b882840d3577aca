"""Season reports: result lines in feed order, filed by regular-season week and by playoff round."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import (
    EXTRACTED_SEASONS,
    PLAYOFF_SECTION,
    POST_SEASON,
    POST_SEASON_ROUNDS,
    REGULAR_SECTION,
)
from gridledger.functions.lines import format_result
from gridledger.functions.parsing import format_week
from gridledger.functions.rounds import post_season_round, post_season_round_no
from gridledger.functions.seasons import matchday
from gridledger.operators.extract import get_season_events
from gridledger.operators.feed import FEED_ORDER, get_landed_seasons


def build_report_lines(
    feed: DataFrame, years: Collection[int], *, era_aware: bool
) -> DataFrame:
    """Return the `section`, `bucket` and `line` of every reported event, with `matchday` as the bucket sort key.

    Playoff buckets are derived from the week alone, and their `week_number` is the round number. Each of the
    five rounds also gets a placeholder row with a null line, so that it appears even if it has no events.
    """
    is_playoff = F.col("season_type") == POST_SEASON
    week = F.when(is_playoff, post_season_round_no(era_aware=era_aware)).otherwise(
        F.col("week_number")
    )
    lines = (
        get_season_events(feed, years)
        .select(
            "season_year",
            "season_type",
            week.alias("week_number"),
            *FEED_ORDER,
            format_result().alias("line"),
        )
        .filter(~is_playoff | F.col("week_number").isNotNull())
    )
    round_placeholders = get_landed_seasons(feed, years).selectExpr(
        "season_year",
        f"'{POST_SEASON}' AS season_type",
        f"explode(sequence(1, {len(POST_SEASON_ROUNDS)})) AS week_number",
    )
    return lines.unionByName(round_placeholders, allowMissingColumns=True).withColumns(
        {
            "section": F.when(is_playoff, PLAYOFF_SECTION).otherwise(REGULAR_SECTION),
            "bucket": F.when(
                is_playoff, post_season_round(F.col("week_number"))
            ).otherwise(format_week(F.col("week_number"))),
            "matchday": matchday(),
        }
    )


def count_section_lines(lines: DataFrame) -> DataFrame:
    """Count the lines in each section of each season's report."""
    return lines.groupBy("season_year").agg(
        F.expr(
            f"count(line) FILTER (WHERE section = '{REGULAR_SECTION}') AS regular_lines"
        ),
        F.expr(
            f"count(line) FILTER (WHERE section = '{PLAYOFF_SECTION}') AS playoff_lines"
        ),
    )


def get_playoff_results(
    feed: DataFrame, years: Collection[int] = EXTRACTED_SEASONS
) -> DataFrame:
    """Return the result lines of each season's five playoff rounds, mapping weeks to bowl games by era.

    Each round is collected into one row. If rounds are too large for that, write season reports with `era_aware`.
    """
    playoffs = build_report_lines(feed, years, era_aware=True).filter(
        F.col("season_type") == POST_SEASON
    )
    rounds = playoffs.withColumnsRenamed(
        {"week_number": "round_no", "bucket": "round_name"}
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.when(F.isnotnull("line"), F.struct(*FEED_ORDER, "line")))
    )
    return rounds.groupBy("season_year", "round_no", "round_name").agg(
        sorted_lines["line"].alias("results")
    )
