"""Queries over the responses of the results feed."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.domain import EXTRACTED_SEASONS, RECORD_VALUE_COLUMNS, REPORTED_SEASONS
from gridledger.functions.parsing import parse_integer
from gridledger.functions.seasons import year_in
from gridledger.operators import extract, feed, feed_fields, reports
from gridledger.plans import reports as report_jobs
from gridledger.plans.extract import extract_landing
from gridledger.sources.bundles import read_extracted_games
from gridledger.sources.landing import (
    land_scoreboards,
    read_landed_metadata,
    read_landing,
)
from gridledger.sources.reports import read_reports
from gridledger.sources.scratch import materialize, new_scratch_path
from gridledger.sources.tables import Tables

LAST_REPORT_RUN = datetime(2026, 3, 16, tzinfo=timezone.utc)


def land_feed(
    spark: SparkSession, data_dir: str, since: datetime = LAST_REPORT_RUN
) -> DataFrame:
    """Land responses fetched before `since`, rerun with all responses, and return the landing metadata."""
    folder = new_scratch_path(spark, "landing")
    scoreboards = _read_scoreboards(spark, data_dir)
    land_scoreboards(scoreboards.filter(F.col("fetched_at") < since), folder)
    land_scoreboards(scoreboards, folder)
    return read_landed_metadata(spark, folder).select(
        "payload_id", "calendar_year", "fetched_at", "http_status"
    )


def extract_game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed as files, extract it to a bundle, and return the bundle's game records."""
    folder = new_scratch_path(spark, "extract")
    land_scoreboards(_read_scoreboards(spark, data_dir), f"{folder}/landing")
    extract_landing(spark, f"{folder}/landing", f"{folder}/bundle")
    games = read_extracted_games(spark, f"{folder}/bundle").select(
        "payload_id", "event_index", *RECORD_VALUE_COLUMNS
    )
    return games.withColumns(
        {name: parse_integer(F.col(name)) for name in ("season_year", "week_number")}
    )


def extract_teams_and_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct teams and seasons in the extracted games, with record counts."""
    return extract.get_teams_and_seasons(
        extract.get_game_records(_read_parsed_feed(spark, data_dir))
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which calendar years landed, failed or may be truncated, and which seasons are incomplete."""
    return feed.compute_coverage(_read_scoreboards(spark, data_dir))


def rejected_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetches that need a retry because they failed or returned an unparseable body."""
    return feed.rejected_documents(
        feed.parse_documents(_read_scoreboards(spark, data_dir))
    )


def profile_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's observed fields, value types and missing keys by year."""
    return feed_fields.profile_fields(_read_scoreboards(spark, data_dir))


def feed_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events dropped during extraction, with the reason for each."""
    return extract.get_dropped_events(_read_parsed_feed(spark, data_dir))


def latest_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each event across fetches, flagging revised scores."""
    return feed.get_latest_events(_read_scoreboards(spark, data_dir))


def playoff_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the playoff games that the extract and the season report label differently."""
    return extract.count_label_conflicts(_read_parsed_feed(spark, data_dir))


def playoff_results_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playoff result lines by season and round, placing the two bowls according to the era's schedule."""
    return reports.get_playoff_results(_read_parsed_feed(spark, data_dir))


def season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reports for recent seasons from landed files and return their numbered lines."""
    folder = new_scratch_path(spark, "report")
    land_scoreboards(
        feed.filter_responses_by_season(
            _read_scoreboards(spark, data_dir), REPORTED_SEASONS
        ),
        f"{folder}/landing",
    )
    report_jobs.write_season_reports(
        read_landing(spark, f"{folder}/landing"), f"{folder}/reports", REPORTED_SEASONS
    )
    return read_reports(spark, f"{folder}/reports")


def refresh_season_reports(
    spark: SparkSession, data_dir: str, since: datetime = LAST_REPORT_RUN
) -> DataFrame:
    """Write all reports as of `since`, refresh them with later fetches, and compare line counts."""
    folder = new_scratch_path(spark, "reports")
    scoreboards = _read_scoreboards(spark, data_dir)
    report_jobs.write_season_reports(
        scoreboards.filter(F.col("fetched_at") < since), folder, EXTRACTED_SEASONS
    )
    initial_counts = reports.count_section_lines(read_reports(spark, folder))
    initial_totals = materialize(
        initial_counts.selectExpr(
            "season_year", "regular_lines + playoff_lines AS lines_before"
        )
    )
    rewritten_years = report_jobs.refresh_season_reports(scoreboards, folder, since)
    return (
        reports.count_section_lines(read_reports(spark, folder))
        .join(initial_totals, "season_year", "left")
        .withColumn("rewritten", year_in("season_year", rewritten_years))
        .select(
            "season_year", "rewritten", "lines_before", "regular_lines", "playoff_lines"
        )
    )


def _read_scoreboards(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("scoreboards")


def _read_parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_feed(_read_scoreboards(spark, data_dir))
