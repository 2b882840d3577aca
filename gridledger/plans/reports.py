"""Write season reports and refresh them incrementally as new feed data arrives."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import EXTRACTED_SEASONS, REPORTED_SEASONS
from gridledger.operators.feed import (
    get_calendar_years,
    get_landed_seasons,
    parse_documents,
    parse_feed,
)
from gridledger.operators.reports import build_report_lines
from gridledger.sources.reports import write_reports
from gridledger.sources.scratch import scratch_scope


@scratch_scope()
def write_season_reports(
    scoreboards: DataFrame,
    report_folder: str,
    years: Collection[int] = REPORTED_SEASONS,
    *,
    era_aware: bool = False,
) -> None:
    """Overwrite the report for each of `years`, skipping seasons whose own calendar year has not been ingested.

    Without `era_aware`, week 4 is labeled as the Super Bowl and week 5 as the Pro Bowl in every season.
    """
    write_reports(
        build_report_lines(parse_feed(scoreboards, years), years, era_aware=era_aware),
        report_folder,
    )


def refresh_season_reports(
    scoreboards: DataFrame,
    report_folder: str,
    since: datetime,
    years: Collection[int] = EXTRACTED_SEASONS,
    *,
    era_aware: bool = False,
) -> list[int]:
    """Rewrite the reports that responses fetched at or after `since` may affect, and return their season years."""
    new_documents = parse_documents(scoreboards.filter(F.col("fetched_at") >= since))
    updated_years = {
        row.season_year
        for row in get_landed_seasons(
            new_documents, get_calendar_years(years)
        ).collect()
    }
    affected_years = [
        year for year in years if updated_years & get_calendar_years([year])
    ]
    if affected_years:
        write_season_reports(
            scoreboards, report_folder, affected_years, era_aware=era_aware
        )
    return affected_years
