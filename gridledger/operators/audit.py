"""Find duplicate games, anomalous games, and source records that are missing from the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import (
    FIXTURE_KEY,
    GAME_VALUE_COLUMNS,
    POST_SEASON,
    REGULAR_ROUND,
    REGULAR_SEASON,
    SCORELINE_COLUMNS,
    SEASON_KEY,
    STORED_FIXTURE_KEY,
    StarSchema,
)
from gridledger.functions.labels import all_matching_labels
from gridledger.functions.parsing import parse_integer
from gridledger.operators.bundles import parse_records
from gridledger.operators.joins import attach
from gridledger.operators.loading import with_stored_ids
from gridledger.sources.scratch import materialize

_RESULT_KEY = [*FIXTURE_KEY, *SCORELINE_COLUMNS]

_AUDIT_RULES = {
    "missing_score": "home_score IS NULL OR away_score IS NULL",
    "negative_score": "home_score < 0 OR away_score < 0",
    "scoreless": "home_score = 0 AND away_score = 0",
    "playoff_round_in_regular_season": f"season_type = '{REGULAR_SEASON}' AND round_name <> '{REGULAR_ROUND}'",
    "regular_round_in_post_season": f"season_type = '{POST_SEASON}' AND round_name = '{REGULAR_ROUND}'",
    "plays_itself": "home_franchise = away_franchise",
}


def audit_games(games: DataFrame) -> DataFrame:
    """Return one row per finding for `enrich.franchise_games` rows that pass validation but distort statistics."""
    findings = all_matching_labels(
        {finding: F.expr(condition) for finding, condition in _AUDIT_RULES.items()}
    )
    return games.select("game_id", F.explode(findings).alias("finding"), "season_year")


def find_duplicate_games(games: DataFrame) -> DataFrame:
    """Return the games that duplicate an earlier game in every column but the id, along with the id to keep."""
    duplicate_groups = (
        games.groupBy(*GAME_VALUE_COLUMNS)
        .agg(F.min("game_id").alias("kept_game_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = attach(games, duplicate_groups, GAME_VALUE_COLUMNS).filter(
        "game_id <> kept_game_id"
    )
    return duplicates.select("game_id", "kept_game_id", "copies")


def find_missing_records(records: DataFrame, star: StarSchema) -> DataFrame:
    """Return the deduplicated, well-formed bundle games that match no stored game on fixture and score."""
    results = (
        parse_records(records)
        .filter("NOT bad_score AND NOT bad_week")
        .dropna(subset=[*SEASON_KEY, "home_team", "away_team"])
        .groupBy(*_RESULT_KEY)
        .agg(F.min("record_id").alias("record_id"), F.count("*").alias("copies"))
    )
    missing = attach(
        results, _get_stored_results(results, star), _RESULT_KEY, "left_anti"
    )
    return missing.select("record_id", *_RESULT_KEY, "copies")


def reconcile(records: DataFrame, star: StarSchema) -> DataFrame:
    """Return extracted results that are missing from the store (`absent`) or differ in score (`score_differs`)."""
    results = (
        records.dropna(subset=["home_team", "away_team"])
        .withColumns(
            {score: parse_integer(F.col(score)) for score in SCORELINE_COLUMNS}
        )
        .groupBy(*_RESULT_KEY)
        .agg(F.count("*").alias("feed_records"))
    )
    stored = materialize(_get_stored_results(results, star))
    fixtures = stored.groupBy(*FIXTURE_KEY).agg(
        F.min("game_id").alias("stored_game_id")
    )
    return attach(
        attach(results, stored, _RESULT_KEY, "left_anti"), fixtures, FIXTURE_KEY, "left"
    ).selectExpr(
        *_RESULT_KEY,
        "if(stored_game_id IS NULL, 'absent', 'score_differs') AS finding",
        "stored_game_id",
        "feed_records",
    )


def _get_stored_results(results: DataFrame, star: StarSchema) -> DataFrame:
    """Return the distinct stored results for the fixtures in `results`, each with its lowest `game_id`.

    Resolving fixture names to ids, rather than game ids to names, means the games table is joined only once.
    """
    fixtures = materialize(
        with_stored_ids(
            results.select(*FIXTURE_KEY).distinct(), star.teams, star.seasons
        )
    )
    return (
        attach(star.games, fixtures, STORED_FIXTURE_KEY)
        .groupBy(*_RESULT_KEY)
        .agg(F.min("game_id").alias("game_id"))
    )
