"""Queries about franchises (teams resolved to their current names)."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.domain import StarSchema
from gridledger.operators import brackets, competition, franchises
from gridledger.operators.enrich import franchise_games
from gridledger.sources.tables import Tables


def franchise_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each franchise with its display name and all stored names, for the team menu."""
    star, aliases = _read_star_and_aliases(spark, data_dir)
    return franchises.build_directory(star.teams, aliases)


def find_games_by_franchise(
    spark: SparkSession, data_dir: str, franchise: str | None = None
) -> DataFrame:
    """Return a franchise's games, defaulting to the first listed franchise and the one with the most stored names."""
    star, aliases = _read_star_and_aliases(spark, data_dir)
    selected_franchises = (
        franchises.get_featured_franchises(star.teams, aliases)
        if franchise is None
        else [franchise]
    )
    return franchises.games_of(star, aliases, *selected_franchises)


def franchise_summary(
    spark: SparkSession, data_dir: str, franchise: str | None = None
) -> DataFrame:
    """Summarize each franchise's games, wins, best regular season, and Super Bowls with their years."""
    return franchises.summary(*_read_star_and_aliases(spark, data_dir), franchise)


def franchise_season_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every franchise's win rate and regular-season wins per season, for its two charts."""
    return franchises.season_series(*_read_star_and_aliases(spark, data_dir))


def franchise_playoff_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each franchise's playoff games and wins by round, and its longest playoff drought."""
    return franchises.playoff_record(*_read_star_and_aliases(spark, data_dir))


def franchise_scoreline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each franchise's most common result, variety of results and first-ever scorelines."""
    return franchises.build_scoreline_profile(*_read_star_and_aliases(spark, data_dir))


def franchise_name_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the performance of renamed franchises under each of their names."""
    return franchises.summarize_name_eras(*_read_star_and_aliases(spark, data_dir))


def franchise_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every game from each franchise's perspective, with a win flag and the season's win rate."""
    return franchises.build_game_log(_read_franchise_games(spark, data_dir))


def franchise_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each franchise's longest winning streak, longest losing streak and current streak."""
    star, aliases = _read_star_and_aliases(spark, data_dir)
    return competition.compute_streaks(
        franchise_games(star, aliases), star.games.count()
    )


def franchise_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each franchise's all-time and rolling five-game record before each game."""
    return competition.compute_recent_form(_read_franchise_games(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings for each regular season, with record, points and strength of schedule."""
    return competition.season_standings(_read_franchise_games(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time record for each pair of franchises that have played each other."""
    return competition.compute_head_to_head(_read_franchise_games(spark, data_dir))


def super_bowl_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each Super Bowl's winner and loser, the winner's title count and both regular-season records."""
    return competition.super_bowl_history(_read_franchise_games(spark, data_dir))


def playoff_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each playoff game to its winner's next game and to its bracket's final and champion."""
    return brackets.build_playoff_brackets(*_read_star_and_aliases(spark, data_dir))


def _read_star_and_aliases(
    spark: SparkSession, data_dir: str
) -> tuple[StarSchema, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.star(), tables.aliases()


def _read_franchise_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return franchise_games(*_read_star_and_aliases(spark, data_dir))
