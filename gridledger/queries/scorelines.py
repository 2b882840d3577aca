"""Queries about scorelines."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import estimates, history, nearest, scorelines
from gridledger.plans import maintenance, summaries
from gridledger.sources.store import Store
from gridledger.sources.tables import Tables


def find_games_by_score(
    spark: SparkSession, data_dir: str, home_score: int = 20, away_score: int = 17
) -> DataFrame:
    """Return all games with the given final score, including season and team names."""
    return scorelines.find_games(Tables(spark, data_dir).star(), home_score, away_score)


def answer_score_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how often each lookup's scoreline has occurred."""
    tables = Tables(spark, data_dir)
    return scorelines.answer_lookups(tables.read("score_lookups"), tables.read("games"))


def lookup_recent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent games for each requested scoreline."""
    tables = Tables(spark, data_dir)
    return scorelines.get_recent_matches(tables.read("score_lookups"), tables.star())


def nearest_seen_scorelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest observed scoreline for each requested scoreline that has never occurred."""
    tables = Tables(spark, data_dir)
    return nearest.find_nearest_seen_scorelines(
        tables.read("score_lookups"), tables.read("games")
    )


def approx_popular_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the scorelines that account for at least 0.2% of all lookups."""
    return estimates.find_frequent_lookups(
        Tables(spark, data_dir).read("score_lookups")
    )


def top_scorelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common scorelines of all time."""
    return scorelines.top_scorelines(Tables(spark, data_dir).read("games"))


def top_scorelines_by_decade_and_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common scorelines per decade and round."""
    return scorelines.top_scorelines_by_decade_and_round(
        *_read_games_and_seasons(spark, data_dir)
    )


def winner_loser_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grid of winning versus losing scores, including empty cells."""
    return scorelines.build_winner_loser_grid(*_read_games_and_seasons(spark, data_dir))


def scoreline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed scoreline's count, first and last game, and longest gap."""
    return history.scoreline_history(*_read_games_and_seasons(spark, data_dir))


def game_score_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each game's scoreline was a first occurrence and when it previously occurred."""
    return history.compute_game_novelty(*_read_games_and_seasons(spark, data_dir))


def new_scorelines_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scorelines that first occurred in each season."""
    return history.new_scorelines_per_season(*_read_games_and_seasons(spark, data_dir))


def scoring_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring, margins and home advantage by season and round, with subtotals."""
    return history.scoring_trends(*_read_games_and_seasons(spark, data_dir))


def approx_distinct_scorelines_and_matchups(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate distinct scoreline and matchup counts per season, per decade and overall."""
    return estimates.estimate_distinct_scorelines_and_matchups(
        *_read_games_and_seasons(spark, data_dir)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of point totals and margins per decade and round."""
    return estimates.estimate_score_quantiles(*_read_games_and_seasons(spark, data_dir))


def maintain_scoreline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the stored scoreline counts, merge the staged corrections, and return the count differences."""
    tables = Tables(spark, data_dir)
    store = Store.trial_copy(tables)
    summaries.initialize_scoreline_counts(spark, store.root)
    initial_counts = store.newest().read(summaries.SCORELINE_COUNTS)
    maintenance.merge_staged_games(tables.read("staged_games"), store.root)
    return scorelines.diff_counts(
        initial_counts, store.newest().read(summaries.SCORELINE_COUNTS)
    )


def _read_games_and_seasons(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.read("games"), tables.read("seasons")
