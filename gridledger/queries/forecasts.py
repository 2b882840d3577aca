"""Queries that train and apply models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.models import live_odds
from gridledger.models.outcomes import FIRST_HOLDOUT_SEASON
from gridledger.models.scoreline_odds import estimate_scoreline_probabilities
from gridledger.models.season_kinds import cluster_seasons
from gridledger.operators.enrich import franchise_games, with_season
from gridledger.operators.scorelines import scoreline_counts
from gridledger.plans import training
from gridledger.sources.scratch import materialize, new_scratch_path
from gridledger.sources.tables import Tables


def predict_home_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability for each recent game, training on seasons before 2020."""
    tables = Tables(spark, data_dir)
    return training.train_home_win(
        tables.star(), tables.aliases(), new_scratch_path(spark, "home-win-model")
    )


def predict_game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home and away scores for each recent game, training on seasons before 2020."""
    tables = Tables(spark, data_dir)
    return training.train_scores(
        tables.star(), tables.aliases(), new_scratch_path(spark, "scores-model")
    )


def forecast_scoreline_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of each scoreline up to 100-100, training on seasons before 2020."""
    tables = Tables(spark, data_dir)
    games = with_season(tables.read("games"), tables.read("seasons"))
    return estimate_scoreline_probabilities(
        games.filter(F.col("season_year") < FIRST_HOLDOUT_SEASON)
    )


def cluster_franchise_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group franchise seasons into five clusters by win record, points scored and points allowed."""
    tables = Tables(spark, data_dir)
    return cluster_seasons(franchise_games(tables.star(), tables.aliases()))


def live_new_scoreline_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of a previously unseen final scoreline for each poll of an in-progress game."""
    tables = Tables(spark, data_dir)
    in_progress_polls = materialize(
        live_odds.get_in_progress_polls(
            tables.read("score_polls"), tables.read("poll_clocks")
        )
    )
    historical_counts = materialize(scoreline_counts(tables.read("games")))
    remaining_points = materialize(
        live_odds.fit_remaining_points(in_progress_polls, historical_counts)
    )
    return live_odds.new_scoreline_chance(
        in_progress_polls, remaining_points, historical_counts
    ).drop("week", "stage", "final", "usable_from")
