"""Predict the winner and scores of a game from both sides' form features."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import SCORELINE_COLUMNS, StarSchema
from gridledger.models.form import (
    FORM_FEATURES,
    TYPICAL_POINTS,
    build_form_features,
    compress_score,
    decompress_score,
)
from gridledger.operators.enrich import SIDES, scored
from gridledger.sources.scratch import materialize

FIRST_HOLDOUT_SEASON = 2020

_GAME_COLUMNS = ["game_id", "season_year", *SCORELINE_COLUMNS]
# The winner depends only on the differences between the sides, and fitting on those takes fewer iterations.
WIN_FEATURES = {
    "winning_edge": "home_winning - away_winning",
    "points_edge": "home_offence + home_defence - away_offence - away_defence",
    "experience_edge": "home_experience - away_experience",
}
SCORE_FEATURES = {feature: feature for feature in FORM_FEATURES}
_REGULARIZATION = 0.001
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class Examples:
    """A train/holdout split of game features: scored games from earlier seasons, and all games from later ones."""

    training: DataFrame
    held_out: DataFrame

    @classmethod
    def split(
        cls,
        star: StarSchema,
        aliases: DataFrame,
        features: Mapping[str, str],
        holdout_start: int = FIRST_HOLDOUT_SEASON,
    ) -> "Examples":
        """Materialize only the given `features` (SQL expressions over the form features) and split by season."""
        feature_exprs = (f"{expr} AS {name}" for name, expr in features.items())
        features_df = materialize(
            build_form_features(star, aliases).selectExpr(
                *_GAME_COLUMNS, *feature_exprs
            )
        )
        is_holdout = F.col("season_year") >= holdout_start
        return cls(
            scored(features_df.filter(~is_holdout)), features_df.filter(is_holdout)
        )


def fit_home_win(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts a home win. Ties belong to the negative class."""
    classifier = LogisticRegression(
        labelCol="home_won", regParam=_REGULARIZATION, tol=1e-4
    )
    games = _with_prior_games(training, WIN_FEATURES)
    labelled = games.selectExpr("*", "double(home_score > away_score) AS home_won")
    return Pipeline(stages=[_build_assembler(WIN_FEATURES), classifier]).fit(labelled)


def predict_home_win(model: PipelineModel, games: DataFrame) -> DataFrame:
    """Predict each game's `home_win_chance`, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return model.transform(games).select(
        *_GAME_COLUMNS, clipped.alias("home_win_chance")
    )


def evaluate_home_win(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the log loss of the model and of a baseline that predicts the training home win rate."""
    home_win_rate = training.selectExpr("avg(int(home_score > away_score))").scalar()
    log_loss_template = "avg(-ln(if(home_score > away_score, {0}, 1 - {0})))"
    return (
        scored(predictions)
        .withColumn("share", home_win_rate)
        .selectExpr(
            "count(*) AS games",
            f"{log_loss_template.format('home_win_chance')} AS log_loss",
            f"{log_loss_template.format('share')} AS baseline_log_loss",
        )
    )


def fit_scores(training: DataFrame) -> PipelineModel:
    """Fit one linear regression per side, using the compressed score as the label."""
    regressions = [
        LinearRegression(
            labelCol=f"{side}_points",
            predictionCol=f"{side}_estimate",
            regParam=_REGULARIZATION,
        )
        for side in SIDES
    ]
    labels = (f"{compress_score(f'{side}_score')} AS {side}_points" for side in SIDES)
    labelled = _with_prior_games(training, SCORE_FEATURES).selectExpr("*", *labels)
    return Pipeline(stages=[_build_assembler(SCORE_FEATURES), *regressions]).fit(
        labelled
    )


def predict_scores(model: PipelineModel, games: DataFrame) -> DataFrame:
    """Predict each game's `expected_home` and `expected_away`, clipped to a minimum of 0."""
    score_exprs = (
        f"greatest({decompress_score(f'{side}_estimate')}, 0D) AS expected_{side}"
        for side in SIDES
    )
    return model.transform(games).selectExpr(*_GAME_COLUMNS, *score_exprs)


def evaluate_scores(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a baseline that predicts the training means."""
    means = training.selectExpr(
        "struct(avg(home_score) AS home, avg(away_score) AS away)"
    ).scalar()
    mae_template = "avg(abs(home_score - {}) + abs(away_score - {})) / 2"
    return (
        scored(predictions)
        .withColumn("means", means)
        .selectExpr(
            "count(*) AS games",
            f"{mae_template.format('expected_home', 'expected_away')} AS mean_absolute_error",
            f"{mae_template.format('means.home', 'means.away')} AS baseline_mean_absolute_error",
        )
    )


def _build_assembler(features: Iterable[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def _with_prior_games(training: DataFrame, features: Iterable[str]) -> DataFrame:
    """Add a synthetic one-point win and loss between average sides as a prior, so any training set can be fitted."""
    prior = training.sparkSession.range(2, numPartitions=1).selectExpr(
        f"int({TYPICAL_POINTS} + id) AS home_score",
        f"int({TYPICAL_POINTS} + 1 - id) AS away_score",
        *(f"0D AS {feature}" for feature in features),
    )
    return training.select(*prior.columns).union(prior)
