"""Fit a model, save it to `<output_folder>/model`, and write its holdout evaluation to `<output_folder>/report`.

Both jobs return the predictions for the holdout seasons.
The folder must not already contain a model, so that a model in use is never overwritten.
"""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from gridledger.domain import StarSchema
from gridledger.models import outcomes
from gridledger.session import run_concurrently


def train_home_win(
    star: StarSchema,
    aliases: DataFrame,
    output_folder: str,
    first_holdout_season: int = outcomes.FIRST_HOLDOUT_SEASON,
) -> DataFrame:
    """Train a model that predicts the probability of a home win."""
    examples = outcomes.Examples.split(
        star, aliases, outcomes.WIN_FEATURES, first_holdout_season
    )
    model = outcomes.fit_home_win(examples.training)
    predictions = outcomes.predict_home_win(model, examples.held_out)
    _save_model_and_report(
        model, outcomes.evaluate_home_win(predictions, examples.training), output_folder
    )
    return predictions.select("game_id", "season_year", "home_win_chance")


def train_scores(
    star: StarSchema,
    aliases: DataFrame,
    output_folder: str,
    first_holdout_season: int = outcomes.FIRST_HOLDOUT_SEASON,
) -> DataFrame:
    """Train a model that predicts the home and away scores."""
    examples = outcomes.Examples.split(
        star, aliases, outcomes.SCORE_FEATURES, first_holdout_season
    )
    model = outcomes.fit_scores(examples.training)
    predictions = outcomes.predict_scores(model, examples.held_out)
    _save_model_and_report(
        model, outcomes.evaluate_scores(predictions, examples.training), output_folder
    )
    return predictions.select(
        "game_id", "season_year", "expected_home", "expected_away"
    )


def _save_model_and_report(
    model: PipelineModel, report: DataFrame, output_folder: str
) -> None:
    write_tasks = [
        partial(model.save, f"{output_folder}/model"),
        partial(report.write.json, f"{output_folder}/report"),
    ]
    run_concurrently(report.sparkSession, write_tasks)
