"""Estimate the probability of every scoreline, including unseen ones.

Counts are smoothed towards a prior in which both sides score independently, adjusted for the low
frequency of ties. Only the count scans the games table; all window functions run over the fixed-size grid.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.domain import SCORELINE_COLUMNS
from gridledger.operators.scorelines import scoreline_counts
from gridledger.sources.scratch import materialize_with_metrics

# Candidate prior weights, as pseudo-counts of games.
_PRIOR_WEIGHTS = [4**power for power in range(1, 21)]
# Window radius and pseudo-count for shrinking a score's count towards the mean count of nearby scores.
_SMOOTHING_WINDOW = 7
_SMOOTHING_GAMES = 0.5


def estimate_scoreline_probabilities(
    games: DataFrame, max_score: int = 100
) -> DataFrame:
    """Return `past_games` and `chance` for every scoreline up to `max_score`. Probabilities are positive and sum to 1.

    The prior weight is chosen to maximize the leave-one-out log-likelihood.
    """
    grid = games.sparkSession.range(max_score + 1).selectExpr(
        "int(id) AS home_score", f"explode(sequence(0, {max_score})) AS away_score"
    )
    cells = grid.join(scoreline_counts(games), SCORELINE_COLUMNS, "left").selectExpr(
        *SCORELINE_COLUMNS,
        "nvl(games, 0) AS past_games",
        "sum(nvl(games, 0)) OVER () AS total",
    )
    log_likelihoods = ", ".join(
        _leave_one_out_log_likelihood(weight) for weight in _PRIOR_WEIGHTS
    )
    cells, metrics = materialize_with_metrics(
        _with_prior(cells), fits=f"array({log_likelihoods})"
    )
    _, weight = max(zip(metrics["fits"], _PRIOR_WEIGHTS))
    probability = f"(past_games + {weight} * prior) / (total + {weight})"
    return cells.selectExpr(
        *SCORELINE_COLUMNS, "past_games", f"{probability} AS chance"
    )


def _with_prior(cells: DataFrame) -> DataFrame:
    """Add a `prior` that distributes the smoothed tie and non-tie rates by the product of both score frequencies."""
    tie_window = Window.partitionBy(F.expr("home_score = away_score"))
    outcome_rate = (F.sum("past_games").over(tie_window) + 1) / (F.col("total") + 2)
    products = cells.withColumn(
        "product", _smoothed_frequency("home_score") * _smoothed_frequency("away_score")
    )
    return products.withColumn(
        "prior", outcome_rate * F.col("product") / F.sum("product").over(tie_window)
    )


def _smoothed_frequency(score_col: str) -> Column:
    """Return the marginal frequency of one side's score, smoothed with nearby scores where data is sparse."""
    score_window = Window.orderBy(score_col)
    score_count = F.sum("past_games").over(score_window.rangeBetween(0, 0))
    window_count = F.sum("past_games").over(
        score_window.rangeBetween(-_SMOOTHING_WINDOW, _SMOOTHING_WINDOW)
    )
    expected_count = window_count / (2 * _SMOOTHING_WINDOW + 1) + 1 / (
        1 + F.col(score_col)
    )
    return (
        expected_count
        * (score_count + _SMOOTHING_GAMES)
        / (expected_count + _SMOOTHING_GAMES)
    )


def _leave_one_out_log_likelihood(weight: int) -> str:
    loo_probability = f"(past_games - 1 + {weight} * prior) / (total - 1 + {weight})"
    return f"sum(if(past_games = 0, 0, past_games * ln({loo_probability})))"
