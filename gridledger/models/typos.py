"""Estimate the probability that each stored result contains a typo.

Bayes' rule weighs two hypotheses for each score. A correct score should be close to what the two
franchises scored and conceded in their other games that season, and be a plausible football score.
A mistyped score should give such a value once its last digit is dropped or its digits are swapped.
Scores are square-root transformed, which makes them approximately normally distributed.
"""

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import SCORELINE_COLUMNS, StarSchema
from gridledger.models.pooling import sum_by_franchise_season, with_home_away_columns
from gridledger.operators.enrich import (
    SIDES,
    scored,
    map_teams_to_franchises,
    with_season,
)
from gridledger.operators.scorelines import scoreline_counts
from gridledger.operators.sequences import number_rows
from gridledger.sources.scratch import materialize

# The prior typo rate, and the probability that a typo produces one specific value:
# half of typos append one of ten digits, a quarter swap the digits, and the rest give any number below 1000.
_TYPO_RATE = 0.001
_EXTRA_DIGIT_PROBABILITY = 0.5 / 10
_SWAPPED_DIGITS_PROBABILITY = 0.25
_RANDOM_SCORE_PROBABILITY = 0.25 / 1000
# Swapped digits often give a plausible score, so corrections are suggested well below a probability of 0.5.
_REVIEW_THRESHOLD = 20 * _TYPO_RATE

# Pseudo-count that shrinks the averages of a franchise with few games towards those of the league.
_PRIOR_GAMES = 8
# Added before taking the square root, so that a shutout is not an outlier.
_SQRT_OFFSET = 4
_MIN_SPREAD = 1.0
_OUTLIER_SPREADS = 4


@dataclass(frozen=True)
class _LeagueStats:
    """The centre and spread of all sqrt-transformed scores, estimated from quantiles for robustness to typos."""

    centre: float
    spread: float

    def excess(self, score_col: str) -> str:
        """Return SQL for a transformed score's deviation from the centre, soft-clipped to limit outliers."""
        clip_limit = f"{_OUTLIER_SPREADS * self.spread}D"
        return f"{clip_limit} * tanh(({_sqrt_transform(score_col)} - {self.centre}D) / {clip_limit})"


def rank_typos(star: StarSchema, aliases: DataFrame) -> DataFrame:
    """Rank all scored games by descending `typo_chance`.

    `suspect_side` is the side more likely to be mistyped. If its probability exceeds the review threshold
    and an extra or swapped digit explains it, `suggested_score` holds the correction. `only_game` flags
    a scoreline that no other game has, where a typo would look like a first-ever result.
    """
    games = with_season(scored(star.games), star.seasons)
    teams = map_teams_to_franchises(star.teams, aliases)
    scorelines, league = _compute_scoreline_stats(games)
    metrics = {
        "played": "1",
        "scored": league.excess("points_for"),
        "conceded": league.excess("points_against"),
    }
    games = with_home_away_columns(
        games,
        teams,
        sum_by_franchise_season(games, teams, metrics),
        ["team_name", *metrics],
    )
    estimates = games.join(scorelines, SCORELINE_COLUMNS)
    for side, opponent_side in permutations(SIDES):
        estimates = _with_typo_estimate(estimates, side, opponent_side, league)
    max_verdict = "greatest(home_verdict, away_verdict)"
    candidates = estimates.selectExpr(
        "game_id",
        "season_year",
        "home_team_name AS home_team",
        "away_team_name AS away_team",
        *SCORELINE_COLUMNS,
        "1 - (1 - home_verdict.chance) * (1 - away_verdict.chance) AS typo_chance",
        f"{max_verdict}.side AS suspect_side",
        f"if({max_verdict}.chance > {_REVIEW_THRESHOLD}D, {max_verdict}.mended, NULL) AS suggested_score",
        "games = 1 AS only_game",
    )
    ranked = number_rows(
        candidates.selectExpr("*", "-typo_chance AS trust"),
        ["trust", "game_id"],
        "suspicion_rank",
    )
    return ranked.select("suspicion_rank", *candidates.columns)


def _sqrt_transform(score_col: str) -> str:
    return f"sqrt(greatest({score_col}, 0) + {_SQRT_OFFSET}D)"


def _compute_scoreline_stats(games: DataFrame) -> tuple[DataFrame, _LeagueStats]:
    """Return each scoreline's `games` count and `<side>_texture` columns, along with the league statistics.

    `<side>_texture` is a score's frequency relative to the scores within 3 points (a field goal) of it.
    It is 0 for scores that are impossible under the rules.
    """
    counts = materialize(scoreline_counts(games))
    scores = counts.selectExpr(
        "explode(array(home_score, away_score)) AS score", "games"
    )
    # In a normal distribution, these quantiles are one standard deviation apart.
    (quantiles,) = scores.selectExpr(
        f"percentile({_sqrt_transform('score')}, array(0.16, 0.5, 0.84), games)"
    ).first()
    lower, median, upper = quantiles or (0, 0, 0)
    window_count = "sum(uses) OVER (ORDER BY bigint(score) RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING)"
    relative_frequencies = (
        scores.groupBy("score")
        .agg(F.sum("games").alias("uses"))
        .selectExpr(
            "score",
            f"if(score < 0 OR score = 1, 0, uses / (({window_count} - 1) / 7 + 1))",
        )
    )
    scoreline_stats = counts.join(
        relative_frequencies.toDF("home_score", "home_texture"), "home_score"
    ).join(relative_frequencies.toDF("away_score", "away_texture"), "away_score")
    return materialize(scoreline_stats), _LeagueStats(
        median, max((upper - lower) / 2, _MIN_SPREAD)
    )


def _with_typo_estimate(
    games: DataFrame, side: str, opponent_side: str, league: _LeagueStats
) -> DataFrame:
    """Add a `<side>_verdict` struct with the typo probability (`chance`), `side` and corrected score (`mended`)."""
    score_col = f"{side}_score"

    def mean_excess_sql(team_side: str, metric: str) -> str:
        """Return SQL for the shrunk leave-one-out mean, so a mistyped score cannot bias its own expected value."""
        return f"({team_side}_{metric} - {league.excess(score_col)}) / ({team_side}_played - 1 + {_PRIOR_GAMES})"

    def likelihood_sql(points: str) -> str:
        sqrt_score = f"sqrt({points} + {_SQRT_OFFSET}D)"
        pdf = f"exp(-pow(({sqrt_score} - expected) / {league.spread}D, 2) / 2) / (sqrt(2 * pi()) * {league.spread}D)"
        return f"nvl({pdf} / (2 * {sqrt_score}), 0)"

    tens = f"int({score_col} DIV 10)"
    units = f"{score_col} % 10"
    likelihoods = games.selectExpr(
        "*",
        f"{league.centre}D + {mean_excess_sql(side, 'scored')} + {mean_excess_sql(opponent_side, 'conceded')} AS expected",
        f"if({score_col} >= 10, {tens}, NULL) AS shortened",
        f"if({score_col} BETWEEN 10 AND 99 AND {tens} <> {units}, {units} * 10 + {tens}, NULL) AS swapped",
    ).selectExpr(
        "*",
        f"{side}_texture * {likelihood_sql(f'greatest({score_col}, 0)')} AS if_right",
        f"{_EXTRA_DIGIT_PROBABILITY}D * {likelihood_sql('shortened')} AS if_extra_digit",
        f"{_SWAPPED_DIGITS_PROBABILITY}D * {likelihood_sql('swapped')} AS if_swapped",
    )
    typo_weight = (
        f"{_TYPO_RATE}D * (if_extra_digit + if_swapped + {_RANDOM_SCORE_PROBABILITY}D)"
    )
    posterior = f"{typo_weight} / ({typo_weight} + {1 - _TYPO_RATE}D * if_right)"
    corrected_score = f"""CASE WHEN greatest(if_extra_digit, if_swapped) < {_RANDOM_SCORE_PROBABILITY}D THEN NULL
                      WHEN if_extra_digit > if_swapped THEN shortened ELSE swapped END"""
    verdict = (
        f"struct({posterior} AS chance, '{side}' AS side, {corrected_score} AS mended)"
    )
    return likelihoods.selectExpr(*games.columns, f"{verdict} AS {side}_verdict")
