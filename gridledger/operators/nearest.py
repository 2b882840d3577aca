"""Nearest-neighbour search over observed scorelines, by Manhattan distance.

Comparing every request with every observed scoreline would be quadratic. Instead, the home-score axis
is recursively bisected into bands. Two different home scores lie on opposite sides of the midline of
exactly one shared band, and the path through that midline has their true distance. A path through any
other midline is never shorter. This reduces the search to one dimension along each midline, where two
running minima solve it, and the best candidate across all bands is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import SCORELINE_COLUMNS
from gridledger.operators.joins import attach
from gridledger.operators.scorelines import deduplicate_lookups, scoreline_counts
from gridledger.sources.scratch import materialize_with_metrics

_BAND_POINT_KEY = ["level", "band", "y"]
_MIDLINE_WINDOW = "PARTITION BY level, band ORDER BY y"


def find_nearest_seen_scorelines(lookups: DataFrame, games: DataFrame) -> DataFrame:
    """Find the nearest observed scoreline for each requested scoreline that has never occurred.

    Ties go to the scoreline with more games, then the lower home score, then the lower away score.
    """
    seen, bounds = materialize_with_metrics(
        scoreline_counts(games),
        left="nvl(min(home_score), 0)",
        right="nvl(max(home_score), 0)",
        bottom="nvl(min(away_score), 0)",
        top="nvl(max(away_score), 0)",
    )
    unseen_requests = (
        deduplicate_lookups(lookups)
        .groupBy(*SCORELINE_COLUMNS)
        .agg(F.count("*").alias("lookups"))
        .join(seen, SCORELINE_COLUMNS, "left_anti")
    )
    queries = _project_onto_band_midlines(unseen_requests, bounds)
    candidates = attach(
        queries,
        _find_nearest_along_midlines(
            _project_onto_band_midlines(seen, bounds), queries
        ),
        _BAND_POINT_KEY,
    )
    distance = "abs(bigint(home_score) - seen.home_score) + abs(bigint(away_score) - seen.away_score)"
    return (
        candidates.selectExpr(
            *SCORELINE_COLUMNS,
            "lookups",
            "explode(array(from_below, from_above)) AS seen",
        )
        .groupBy(*SCORELINE_COLUMNS, "lookups")
        .agg(
            F.expr(
                f"min(struct({distance} AS distance, seen)) FILTER (WHERE seen IS NOT NULL) AS best"
            )
        )
        .selectExpr(
            *SCORELINE_COLUMNS,
            "lookups",
            "best.seen.home_score AS nearest_home",
            "best.seen.away_score AS nearest_away",
            "best.distance AS distance",
            "-best.seen.rarity AS nearest_games",
        )
    )


def _project_onto_band_midlines(
    scorelines: DataFrame, bounds: dict[str, int]
) -> DataFrame:
    """Return one row per scoreline and level, with its band, position `y` on the midline and distance to the midline.

    Scorelines are first clamped to the bounding box of the observed ones. This shifts the distance to every
    observed scoreline equally, and prevents outlier requests from adding levels or midline points.
    """
    max_level = (bounds["right"] - bounds["left"]).bit_length()
    return scorelines.selectExpr(
        "*",
        f"bigint(least(greatest(home_score, {bounds['left']}), {bounds['right']})) - ({bounds['left']}) AS x",
        f"bigint(least(greatest(away_score, {bounds['bottom']}), {bounds['top']})) AS y",
        f"explode(sequence(0, {max_level})) AS level",
    ).selectExpr(
        "*",
        "shiftright(x, level) AS band",
        "abs(x - shiftright(shiftleft(2 * shiftright(x, level) + 1, level), 1)) AS to_middle",
    )


def _find_nearest_along_midlines(seen: DataFrame, queries: DataFrame) -> DataFrame:
    """For each midline point, find the nearest observed scoreline at or below it and at or above it.

    A midline has one point per away score, regardless of how many scorelines and requests share it.
    """
    tie_breaker = "struct(-games AS rarity, home_score, away_score)"
    candidates = seen.selectExpr(
        *_BAND_POINT_KEY, f"struct(to_middle, {tie_breaker} AS seen) AS offer"
    )
    midline_points = (
        candidates.unionByName(
            queries.select(*_BAND_POINT_KEY), allowMissingColumns=True
        )
        .groupBy(*_BAND_POINT_KEY)
        .agg(F.min("offer").alias("offer"))
    )

    def build_running_min(cost: str, direction: str) -> str:
        min_expr = (
            f"min(if(offer IS NULL, NULL, struct({cost} AS cost, offer.seen AS seen)))"
        )
        return f"({min_expr} OVER ({_MIDLINE_WINDOW} {direction} ROWS UNBOUNDED PRECEDING)).seen"

    return midline_points.selectExpr(
        *_BAND_POINT_KEY,
        f"{build_running_min('offer.to_middle - y', 'ASC')} AS from_below",
        f"{build_running_min('offer.to_middle + y', 'DESC')} AS from_above",
    )
