"""Approximate aggregations that trade a small, documented error for mergeable fixed-size state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.domain import SCORELINE_COLUMNS
from gridledger.functions.seasons import decade
from gridledger.operators.enrich import scored, with_season
from gridledger.operators.scorelines import deduplicate_lookups

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def estimate_distinct_scorelines_and_matchups(
    games: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Estimate the number of distinct scorelines and matchups per season, per decade and overall.

    HyperLogLog sketches are built once per season and merged for the coarser grains.
    """
    scoreline_hash_expr = "if(home_score IS NULL OR away_score IS NULL, NULL, xxhash64(home_score, away_score))"
    season_sketches = (
        with_season(games, seasons)
        .groupBy("season_year")
        .agg(
            F.count("*").alias("games"),
            F.expr(
                f"hll_sketch_agg({scoreline_hash_expr}, {_SKETCH_BITS}) AS scorelines"
            ),
            F.expr(
                f"hll_sketch_agg(xxhash64(home_team_id, away_team_id), {_SKETCH_BITS}) AS matchups"
            ),
        )
    )
    return (
        season_sketches.withColumn("decade", decade())
        .selectExpr(
            "*",
            "stack(3, 'season', season_year, 'decade', decade, 'all', 0) AS (grain, from_year)",
        )
        .groupBy("grain", "from_year")
        .agg(
            F.sum("games").alias("games"),
            F.expr("hll_sketch_estimate(hll_union_agg(scorelines)) AS scorelines"),
            F.expr("hll_sketch_estimate(hll_union_agg(matchups)) AS matchups"),
        )
    )


def estimate_score_quantiles(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of total points and of the margin, per decade and round."""

    def build_quantiles_expr(value_expr: str) -> str:
        return f"percentile_approx({value_expr}, array(0.5D, 0.9D, 0.99D), {_QUANTILE_ACCURACY})"

    return (
        with_season(scored(games), seasons)
        .groupBy(decade().alias("decade"), "round_name")
        .agg(
            F.count("*").alias("games"),
            F.expr(
                f"{build_quantiles_expr('bigint(home_score) + away_score')} AS points"
            ),
            F.expr(
                f"{build_quantiles_expr('abs(bigint(home_score) - away_score)')} AS margin"
            ),
        )
        .unpivot(
            ["decade", "round_name", "games"], ["points", "margin"], "measure", "q"
        )
        .selectExpr(
            "decade",
            "round_name",
            "measure",
            "games",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def find_frequent_lookups(
    lookups: DataFrame, threshold_denominator: int = 500
) -> DataFrame:
    """Return scorelines that account for at least 1 / `threshold_denominator` of all lookups.

    Deduplicating redelivered lookups already requires a shuffle. After that, partial aggregation is as
    cheap as a sketch would be, so the counts are exact.
    """
    unique_lookups = deduplicate_lookups(lookups)
    return (
        unique_lookups.groupBy(*SCORELINE_COLUMNS)
        .agg(F.count("*").alias("lookups"))
        .withColumn("total_lookups", unique_lookups.selectExpr("count(*)").scalar())
        .filter(f"lookups * {threshold_denominator} >= total_lookups")
    )
