"""Cluster franchise seasons by win rate and mean points scored and conceded."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.sides import get_contested_sides
from gridledger.session import run_concurrently
from gridledger.sources.scratch import materialize_with_metrics

_METRICS = {
    "win_rate": "win",
    "mean_for": "points_for",
    "mean_against": "points_against",
}
# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def cluster_seasons(
    games: DataFrame, num_clusters: int = 5, min_games: int = 8
) -> DataFrame:
    """Assign a `cluster_no` to each franchise season with at least `min_games`, by k-means on standardized features."""
    seasons, stddevs = materialize_with_metrics(
        get_contested_sides(games)
        .groupBy("franchise", "season_year")
        .agg(
            F.count("*").alias("games"),
            *(F.avg(column).alias(name) for name, column in _METRICS.items()),
        )
        .filter(F.col("games") >= min_games)
        .drop("games"),
        **{name: f"stddev_pop({name})" for name in _METRICS},
    )
    scaled = {
        f"scaled_{name}": F.col(name) / stddevs[name]
        for name in _METRICS
        if stddevs[name]
    }
    if not scaled:
        return seasons.withColumn("cluster_no", F.lit(0))
    features = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        seasons.withColumns(scaled)
    )
    tasks = [
        partial(
            KMeans(k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster_no").fit,
            features,
        )
        for seed in _SEEDS
    ]
    best_model = min(
        run_concurrently(games.sparkSession, tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features).select(*seasons.columns, "cluster_no")
