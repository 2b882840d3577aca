"""PageRank on the win graph: each loss propagates a share of the loser's score to the winner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.graphs.codes import FranchiseCodes
from gridledger.operators.competition import decided
from gridledger.operators.joins import attach
from gridledger.sources.scratch import (
    IterationState,
    leaving_only_the_result,
    materialize,
)

DAMPING = 0.85

_CHECKPOINT_INTERVAL = 8


@leaving_only_the_result
def win_graph_rank(
    games: DataFrame, teams: DataFrame, aliases: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return each franchise's wins, losses and PageRank `score` (mean 1), accurate to the relative `tolerance`.

    Uniformly redistributing the scores of dangling nodes (unbeaten franchises) only rescales the solution, so the
    iteration skips it and normalises once at the end. If no score changes by more than (1 - damping) * e in an
    iteration, each has a relative error of at most e, or at most 2e / (1 - e) after normalisation.
    """
    codes = FranchiseCodes.of(teams, aliases)
    loss_counts = materialize(
        decided(codes.encode(games))
        .groupBy(F.col("loser").alias("franchise"), "winner")
        .count()
    )
    win_loss_totals = materialize(
        loss_counts.selectExpr(
            "stack(2, winner, count, 0L, franchise, 0L, count) AS (franchise, wins, losses)"
        )
        .groupBy("franchise")
        .agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    )
    # Zero-weight self-loops keep winless franchises in the iteration.
    edges = materialize(
        loss_counts.join(win_loss_totals.hint("shuffle_hash"), "franchise")
        .selectExpr("franchise", "winner", "count / losses AS share")
        .union(
            win_loss_totals.selectExpr(
                "franchise", "franchise AS winner", "0D AS share"
            )
        )
    )

    convergence_threshold = (1 - DAMPING) * tolerance / (2 + tolerance)
    state = IterationState(win_loss_totals.selectExpr("franchise", "1D AS score"))
    while True:
        scores = state.rows
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = _propagate_scores(scores, edges)
        metrics = state.advance(
            scores, move="nvl(max(abs(score - previous)), 0)", mean="nvl(avg(score), 1)"
        )
        if metrics["move"] <= convergence_threshold:
            break
    ranked = codes.with_names(
        win_loss_totals.join(state.rows.hint("shuffle_hash"), "franchise").hint("merge")
    )
    return ranked.select(
        F.col("name").alias("franchise"),
        "wins",
        "losses",
        (F.col("score") / metrics["mean"]).alias("score"),
    )


def _propagate_scores(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one PageRank iteration.

    Always uses a shuffle join, because a broadcast would send all scores through the driver on every iteration.
    """
    return (
        attach(edges, scores.hint("shuffle_hash"), ["franchise"])
        .groupBy(F.col("winner").alias("franchise"))
        .agg(
            F.expr(f"1 - {DAMPING}D + {DAMPING}D * sum(share * score) AS score"),
            F.expr("max(if(share = 0, score, NULL)) AS previous"),
        )
    )
