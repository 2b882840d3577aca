"""Season ratings from point margins, adjusted for opponent strength.

The strengths x solve (games + prior) * x(f) - sum of x(opponent) = sum of margins, a sparse
symmetric system for each season. It is solved with the preconditioned conjugate gradient variant of
Chronopoulos and Gear (1989), which needs one pass over the pairings per iteration. Simple iterative
averaging would converge very slowly when two franchises have played each other many times.

Seasons are independent. A season whose pairings fit in one task is shuffled once and solved in memory.
Larger seasons run the same iterations together as distributed joins, which bounds the pairings held per task.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gridledger.domain import StarSchema
from gridledger.functions.seasons import year_in
from gridledger.graphs.codes import FranchiseCodes
from gridledger.operators.enrich import with_season
from gridledger.operators.joins import attach
from gridledger.operators.sides import symmetrize_pairings, aggregate_season_pairings
from gridledger.session import add_library_to_worker_path
from gridledger.sources.scratch import (
    IterationState,
    leaving_only_the_result,
    materialize,
)

AVERAGE_RATING = 100
# Regularisation: each franchise is treated as having this many extra tied games against an average opponent.
PRIOR_GAMES = 4
# Seasons with more pairings than this (32 bytes each) use the distributed solver.
PAIRINGS_PER_TASK = 4_000_000

_FRANCHISE_SEASON_KEY = ["season_year", "franchise"]
_PASSTHROUGH_COLUMNS = [*_FRANCHISE_SEASON_KEY, "games", "mean_margin"]
_SOLUTION_SCHEMA = (
    "season_year int, franchise long, games long, mean_margin double, strength double"
)
_SCALED_RESIDUAL_SQL = f"residual / (games + {PRIOR_GAMES})"
# Absolute tolerance, needed because a relative tolerance allows no error for a rating of exactly zero.
_NEGLIGIBLE_ERROR = 1e-9


@leaving_only_the_result
def adjusted_ratings(
    star: StarSchema,
    aliases: DataFrame,
    tolerance: float = 0.001,
    pairings_per_task: int = PAIRINGS_PER_TASK,
) -> DataFrame:
    """Return games, mean margin and `rating` per franchise and season, accurate to the relative `tolerance`."""
    codes = FranchiseCodes.of(star.teams, aliases)
    pairings = materialize(
        aggregate_season_pairings(
            codes.encode(with_season(star.games, star.seasons)), lead="margin"
        )
    )
    pairing_counts = pairings.groupBy("season_year").count()
    large_seasons = [
        row.season_year
        for row in pairing_counts.filter(F.col("count") > pairings_per_task).collect()
    ]
    is_large = year_in("season_year", large_seasons).eqNullSafe(True)
    strengths = _solve_in_tasks(pairings.filter(~is_large), tolerance)
    if large_seasons:
        symmetric_pairings = symmetrize_pairings(
            pairings.filter(is_large)
        ).withColumnRenamed("lead", "margin")
        strengths = strengths.union(
            _solve_by_joins(materialize(symmetric_pairings), tolerance).select(
                *strengths.columns
            )
        )
    return codes.with_names(strengths.hint("merge")).selectExpr(
        "season_year",
        "name AS franchise",
        "games",
        "mean_margin",
        f"{AVERAGE_RATING} + strength AS rating",
    )


@dataclass
class _SolverScalars:
    """Scalar state of the conjugate gradient solver for one season."""

    step: float = 0.0
    momentum: float = 0.0
    norm: float = 0.0

    def update(self, norm: float, curvature: float) -> None:
        if self.step:
            self.momentum = norm / self.norm
            curvature -= self.momentum * norm / self.step
        self.step, self.norm = norm / curvature, norm


def _solve_in_tasks(pairings: DataFrame, tolerance: float) -> DataFrame:
    def solve(season_pairings: pa.Table) -> pa.Table:
        return _solve_season(season_pairings, tolerance)

    add_library_to_worker_path(pairings.sparkSession)
    return pairings.groupBy("season_year").applyInArrow(solve, _SOLUTION_SCHEMA)


def _solve_season(pairings: pa.Table, tolerance: float) -> pa.Table:
    """Solve for one season's strengths in memory.

    Uses the same update as `_apply_solver_step` and the same error bound as `_find_unconverged_seasons`.
    """
    first, second, meetings, lead = (
        pairings[name].to_numpy() for name in ("first", "second", "meetings", "lead")
    )
    franchises = np.union1d(np.unique(first), np.unique(second))
    first, second = franchises.searchsorted(first), franchises.searchsorted(second)

    def sum_by_franchise(
        first_values: np.ndarray, second_values: np.ndarray
    ) -> np.ndarray:
        return np.bincount(first, first_values, len(franchises)) + np.bincount(
            second, second_values, len(franchises)
        )

    games = sum_by_franchise(meetings, meetings)
    margins = sum_by_franchise(lead, -lead)
    strength, direction, direction_matvec = np.zeros((3, len(franchises)))
    residual, scalars = margins, _SolverScalars()
    while True:
        error_bound = np.abs(residual).max() / PRIOR_GAMES
        if not error_bound > max(
            tolerance * (np.abs(AVERAGE_RATING + strength).min() - error_bound),
            _NEGLIGIBLE_ERROR,
        ):
            break
        scaled_residual = residual / (games + PRIOR_GAMES)
        residual_matvec = residual - sum_by_franchise(
            meetings * scaled_residual[second], meetings * scaled_residual[first]
        )
        scalars.update(
            (residual * scaled_residual).sum(),
            (residual_matvec * scaled_residual).sum(),
        )
        direction = scaled_residual + scalars.momentum * direction
        direction_matvec = residual_matvec + scalars.momentum * direction_matvec
        strength = strength + scalars.step * direction
        residual = residual - scalars.step * direction_matvec
    year = pa.repeat(pairings["season_year"][0], len(franchises))
    return pa.table(
        [year, franchises, games.astype(np.int64), margins / games, strength],
        [*_PASSTHROUGH_COLUMNS, "strength"],
    )


def _solve_by_joins(pairings: DataFrame, tolerance: float) -> DataFrame:
    state = IterationState(
        pairings.groupBy(*_FRANCHISE_SEASON_KEY).agg(
            F.sum("meetings").alias("games"),
            F.expr("sum(margin) / sum(meetings) AS mean_margin"),
            F.expr("double(sum(margin)) AS residual"),
            *(
                F.lit(0.0).alias(column)
                for column in ("strength", "direction", "direction_image")
            ),
        )
    )
    state.advance(_with_residual_matvec(state.rows, pairings))
    scalars_by_season: dict[int, _SolverScalars] = defaultdict(_SolverScalars)
    while unconverged := _find_unconverged_seasons(state.rows, tolerance):
        for year, norm, curvature in unconverged:
            scalars_by_season[year].update(norm, curvature)
        active_scalars = {
            row.season_year: scalars_by_season[row.season_year] for row in unconverged
        }
        state.advance(
            _with_residual_matvec(
                _apply_solver_step(state.rows, active_scalars),
                pairings.filter(year_in("season_year", active_scalars)),
            )
        )
    return state.rows


def _find_unconverged_seasons(state: DataFrame, tolerance: float) -> list[Row]:
    """Return (season_year, norm, curvature) for each season whose error bound still exceeds the tolerance.

    The matrix is diagonally dominant by `PRIOR_GAMES`, so max(|residual|) / `PRIOR_GAMES` bounds the error.
    """
    season_stats = state.groupBy("season_year").agg(
        F.expr(f"max(abs(residual)) / {PRIOR_GAMES} AS error"),
        F.expr(f"min(abs({AVERAGE_RATING} + strength)) AS smallest_rating"),
        F.expr(f"sum(residual * {_SCALED_RESIDUAL_SQL}) AS norm"),
        F.expr(f"sum(residual_image * {_SCALED_RESIDUAL_SQL}) AS curvature"),
    )
    exceeds_tolerance = f"error > greatest({tolerance}D * (smallest_rating - error), {_NEGLIGIBLE_ERROR}D)"
    return (
        season_stats.filter(exceeds_tolerance)
        .select("season_year", "norm", "curvature")
        .collect()
    )


def _with_residual_matvec(state: DataFrame, pairings: DataFrame) -> DataFrame:
    """Add `residual_image`, the system matrix times the scaled residual, for the seasons in `pairings`."""
    opponents = state.selectExpr(
        "season_year", "franchise AS opponent", f"{_SCALED_RESIDUAL_SQL} AS scaled"
    )
    opponent_sums = (
        attach(pairings, opponents, ["season_year", "opponent"])
        .groupBy(*_FRANCHISE_SEASON_KEY)
        .agg(F.expr("sum(meetings * scaled) AS pull"))
    )
    return state.join(opponent_sums, _FRANCHISE_SEASON_KEY, "left").selectExpr(
        *state.columns, "residual - pull AS residual_image"
    )


def _apply_solver_step(
    state: DataFrame, scalars_by_season: Mapping[int, _SolverScalars]
) -> DataFrame:
    """Apply one conjugate gradient step to the given seasons. Other seasons keep their strengths and residuals."""

    def build_lookup_sql(field: str) -> str:
        entries = ", ".join(
            f"{year}, {getattr(scalars, field)}D"
            for year, scalars in scalars_by_season.items()
        )
        return f"nvl(map({entries})[season_year], 0D) AS {field}"

    direction_sql = f"({_SCALED_RESIDUAL_SQL} + momentum * direction)"
    direction_matvec_sql = "(nvl(residual_image, 0D) + momentum * direction_image)"
    return state.selectExpr(
        "*", build_lookup_sql("step"), build_lookup_sql("momentum")
    ).selectExpr(
        *_PASSTHROUGH_COLUMNS,
        f"strength + step * {direction_sql} AS strength",
        f"residual - step * {direction_matvec_sql} AS residual",
        f"{direction_sql} AS direction",
        f"{direction_matvec_sql} AS direction_image",
    )
