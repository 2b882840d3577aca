"""Skew-resistant row numbering and running aggregates over ordered rows.

A window function sends every row of a key to one task, which does not scale for a franchise or
scoreline with a large share of all games. Here rows are range-partitioned by (key, order) into
slices of similar size, so a hot key spans many slices. Windows run within each slice, and one
partial aggregate row per slice carries the running values across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.operators.joins import attach
from gridledger.sources.scratch import materialize

# monotonically_increasing_id stores the row's index within its partition in the low 33 bits.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_RANGES_PER_LOOKUP = 64


class RunningAggregate(Protocol):
    """An aggregate over the preceding rows of a key. Every method returns a SQL expression."""

    def within_slice(self, window: str) -> str:
        """Aggregate the preceding rows of the same slice."""

    def summary(self) -> str:
        """Compute the partial aggregate of all rows of one key in one slice."""

    def across_slices(self, summary: str, window: str) -> str:
        """Merge the partial aggregates of the preceding slices."""

    def combine(self, local_value: str, carry_value: str) -> str:
        """Merge the values of the current and preceding slices. `carry_value` is null if no slice precedes."""


@dataclass(frozen=True)
class RunningSum:
    """The sum of `value` over the preceding rows, starting at 0. Defaults to a row count."""

    value: str = "1"

    def within_slice(self, window: str) -> str:
        return self.across_slices(self.value, window)

    def summary(self) -> str:
        return f"sum({self.value})"

    def across_slices(self, summary: str, window: str) -> str:
        return f"sum({summary}) OVER ({window} {_PRECEDING_ROWS_FRAME})"

    def combine(self, local_value: str, carry_value: str) -> str:
        return f"coalesce({local_value}, 0) + coalesce({carry_value}, 0)"


@dataclass(frozen=True)
class LastNonNull:
    """The last non-null `value` in the preceding rows."""

    value: str

    def within_slice(self, window: str) -> str:
        return self.across_slices(self.value, window)

    def summary(self) -> str:
        return (
            f"min_by({self.value}, _rows_after) FILTER (WHERE {self.value} IS NOT NULL)"
        )

    def across_slices(self, summary: str, window: str) -> str:
        return f"last({summary}, true) OVER ({window} {_PRECEDING_ROWS_FRAME})"

    def combine(self, local_value: str, carry_value: str) -> str:
        return f"coalesce({local_value}, {carry_value})"


@dataclass(frozen=True)
class LastNValues:
    """An array of `value` over the preceding `count` rows, most recent first. `value` must not be null."""

    value: str
    count: int

    def within_slice(self, window: str) -> str:
        return self._lagged(self.value, window)

    def summary(self) -> str:
        last_rows = f"collect_list(if(_rows_after < {self.count}, struct(_rows_after, {self.value} AS value), NULL))"
        return f"sort_array({last_rows}).value"

    def across_slices(self, summary: str, window: str) -> str:
        return f"flatten({self._lagged(summary, window)})"

    def combine(self, local_value: str, carry_value: str) -> str:
        return f"slice(concat({local_value}, coalesce({carry_value}, array())), 1, {self.count})"

    def _lagged(self, value: str, window: str) -> str:
        lags = ", ".join(
            f"lag({value}, {offset}) OVER ({window})"
            for offset in range(1, self.count + 1)
        )
        return f"array_compact(array({lags}))"


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, computed over the preceding rows with the same `keys`.

    `order_by` must be unique within a key. If `keys` is empty, aggregates run over the whole table.
    """
    slices = _range_partition(rows, [*keys, *order_by], F.desc, "_rows_after")
    group_keys = [*keys, "_slice"]
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    carry_window = f"{partition_clause}ORDER BY _slice"
    local_window = f"PARTITION BY {', '.join(group_keys)} ORDER BY _rows_after DESC"

    # Only a key that spans a slice boundary has values to carry over, so there is at most one row per slice.
    carry_values = (
        slices.groupBy(*group_keys)
        .agg(
            *(
                F.expr(f"{agg.summary()} AS _summary_{name}")
                for name, agg in aggregates.items()
            )
        )
        .selectExpr(
            *group_keys,
            f"lag(_slice) OVER ({carry_window}) AS _slice_before",
            *(
                f"{agg.across_slices(f'_summary_{name}', carry_window)} AS _far_{name}"
                for name, agg in aggregates.items()
            ),
        )
        .filter("_slice_before IS NOT NULL")
    )
    # Hash partitioning could send several slices to one task. Partitioning by id keeps them separate and in order.
    # Use exactly one partition per written slice: Spark may later coalesce adjacent partitions by count
    # alone, and many trailing empty partitions would then put all slices in the first task.
    local_values = slices.repartitionById(
        max(len(slices.inputFiles()), 1), "_slice"
    ).selectExpr(
        "*",
        *(
            f"{agg.within_slice(local_window)} AS _near_{name}"
            for name, agg in aggregates.items()
        ),
    )
    return attach(
        local_values, F.broadcast(carry_values), group_keys, "left"
    ).selectExpr(
        *rows.columns,
        *(
            f"{agg.combine(f'_near_{name}', f'_far_{name}')} AS {name}"
            for name, agg in aggregates.items()
        ),
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, sorted by `order_by`, which must be unique."""
    slices = _range_partition(rows, order_by, F.asc, "_rows_before")
    slice_counts = slices.groupBy("_slice").count()
    offsets = slice_counts.selectExpr(
        "_slice", "sum(count) OVER (ORDER BY _slice) - count AS _start"
    )
    return slices.join(F.broadcast(offsets), "_slice").selectExpr(
        *rows.columns, f"_start + _rows_before + 1 AS {output_column}"
    )


def assign_ids(
    rows: DataFrame, id_column: str, order_by: Sequence[str], above: DataFrame | int = 0
) -> DataFrame:
    """Assign consecutive positive ids sorted by `order_by`, which must be unique.

    Ids start after `above`, or after its maximum `id_column` value if it is a DataFrame.
    """
    max_id = (
        F.lit(above)
        if isinstance(above, int)
        else above.selectExpr(f"greatest(max({id_column}), 0)").scalar()
    )
    return number_rows(rows, order_by, id_column).withColumn(
        id_column, F.col(id_column) + max_id
    )


def split_by_range(
    rows: DataFrame, column: str, num_buckets: int, output_column: str
) -> DataFrame:
    """Add a bucket index from 0 to `num_buckets` - 1 that splits an id column into equal-width ranges."""
    bounds = rows.selectExpr(
        f"struct(double(min({column})) AS low, double(max({column})) AS high)"
    ).scalar()
    fraction = (F.col(column).cast("double") - bounds["low"]) / (
        bounds["high"] - bounds["low"] + 1
    )
    return rows.withColumn(
        output_column,
        F.least((fraction * num_buckets).cast("int"), F.lit(num_buckets - 1)),
    )


def build_range_filter(keys: DataFrame, column: str) -> Column:
    """Build a filter of a few ranges covering a numeric or time `column` of `keys`, for Parquet predicate pushdown."""
    buckets = split_by_range(
        keys.dropna(subset=column), column, _RANGES_PER_LOOKUP, "_cell"
    ).groupBy("_cell")
    ranges = (
        buckets.agg(F.min(column).alias("low"), F.max(column).alias("high"))
        .toArrow()
        .to_pylist()
    )
    return reduce(
        or_,
        (F.col(column).between(bounds["low"], bounds["high"]) for bounds in ranges),
        F.isnull(column),
    )


def _range_partition(
    rows: DataFrame,
    order_by: Sequence[str],
    direction: Callable[[str], Column],
    index_column: str,
) -> DataFrame:
    """Range-partition rows, adding the partition id `_slice` and a 0-based `index_column` per slice, sorted in `direction`.

    Range boundaries are sampled, so the result is materialized to give every reader the same boundaries.
    """
    slices = rows.repartitionByRange(*order_by).sortWithinPartitions(
        *map(direction, order_by)
    )
    return materialize(
        slices.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"{_ROW_INDEX_IN_PARTITION} AS {index_column}",
        )
    )
