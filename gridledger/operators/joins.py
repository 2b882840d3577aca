"""Skew-tolerant joins, and a semi-join that supports predicate pushdown."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEYS = "hot_keys"
_MAX_FILTER_KEYS = 1000


def attach(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `table` on `keys` using null-safe equality, so that Spark can split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A plain join next to an aggregation on the same
    key does not qualify, so one task processes all rows of a hot key. A null-safe join qualifies because
    it is partitioned by derived expressions that no aggregation shares. A side that is small at runtime
    is still broadcast.

    An inner join can be split on either side. Left, semi and anti joins can be split only on the `rows`
    side, so for those `table` must not have a hot key itself.
    """
    key_aliases = {key: f"_attached_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salt_column_name(key: str) -> str:
    """Return the name of the salt column that spreads a hot `key` across the buckets of a `sources.buckets` table."""
    return f"_{key}_lane"


def is_bucketed_by(rows: DataFrame, keys: Sequence[str]) -> bool:
    return len(keys) == 1 and salt_column_name(keys[0]) in rows.columns


def join_bucketed(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted `rows` to `table` on their single bucket key. Only `table` is shuffled, and null keys never match."""
    (key,), salt_column = keys, salt_column_name(keys[0])
    hot_keys_ddl = (
        f"array<struct<{key} {rows.schema[key].dataType.simpleString()}, lanes int>>"
    )
    hot_keys = rows.sparkSession.range(1).select(
        F.inline(
            F.from_json(
                F.lit(rows.schema[salt_column].metadata[HOT_KEYS]), hot_keys_ddl
            )
        )
    )
    salted_table = table.join(F.broadcast(hot_keys), key, "left").selectExpr(
        *table.columns, f"explode(sequence(0, nvl(lanes, 1) - 1)) AS {salt_column}"
    )
    return rows.join(salted_table, [key, salt_column], how).drop(salt_column)


def matches_any_key(columns: Sequence[str], keys: DataFrame) -> Column:
    """Return a predicate that is true if any of `columns` matches a value in the single-column DataFrame `keys`.

    Small key sets are inlined as literals, so the filter is pushed down to the scan and skips files and row groups.
    Larger sets are joined, with the same result.
    """
    literal_keys = _collect_filter_keys(keys)
    return _any_column_isin(
        columns, keys.dropna() if literal_keys is None else literal_keys
    )


def build_key_filter(
    columns: Sequence[str], keys: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps the rows satisfying `matches_any_key`, for `keys` that grow with the data.

    Spark cannot split a hot key in the join planned for a subquery filter, so large key sets use semi and anti joins.
    """
    literal_keys = _collect_filter_keys(keys)
    distinct_keys = keys.dropna().distinct()

    def filter_with_joins(rows: DataFrame) -> DataFrame:
        matches = []
        for column in columns:
            matches.append(
                attach(rows, distinct_keys.toDF(column), [column], "left_semi")
            )
            rows = attach(rows, distinct_keys.toDF(column), [column], "left_anti")
        return reduce(DataFrame.union, matches)

    return (
        filter_with_joins
        if literal_keys is None
        else lambda rows: rows.filter(_any_column_isin(columns, literal_keys))
    )


def _collect_filter_keys(keys: DataFrame) -> list | None:
    """Collect the distinct non-null keys as a sorted list, or return None if there are more than `_MAX_FILTER_KEYS`."""
    key_rows = keys.dropna().distinct().take(_MAX_FILTER_KEYS + 1)
    return (
        sorted(key for (key,) in key_rows)
        if len(key_rows) <= _MAX_FILTER_KEYS
        else None
    )


def _any_column_isin(columns: Sequence[str], values: list | DataFrame) -> Column:
    return reduce(or_, (F.col(column).isin(values) for column in columns))
