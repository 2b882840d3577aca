"""Helpers for inspecting query plans, including the plans of intermediate table writes."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def initial_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def spy_on_parquet_writes(
    monkeypatch: pytest.MonkeyPatch, callback: Callable[[DataFrame], object]
) -> None:
    """Call `callback` with each DataFrame just before it is written as Parquet."""
    original_write = DataFrameWriter.parquet

    def write_with_callback(writer: DataFrameWriter, *args, **kwargs) -> None:
        callback(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_callback)


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Run the query and count the rows output by file scans that include `column`, before any filter."""
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in _find_plan_nodes(df, "Scan", column)
    )


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Run the query and count the shuffles that include `column`."""
    return len(_find_plan_nodes(df, "Exchange", column))


def _find_plan_nodes(df: DataFrame, name_prefix: str, column: str) -> list:
    def walk_plan(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    nodes = walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        node
        for node in nodes
        if node.nodeName().startswith(name_prefix)
        and column in node.schema().fieldNames()
    ]
