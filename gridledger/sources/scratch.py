"""Intermediate tables in the cluster's shared folder.

Materializing an intermediate result truncates its lineage in a way that survives executor loss. It
also gives Spark accurate size statistics, so later joins broadcast the result only if it is small.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from typing import Any, ParamSpec

from pyspark.sql import DataFrame, SparkSession

from gridledger.sources.files import TemporaryFolder

P = ParamSpec("P")

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only a local session may fall back to a temporary folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback shared folder for local mode. It is removed when Python exits."""
    return tempfile.TemporaryDirectory(prefix="gridledger-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for trial run output. It is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/gridledger-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the tables materialized inside the block when it ends, rather than when Spark exits."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def leaving_only_the_result(job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to materialize its result and clean up its intermediate tables."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(materialize, job(*args, **kwargs))

    return wrapper


def materialize(
    rows: DataFrame, partition_by: str | None = None, reader: SparkSession | None = None
) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a scan of it, using the `reader` session if given."""
    return _write_scratch_table(rows, partition_by, reader)[0]


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result along with the given SQL aggregates computed over it."""
    materialized = materialize(rows)
    return materialized, _compute_metrics(materialized, metric_exprs)


class IterationState:
    """The materialized state of an iterative job. Only the latest version is retained."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame, **metric_exprs: str) -> dict[str, Any]:
        """Replace the state with `rows` and return the given SQL aggregates computed over it."""
        previous_folder = self._folder
        self.rows, self._folder = _write_scratch_table(rows)
        if previous_folder:
            previous_folder.remove()
        return _compute_metrics(self.rows, metric_exprs)


def _compute_metrics(rows: DataFrame, metric_exprs: dict[str, str]) -> dict[str, Any]:
    if not metric_exprs:
        return {}
    (row,) = rows.selectExpr(*metric_exprs.values()).collect()
    return dict(zip(metric_exprs, row))


def _write_scratch_table(
    rows: DataFrame, partition_by: str | None = None, reader: SparkSession | None = None
) -> tuple[DataFrame, TemporaryFolder]:
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    rows.write.parquet(folder.path, partitionBy=partition_by)
    folder.remove_on_exit()
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return (reader or spark).read.schema(rows.schema).parquet(folder.path), folder
