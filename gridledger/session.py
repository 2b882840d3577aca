"""SparkSession setup for the CLI, and helpers that work with any session."""

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings only affect performance; no result depends on them.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs repeatedly generate the same code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULT_CONFIG = {
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing season or year partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. `config` and cluster settings override the SQL defaults."""
    builder = SparkSession.builder.appName("gridledger").config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_config_defaults(spark, _DEFAULT_CONFIG)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config plus `overrides`, without affecting concurrent jobs."""
    new_session = spark.newSession()
    inherited_config = new_session.conf.getAll
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_config.get(name) != value:
            new_session.conf.set(name, value)
    return new_session


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Use RocksDB instead of on-heap state for new streaming queries, unless a provider is already configured."""
    _set_config_defaults(spark, _ROCKSDB_STATE_STORE_CONFIG)


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the PYTHONPATH of Python workers that share the driver's file system.

    On a cluster without a shared file system, install the library or ship it with `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    library_root = str(Path(__file__).resolve().parents[1])
    if library_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, library_root])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _set_config_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
