"""Named queries that expose each library job as a function of `(spark, data_dir)`.

`data_dir` is a read-only directory of tables (see `sources.tables`). Jobs that write data run in a
new directory under `spark.checkpoint.dir`, on a copy of the store if needed, and the query returns
the written output. The files in `sql/` are independent reference implementations.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "feed",
    "store",
    "quality",
    "scorelines",
    "franchises",
    "ratings",
    "forecasts",
    "streams",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the `TOPICS` modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
