import os
import sys
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from gridledger.session import build_session
from gridledger.sources.tables import Tables
from tests.rows import write_tables
from tests.unruly import generate_fuzz_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, so startup cost matters more than peak throughput.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
            + (
                " -Djdk.lang.Process.launchMechanism=VFORK"
                if sys.platform == "linux"
                else ""
            )
        ),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Keep small tables spread over many shuffle partitions to mimic large inputs."""
    configure(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def unruly_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("unruly"), generate_fuzz_tables())


@pytest.fixture
def make_tables(spark, tmp_path_factory) -> Callable[..., Tables]:
    """Return a factory that writes lists of rows as input tables. Omitted tables are empty."""
    return lambda **tables: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), tables)
    )
