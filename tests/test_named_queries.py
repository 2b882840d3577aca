"""Check the named queries against their reference SQL on two datasets, and run every query on empty tables."""

import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from gridledger.queries import discover_queries
from gridledger.queries.sql import GENERATED_ID_COLUMNS, load_statements
from tests.comparing import assert_matches_sql
from tests.plans import spy_on_parquet_writes, initial_plan
from tests.rows import write_tables

QUERIES = discover_queries()
STATEMENTS = load_statements()

SLOW_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
# These queries report on a fixed list of years, scores, tables or constraints, regardless of the input data.
EMPTY_INPUT_ROW_COUNTS = {
    "feed_coverage": 80,
    "winner_loser_score_grid": 5151,
    "forecast_scoreline_odds": 10201,
    "store_integrity_report": 20,
    "next_free_ids": 3,
}


def check_against_sql(spark: SparkSession, data_dir: str, name: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        STATEMENTS[name],
        data_dir,
        GENERATED_ID_COLUMNS.get(name, ()),
    )


def check_plan(rows: DataFrame) -> None:
    assert not SLOW_OPERATOR_PATTERN.search(initial_plan(rows))


def check_without_data(spark: SparkSession, data_dir: str, name: str) -> None:
    result = QUERIES[name](spark, data_dir)
    check_plan(result)
    assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run the check for each selected test that uses the fixture, in a thread pool because one small query leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def league_checks(request, spark, small_dir):
    return run_checks_concurrently(
        request, partial(check_against_sql, spark, small_dir)
    )


@pytest.fixture(scope="module")
def unruly_checks(request, spark, unruly_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return run_checks_concurrently(
        request, partial(check_against_sql, session, unruly_dir)
    )


@pytest.fixture(scope="module")
def empty_checks(request, spark, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    with pytest.MonkeyPatch.context() as monkeypatch:
        spy_on_parquet_writes(monkeypatch, check_plan)
        return run_checks_concurrently(
            request, partial(check_without_data, spark, empty_dir)
        )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_league_tables(league_checks, name):
    league_checks[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_tables_without_auto_broadcast_or_coalescing(
    unruly_checks, name
):
    unruly_checks[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables_and_avoids_slow_operators(empty_checks, name):
    empty_checks[name].result()
