import random
from collections import defaultdict

import pytest

from gridledger.operators.sequences import (
    LastNonNull,
    LastNValues,
    RunningSum,
    assign_ids,
    with_running_aggregates,
    number_rows,
    split_by_range,
)
from tests.rows import values

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("size", [0, 20, 400])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_sequential_loop(spark, size, keys):
    rng = random.Random(size)
    skewed_keys = ["hot", "hot", "hot", "a", "z", None]
    rows = [
        (
            step,
            rng.choice(skewed_keys),
            rng.randint(-9, 9),
            rng.choice([step] + [None] * 9),
        )
        for step in range(size)
    ]
    rows_by_key, expected = defaultdict(list), []
    for row in rows:
        preceding_rows = rows_by_key[row[1] if keys else "all"]
        amounts = [prev[2] for prev in preceding_rows]
        marks = [prev[3] for prev in preceding_rows if prev[3] is not None]
        expected.append(
            (
                *row,
                len(preceding_rows),
                sum(amounts),
                marks[-1] if marks else None,
                amounts[::-1][:5],
            )
        )
        preceding_rows.append(row)

    df = spark.createDataFrame(
        rng.sample(rows, size), "step int, key string, amount int, mark int"
    )
    aggregates = {
        "count": RunningSum(),
        "total": RunningSum("amount"),
        "latest": LastNonNull("mark"),
        "recent": LastNValues("amount", 5),
    }
    assert values(with_running_aggregates(df, keys, ["step"], **aggregates)) == expected


def test_row_numbers_are_consecutive(spark):
    numbered_df = number_rows(
        spark.range(300).selectExpr("-id AS key"), ["key"], "number"
    )
    assert values(numbered_df) == [
        (row_number - 300, row_number) for row_number in range(1, 301)
    ]


@pytest.mark.parametrize("stored, floor", [([], 0), ([-5], 0), ([3, 70], 70)])
def test_assigned_ids_continue_from_existing_ids_without_gaps(spark, stored, floor):
    existing_df = spark.createDataFrame(
        [(row_id,) for row_id in stored], "number bigint"
    )
    numbered_df = assign_ids(
        spark.range(300).selectExpr("-id AS key"), "number", ["key"], existing_df
    )
    assert [row_id for _, row_id in values(numbered_df)] == list(
        range(floor + 1, floor + 301)
    )


def test_split_by_range_handles_full_bigint_range(spark):
    ids_df = spark.createDataFrame([(-(2**63),), (0,), (2**63 - 1,)], "id bigint")
    assert values(split_by_range(ids_df, "id", 3, "part"), "part") == [0, 1, 2]


def test_running_aggregates_produce_no_empty_or_oversized_partitions_with_aqe(
    spark, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        }
    )
    running_counts_df = with_running_aggregates(
        spark.range(20_000).selectExpr("id", "id % 3 AS key"),
        ["key"],
        ["id"],
        before=RunningSum(),
    )
    partition_sizes = running_counts_df.rdd.glom().map(len).collect()
    assert (
        sum(partition_sizes) == 20_000
        and 0 < min(partition_sizes)
        and max(partition_sizes) < 10_000
    )
