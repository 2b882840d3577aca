"""Tables bucketed by a possibly skewed join key, so that joins on that key avoid shuffling them.

Spark can split a skewed shuffle partition at runtime, but not a bucket. Hot keys are therefore salted on write,
and the table is bucketed by key and salt. `joins.join_bucketed` replicates the other side's row for each salt
value. Any other reader sees ordinary Parquet.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators.joins import HOT_KEYS, attach, salt_column_name
from gridledger.sources.files import Location
from gridledger.sources.scratch import materialize, scratch_scope

# Limit each (key, salt) group to 1/N of an average bucket, so that hash collisions do not create oversized buckets.
_SALTS_PER_BUCKET = 4


@scratch_scope()
def write_bucketed(
    rows: DataFrame, path: str, key: str, row_id: str, buckets: int
) -> None:
    """Write `rows` to a new folder, one sorted file per bucket. Hot keys are salted by a hash of `row_id`."""
    if buckets < 1:
        raise ValueError("there must be at least one bucket")
    spark = rows.sparkSession
    salt_column = salt_column_name(key)
    rows_per_salt = max(ceil(rows.count() / (buckets * _SALTS_PER_BUCKET)), 1)
    salt_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).cast("int").alias("lanes")
    )
    # Each hot key exceeds `rows_per_salt`, so there are fewer than `_SALTS_PER_BUCKET` hot keys per bucket.
    hot_keys = materialize(salt_counts.filter("lanes > 1"))
    salted = attach(rows, F.broadcast(hot_keys), [key], "left").selectExpr(
        *rows.columns, f"int(pmod(xxhash64({row_id}), nvl(lanes, 1))) AS {salt_column}"
    )
    writer = (
        salted.repartition(buckets, key, salt_column)
        .write.bucketBy(buckets, key, salt_column)
        .sortBy(key, salt_column)
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=Location(spark, path).qualified()
        )
    metadata = {
        "key": key,
        "buckets": buckets,
        HOT_KEYS: hot_keys.toArrow().to_pylist(),
    }
    _bucket_metadata_location(spark, path).publish_text(json.dumps(metadata))


def is_bucketed(spark: SparkSession, path: str) -> bool:
    # Check for a folder first: some file systems raise on a path whose parent is a file.
    return (
        Location(spark, path).is_folder()
        and _bucket_metadata_location(spark, path).exists()
    )


def read_bucketed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by `write_bucketed`, including the salt column, whose metadata lists the hot keys."""
    metadata = json.loads(_bucket_metadata_location(spark, path).read_text())
    key = metadata["key"]
    salt_column = salt_column_name(metadata["key"])
    location = (
        Location(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema}, {salt_column} int) USING parquet
                CLUSTERED BY ({key}, {salt_column}) SORTED BY ({key}, {salt_column}) INTO {metadata["buckets"]} BUCKETS
                LOCATION '{location}'"""
        )
        return spark.table(table_name).withMetadata(
            salt_column, {HOT_KEYS: json.dumps(metadata[HOT_KEYS])}
        )


def _bucket_metadata_location(spark: SparkSession, path: str) -> Location:
    return Location(spark, f"{path}/_buckets.json")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table leaves its files intact.
    """
    table_name = f"gridledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
