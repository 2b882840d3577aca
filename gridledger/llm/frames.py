"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def null_to_empty(column: str) -> Column:
    """Cast `column` to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], columns: Sequence[str]
) -> DataFrame:
    """Build a small DataFrame from literals, so it needs no Python worker and Spark knows its size."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in zip(columns, row)))
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
