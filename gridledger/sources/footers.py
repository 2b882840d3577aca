"""Aggregates computed from Parquet footer statistics, without scanning rows."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gridledger.session import clone_session

# Aggregate pushdown requires the DataSource V2 Parquet reader, which is not the default.
_AGGREGATE_PUSHDOWN_CONFIG = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_MISSING_STATISTICS_MESSAGE = "No min/max found"


def get_max_id(spark: SparkSession, paths: list[str], column: str) -> int:
    """Return the maximum of a bigint column across the Parquet files under `paths`, or 0 if no value is positive.

    Falls back to scanning the column if another tool wrote a file without statistics.
    """

    def query_max(session: SparkSession) -> int:
        df = session.read.schema(f"{column} bigint").parquet(
            *paths, recursiveFileLookup=True
        )
        return max(df.agg(F.max(column)).first()[0] or 0, 0)

    if not paths:
        return 0
    try:
        return query_max(clone_session(spark, _AGGREGATE_PUSHDOWN_CONFIG))
    except Py4JJavaError as error:
        if _MISSING_STATISTICS_MESSAGE not in str(error):
            raise
        return query_max(spark)
