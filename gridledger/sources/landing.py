"""The landing area: results feed responses stored as JSON Lines, partitioned by calendar year.

Each line holds the raw body and its HTTP status, so failed or malformed responses are stored like any other row.

A narrow Parquet index of landed responses is kept alongside the partitions, so incremental loads need not read old
bodies. The JSON files remain the source of truth: unindexed files are added, and entries for deleted files are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger import schemas
from gridledger.sources.files import Location
from gridledger.sources.snapshots import read_parts

_RESPONSE_METADATA_SCHEMA = "payload_id bigint, fetched_at timestamp, http_status int, file_name string, calendar_year int"
_LANDED_FILE_KEYS = ["calendar_year", "landed_in"]


def land_scoreboards(scoreboards: DataFrame, folder: str) -> None:
    """Append the responses whose `payload_id` is not yet in the landing area."""
    append_responses(
        scoreboards.join(
            read_landed_metadata(scoreboards.sparkSession, folder),
            "payload_id",
            "left_anti",
        ),
        folder,
    )


def append_responses(responses: DataFrame, folder: str) -> None:
    """Append and index responses known to be new. If the job stops before indexing, the next run indexes them."""
    writer = responses.write.mode("append").partitionBy("calendar_year")
    writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder)
    _index_new_files(_list_landed_files(responses.sparkSession, folder), folder)


def read_landed_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Read each landed response's metadata, including its original `file_name` and its landing file, `landed_in`."""
    if not Location(spark, folder).exists():
        return _read_index(spark, folder)
    files = _list_landed_files(spark, folder)
    _index_new_files(files, folder)
    return _read_index(spark, folder).join(files, _LANDED_FILE_KEYS, "left_semi")


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(schemas.SCOREBOARDS).option("mode", "FAILFAST").json(folder)
    )


def read_saved_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies saved one per file under `calendar_year=<year>/`, as responses that still lack a `payload_id`."""
    files = spark.read.schema("value string, calendar_year int").text(
        folder, wholetext=True
    )
    return files.selectExpr(
        "calendar_year",
        "_metadata.file_name AS file_name",
        "_metadata.file_modification_time AS fetched_at",
        "200 AS http_status",
        "value AS body",
    )


def _list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the landed files by year and name without opening them."""
    year_expr = "try_cast(regexp_extract(path, 'calendar_year=([^/]*)/[^/]*$') AS int) AS calendar_year"
    return spark.read.load(folder, "binaryFile").selectExpr(
        year_expr, "_metadata.file_name AS landed_in"
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/_index/responses"
    return read_parts(
        spark,
        f"{_RESPONSE_METADATA_SCHEMA}, landed_in string",
        [path] if Location(spark, path).exists() else [],
    )


def _index_new_files(files: DataFrame, folder: str) -> None:
    spark = files.sparkSession
    unindexed = files.join(
        _read_index(spark, folder).select(*_LANDED_FILE_KEYS).distinct(),
        _LANDED_FILE_KEYS,
        "left_anti",
    )
    # A task uses the same file name in every year partition, so this collects one name per task of the last write.
    if file_names := [
        row.landed_in for row in unindexed.select("landed_in").distinct().collect()
    ]:
        responses = (
            spark.read.schema(_RESPONSE_METADATA_SCHEMA)
            .option("mode", "FAILFAST")
            .json(folder)
        )
        candidates = responses.withColumn(
            "landed_in", F.col("_metadata.file_name")
        ).filter(F.col("landed_in").isin(file_names))
        new_entries = candidates.join(unindexed, _LANDED_FILE_KEYS, "left_semi").hint(
            "rebalance"
        )
        new_entries.write.parquet(f"{folder}/_index/responses", mode="append")
