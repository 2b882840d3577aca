"""Stream Parquet files from a landing folder, and replay a static table as such a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gridledger.operators.sequences import split_by_range
from gridledger.sources.files import Location, TemporaryFolder
from gridledger.sources.scratch import get_shared_folder


def read_inbox(
    spark: SparkSession, folder: str, schema: StructType | str, batch_bytes: int = 2**34
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder` or its subfolders.

    A backlog is processed in micro-batches of about `batch_bytes`. Stateful operators cannot split
    a hot key, so this limit is what bounds the input to each of their tasks.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    return reader.parquet(folder)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    rows: DataFrame,
    order_column: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay a table through a streaming job in `num_batches` batches, ordered by the ids in `order_column`.

    The job is stopped after each batch and restarted from its checkpoint for the next.
    """
    spark = rows.sparkSession
    temp_folder = TemporaryFolder(spark, get_shared_folder(spark))
    staging_path = f"{temp_folder.path}/waiting"
    inbox_path = f"{temp_folder.path}/inbox"
    try:
        split_by_range(rows, order_column, num_batches, "delivery").write.parquet(
            staging_path, partitionBy="delivery"
        )
        Location(spark, inbox_path).make_folder()
        for batch_index in range(num_batches):
            batch_folder = Location(spark, f"{staging_path}/delivery={batch_index}")
            if batch_folder.exists():
                batch_folder.move_to(Location(spark, f"{inbox_path}/{batch_index}"))
            else:
                rows.filter("false").write.parquet(f"{inbox_path}/{batch_index}")
            run_available_now(job(read_inbox(spark, inbox_path, rows.schema)))
    finally:
        temp_folder.remove()
