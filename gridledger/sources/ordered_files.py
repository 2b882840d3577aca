"""Write one sorted text file per key without sorting all of a key's lines in a single task.

Lines are range-partitioned and sorted, so the sort of a large file is spread across many tasks. Each task
concatenates consecutive lines into blocks. The task that writes a file then only concatenates a few large blocks.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter, Row
from pyspark.sql.types import IntegralType

from gridledger.session import get_shuffle_partitions
from gridledger.sources.files import Location, TemporaryFolder

BLOCK_BYTES = 2**20

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def ordered_file_writer(
    lines: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that writes the `text` column to one sorted file per key, under `<key>=<value>/`.

    `order_by` must be unique within a key so that a retried task produces identical blocks.
    """
    return (
        _partition_blocks_by_file(lines, key, order_by)
        .write.partitionBy(key)
        .option("maxRecordsPerFile", 0)
    )


def write_ordered_files(
    lines: DataFrame, key: str, order_by: Sequence[str], folder: str
) -> None:
    """Write a new `folder` like `ordered_file_writer`, for high-cardinality keys where file creation dominates.

    On a mounted file system, Hadoop spawns three `chmod` processes per file unless its native library is available,
    and the driver then moves the files sequentially. For integer keys on such file systems, tasks instead write the
    files directly to a staging folder, which is published with a single rename.
    """
    target = Location(lines.sparkSession, folder)
    mounted_path = target.mounted_path()
    if (
        not mounted_path
        or target.exists()
        or not isinstance(lines.schema[key].dataType, IntegralType)
    ):
        ordered_file_writer(lines, key, order_by).text(folder)
        return
    staging_folder = TemporaryFolder(
        lines.sparkSession, f"file:{Path(mounted_path).parent}"
    )
    staging_path = Path(staging_folder.mounted_path())
    completed_path = staging_path / "finished"

    def write_files(blocks: Iterator[Row]) -> None:
        """Rename each file into place once complete, so retried or speculative tasks are idempotent."""
        temp_path = staging_path / uuid.uuid4().hex / "draft"
        temp_path.parent.mkdir()
        for key_value, key_blocks in groupby(blocks, itemgetter(0)):
            with temp_path.open("wb") as file:
                file.writelines(text + b"\n" for _, text in key_blocks)
            partition_path = (
                completed_path
                / f"{key}={_NULL_PARTITION_VALUE if key_value is None else key_value}"
            )
            partition_path.mkdir(exist_ok=True)
            temp_path.replace(partition_path / "part-00000.txt")

    try:
        completed_path.mkdir(parents=True)
        _partition_blocks_by_file(lines, key, order_by).selectExpr(
            key, "binary(nvl(text, ''))"
        ).foreachPartition(write_files)
        (completed_path / "_SUCCESS").touch()
        Location(lines.sparkSession, f"file:{completed_path}").move_to(target)
    finally:
        staging_folder.remove()


def _partition_blocks_by_file(
    lines: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    # Small files cost more to create than their size suggests, so Spark must not coalesce these partitions by size.
    blocks = sorted_blocks(lines, key, order_by).repartition(
        get_shuffle_partitions(lines.sparkSession), key
    )
    return blocks.sortWithinPartitions(key, *order_by).select(key, "text")


def sorted_blocks(
    lines: DataFrame, key: str, order_by: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Concatenate each key's consecutive lines into `text` blocks, each with its first line's `order_by` values.

    A block exceeds `block_bytes` by at most one line.
    """

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_ids = pc.dictionary_encode(
                batch[key], null_encoding="encode"
            ).indices.to_numpy()
            block_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1) // block_bytes
            )
            offsets = np.flatnonzero(np.diff(file_ids + block_ids, prepend=-1))
            block_lines = pa.ListArray.from_arrays(
                np.append(offsets, len(batch)), batch["text"]
            )
            yield batch.take(offsets).drop_columns("text").append_column(
                "text", pc.binary_join(block_lines, "\n")
            )

    sorted_lines = (
        lines.select(key, *order_by, "text")
        .repartitionByRange(key, *order_by)
        .sortWithinPartitions(key, *order_by)
    )
    return sorted_lines.mapInArrow(concat_lines, sorted_lines.schema.toNullable())
