"""Streaming deduplication that handles heavily duplicated keys."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, key_column: str) -> DataFrame:
    """Keep one row per `key_column` value. Rows that share a key must be identical."""
    return deduplicate_within_batches(df, key_column).dropDuplicates([key_column])


def deduplicate_within_batches(df: DataFrame, key_column: str) -> DataFrame:
    """Deduplicate rows by `key_column` within each Arrow batch.

    Unlike a batch job, a streaming query does no map-side deduplication, so all duplicates of a row would
    otherwise be shuffled to a single task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_keys = pc.dictionary_encode(
                batch[key_column], null_encoding="encode"
            ).indices
            yield batch.take(np.unique(encoded_keys, return_index=True)[1])

    return df.mapInArrow(keep_first_per_key, df.schema.toNullable())
