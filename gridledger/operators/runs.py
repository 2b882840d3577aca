"""Find runs of consecutive equal values (gaps and islands) without shuffling a row for every run.

Rows are range-partitioned and sorted, so a hot key spans many tasks. Each sorted batch emits only a few runs per
key: the longest for each value, plus the first and last, which may continue in an adjacent batch.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def find_candidate_runs(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    num_partitions: int,
) -> DataFrame:
    """Return a subset of each key's maximal runs that includes its last run and the earliest longest run per value.

    `order_by` must be unique within a key and end with an id column. Each run has a `length`, a `first_<id>`, a
    `last_<id>`, and a `run_no` that increases in sort order.
    """
    id_column = order_by[-1]

    def select_batch_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes, value_codes = (
                pc.dictionary_encode(
                    batch[name], null_encoding="encode"
                ).indices.to_numpy()
                for name in (key, value_column)
            )
            pair_codes = key_codes.astype(np.int64) * len(batch) + value_codes
            run_starts = np.flatnonzero(np.diff(pair_codes, prepend=-1))
            run_lengths = np.diff(run_starts, append=len(batch))
            is_key_start = np.diff(key_codes[run_starts], prepend=-1) != 0
            is_candidate = is_key_start | np.roll(is_key_start, -1)
            sort_indices = np.lexsort((-run_lengths, pair_codes[run_starts]))
            is_candidate[
                sort_indices[
                    np.diff(pair_codes[run_starts][sort_indices], prepend=-1) != 0
                ]
            ] = True
            yield (
                batch.take(run_starts[is_candidate])
                .append_column(
                    "last_id",
                    batch[id_column].take((run_starts + run_lengths - 1)[is_candidate]),
                )
                .append_column("length", pa.array(run_lengths[is_candidate]))
                .append_column("opens", pa.array(is_key_start[is_candidate]))
            )

    sorted_df = (
        df.select(key, *order_by, value_column)
        .repartitionByRange(num_partitions, key, *order_by)
        .sortWithinPartitions(key, *order_by)
    )
    run_fields = StructType.fromDDL(
        f"last_id {df.schema[id_column].dataType.simpleString()}, length long, opens boolean"
    )
    partial_runs = sorted_df.mapInArrow(
        select_batch_runs, StructType([*sorted_df.schema.toNullable(), *run_fields])
    )
    window_spec = f"PARTITION BY {key} ORDER BY {', '.join(order_by)}, opens"
    return (
        partial_runs.selectExpr(
            "*",
            f"opens AND {value_column} <=> lag({value_column}) OVER ({window_spec}) AS continues",
        )
        .selectExpr(
            "*",
            f"count_if(NOT continues) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS run_no",
        )
        .groupBy(key, "run_no", value_column)
        .agg(
            F.sum("length").alias("length"),
            F.min_by(id_column, F.struct(*order_by)).alias(f"first_{id_column}"),
            F.max_by("last_id", F.struct(*order_by, "opens")).alias(
                f"last_{id_column}"
            ),
        )
    )
