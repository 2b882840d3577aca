"""Exact top-k inner product search over a bit-sliced index of quantised vectors.

The index and the queries are both partitioned into blocks of bounded size. Each block pair is one unit of work
that yields k rows per query, and Spark merges the results. Nothing is broadcast or collected to a single node.

A vector is excluded if it or its id is null, or if a component is null or non-finite after scaling. Magnitude is
unrestricted: larger values only need more slices. The search raises if a score it would return overflows 64 bits.
Shorter vectors, including empty ones, are zero-padded. Ties go to the smaller id, and rows are deduplicated.
"""

from collections.abc import Iterator
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gridledger.llm import bit_slices
from gridledger.session import add_library_to_worker_path, get_shuffle_partitions

_INDEX_SCHEMA = "block long, vec_ids array<long>, lowest array<double>, slices binary"
# Scores outside the int64 range are clipped, and `overflow` holds the sign of the overflow.
_RESULT_COLUMNS = ("query_id", "vec_id", "score", "overflow")
_BLOCK_PAIR_KEY = ("block", "query_block")
# Queries are scored in batches, sized so that their slices total about this many 64-bit words.
_WORDS_PER_BATCH = 1024


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise valid `embeddings` (vec_id, embedding) to (vec_id, vector), using floor(`scale` * x) per component.

    The integer values are stored as doubles, which represent them exactly even beyond 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    valid_df = embeddings.filter(
        F.isnotnull("vec_id") & F.forall(scaled, lambda x: F.abs(x) < inf)
    )
    vector = F.transform(
        scaled,
        lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x),
    )
    return valid_df.select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    ).distinct()


def build_index(vectors: DataFrame, rows_per_block: int = 8192) -> DataFrame:
    """Build an index with one row per block of about `rows_per_block` quantised vectors. It can be saved as Parquet for reuse."""
    add_library_to_worker_path(vectors.sparkSession)

    def index_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        values = _to_matrix(
            rows["vector"], max(pc.max(pc.list_value_length(rows["vector"])).as_py(), 1)
        )
        slices = bit_slices.to_bit_slices(values - values.min(axis=0)).tobytes()
        minimums = values.min(axis=0).astype(float)
        return pa.table(
            {
                "block": rows["block"][:1],
                "vec_ids": [rows["vec_id"].to_numpy()],
                "lowest": [minimums],
                "slices": [slices],
            }
        )

    num_blocks = ceil(vectors.count() / rows_per_block)
    return (
        vectors.withColumn("block", _assign_block(num_blocks))
        .groupBy("block")
        .applyInArrow(index_block, _INDEX_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, queries_per_block: int = 2048
) -> DataFrame:
    """Return the top `k` matches per quantised query, excluding self-matches: query_id, 1-based rank, vec_id and score."""
    add_library_to_worker_path(index.sparkSession)
    num_query_blocks = max(ceil(queries.count() / queries_per_block), 1)
    max_block_id = index.agg(F.coalesce(F.max("block"), F.lit(0))).first()[0]

    def group_by_block_pair(
        df: DataFrame, replication_key: str, max_id: int
    ) -> GroupedData:
        replicated = df.withColumn(
            replication_key, F.explode(F.sequence(F.lit(0), F.lit(max_id).cast("long")))
        )
        # Block pairs are small but compute-heavy, so Spark must not coalesce these partitions by size.
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *_BLOCK_PAIR_KEY
        ).groupBy(*_BLOCK_PAIR_KEY)

    def search_block_pair(block: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [
            np.empty((len(_RESULT_COLUMNS), 0), np.int64),
            *(_search_block(block, query_block, k) if len(block) else ()),
        ]
        return pa.table(list(np.hstack(results)), list(_RESULT_COLUMNS))

    index_groups = group_by_block_pair(index, "query_block", num_query_blocks - 1)
    query_groups = group_by_block_pair(
        queries.select(
            "vec_id", "vector", _assign_block(num_query_blocks).alias("query_block")
        ),
        "block",
        max_block_id,
    )
    candidates = index_groups.cogroup(query_groups).applyInArrow(
        search_block_pair, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("score"), F.desc("overflow"), "vec_id"
        )
    )
    score = "if(overflow = 0, score, raise_error('a score of query ' || query_id || ' does not fit 64 bits')) AS score"
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .selectExpr("query_id", "rank", "vec_id", score)
    )


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(max(num_blocks, 1)))


def _search_block(block: pa.Table, queries: pa.Table, k: int) -> Iterator[np.ndarray]:
    """Yield each query's top `k` matches within one index block, as `_RESULT_COLUMNS`."""
    vec_ids, minimums = (
        block[name][0].values.to_numpy() for name in ("vec_ids", "lowest")
    )
    num_words = ceil(len(vec_ids) / 64)
    slices = np.frombuffer(block["slices"][0].as_py(), "<u8").reshape(
        len(minimums), -1, num_words
    )
    for batch in (
        queries.to_batches(ceil(_WORDS_PER_BATCH / num_words)) if len(queries) else ()
    ):
        query_ids = batch["vec_id"].to_numpy()
        weights = _to_matrix(batch["vector"], len(minimums))
        sums, constant = bit_slices.compute_weighted_sums(slices, weights)
        query_idx, row_idx = bit_slices.select_top_k_rows(
            sums, bit_slices.to_bitmaps(vec_ids != query_ids[:, None]), k
        )
        scores = (
            bit_slices.decode_sums(sums, query_idx, row_idx)
            + (constant + weights @ _to_python_ints(minimums))[query_idx]
        )
        clipped = scores.clip(-(2**63), 2**63 - 1)
        yield np.stack(
            [query_ids[query_idx], vec_ids[row_idx], clipped, np.sign(scores - clipped)]
        ).astype(np.int64)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of an integer matrix, truncated or zero-padded to `width`."""
    fixed_size = pc.list_slice(vectors, 0, width, return_fixed_size_list=True)
    values = pc.list_flatten(fixed_size).fill_null(0).to_numpy().reshape(-1, width)
    return (
        values.astype(np.int64)
        if np.abs(values).max() < 2**62
        else _to_python_ints(values)
    )


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert integer-valued doubles to Python ints, which cannot overflow."""
    return np.frompyfunc(int, 1, 1)(values)
