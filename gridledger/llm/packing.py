"""Pack documents into token windows, each of which mixes the sources in their target proportions.

Each source's documents are queued in id order. Deficit round-robin interleaves the queues into a single
stream, which is split into windows, so only the last window needs padding. A queue may span any number of
partitions: a cumulative sum gives each document its queue offset, from which each task derives the deficits
carried over from earlier windows and partitions. The result does not depend on partitioning.

Null text is treated as empty and still gets an end-of-text token. Texts of any length are split as needed. A null
source is treated as a regular source. Null ids sort first, and duplicate rows are each packed.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.frames import null_to_empty
from gridledger.llm.round_robin import MergeBranch, RoundRobin
from gridledger.llm.tokens import Vocabulary
from gridledger.operators.joins import attach
from gridledger.session import add_library_to_worker_path
from gridledger.sources.scratch import materialize

_PIECE_COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
_MERGE_PATH_TYPE = "array<struct<total long, own long, second boolean>>"
_TOKENS_PER_BATCH = 2**18


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 1024,
    shares: Mapping[str, float] | None = None,
    windows_per_round: int = 1,
) -> DataFrame:
    """Split `docs` (doc_id, source, text) into pieces and assign each piece to a window.

    Each piece has a doc_id and source, its `start` and `length` within the document's `doc_tokens` tokens, its
    `sequence_id` and `offset`, and its `token_ids` as little-endian 32-bit integers.

    `shares` sets the fraction of a window that each listed source gets until it is exhausted. Unlisted sources split
    the remainder in proportion to size, so by default every window matches the corpus distribution. Each source has
    its own quantum and deficit under a single schedule that scales to any number of sources: unlisted sources are
    subqueues of the last queue, and their totals stay in a DataFrame. Increasing `windows_per_round` gives longer
    pieces and maintains the proportions across that many windows rather than within each one.
    """
    shares = dict(shares or {})
    if (
        min(window, windows_per_round) < 1
        or min(shares.values(), default=0) < 0
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "window and windows_per_round must be positive, and shares must be parts of a whole"
        )
    add_library_to_worker_path(docs.sparkSession)
    docs = docs.select(
        "doc_id", F.col("source").cast("string"), null_to_empty("text").alias("text")
    )
    queue_id_exprs = (
        F.when(F.col("source").eqNullSafe(source), queue_id)
        for queue_id, source in enumerate(shares)
    )
    docs = docs.withColumn("queue", F.coalesce(*queue_id_exprs, F.lit(len(shares))))
    tokenized = materialize(_tokenize_in_order(docs, vocabulary))

    # Sources are range-partitioned, so this has fewer rows than the partition count plus the source count.
    partition_totals = materialize(
        tokenized.groupBy("queue", "source", "slice").agg(
            F.sum("doc_tokens").alias("tokens")
        )
    )
    queue_totals = dict(partition_totals.groupBy("queue").sum("tokens").collect())
    queue_lengths = [
        queue_totals.get(queue_id, 0) for queue_id in range(len(shares) + 1)
    ]
    schedule = RoundRobin(
        queue_lengths,
        _compute_queue_weights(shares, queue_lengths),
        window * windows_per_round,
    )
    id_type = vocabulary.id_type
    partition_offsets = partition_totals.selectExpr(
        "source",
        "slice",
        "sum(tokens) OVER (PARTITION BY source ORDER BY slice) - tokens AS ahead",
    )
    if queue_lengths[-1]:
        partition_offsets = attach(
            partition_offsets,
            _assign_subqueues(partition_totals.filter(F.col("queue") == len(shares))),
            ["source"],
            "left",
        )
    else:
        partition_offsets = partition_offsets.selectExpr(
            "*", "0L AS lane", f"CAST(NULL AS {_MERGE_PATH_TYPE}) AS forks"
        )
    with_offsets = attach(
        tokenized, materialize(partition_offsets.fillna(0, "lane")), ["source", "slice"]
    )
    with_offsets = with_offsets.withColumn("place", F.expr("ahead + place_in_slice"))

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _cut(run, schedule, window, id_type)
            for batch in batches
            for run in _split_contiguous_runs(batch)
        )

    return with_offsets.mapInArrow(
        split_into_pieces,
        f"{docs.select('doc_id', 'source').schema.toDDL()}, {_PIECE_COLUMNS}",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build one training row per window: sequence_id, input_ids, n_tokens and `piece_offsets` (attention boundaries).

    `input_ids` is padded to `window`, unless its length is already a power of two.
    """

    @F.arrow_udf("array<int>")
    def concat_and_pad(windows: pa.Array) -> pa.Array:
        sequences = (np.frombuffer(b"".join(parts.as_py()), "<i4") for parts in windows)
        padded = (
            (
                ids
                if len(ids).bit_count() == 1
                else np.pad(ids, (0, window - len(ids)), constant_values=pad_id)
            )
            for ids in sequences
        )
        return pa.array(padded, pa.list_(pa.int32()))

    windows = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("parts"),
        F.sum("length").alias("n_tokens"),
    )
    input_ids = concat_and_pad("parts.token_ids")
    offsets = F.col("parts.offset")
    return windows.select(
        "sequence_id",
        input_ids.alias("input_ids"),
        "n_tokens",
        offsets.alias("piece_offsets"),
    )


def _compute_queue_weights(
    shares: dict[str, float], queue_lengths: list[int]
) -> list[float]:
    """Return the explicit shares, followed by the remainder split across the other queues by length."""
    other_lengths = queue_lengths[len(shares) :]
    weight_per_token = max(1 - sum(shares.values()), 0) / max(sum(other_lengths), 1)
    return [*shares.values(), *(length * weight_per_token for length in other_lengths)]


def _assign_subqueues(partition_totals: DataFrame) -> DataFrame:
    """Assign each source in a queue a subqueue id (`lane`) in name order and a merge path from the root (`forks`)."""
    sources = materialize(
        partition_totals.groupBy("source").agg(
            F.sum("tokens").alias("tokens"), F.min("slice").alias("at")
        )
    )
    id_offsets = (
        sources.groupBy("at")
        .count()
        .selectExpr("at", "sum(count) OVER (ORDER BY at) - count AS earlier")
    )
    subqueue_id = F.expr(
        "earlier + row_number() OVER (PARTITION BY at ORDER BY source) - 1"
    )
    source_levels = (
        sources.join(F.broadcast(id_offsets), "at")
        .withColumn("lane", subqueue_id)
        .withColumn(
            "level", F.explode(F.lit(list(range(sources.count().bit_length()))))
        )
        .selectExpr(
            "*",
            "shiftright(lane, level + 1) AS fork",
            "getbit(lane, level) = 1 AS second",
        )
    )
    node_totals = source_levels.groupBy("level", "fork").agg(
        F.expr("sum(tokens) AS total"), F.expr("sum(if(second, 0, tokens)) AS in_first")
    )
    branch_sql = "struct(total, if(second, total - in_first, in_first) AS own, second)"
    merge_path = F.expr(
        f"sort_array(collect_list({branch_sql}) FILTER (WHERE in_first < total), false) AS forks"
    )
    return (
        attach(source_levels, node_totals, ["level", "fork"])
        .groupBy("source", "lane")
        .agg(merge_path)
    )


def _tokenize_in_order(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Range-partition and tokenize `docs`, adding each document's token offset within its source and partition."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_by_source = Counter()
        for batch in batches:
            ids = broadcast_vocabulary.value.encode(batch["text"])
            token_counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64)
                // broadcast_vocabulary.value.id_type.itemsize
            )
            offsets = []
            for source, count in zip(
                batch["source"].cast(pa.large_binary()).to_pylist(),
                token_counts.tolist(),
            ):
                offsets.append(tokens_by_source[source])
                tokens_by_source[source] += count
            passthrough_cols = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            yield pa.record_batch(
                {
                    **passthrough_cols,
                    "place_in_slice": offsets,
                    "doc_tokens": token_counts,
                    "ids": ids,
                }
            )
            # Encoding allocates several times the batch size, which Arrow would otherwise hold until the worker exits.
            pa.default_memory_pool().release_unused()

    # The last two keys allow rows with the same id, and even exact duplicates, to be split across partitions.
    keys = ["queue", "source", "doc_id", F.xxhash64("text"), "origin"]
    repartitioned = docs.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(*keys)
    sorted_docs = repartitioned.sortWithinPartitions(*keys).drop("origin")
    with_partition_id = sorted_docs.withColumn("slice", F.spark_partition_id())
    return with_partition_id.mapInArrow(
        tokenize,
        f"{with_partition_id.drop('text').schema.toDDL()}, place_in_slice long, doc_tokens long, ids binary",
    )


def _split_contiguous_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into size-bounded runs of consecutive documents from the same source."""
    queue_ids, subqueue_ids, offsets, token_counts = (
        batch[name].to_numpy() for name in ("queue", "lane", "place", "doc_tokens")
    )
    source_changed = (np.diff(queue_ids) != 0) | (np.diff(subqueue_ids) != 0)
    is_boundary = (
        source_changed
        | (np.diff(offsets) != token_counts[:-1])
        | (np.diff(offsets // _TOKENS_PER_BATCH) != 0)
    )
    boundaries = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
    return (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))


def _cut(
    run: pa.RecordBatch, schedule: RoundRobin, window: int, id_type: np.dtype
) -> pa.RecordBatch:
    """Split a run of documents into pieces at document, round-robin turn and window boundaries."""
    doc_offsets = run["place"].to_numpy()
    ids = np.frombuffer(b"".join(run["ids"].to_pylist()), id_type).astype("<u4")
    run_start = int(doc_offsets[0])
    run_end = int(doc_offsets[0]) + len(ids)
    merge_path = [MergeBranch(**branch) for branch in run["forks"][0].as_py() or ()]
    queue_offsets, stream_offsets = schedule.turns(
        run["queue"][0].as_py(), run_start, run_end, merge_path
    )

    tokens_to_boundary = -stream_offsets % window
    boundary_counts = (
        np.diff(queue_offsets, append=run_end) - tokens_to_boundary + window - 1
    ) // window
    boundary_idx = np.arange(boundary_counts.sum()) - np.repeat(
        np.cumsum(boundary_counts) - boundary_counts, boundary_counts
    )
    window_boundaries = (
        np.repeat(queue_offsets + tokens_to_boundary, boundary_counts)
        + boundary_idx * window
    )
    piece_starts = np.unique(
        np.concatenate([doc_offsets, queue_offsets, window_boundaries]).clip(run_start)
    )

    doc_idx, turn_idx = (
        np.searchsorted(bounds, piece_starts, "right") - 1
        for bounds in (doc_offsets, queue_offsets)
    )
    sequence_id, offset = np.divmod(
        stream_offsets[turn_idx] + piece_starts - queue_offsets[turn_idx], window
    )
    byte_offsets = (4 * (np.append(piece_starts, run_end) - run_start)).astype(np.int32)
    token_ids = pa.Array.from_buffers(
        pa.binary(),
        len(piece_starts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    return pa.record_batch(
        {
            "doc_id": run["doc_id"].take(doc_idx),
            "source": run["source"].take(doc_idx),
            "start": piece_starts - doc_offsets[doc_idx],
            "length": np.diff(piece_starts, append=run_end),
            "doc_tokens": run["doc_tokens"].take(doc_idx),
            "sequence_id": sequence_id,
            "offset": offset,
            "token_ids": token_ids,
        }
    )
