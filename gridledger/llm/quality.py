"""Score document quality with attention-based multiple-instance learning.

Each document is a bag of passages, labeled only at the document level. The model encodes each passage, weights the
passages with gated attention, and scores their weighted mean. A single low-quality passage can therefore give a
document a low score, and the attention weights identify that passage.

Scores depend only on the text, which is never truncated. Null text is treated as empty, and empty text is scored as
one empty passage. Each row, including duplicates, is scored independently regardless of its other columns.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.attention import GatedAttention
from gridledger.llm.frames import null_to_empty
from gridledger.llm.passages import NUM_FEATURES, Passages
from gridledger.llm.words import to_list_array, iter_chunk_slices
from gridledger.session import add_library_to_worker_path
from gridledger.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

_NETWORK = GatedAttention(NUM_FEATURES)
_STORAGE_DTYPE = np.dtype(np.float16)
_BAGS_PER_SHARD = 4096
_BYTES_PER_SHARD = 2**25
_BAGS_PER_STEP = 64
_MIXINGS, _STEPS_PER_MIXING = 4, 300
_LEARNING_RATE = 0.01
# Precision of the Gaussian prior on the weights (L2 regularization). Its effect shrinks as the training set grows.
_PRIOR = 0.2


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Trained network weights and the passage length, in characters, used to fit them."""

    weights: np.ndarray
    passage_chars: int


@scratch_scope()
def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, passage_chars: int = 512
) -> QualityModel:
    """Fit a model to `docs` (doc_id, text) and `labels` (doc_id, quality: 0 or 1).

    Training uses the full texts of up to `max_rows` labeled ids, sampled by hash, so it does not grow with the corpus.
    Executors train on shards of the encoded documents, and their weights are averaged after each round. Only
    weights are collected to the driver, and the result does not depend on how the input is partitioned.

    Null ids and labels are ignored. Identical texts are deduplicated and their labels averaged. With no training
    examples, the model scores every text 0.5.
    """
    add_library_to_worker_path(docs.sparkSession)
    valid_labels = labels.select(
        "doc_id", (F.col("quality").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("doc_id"), "doc_id", "label"
    ).limit(max_rows)
    labeled_docs = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    bags, metrics = materialize_with_metrics(
        _build_bags(labeled_docs, passage_chars),
        count="count(*)",
        bytes="sum(length(features))",
    )
    weights = _NETWORK.initial_weights(seed=0)
    if metrics["count"]:
        min_shards = max(
            metrics["count"] / _BAGS_PER_SHARD, metrics["bytes"] / _BYTES_PER_SHARD
        )
        shards = materialize(_shard_bags(bags, ceil(min_shards)))
        for round_idx in range(_MIXINGS):
            weights = _train_and_average(
                shards, weights, round_idx, decay=_PRIOR / metrics["count"]
            )
    return QualityModel(weights, passage_chars)


def score_quality(
    docs: DataFrame, model: QualityModel, output: str = "quality"
) -> DataFrame:
    """Set column `output` to the quality `score` of `text`, from 0 to 1, and its `passages` (start, end, attention).

    The passages cover the full text, and their attention weights sum to 1.
    """
    add_library_to_worker_path(docs.sparkSession)

    def score_chunk(texts: pa.Array) -> pa.StructArray:
        passages = Passages(texts, model.passage_chars)
        prediction = _NETWORK.judge(model.weights, passages.features(), passages.sizes)
        bounds = [
            offsets.astype(np.int32) for offsets in (passages.starts, passages.ends)
        ]
        passage_structs = pa.StructArray.from_arrays(
            [*bounds, prediction.attention], ["start", "end", "attention"]
        )
        passages_by_text = to_list_array(passage_structs, passages.text_of, len(texts))
        return pa.StructArray.from_arrays(
            [prediction.chances, passages_by_text], ["score", "passages"]
        )

    @F.arrow_udf(
        "score double, passages array<struct<start int, end int, attention double>>"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_chunk(texts[chunk_slice])
                for chunk_slice in iter_chunk_slices(texts)
            ]
        )

    return docs.withColumn(output, score_texts(null_to_empty("text")))


def _build_bags(labeled_docs: DataFrame, passage_chars: int) -> DataFrame:
    """Return one row per distinct text with its hash (`bag`), mean `label` and serialized passage `features`."""

    def encode_chunk(texts: pa.Array) -> Iterator[bytes]:
        passages = Passages(texts, passage_chars)
        return map(
            np.ndarray.tobytes,
            np.split(
                passages.features().astype(_STORAGE_DTYPE),
                np.cumsum(passages.sizes)[:-1],
            ),
        )

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                bag
                for chunk_slice in iter_chunk_slices(texts)
                for bag in encode_chunk(texts[chunk_slice])
            ],
            pa.binary(),
        )

    encoded = labeled_docs.select(
        F.xxhash64("text").alias("bag"), "label", encode("text").alias("features")
    )
    return encoded.groupBy("bag", "features").agg(F.avg("label").alias("label"))


def _shard_bags(bags: DataFrame, count: int) -> DataFrame:
    """Group bags into `count` shards, one row each, so every round reads them in the same order without a shuffle."""
    repartitioned = bags.withColumn(
        "shard", F.pmod("bag", F.lit(count)).cast("int")
    ).repartitionById(count, "shard")
    sorted_bags = F.sort_array(
        F.collect_list(F.struct("bag", "label", "features"))
    ).alias("members")
    return (
        repartitioned.groupBy("shard")
        .agg(sorted_bags)
        .select("shard", "members.label", "members.features")
    )


def _train_and_average(
    shards: DataFrame, weights: np.ndarray, round_idx: int, decay: float
) -> np.ndarray:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, labels, bags in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            instances = np.frombuffer(b"".join(bags.as_py()), _STORAGE_DTYPE).reshape(
                -1, NUM_FEATURES
            )
            bag_sizes = pc.binary_length(bags.values).to_numpy() // (
                NUM_FEATURES * _STORAGE_DTYPE.itemsize
            )
            trained_weights = _train_shard(
                weights,
                instances,
                bag_sizes,
                labels.values.to_numpy(),
                round_idx,
                decay,
            )
            yield pa.record_batch(
                {"shard": pa.array([shard], pa.int32()), "weights": [trained_weights]}
            )

    shard_weights = (
        shards.mapInArrow(train, "shard int, weights array<double>")
        .toArrow()
        .sort_by("shard")
    )
    return np.mean(shard_weights["weights"].to_pylist(), axis=0)


def _train_shard(
    weights: np.ndarray,
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    round_idx: int,
    decay: float,
) -> np.ndarray:
    """Run one round of Adam on a shard and return the weights. The learning rate decays to zero across all rounds."""
    rng = np.random.default_rng(round_idx)
    bag_starts = np.cumsum(bag_sizes) - bag_sizes
    momentum = np.zeros_like(weights)
    variance = np.zeros_like(weights)
    weight_decay = decay * _NETWORK.shrinkable()
    for step in range(1, _STEPS_PER_MIXING + 1):
        bag_idx = rng.choice(
            len(labels), min(_BAGS_PER_STEP, len(labels)), replace=False
        )
        cumulative_sizes = np.cumsum(bag_sizes[bag_idx])
        instance_idx = np.arange(cumulative_sizes[-1]) + (
            bag_starts[bag_idx] + bag_sizes[bag_idx] - cumulative_sizes
        ).repeat(bag_sizes[bag_idx])
        gradient = _NETWORK.gradient(
            weights,
            instances[instance_idx].astype(float),
            bag_sizes[bag_idx],
            labels[bag_idx],
        )
        gradient += weight_decay * weights
        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (gradient**2 - variance)
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
        )
        weights = (
            weights
            - _LEARNING_RATE
            * (1 - (round_idx + step / _STEPS_PER_MIXING) / _MIXINGS)
            * direction
        )
    return weights
