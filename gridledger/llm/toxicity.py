"""Toxicity scoring with multiple-instance learning: a sentence-level model is trained on document labels.

A sentence's toxicity probability is a logistic function of its features: words and word stems. A document is
toxic if any sentence is (noisy-OR), so one insult is not diluted by a long text, and the fitted model can flag
the offending sentences without sentence-level labels. Every sentence contributes, however low its probability.
Two safeguards prevent false positives from length alone: the baseline probability of a sentence with no features is
treated as label noise and excluded from scores, and training prunes features that mostly occur in non-toxic sentences.
A stem that the labelled texts contain only in insults cannot be pruned, so they should cover the corpus's languages.

Scores depend only on the text, which is never truncated. Null texts and texts with no words score 0. Every row,
including duplicates, is scored independently and regardless of its other columns.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.frames import null_to_empty
from gridledger.llm.words import TokenizedTexts, to_list_array, iter_chunk_slices
from gridledger.session import add_library_to_worker_path
from gridledger.sources.scratch import materialize, scratch_scope

_STEM_LENGTHS = range(3, 8)
# A feature must occur in this many toxic documents, and be this many times as frequent in them as in clean ones.
_MIN_SUPPORT, _MIN_LIFT = 2, 3
# Minimum mean toxicity probability of the sentences that contain a feature.
_MIN_MEAN_PROBABILITY = 0.2
_FILTER_BITS = 20
_PRIOR_BIAS = -8.0
_BIAS_PENALTY = 0.5
_CUE_PENALTY = 20.0
# Evidence approximates the log-odds against a chance association. Features at this threshold or above are not penalised:
# insults tend to co-occur, so a sparse fit would keep the few that explain the labels and drop the rest.
_SIGNIFICANCE_THRESHOLD = 20.0
# Probability that a document is labelled toxic although none of its sentences is.
_LABEL_NOISE = 0.03
_STEPS, _STEP_SIZE = 600, 0.2


class _Sentences:
    """Sentence spans for a batch of texts, with their hashed word and stem features."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts)
        codes = words.codes[:-1]
        is_terminator = (
            (codes == ord(".")) | (codes == ord("!")) | (codes == ord("?"))
        ) & (words.codes[1:] <= ord(" "))
        is_boundary = np.zeros(len(words.starts) + 1, bool)
        is_boundary[
            np.searchsorted(
                words.starts, np.flatnonzero(is_terminator | (codes == ord("\n")))
            )
        ] = True
        is_boundary[-1] = True
        bounds = np.flatnonzero(is_boundary)
        self.text_of = words.text_of[bounds[:-1]]
        self.starts = words.starts[bounds[:-1]] - words.text_starts[self.text_of]
        self.ends = words.ends[bounds[1:] - 1] - words.text_starts[self.text_of]

        word_to_sentence = np.cumsum(is_boundary[:-1]) - 1
        stems = [words.stem_hashes(length) for length in _STEM_LENGTHS]
        self.features = np.concatenate(
            [words.hashes(), *(hashes for _, hashes in stems)]
        ).view(np.int64)
        self.sentence_of = np.concatenate(
            [word_to_sentence, *(word_to_sentence[word_idx] for word_idx, _ in stems)]
        )


@dataclass(frozen=True, eq=False)
class _FeatureIndex:
    """Sorted hashes of the words and stems used as model features."""

    hashes: np.ndarray

    @cached_property
    def _filter(self) -> np.ndarray:
        return (
            np.bincount(self.hashes & (2**_FILTER_BITS - 1), minlength=2**_FILTER_BITS)
            > 0
        )

    def find(self, sentences: _Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) matches, sorted by sentence."""
        candidates = np.flatnonzero(
            self._filter[sentences.features & (2**_FILTER_BITS - 1)]
        )
        feature_idx = np.searchsorted(self.hashes[:-1], sentences.features[candidates])
        is_match = self.hashes[feature_idx] == sentences.features[candidates]
        pairs = np.unique(
            sentences.sentence_of[candidates[is_match]] * len(self.hashes)
            + feature_idx[is_match]
        )
        return np.divmod(pairs, len(self.hashes))


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Logistic model in which a sentence's log-odds are `bias` plus the weights of its features (`cues`)."""

    cues: _FeatureIndex
    weights: np.ndarray
    bias: float


@dataclass(frozen=True, eq=False)
class _Bags:
    """Labelled texts as bags of sentences. Each distinct feature set is one `kind`, so near-duplicates add few of them.

    `hit_*` hold (feature set, feature) pairs. `use_*` hold (feature set, bag) pairs, with sentence counts in `copies`.
    """

    toxic: np.ndarray
    kinds: int
    hit_kind: np.ndarray
    hit_cue: np.ndarray
    use_kind: np.ndarray
    use_bag: np.ndarray
    copies: np.ndarray

    def hazards(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the negative log-probability of being non-toxic for each feature set."""
        return np.logaddexp(
            0, bias + np.bincount(self.hit_kind, weights[self.hit_cue], self.kinds)
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000
) -> ToxicityModel:
    """Fit a model to `docs` (doc_id, text) and `labels` (doc_id, toxic: 0 or 1).

    Training samples up to `max_rows` labels by id hash, so it does not grow with the corpus. Spark counts the
    sample's words and stems and keeps all that discriminate toxic from clean. The weights are fitted on every
    sampled document, so near-duplicates of a long text displace neither features nor other examples.

    Null ids, null labels and texts with no words are ignored. Identical texts are deduplicated, and count as toxic
    if any copy is labelled toxic. Without toxic examples, no sentence is classified as toxic.
    """
    add_library_to_worker_path(docs.sparkSession)
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic"
    ).limit(max_rows)
    labelled = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with scratch_scope():
        examples = materialize(
            labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        features, evidence = _select_features(examples)
        penalties = np.where(
            evidence < _SIGNIFICANCE_THRESHOLD, _CUE_PENALTY / evidence**2, 0
        )
        weights, bias = _fit_with_feature_pruning(
            _build_bags(examples, features), penalties
        )
    return ToxicityModel(
        _FeatureIndex(features.hashes[weights > 0]), weights[weights > 0], bias
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = 0.1,
    output: str = "toxicity",
) -> DataFrame:
    """Set column `output` to a struct with the toxicity `score` of `text`, from 0 to 1, and its flagged `sentences`.

    Each sentence that reaches `sentence_threshold` is listed as (start, end, score), spanning its first to last word.
    """
    add_library_to_worker_path(docs.sparkSession)
    return docs.withColumn(
        output, _score_text(null_to_empty("text"), model, sentence_threshold)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`."""
    add_library_to_worker_path(docs.sparkSession)
    return docs.filter(
        _score_text(null_to_empty("text"), model, threshold).score < threshold
    )


def _score_text(
    text: Column, model: ToxicityModel, sentence_threshold: float
) -> Column:
    def score_chunk(texts: pa.Array) -> pa.StructArray:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = model.cues.find(sentences)
        log_odds = model.bias + np.bincount(
            sentence_idx, model.weights[feature_idx], len(sentences.text_of)
        )
        hazard = np.logaddexp(0, log_odds) - np.logaddexp(0, model.bias)
        probability = -np.expm1(-hazard)
        is_flagged = probability >= sentence_threshold
        spans = [
            offsets[is_flagged].astype(np.int32)
            for offsets in (sentences.starts, sentences.ends)
        ]
        flagged = pa.StructArray.from_arrays(
            [*spans, probability[is_flagged]], ["start", "end", "score"]
        )
        score = 1.0 - np.exp(-np.bincount(sentences.text_of, hazard, len(texts)))
        flagged_by_text = to_list_array(
            flagged, sentences.text_of[is_flagged], len(texts)
        )
        return pa.StructArray.from_arrays(
            [score, flagged_by_text], ["score", "sentences"]
        )

    @F.arrow_udf(
        "score double, sentences array<struct<start int, end int, score double>>"
    )
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_chunk(texts[row_slice]) for row_slice in iter_chunk_slices(texts)]
        )

    return toxicity_udf(text)


def _select_features(examples: DataFrame) -> tuple[_FeatureIndex, np.ndarray]:
    """Return the words and stems that predict a toxic label, and the evidence score of each."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["text"])
        ):
            sentences = _Sentences(chunk["text"])
            features = pc.dictionary_encode(sentences.features)
            pairs = (
                features.indices.to_numpy().astype(np.int64) * len(chunk)
                + sentences.text_of[sentences.sentence_of]
            )
            feature_idx, text_idx = np.divmod(pc.unique(pairs).to_numpy(), len(chunk))
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_idx]
            counts = [
                np.bincount(feature_idx[mask], minlength=len(features.dictionary))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [features.dictionary, *counts], ["feature", "toxic", "clean"]
            )

    toxic_total, clean_total = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    counts = examples.mapInArrow(
        count_documents, "feature long, toxic long, clean long"
    )
    lift = (F.col("toxic") / (toxic_total + 1)) / (
        (F.col("clean") + 1) / (clean_total + 1)
    )
    selected = (
        counts.groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= _MIN_SUPPORT) & (lift >= _MIN_LIFT))
        .withColumn("evidence", F.col("toxic") * F.log(lift))
        .select("feature", "evidence")
        .toArrow()
        .sort_by("feature")
    )
    return (
        _FeatureIndex(selected["feature"].to_numpy()),
        selected["evidence"].to_numpy(),
    )


def _build_bags(examples: DataFrame, features: _FeatureIndex) -> _Bags:
    def encode_chunk(texts: pa.Array) -> pa.ListArray:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = features.find(sentences)
        return to_list_array(
            to_list_array(
                feature_idx.astype(np.int32), sentence_idx, len(sentences.text_of)
            ),
            sentences.text_of,
            len(texts),
        )

    @F.arrow_udf("array<array<int>>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [encode_chunk(texts[row_slice]) for row_slice in iter_chunk_slices(texts)]
        )

    bags = materialize(
        examples.select(
            F.xxhash64("text").alias("bag"),
            "toxic",
            encode_udf("text").alias("sentences"),
        )
    )
    sentences = bags.select("bag", F.explode("sentences").alias("cues")).withColumn(
        "kind", F.xxhash64("cues")
    )
    feature_sets = sentences.select("kind", "cues").distinct().toArrow().sort_by("kind")
    occurrences = (
        sentences.groupBy("kind", "bag")
        .count()
        .toArrow()
        .sort_by([("kind", "ascending"), ("bag", "ascending")])
    )
    non_empty_bags = (
        bags.filter("size(sentences) > 0")
        .select("bag", "toxic")
        .toArrow()
        .sort_by("bag")
    )
    return _Bags(
        toxic=non_empty_bags["toxic"].to_numpy(),
        kinds=len(feature_sets),
        hit_kind=pc.list_parent_indices(feature_sets["cues"]).to_numpy(),
        hit_cue=pc.list_flatten(feature_sets["cues"]).to_numpy().astype(np.intp),
        use_kind=np.searchsorted(feature_sets["kind"], occurrences["kind"]),
        use_bag=np.searchsorted(non_empty_bags["bag"], occurrences["bag"]),
        copies=occurrences["count"].to_numpy(),
    )


def _fit_with_feature_pruning(
    bags: _Bags, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit, prune features that mostly occur in non-toxic sentences, and refit until no such feature has a weight.

    These features have little effect on texts of typical length, but add up to a false positive on a long clean one.
    """
    if not bags.toxic.any():
        return np.zeros(len(penalties)), -np.inf
    sentence_counts = np.bincount(bags.use_kind, bags.copies, bags.kinds)
    while True:
        weights, bias = _fit_noisy_or(bags, penalties)
        excess = sentence_counts * (
            -np.expm1(-bags.hazards(weights, bias)) - _MIN_MEAN_PROBABILITY
        )
        prune_mask = (
            np.bincount(bags.hit_cue, excess[bags.hit_kind], len(penalties)) < 0
        )
        if not weights[prune_mask].any():
            return weights, bias
        keep_mask = ~prune_mask[bags.hit_cue]
        bags = replace(
            bags, hit_kind=bags.hit_kind[keep_mask], hit_cue=bags.hit_cue[keep_mask]
        )


def _fit_noisy_or(bags: _Bags, penalties: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit non-negative feature weights and a bias to the labels, using Adam with a per-feature L1 penalty."""
    num_features = len(penalties)
    parameters = np.append(np.zeros(num_features), _PRIOR_BIAS)
    momentum = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        hazard = bags.hazards(parameters[:-1], parameters[-1])
        bag_hazard = (
            np.bincount(
                bags.use_bag, bags.copies * hazard[bags.use_kind], len(bags.toxic)
            )
            + _LABEL_NOISE
        )
        grad_hazard = np.where(
            bags.toxic, np.exp(-bag_hazard) / np.expm1(-bag_hazard), 1.0
        )
        grad_logit = -np.expm1(-hazard) * np.bincount(
            bags.use_kind, bags.copies * grad_hazard[bags.use_bag], bags.kinds
        )
        grad_bias = grad_logit.sum() + _BIAS_PENALTY * (parameters[-1] - _PRIOR_BIAS)
        gradient = np.append(
            np.bincount(bags.hit_cue, grad_logit[bags.hit_kind], num_features)
            + penalties,
            grad_bias,
        )
        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (gradient**2 - variance)
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= _STEP_SIZE * min(1, 4 * (1 - step / _STEPS)) * direction
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])
