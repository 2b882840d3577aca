"""PCA whitening of embeddings, using incremental eigendecomposition.

Each partition aggregates its vectors into a `Spectrum` by centred rank-one updates, and the spectra are tree-reduced
in the same way. A final pass projects all vectors onto the leading eigenvectors, and the eigenpairs of that small
covariance (Rayleigh-Ritz) remove the accumulated rounding error. The driver collects one spectrum, not the vectors.

A vector is excluded if it is null or contains a null or non-finite entry. Shorter vectors, including empty ones, are
zero-padded. Rows are not deduplicated. Zero-variance directions cannot be whitened and are dropped, so fewer than
two distinct vectors yield no components. Equal eigenvalues get arbitrary orthogonal components.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.spectra import Spectrum
from gridledger.session import add_library_to_worker_path, get_shuffle_partitions
from gridledger.sources.scratch import IterationState, scratch_scope

_SPECTRUM_SCHEMA = "part long, count long, mean array<double>, values array<double>, vectors array<double>"
# Refine this many extra components, so that nearly equal eigenvalues at the cutoff can be separated.
_OVERSAMPLING_COMPONENTS = 8


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """Unit-norm `components` (columns) sorted by descending `variances`, each with its largest entry positive.

    The mean of the `count` training vectors is `origin + offset`. The origin is one of those vectors, stored separately
    to avoid precision loss for vectors far from zero. `total_variance` is the variance summed over all directions.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: pa.Array) -> np.ndarray:
        return (_subtract_origin(vectors, self.origin) - self.offset) @ (
            self.components / np.sqrt(self.variances)
        )


def is_valid_vector(column: str) -> Column:
    """Return whether a vector is non-null and all its entries are finite."""
    # Unlike `forall`, `array_contains` supports codegen. It returns null if nothing matches and an entry is null.
    vector = F.col(column).cast("array<double>")
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(vector, float(value)) for value in ("nan", "inf", "-inf")
    )
    return F.coalesce(~(has_nan | has_pos_inf | has_neg_inf), F.lit(False))


@scratch_scope()
def fit_whitening(
    embeddings: DataFrame, components: int, column: str = "embedding", fan_in: int = 16
) -> WhiteningModel:
    """Fit at most `components` to all valid vectors in `column`. Each task merges at most `fan_in` spectra."""
    if components < 1 or fan_in < 2:
        raise ValueError("components must be at least 1, and fan_in at least 2")
    vectors = _select_valid_vectors(embeddings, column)
    width, min_vector = vectors.selectExpr("max(size(vector))", "min(vector)").first()
    origin = np.pad(
        np.array(min_vector or [], float), (0, (width or 1) - len(min_vector or []))
    )
    spectrum = _merge_spectra(
        _compute_partition_spectra(vectors, origin), len(origin), fan_in
    )
    basis = spectrum.vectors[:, ::-1][:, : components + _OVERSAMPLING_COMPONENTS]
    total_variance = spectrum.values.sum() / max(spectrum.count, 1)
    initial_model = WhiteningModel(
        spectrum.count,
        origin,
        spectrum.mean,
        basis,
        np.ones(basis.shape[1]),
        total_variance,
    )

    variances, rotation = np.linalg.eigh(_compute_covariance(vectors, initial_model))
    selected_idx = np.flatnonzero(
        variances > variances[-1] * len(origin) * np.finfo(float).eps
    )[::-1][:components]
    refined = basis @ rotation[:, selected_idx]
    signs = np.sign(
        refined[np.abs(refined).argmax(axis=0), np.arange(len(selected_idx))]
    )
    return replace(
        initial_model, components=refined * signs, variances=variances[selected_idx]
    )


def whiten(
    embeddings: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    output: str = "whitened",
) -> DataFrame:
    """Set column `output` to each vector's whitened coordinates, or to null if the vector is invalid.

    Entries beyond the length of the longest training vector are ignored.
    """
    add_library_to_worker_path(embeddings.sparkSession)

    @F.arrow_udf("array<double>")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        coordinates = model.apply(vectors.fill_null([]))
        offsets = pa.array(
            np.arange(len(vectors) + 1) * coordinates.shape[1], pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=vectors.is_null()
        )

    return embeddings.withColumn(
        output,
        whiten_udf(
            F.when(is_valid_vector(column), F.col(column).cast("array<double>"))
        ),
    )


def identity_error(
    embeddings: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
    covariance = _compute_covariance(_select_valid_vectors(embeddings, column), model)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def exact_squared_deviation(
    training_df: DataFrame, count: int, column: str = "embedding"
) -> Column:
    """Return the squared distance between `count` times an integer vector and the sum of the vectors in `training_df`.

    When `count` is the number of training vectors, this is exactly `count`**2 times the squared distance from their mean.
    The result is null for a null vector or on 64-bit overflow.
    """
    add_library_to_worker_path(training_df.sparkSession)
    sums_by_position = (
        training_df.select(F.posexplode(column))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(28)")))
    )
    sums = [int(total) for _, total in sorted(sums_by_position.collect())] or [0]

    @F.arrow_udf("long")
    def deviation_udf(vectors: pa.Array) -> pa.Array:
        entries = _to_matrix(vectors.fill_null([]), len(sums))
        deviation_bound = count * max(
            int(entries.max(initial=0)), -int(entries.min(initial=0))
        ) + max(map(abs, sums))
        dtype = np.int64 if len(sums) * deviation_bound**2 < 2**63 else object
        squared_distances = (
            (count * entries.astype(dtype) - np.array(sums, dtype)) ** 2
        ).sum(axis=1)
        null_mask = (squared_distances > 2**63 - 1) | vectors.is_null().to_numpy(
            zero_copy_only=False
        )
        return pa.array(
            np.where(null_mask, 0, squared_distances).astype(np.int64), mask=null_mask
        )

    return deviation_udf(F.col(column).cast("array<long>"))


def _select_valid_vectors(embeddings: DataFrame, column: str) -> DataFrame:
    add_library_to_worker_path(embeddings.sparkSession)
    return embeddings.filter(is_valid_vector(column)).select(
        F.col(column).cast("array<double>").alias("vector")
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to the rows of a matrix, truncated or zero-padded to `width`."""
    fixed_size = pc.list_slice(vectors, 0, width, return_fixed_size_list=True)
    return pc.list_flatten(fixed_size).fill_null(0).to_numpy().reshape(-1, width)


def _subtract_origin(vectors: pa.Array, origin: np.ndarray) -> np.ndarray:
    return _to_matrix(vectors, len(origin)) - origin


def _compute_partition_spectra(vectors: DataFrame, origin: np.ndarray) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.of_nothing(len(origin))
        for batch in batches:
            spectrum.add_points(_subtract_origin(batch["vector"], origin))
        if spectrum.count:
            yield _to_record_batch(0, spectrum)

    return vectors.mapInArrow(aggregate_partition, _SPECTRUM_SCHEMA).withColumn(
        "part", F.spark_partition_id().cast("long")
    )


def _merge_spectra(spectra: DataFrame, width: int, fan_in: int) -> Spectrum:
    def merge(rows: pa.Table) -> Spectrum:
        merged = Spectrum.of_nothing(width)
        for row in rows.sort_by("part").to_batches(1):
            mean, values, vectors = (
                row[name][0].values.to_numpy() for name in ("mean", "values", "vectors")
            )
            merged.merge(
                Spectrum(
                    row["count"][0].as_py(), mean, values, vectors.reshape(width, width)
                )
            )
        return merged

    def merge_siblings(rows: pa.Table) -> pa.Table:
        return pa.table(_to_record_batch(rows["parent"][0].as_py(), merge(rows)))

    state = IterationState(spectra)
    while state.advance(spectra, left="count(*)")["left"] > 1:
        # Spectra are small but compute-heavy, so Spark must not coalesce these partitions by size.
        siblings = state.rows.selectExpr("*", f"part DIV {fan_in} AS parent")
        repartitioned = siblings.repartition(
            get_shuffle_partitions(spectra.sparkSession), "parent"
        )
        spectra = repartitioned.groupBy("parent").applyInArrow(
            merge_siblings, _SPECTRUM_SCHEMA
        )
    root = state.rows.toArrow()
    return merge(root) if len(root) else Spectrum.of_nothing(width)


def _to_record_batch(partition_id: int, spectrum: Spectrum) -> pa.RecordBatch:
    arrays = {
        name: [getattr(spectrum, name).ravel()]
        for name in ("mean", "values", "vectors")
    }
    return pa.record_batch(
        {"part": [partition_id], "count": [spectrum.count], **arrays}
    )


def _compute_covariance(vectors: DataFrame, model: WhiteningModel) -> np.ndarray:
    """Compute the covariance of the vectors projected by `model`, which centres them on its mean before multiplying."""
    matrix_size = len(model.variances) + 1

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((matrix_size, matrix_size))
        for batch in batches:
            # Prepend a column of ones so that the same product also yields the count and the sums.
            projected = np.column_stack(
                [np.ones(len(batch)), model.apply(batch["vector"])]
            )
            sums += projected.T @ projected
        yield pa.record_batch([np.arange(sums.size), sums.ravel()], ["cell", "sum"])

    sums = np.zeros((matrix_size, matrix_size))
    for flat_idx, total in (
        vectors.mapInArrow(sum_outer_products, "cell long, sum double")
        .groupBy("cell")
        .sum("sum")
        .collect()
    ):
        sums.flat[flat_idx] = total
    means = sums / max(sums[0, 0], 1)
    return means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
