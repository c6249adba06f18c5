"""Whiten embeddings: project onto the top principal components and scale to unit variance.

Each partition builds a ``Spectrum`` of its rows using centered rank-one updates, and a tree
aggregation merges the spectra with further updates. Another pass computes the covariance within the
span of the leading eigenvectors, and solving that small eigenproblem (Rayleigh-Ritz) removes the
rounding error accumulated by the updates. Rows are centered before multiplication, so the result
is numerically stable even with a large offset.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, spark_partition_id

from staygrade.functions.columns import column
from staygrade.llm.batches import counts_to_bounds
from staygrade.llm.spectra import Spectrum
from staygrade.llm.vectors import as_matrix, extract_valid_vectors
from staygrade.session import MAX_FEATURES

COMPONENTS = 32
# Approximate number of spectra merged per task.
FAN_IN = 16
# Spread below this tolerance, relative to the largest variance or the mean, is rounding noise.
_NOISE_TOLERANCE = 1e-12
_SPECTRUM_SCHEMA = (
    "n long, mean array<double>, values array<double>, vectors array<double>"
)


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """Whitening parameters fitted on ``n`` vectors. The columns of ``axes`` are unit eigenvectors
    of the population covariance (divisor n), in descending eigenvalue (``variances``) order.
    """

    n: int
    total_variance: float
    mean: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def to_json(self) -> dict:
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    @classmethod
    def from_json(cls, data: dict) -> Self:
        arrays = {
            name: np.array(data[name], float) for name in ("mean", "variances", "axes")
        }
        return cls(**data | arrays)


def fit_whitening(
    embeddings: DataFrame,
    n_components: int = COMPONENTS,
    *,
    vector_col: str = "embedding",
    fan_in: int = FAN_IN,
) -> WhiteningModel:
    """Fit up to ``n_components`` components on all vectors in three passes, without shuffling rows.

    Null vectors and vectors with null or non-finite elements are skipped. Shorter vectors are
    zero-padded, and duplicates are not removed. Zero-variance directions are dropped, so empty or
    constant input produces no components. Components with equal variance form an arbitrary
    orthonormal basis of their subspace. Each component's largest-magnitude element is positive.
    """
    if n_components < 1 or fan_in < 2:
        raise ValueError(
            "at least one component is needed, and spectra merge at least in pairs"
        )
    vectors = embeddings.select(_as_doubles(vector_col))
    dim = vectors.agg(F.max(array_size("vector"))).first()[0] or 1
    if dim > MAX_FEATURES.of(vectors.sparkSession):
        raise MAX_FEATURES.exceeded(vectors.sparkSession, f"a vector of {dim} entries")
    spectrum = _compute_spectrum(vectors, dim, fan_in)
    # Oversample the eigenvectors by 2x so that components near the cutoff can change rank.
    basis = spectrum.vectors[:, -2 * n_components :]
    variances, rotation = np.linalg.eigh(_covariance(vectors, spectrum.mean, basis))
    noise_floor = max(
        _NOISE_TOLERANCE * variances[-1],
        (_NOISE_TOLERANCE * np.abs(spectrum.mean).max()) ** 2,
    )
    top_idx = np.flatnonzero(variances > noise_floor)[::-1][:n_components]
    axes = basis @ rotation[:, top_idx]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_idx))])
    total_variance = float(spectrum.values.sum()) / max(spectrum.n, 1)
    return WhiteningModel(
        spectrum.n, total_variance, spectrum.mean, variances[top_idx], axes
    )


def whiten(
    embeddings: DataFrame, model: WhiteningModel, *, vector_col: str = "embedding"
) -> DataFrame:
    """Add or replace the ``whitened`` column, an array with one element per component.

    All rows are preserved. Vectors that fitting would skip produce null, shorter vectors are
    zero-padded, and vectors longer than the fitted dimension raise an error.
    """
    mean = model.mean
    scaled_axes = model.axes / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        matrix, is_valid = extract_valid_vectors(vectors, len(mean))
        offsets = pa.array(
            counts_to_bounds(is_valid) * len(model.variances), pa.int32()
        )
        values = ((matrix - mean) @ scaled_axes).ravel()
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))

    return embeddings.withColumn("whitened", project(_as_doubles(vector_col)))


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between ``whiten``'s output covariance and identity.

    On new data, this shows whether the model still fits. Returns 0 if there are no components.
    """
    identity = np.eye(len(model.variances))
    vectors = whitened.select(_as_doubles("whitened"))
    covariance = _covariance(vectors, np.zeros(len(identity)), identity)
    return float(np.abs(covariance - identity).max(initial=0))


def _as_doubles(name: str) -> Column:
    return column(name).cast("array<double>").alias("vector")


def _compute_spectrum(vectors: DataFrame, dim: int, fan_in: int) -> Spectrum:
    def to_table(spectrum: Spectrum) -> pa.Table:
        arrays = ([array.ravel()] for array in spectrum[1:])
        return pa.table([[spectrum.n], *arrays], Spectrum._fields)

    def merge(spectra: pa.Table) -> Spectrum:
        means, values = (as_matrix(spectra[name], dim) for name in ("mean", "values"))
        axes = as_matrix(spectra["vectors"], dim * dim).reshape(-1, dim, dim)
        partials = map(Spectrum, spectra["n"].to_pylist(), means, values, axes)
        return reduce(
            Spectrum.merged, partials, next(partials, None) or Spectrum.of_rows([], dim)
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (extract_valid_vectors(batch["vector"], dim)[0] for batch in batches)
        if (spectrum := Spectrum.of_rows(filter(len, matrices), dim)).n:
            yield from to_table(spectrum).to_batches()

    def merge_group(spectra: pa.Table) -> pa.Table:
        merged = to_table(merge(spectra.sort_by("part")))
        return merged.append_column("part", spectra["group"][:1])

    spectra = vectors.mapInArrow(aggregate_partition, _SPECTRUM_SCHEMA)
    spectra = spectra.withColumn("part", spark_partition_id())
    n_groups = vectors.rdd.getNumPartitions()
    while n_groups > 1:
        n_groups = math.ceil(n_groups / fan_in)
        partitioned_df = spectra.withColumn(
            "group", F.col("part") % n_groups
        ).repartitionById(n_groups, "group")
        spectra = partitioned_df.groupBy("group").applyInArrow(
            merge_group, f"{_SPECTRUM_SCHEMA}, part int"
        )
    return merge(spectra.toArrow())


def _covariance(
    vectors: DataFrame, center: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute the covariance of the vectors in ``basis``. ``center`` is their approximate mean."""
    size = basis.shape[1] + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Prepend a column of ones so that the Gram matrix also holds the count and the sums.
        gram = np.zeros((size, size))
        for batch in batches:
            coordinates = (
                extract_valid_vectors(batch["vector"], len(center))[0] - center
            ) @ basis
            augmented = np.insert(coordinates, 0, 1, axis=1)
            gram += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(size * size), "product": gram.ravel()})

    partials_df = vectors.mapInArrow(aggregate_partition, "cell long, product double")
    cells, sums = (
        col.to_numpy()
        for col in partials_df.groupBy("cell").sum("product").toArrow().columns
    )
    gram = np.zeros((size, size))
    gram.flat[cells] = sums
    moments = gram / max(gram[0, 0], 1)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
