"""Validate and quantize embedding columns, and convert them to NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is not null and has no null, NaN or infinite elements."""
    # Spark orders NaN above infinity.
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return coalesce(all_finite, lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each element x to the integer floor(scale * x)."""
    return transform(vector, lambda x: floor(x.cast("double") * scale))


def extract_valid_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``as_matrix`` of the vectors that would pass ``is_valid_vector``, and their mask."""
    matrix = as_matrix(vectors, dim)
    is_valid = np.isfinite(matrix).all(axis=1) & np.asarray(vectors.is_valid())
    return matrix[is_valid], is_valid


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padding null vectors and those shorter than ``dim``.

    Null elements become NaN.
    """
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    if lengths.max(initial=0) > dim:
        raise ValueError(
            f"a vector has {lengths.max()} entries where at most {dim} are expected"
        )
    values = np.asarray(pc.list_flatten(vectors))
    matrix = np.zeros((len(lengths), dim), values.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix
