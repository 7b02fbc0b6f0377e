"""Helpers for validating embeddings and converting them from Spark arrays to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column | str) -> Column:
    """Check that all components are finite and at least one is non-zero. Never returns null."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(all_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def normalise_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalise each vector, rescaling first to avoid overflow or underflow when squaring."""
    matrix = as_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def field(structs: pa.StructArray, name: str) -> np.ndarray:
    return structs.field(name).to_numpy(zero_copy_only=False)
