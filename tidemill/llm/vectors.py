"""Helpers for validating embedding columns and converting them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.llm.batches import flatten_with_offsets, expand_ranges


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is not null, empty or all zeros, and that every component is finite."""
    all_finite = F.forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return F.coalesce(
        all_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert vectors to float64 matrix rows, truncated or zero-padded to ``width`` (default: the maximum length)."""
    values, offsets = flatten_with_offsets(vectors)
    lengths = np.diff(offsets)
    width = lengths.max(initial=0) if width is None else width
    if (lengths == width).all():
        return values.astype(np.float64).reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width))
    lengths = np.minimum(lengths, width)
    matrix[np.arange(width) < lengths[:, None]] = values[
        expand_ranges(offsets[:-1], offsets[:-1] + lengths)
    ]
    return matrix


def to_unit_vectors(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Like :func:`to_matrix`, but L2-normalize each vector before truncating or padding it."""
    values, offsets = flatten_with_offsets(vectors)
    values = values.astype(np.float64)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), lengths)
    return to_matrix(pa.ListArray.from_arrays(offsets.astype(np.int32), values), width)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    distances = left @ (-2 * right.T)
    distances += (left * left).sum(axis=1)[:, None]
    distances += (right * right).sum(axis=1)
    return np.maximum(distances, 0, out=distances)
