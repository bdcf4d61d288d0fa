"""Helpers for vector columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str | Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    all_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return F.coalesce(all_finite, F.lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray,
    width: int | None = None,
    dtype: type = np.float64,
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width`` (by default, the longest vector's length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros(
        (len(lengths), lengths.max(initial=0) if width is None else width), dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
