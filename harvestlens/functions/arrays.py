"""Helpers for converting numeric batches between Arrow and NumPy inside tasks."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def batch_udf(
    return_type: str,
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Return a decorator that wraps an expensive function as an Arrow UDF.

    The UDF is marked nondeterministic only to stop the optimizer from inlining it in a filter and evaluating it twice.
    """
    return lambda func: arrow_udf(func, return_type).asNondeterministic()


def to_columns(arrays: Iterable[pa.Array]) -> np.ndarray:
    """Stack numeric columns into a float64 array of shape (columns, rows), converting nulls to NaN."""
    return np.stack(
        [array.to_numpy(zero_copy_only=False) for array in arrays], dtype=np.float64
    )


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
