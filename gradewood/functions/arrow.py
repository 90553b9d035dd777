"""Conversions between Arrow columns and matrices with one row per sample."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def columns_to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack columns of doubles into a matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def list_array_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists of doubles to a matrix."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def find_equal_row_runs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate consecutive rows, returning one row per run and each input row's run index."""
    is_run_start = np.ones(len(matrix), bool)
    is_run_start[1:] = (matrix[1:] != matrix[:-1]).any(axis=1)
    return matrix[is_run_start], is_run_start.cumsum() - 1


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list of doubles per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
