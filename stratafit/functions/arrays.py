"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column of equal-length vectors to a read-only matrix, skipping nulls."""
    return pc.list_flatten(vectors).to_numpy().reshape(-1, width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column."""
    return to_ragged_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_ragged_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column by splitting ``values`` into consecutive slices of the given lengths."""
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, values)


def replace_column(
    batch: pa.RecordBatch, name: str, values: Sequence
) -> pa.RecordBatch:
    """Return the batch with one column's values replaced, preserving the exact schema."""
    field = batch.field(name)
    return batch.set_column(
        batch.schema.get_field_index(name), field, pa.array(values, field.type)
    )


def lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row, scaling first to avoid overflow and underflow."""
    scales = np.maximum(np.abs(matrix).max(axis=1), np.finfo(float).tiny)
    return scales * np.linalg.norm(matrix / scales[:, None], axis=1)


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of consecutive equal keys."""
    positions = np.arange(len(keys))
    is_first = np.ones(len(keys), dtype=bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return positions - np.maximum.accumulate(positions * is_first)


def search_sorted_ids(
    ids: np.ndarray, query_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query id's insertion index in the sorted ``ids``, and whether it was found."""
    indices = np.searchsorted(ids, query_ids)
    is_found = indices < len(ids)
    is_found[is_found] = ids[indices[is_found]] == query_ids[is_found]
    return indices, is_found
