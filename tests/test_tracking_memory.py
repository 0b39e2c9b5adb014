"""Tests that an evaluation task retains item vectors but releases their source Arrow batches."""

import numpy as np
import pyarrow as pa

from stratafit.functions.arrays import to_lists
from stratafit.training.tracking import _sum_squared_errors

RANK, ROWS, BATCHES = 8, 1000, 50


def make_stream_batch(user_ids, item_ids, rating=None) -> pa.RecordBatch:
    num_rows = len(item_ids)
    return pa.record_batch(
        {
            "user_id": pa.array(user_ids, pa.int64()),
            "item_id": pa.array(item_ids, pa.int64()),
            "rating": pa.array([rating] * num_rows, pa.float64()),
            "n": pa.array([None if rating else 1] * num_rows, pa.int64()),
            "features": to_lists(np.ones((num_rows, 0 if rating else RANK))),
            "bundle": pa.nulls(num_rows, pa.binary()),
            "state": np.zeros(num_rows, np.int32),
        }
    )


def test_item_batches_are_released_as_they_are_consumed():
    def generate_batches():
        for offset in range(0, BATCHES * ROWS, ROWS):
            yield make_stream_batch([None] * ROWS, range(offset, offset + ROWS))
        yield make_stream_batch([1], [None])
        allocated_bytes.append(pa.total_allocated_bytes())
        yield make_stream_batch([1], [ROWS], rating=5.0)

    allocated_bytes = [pa.total_allocated_bytes()]
    (sums,) = _sum_squared_errors(1, 1, RANK, generate_batches())
    assert sums["squares"].to_pylist() == [9.0]
    assert allocated_bytes[1] - allocated_bytes[0] < 8 * RANK * ROWS * BATCHES / 10
