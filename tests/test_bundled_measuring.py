"""Tests that an evaluation task unpacks vector bundles in bounded chunks for any batch size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from stratafit.functions.arrays import to_lists
from stratafit.training import stream, tracking

RANK, COUNT = 4, 300_000
MAX_UNPACKED_VECTORS = (
    stream.BUNDLES_PER_BATCH * stream.BUNDLE_BYTES // (stream.ROW_BYTES + 8 * RANK)
)


def make_lane_batch(users=None, items=None, rating=None) -> pa.RecordBatch:
    num_rows = len(users or items)
    return pa.record_batch(
        {
            "lane": np.zeros(num_rows, np.int32),
            "user_id": pa.array(users or [None] * num_rows, pa.int64()),
            "item_id": pa.array(items or [None] * num_rows, pa.int64()),
            "rating": pa.array([rating] * num_rows, pa.float64()),
            "n": pa.array([None if rating else 1] * num_rows, pa.int64()),
            "features": to_lists(np.ones((num_rows, 0 if rating else RANK))),
            "bundle": pa.nulls(num_rows, pa.binary()),
        }
    )


def make_bundled_lane(users: int, items: int) -> pa.RecordBatch:
    """Build a full lane of bundled vectors with one rating, by the last user for the last item."""
    vector_batches = (
        make_lane_batch(items=range(items)),
        make_lane_batch(users=range(users)),
    )
    rating_batch = make_lane_batch([users - 1], [items - 1], rating=7.0)
    return pa.concat_batches(
        [*map(stream.bundle_vectors, vector_batches), rating_batch]
    )


def make_vector_count_spy(
    vector_counts: list[int],
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def spy(batch: pa.RecordBatch) -> pa.RecordBatch:
        vector_counts.append(len(vectors := stream.arrived_vectors(batch)))
        return vectors

    return spy


def test_single_batch_lane_is_evaluated_in_chunks(monkeypatch):
    batch = make_bundled_lane(COUNT, COUNT)
    vector_counts = []
    batch = batch.append_column("state", pa.array(np.zeros(len(batch), np.int32)))
    monkeypatch.setattr(
        tracking, "arrived_vectors", make_vector_count_spy(vector_counts)
    )
    (error_sums,) = tracking._sum_squared_errors(1, 1, RANK, iter([batch]))
    assert error_sums.to_pylist() == [{"member": 0, "n": 1, "squares": 9.0}]
    assert (
        sum(vector_counts) == 2 * COUNT and max(vector_counts) <= MAX_UNPACKED_VECTORS
    )
