"""Tests that a training task holds a bounded number of user vectors, even with sparse ratings."""

import numpy as np
import pyarrow as pa

from stratafit.functions.arrays import to_matrix
from stratafit.training import kernel
from tests.test_bundled_measuring import (
    COUNT,
    MAX_UNPACKED_VECTORS,
    RANK,
    make_vector_count_spy,
    make_bundled_lane,
)

ITERATION_CONFIG = kernel.IterationConfig(
    rank=RANK,
    num_blocks=1,
    lanes=np.array([0]),
    stratum=0,
    visits_before=0,
    in_bundles=False,
    beta=np.zeros(1),
    reg=np.zeros(1),
    tau0=np.ones(1),
    step_scale=np.full(1, 0.25),
)


def test_single_batch_lane_is_trained_in_chunks(monkeypatch):
    vector_counts = []
    monkeypatch.setattr(kernel, "arrived_vectors", make_vector_count_spy(vector_counts))
    result = pa.concat_batches(
        list(
            kernel.train_blocks([ITERATION_CONFIG], iter([make_bundled_lane(COUNT, 1)]))
        )
    )
    assert result["user_id"].to_pylist() == [*range(COUNT), None]
    vectors = to_matrix(result["features"], RANK)
    assert (vectors[:-2] == 1).all() and (vectors[-2:] == 2.5).all()
    assert max(vector_counts) <= MAX_UNPACKED_VECTORS
