"""Tests that items rated across the whole grid are evaluated without a join to find their lanes."""

import pytest

from stratafit.operators.factors import init_factors
from stratafit.training import tracking
from stratafit.training.grid import lay_out
from stratafit.training.trainer import settle
from tests import brute_force as slow
from tests.support import get_physical_plan, make_ratings_df, collect_vectors

RATINGS = [(u, i, float(u * i % 5)) for u in range(40) for i in range(5)] + [
    (1, 9, 2.0)
]


@pytest.mark.parametrize("item_bytes", [100, 1000])
def test_dense_ratings_are_evaluated_without_join(
    spark, nothing_is_small, monkeypatch, item_bytes
):
    monkeypatch.setattr(tracking, "ITEM_BYTES_PER_TASK", item_bytes)
    ratings_df = make_ratings_df(spark, RATINGS)
    model = settle(init_factors(ratings_df, rank=2, seed=1))
    with lay_out(ratings_df, 2) as grid:
        assert "Join" not in get_physical_plan(
            tracking.squared_errors(grid, model, 2, [])
        )
        errors = tracking.state_errors(grid, model, 2)
    assert errors == pytest.approx([slow.mse(RATINGS, collect_vectors(model))])
