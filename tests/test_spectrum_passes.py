"""Tests that singular value estimation processes the matrix cells without joining them."""

from stratafit.operators.spectrum import compute_singular_values
from tests.support import make_ratings_df
from tests.test_passes import RATINGS, assert_same_without_joins


def test_singular_values_are_computed_without_joining_cells(spark, monkeypatch):
    ratings = make_ratings_df(
        spark, RATINGS * 2 + [(1, item, 1.0) for item in range(2, 12)]
    )
    assert_same_without_joins(
        monkeypatch, lambda: compute_singular_values(ratings, 3, seed=1)
    )
