"""Tests that alternating least squares (ALS) does not shuffle the ratings."""

from stratafit.training.alternating import fit_als
from tests.support import make_model, make_ratings_df
from tests.test_passes import RATINGS, assert_same_without_joins


def test_als_fits_factors_without_joining_ratings(spark, monkeypatch):
    def compute():
        initial_model = make_model(
            spark, {("item", 1): [1, 0, 2], ("item", 2): [0, 3, 1]}
        )
        return fit_als(
            make_ratings_df(spark, RATINGS * 2), initial_model, 1.0, 2
        ).elements("n")

    assert_same_without_joins(monkeypatch, compute)
