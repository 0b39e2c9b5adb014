"""Tests that passes over staged user chunks match plain joins without shuffling ratings or users."""

import numpy as np
import pytest

from stratafit.operators import passes
from stratafit.plans.joins import LookupJoiner
from stratafit.training import alternating
from tests.support import (
    assert_same_rows,
    collect_executed_nodes,
    get_metric_values,
    make_ratings_df,
    collect_rows,
)

USERS, ITEMS = 60, 7
RATINGS = [
    (u, i, float(u * i % 5))
    for u in range(1, USERS + 1)
    for i in range(1, u % ITEMS + 2)
]


@pytest.fixture
def ratings(spark, configure, monkeypatch):
    """Return duplicated ratings, lowering limits so users span batches and items need slicing."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    monkeypatch.setattr(passes, "SUM_BYTES_PER_TASK", 300)
    monkeypatch.setattr(passes, "RATINGS_PER_PIECE", 3)
    return make_ratings_df(spark, RATINGS * 2)


def assert_same_without_joins(monkeypatch, compute_fn) -> None:
    with monkeypatch.context() as patch:
        patch.delattr(LookupJoiner, "join")
        rows_without_joins = collect_rows(compute_fn())
    monkeypatch.setattr(passes, "MAX_USER_RATINGS", ITEMS)
    monkeypatch.delattr(passes.UserChunks, "item_sums")
    assert_same_rows(rows_without_joins, collect_rows(compute_fn()))


def test_pass_shuffles_at_most_one_row_per_bucket_and_item(spark, ratings, monkeypatch):
    update_rule = passes.UpdateRule(
        1, 1, lambda values, other_factors: values[:, None] * other_factors, np.asarray
    )
    items_df = spark.range(1, ITEMS + 1).selectExpr("id", "array(1D) AS features")
    with passes.stage_user_chunks(ratings, rank=1) as user_chunks:
        monkeypatch.setattr(passes, "_computed", lambda df: df)
        nodes = collect_executed_nodes(user_chunks.item_sums(items_df, update_rule))
    assert max(
        get_metric_values(nodes, "Exchange", "shuffleRecordsWritten")
    ) <= ITEMS * len(user_chunks.lanes)


def test_biases_are_fitted_without_joining_ratings(ratings, monkeypatch):
    def compute_biases():
        return alternating.fit_with_biases(ratings, rank=2, passes=2).factors.elements(
            "n", "bias"
        )

    assert_same_without_joins(monkeypatch, compute_biases)
