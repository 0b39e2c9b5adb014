"""Tests that ratings are never shuffled with user vectors or sorted with any vector attached."""

import pytest

from stratafit.operators import evaluation, gradients
from tests.support import (
    collect_executed_nodes,
    make_model,
    make_ratings_df,
    collect_rows,
)

USERS, ITEMS = 40, 3


@pytest.fixture
def inputs(spark, nothing_is_small):
    sides = (("user", USERS), ("item", ITEMS))
    model = make_model(
        spark, {(side, id_): [id_] for side, n in sides for id_ in range(n)}
    )
    rows = [(user, item, 1.0) for user in range(USERS) for item in range(ITEMS)]
    return make_ratings_df(spark, rows), model


def assert_ratings_shuffled_without_vectors(df) -> None:
    nodes = collect_executed_nodes(df)

    def get_vector_columns(node_name: str) -> list[str]:
        matching_nodes = (node for node in nodes if node.nodeName() == node_name)
        output_columns = (set(node.schema().fieldNames()) for node in matching_nodes)
        return [
            name
            for names in output_columns
            if "rating" in names
            for name in names & {"w", "h"}
        ]

    assert get_vector_columns("Exchange") == ["h"] and get_vector_columns("Sort") == []


def test_sgd_step(inputs):
    updated = gradients.sgd_step(
        gradients.attach_factors(*inputs), rank=1, step=0.5, reg=3.0
    )
    assert_ratings_shuffled_without_vectors(updated)
    assert collect_rows(
        updated.filter("user_id = 3 AND item_id = 2").select("w_new")
    ) == [([-10.0],)]


def test_attach_factors_with_newly_initialized_vectors(inputs):
    ratings, model = inputs
    attached = gradients.attach_factors(
        ratings.replace(0, -1, "user_id"), model, seed=1
    )
    assert_ratings_shuffled_without_vectors(attached)
    new_users = attached.filter("w_fresh").select("user_id", "n_user", "n_item")
    assert collect_rows(new_users) == [(-1, ITEMS, USERS)] * ITEMS


def test_full_gradient(inputs):
    assert_ratings_shuffled_without_vectors(gradients.loss_gradient(*inputs, reg=1.0))


def test_errors_by_id(inputs):
    assert_ratings_shuffled_without_vectors(evaluation.error_by_id(*inputs))
