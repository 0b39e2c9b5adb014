"""Tests for the operators' code paths for large and degenerate inputs."""

from collections import Counter

import numpy as np
import pytest

from stratafit.errors import InvalidArgumentError
from stratafit.operators import blocks, evaluation, gradients, scoring
from stratafit.operators.adaptation import adapt_users
from stratafit.operators.balancing import balance_blocks
from stratafit.operators.components import find_connected_components
from stratafit.operators.segments import segment
from stratafit.operators.spectrum import compute_singular_values
from stratafit.plans.summaries import create_local_dataframe
from tests import brute_force as slow
from tests.support import assert_same_rows, make_model, make_ratings_df, collect_rows

TINY_RATINGS = [
    (1, 1, 5.0),
    (1, 2, 3.0),
    (2, 1, 4.0),
    (2, 4, 1.0),
    (4, 2, 2.0),
    (4, 4, 5.0),
]
VECTORS = {
    ("user", 1): [1, 2],
    ("user", 2): [2, 0],
    ("user", 4): [0, 1],
    ("item", 1): [1, 1],
    ("item", 2): [1, 0.5],
    ("item", 4): [0, 3],
}


@pytest.mark.parametrize("stratum", [-1, 10])
def test_out_of_range_stratum_is_rejected(spark, stratum):
    with pytest.raises(InvalidArgumentError, match="stratum"):
        blocks.select_stratum(make_ratings_df(spark, TINY_RATINGS), 10, stratum)


@pytest.mark.parametrize("epoch", [0, 2])
def test_blocks_in_stratum_share_starting_update_index(spark, epoch):
    steps_df = blocks.add_step_sizes(
        make_ratings_df(spark, TINY_RATINGS), 2, beta=0.8, epoch=epoch
    )
    indexes = [
        row.update_index for row in steps_df.orderBy("user_id", "item_id").collect()
    ]
    assert indexes == [6 * epoch + index for index in (0, 4, 4, 0, 1, 2)]


def test_duplicate_cells_are_kept_or_summed(spark):
    ratings_df = make_ratings_df(spark, [*TINY_RATINGS, (1, 1, 2.0)])
    model = make_model(spark, VECTORS)
    errors_df = evaluation.reconstruction_error(ratings_df, model).select(
        "duplicates", "mse"
    )
    assert dict(collect_rows(errors_df)) == pytest.approx(
        {"keep": 2.464286, "sum": 6.321429}
    )


@pytest.mark.parametrize(
    ("reg", "step", "expected"),
    [
        (1, 0.1, [[1.65, 2.05], [1.925, 1.475]]),
        (0, "tenth", [[1.75, 2.25], [2.0, 1.5]]),
        (1, -0.1, [[0.35, 1.95], [1.075, -0.475]]),
    ],
)
def test_sgd_step_matches_hand_computed_values(spark, reg, step, expected):
    input_df = create_local_dataframe(
        spark,
        [(5.0, [1.0, 2.0], [1.5, 0.5], 2, 4, 0.1)],
        "rating double, w array<double>, h array<double>, n_user int, n_item int, tenth double",
    )
    updated_row = gradients.sgd_step(input_df, 2, step, reg).first()
    np.testing.assert_allclose([updated_row.w_new, updated_row.h_new], expected)


def test_loss_gradient_matches_finite_difference(spark):
    ratings_df = make_ratings_df(spark, TINY_RATINGS)
    direction = dict(zip(VECTORS, np.random.default_rng(0).normal(size=(6, 2))))

    def compute_loss(epsilon):
        perturbed = {
            key: vector + epsilon * direction[key] for key, vector in VECTORS.items()
        }
        return (
            evaluation.regularized_loss(ratings_df, make_model(spark, perturbed), 0.7)
            .first()
            .loss
        )

    rows = gradients.loss_gradient(
        ratings_df, make_model(spark, VECTORS), 0.7
    ).collect()
    directional_derivative = sum(
        direction[row.side, row.id] @ row.gradient for row in rows
    )
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-5) - compute_loss(-1e-5)) / 2e-5
    )


def test_large_request_is_reconstructed_in_tiles(spark, nothing_is_small):
    columns = ("id DIV 30 AS request_id", "id AS user_id", "id AS item_id")
    requests_df = spark.range(40).selectExpr(*columns)
    ratings_df = make_ratings_df(spark, TINY_RATINGS)
    model = make_model(spark, VECTORS)
    tiled_rows = collect_rows(
        scoring.reconstruct(requests_df, ratings_df, model, ids_per_band=4)
    )
    assert (
        len(tiled_rows) == 30 * 30 + 10 * 10 and (0, 1, 2, 3.0, 2.0, 1.0) in tiled_rows
    )
    assert_same_rows(
        tiled_rows, collect_rows(scoring.reconstruct(requests_df, ratings_df, model))
    )


def test_hot_item_gets_dedicated_block(spark, configure):
    rows = [(n % 3001, 17 if n % 3 == 0 else n % 4000, 1.0) for n in range(30_000)]
    assignments = sorted(collect_rows(balance_blocks(make_ratings_df(spark, rows), 5)))
    loads = Counter()
    for side, _, n, block in assignments:
        loads[side, block] += n
    item_loads = sorted(loads["item", block] for block in range(5))
    assert item_loads == pytest.approx([5000] * 4 + [10_000], rel=0.01)
    assert [loads["user", block] for block in range(5)] == pytest.approx(
        [6000] * 5, rel=0.01
    )
    configure("spark.sql.shuffle.partitions", 9)
    assert (
        sorted(collect_rows(balance_blocks(make_ratings_df(spark, rows[::-1]), 5)))
        == assignments
    )


@pytest.mark.parametrize("max_local_edges", [20, 10_000], ids=["contracted", "local"])
def test_connected_components_handle_long_chains_and_hubs(spark, max_local_edges):
    item_ids = np.random.default_rng(0).permutation(150).tolist()
    rows = [
        (-n, item_ids[n + offset], 1.0)
        for n in range(149)
        for offset in (0, 1)
        if n != 90
    ]
    rows += [(n, item, 1.0) for n in range(500, 600) for item in (n, 999)] + [
        (1000, 1000, 1.0)
    ]
    components_df = find_connected_components(
        make_ratings_df(spark, rows), max_local_edges
    )
    assert sorted(collect_rows(components_df)) == sorted(slow.components(rows))


def make_sparse_ratings(count):
    cells = np.random.default_rng(0).integers(1, 400, (count, 2)).tolist()
    return [(user, item, (-1.0) ** n) for n, (user, item) in enumerate(cells)]


@pytest.mark.parametrize(
    "rows",
    [
        make_sparse_ratings(8000),
        [*make_sparse_ratings(3000), (7, 17, 1e5)],
        [(u, i, float(u * i + u % 3)) for u in range(1, 40) for i in range(1, 30)],
    ],
    ids=["flat", "one_huge_cell", "rank_two"],
)
def test_singular_values_match_reference_on_difficult_spectra(spark, rows):
    actual = [
        value
        for _, value, _ in collect_rows(
            compute_singular_values(make_ratings_df(spark, rows), 10, 1)
        )
    ]
    expected = slow.singular_values(rows, 10)
    np.testing.assert_allclose(actual, expected, rtol=0.015, atol=1e-6 * expected[0])


def test_zero_matrix_has_null_energy_share(spark):
    rows = collect_rows(
        compute_singular_values(
            make_ratings_df(spark, [(1, 1, 2.0), (1, 1, -2.0)]), 2, 1
        )
    )
    assert rows == [(1, 0.0, None), (2, 0.0, None)]


@pytest.mark.parametrize(
    ("distinct", "copies"), [(0, 0), (3, 1), (3, 50), (4, 50), (5, 1)]
)
def test_segments_are_non_empty_and_duplicate_vectors_share_a_segment(
    spark, distinct, copies
):
    vectors_df = spark.range(distinct * copies).selectExpr(
        "id", f"array(0.1D, pow(id DIV {copies or 1}, 3)) AS features"
    )
    rows = collect_rows(segment(vectors_df, 2, count=4, seed=1))
    assert len(rows) == distinct * copies
    assert len({label for _, label, _ in rows}) == min(4, distinct)
    assert len({(id_ // copies, label) for id_, label, _ in rows}) == distinct


@pytest.mark.parametrize("run_length", [1, 7])
def test_chunked_updates_for_hot_user_match_sequential_result(spark, run_length):
    rng = np.random.default_rng(0)
    rows = [
        (n, 1 if n % 4 else n % 8, 1.0 + n % 5, rng.random(3).tolist())
        for n in range(100)
    ]
    messages_df = spark.createDataFrame(rows, ["feed_id", "user_id", "rating", "h"])
    users_df = spark.createDataFrame(
        [(1, 9, [1.0, 0.0, -1.0])], ["user_id", "n_updates", "w"]
    )
    expected = {1: (9, np.array([1, 0, -1]))}
    for _, user, rating, h in rows:
        n, w = expected.get(user, (0, np.full(3, 0.5)))
        expected[user] = (
            n + 1,
            w + 2 * (10 + n) ** -0.7 * (rating - w @ h) * np.array(h),
        )
    adapted_rows = collect_rows(
        adapt_users(messages_df, users_df, 3, beta=0.7, tau0=10, run_length=run_length)
    )
    assert {user: n for user, n, _ in adapted_rows} == {
        user: n for user, (n, _) in expected.items()
    }
    for user, _, w in adapted_rows:
        np.testing.assert_allclose(w, expected[user][1], rtol=1e-12)
