"""Tests that queries with no SQL equivalent match brute-force results within error bounds."""

import math
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from stratafit.errors import NotConvergedError
from stratafit.operators import cores
from stratafit.operators.cores import compute_k_core
from stratafit.operators.evaluation import estimate_mse
from stratafit.operators.segments import segment
from stratafit.operators.spectrum import compute_singular_values
from stratafit.queries import evaluation, exports, layout, recommendations
from stratafit.queries.inputs import history, load_saved_model
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    assemble_vectors,
    make_model,
    get_physical_plan,
    make_ratings_df,
    collect_rows,
)


def test_approx_distinct_ids_per_block_are_within_five_percent(spark, any_dir):
    exact = slow.select(
        any_dir,
        """SELECT (user_id % 10 + 10) % 10, (item_id % 10 + 10) % 10, count(*),
            count(DISTINCT user_id), count(DISTINCT item_id) FROM used GROUP BY ALL ORDER BY ALL""",
    )
    estimated = sorted(collect_rows(layout.approx_block_ids(spark, any_dir)))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_balance_blocks_distributes_ratings_evenly(spark, any_dir):
    rows = collect_rows(layout.balance_blocks(spark, any_dir))
    ratings = slow.history(any_dir)
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, n) for key, n in slow.counts(ratings).items()
    )
    counts_by_block = defaultdict(list)
    for side, _, n, block in rows:
        assert 0 <= block < 10
        counts_by_block[side, block].append(n)
    assert all(
        sum(counts) - min(counts) <= 0.102 * len(ratings)
        for counts in counts_by_block.values()
    )


def test_connected_components_match_reference(spark, any_dir):
    expected = slow.components(slow.history(any_dir))
    assert_same_rows(collect_rows(layout.matrix_components(spark, any_dir)), expected)


def test_singular_values_match_reference(spark, any_dir):
    ranks, values, cumulative_energy = np.array(
        sorted(collect_rows(layout.singular_values(spark, any_dir)))
    ).T
    exact = slow.singular_values(slow.history(any_dir), 10_000)
    assert ranks.tolist() == list(range(1, 11))
    np.testing.assert_allclose(values, exact[:10], rtol=0.01, atol=1e-6 * exact[0])
    np.testing.assert_allclose(
        cumulative_energy, np.cumsum(values**2) / np.sum(exact**2)
    )


def test_sampled_mse_is_close_to_exact_mse(spark, data_dir):
    row = evaluation.approx_reconstruction_error(spark, data_dir).first()
    squared_errors = np.array(slow.select(data_dir, "SELECT residual ^ 2 FROM scored"))
    std_error = squared_errors.std() / row.n_sampled**0.5
    assert row.n_ratings == len(squared_errors)
    assert (
        abs(row.n_sampled - 0.05 * len(squared_errors))
        <= 6 * (0.05 * len(squared_errors)) ** 0.5
    )
    assert abs(row.mse - squared_errors.mean()) <= 6 * std_error
    assert row.std_error == pytest.approx(std_error, rel=0.5)
    assert evaluation.approx_reconstruction_error(spark, data_dir).first() == row


def test_residual_quantiles_are_within_one_percent(spark, any_dir):
    residuals_sql = "SELECT item_id, list(residual ORDER BY residual) FROM scored WHERE known GROUP BY 1"
    residuals = dict(slow.select(any_dir, residuals_sql))
    rows = sorted(collect_rows(evaluation.approx_residual_quantiles(spark, any_dir)))
    assert [row[:2] for row in rows] == [
        (i, p) for i in sorted(residuals) for p in (5, 50, 95)
    ]
    for item, percentile, n, residual in rows:
        assert n == len(residuals[item])
        min_rank = max(1, (percentile - 1) * n // 100)
        max_rank = math.ceil((percentile + 1) * n / 100)
        assert np.isclose(
            residuals[item][min_rank - 1 : max_rank], residual, rtol=0, atol=1e-12
        ).any()


def assert_high_recall(rows, exact):
    """Assert that rows have the exact result's ranks, are ordered by score and reach 90% recall."""
    rows, exact_scores = sorted(rows), {
        (id_, match_id): score for id_, _, match_id, score in exact
    }
    assert [row[:2] for row in rows] == sorted(row[:2] for row in exact)
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    hits = [
        math.isclose(exact_scores.get((i, m), math.inf), s, abs_tol=1e-9)
        for i, _, m, s in rows
    ]
    assert np.mean(hits) >= 0.9


def test_segment_inertia_is_close_to_converged_k_means(spark, data_dir):
    users = slow.filter_by_side(slow.load_saved_vectors(data_dir), "user")
    ids, labels, distances = zip(
        *sorted(collect_rows(recommendations.segment_users(spark, data_dir)))
    )
    assert list(ids) == sorted(users) and set(labels) == set(range(16))
    points, labels = np.array([users[id_] for id_ in ids]), np.array(labels)

    def squared_centroid_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    np.testing.assert_allclose(
        distances,
        squared_centroid_distances(labels)[range(len(ids)), labels],
        atol=1e-9,
    )
    assert np.mean(squared_centroid_distances(labels).argmin(axis=1) == labels) >= 0.97
    reference_labels = ((points[:, None] - points[:16]) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(100):
        reference_labels = squared_centroid_distances(reference_labels).argmin(axis=1)
    assert (
        sum(distances)
        <= 1.05 * squared_centroid_distances(reference_labels).min(axis=1).sum()
    )


def test_seeded_results_are_independent_of_partitioning(spark, data_dir, configure):
    def compute_results(num_partitions):
        configure("spark.sql.shuffle.partitions", num_partitions)
        model = load_saved_model(spark, data_dir)
        ratings_df = history(spark, data_dir)
        segments_df = segment(
            model.side("user").repartition(num_partitions), 8, count=16, seed=1
        )
        return segments_df, estimate_mse(
            ratings_df.repartition(num_partitions), model, 0.05, seed=1
        )

    for baseline_rows, repartitioned_rows in zip(
        list(map(collect_rows, compute_results(2))),
        map(collect_rows, compute_results(9)),
    ):
        assert_same_rows(baseline_rows, repartitioned_rows)


def test_duplicate_ratings_are_sampled_independently(spark):
    ratings_df = spark.range(100_000).selectExpr(
        "1L AS user_id", "1L AS item_id", "3D AS rating"
    )
    row = estimate_mse(
        ratings_df, make_model(spark, {("user", 1): [1]}), 0.05, seed=1
    ).first()
    assert abs(row.n_sampled - 5000) < 300 and row.mse == 9


def test_keyed_rows_are_sampled_without_shuffle(spark, monkeypatch):
    materialize_mock = Mock(wraps=lambda df: df)
    monkeypatch.setattr("stratafit.operators.evaluation.materialize", materialize_mock)
    ratings_df = spark.range(100_000).selectExpr(
        "id", "1L user_id", "1L item_id", "3D rating"
    )
    row = estimate_mse(
        ratings_df, make_model(spark, {("user", 1): [1]}), 0.05, 1, "id"
    ).first()
    assert abs(row.n_sampled - 5000) < 300 and row.mse == 9
    assert "Exchange" not in get_physical_plan(*materialize_mock.call_args.args)


def test_iterative_algorithms_raise_when_not_converged(spark, data_dir):
    with pytest.raises(NotConvergedError):
        compute_singular_values(history(spark, data_dir), 10, seed=1, max_passes=2)
    with pytest.raises(NotConvergedError):
        segment(
            load_saved_model(spark, data_dir).side("user"),
            8,
            count=2,
            seed=1,
            max_rounds=1,
        )


def reference_k_core(ratings, min_degree):
    edges = core = {row[:2] for row in ratings}
    while True:
        core_degrees = slow.counts([(*edge, 0) for edge in core])
        remaining_edges = {
            (u, i)
            for u, i in core
            if min(core_degrees["user", u], core_degrees["item", i]) >= min_degree
        }
        if remaining_edges == core:
            degrees = slow.counts([(*edge, 0) for edge in edges])
            return [
                (*key, degree, key in core_degrees, core_degrees.get(key, 0))
                for key, degree in degrees.items()
            ]
        core = remaining_edges


def test_k_core_matches_reference(spark, any_dir):
    assert_same_rows(
        collect_rows(layout.matrix_core(spark, any_dir)),
        reference_k_core(slow.history(any_dir), 10),
    )


def test_k_core_iteratively_prunes_dangling_path(spark):
    core_edges = [(0, 0), (0, 1), (1, 0), (1, 1)]
    path_edges = [(2, 1), (2, 2), (3, 2), (3, 3), (3, 3)]
    rows = [(*edge, 1.0) for edge in core_edges + path_edges]
    actual = collect_rows(compute_k_core(make_ratings_df(spark, rows), 2))
    assert_same_rows(actual, reference_k_core(rows, 2))
    assert {id_ for _, id_, _, in_core, _ in actual if in_core} == {0, 1}


@pytest.mark.parametrize(("loners", "copies"), [(0, 1), (200, 2)])
def test_k_core_rewrites_edges_only_when_half_are_pruned(
    spark, monkeypatch, nothing_is_small, loners, copies
):
    written_columns = []
    original_rewrite = cores.rewrite
    monkeypatch.setattr(
        cores,
        "rewrite",
        lambda df, folder: written_columns.append(df.columns)
        or original_rewrite(df, folder),
    )
    core_edges = [(user, item) for user in range(6) for item in range(6)]
    path_edges = [(user, item) for user in (6, 7) for item in (user - 1, user)]
    rows = [
        (*edge, 1.0)
        for edge in core_edges + path_edges + [(-n - 1, n % 9) for n in range(loners)]
    ]
    assert_same_rows(
        collect_rows(compute_k_core(make_ratings_df(spark, rows), 2)),
        reference_k_core(rows, 2),
    )
    assert written_columns.count(["user_id", "item_id"]) == copies


def test_principal_factors_match_scaled_singular_vectors(spark, any_dir):
    saved_vectors = slow.load_saved_vectors(any_dir)
    result_df = exports.principal_factors(spark, any_dir)
    factors = assemble_vectors(result_df)
    keys = [sorted(k for k in saved_vectors if k[0] == s) for s in ("user", "item")]
    w, h = (np.array([saved_vectors[key] for key in side_keys]) for side_keys in keys)
    u, singular_values, vt = np.linalg.svd(w @ h.T, full_matrices=False)
    effective_rank = np.count_nonzero(singular_values >= 1e-6 * singular_values[0])
    dominant_loadings = vt[
        range(effective_rank), np.abs(vt[:effective_rank]).round(12).argmax(axis=1)
    ]
    scales = np.sign(dominant_loadings) * np.sqrt(singular_values[:effective_rank])
    assert factors.keys() == saved_vectors.keys()
    for side_keys, vectors in zip(keys, (u, vt.T)):
        expected = np.pad(
            vectors[:, :effective_rank] * scales, [(0, 0), (0, 8 - effective_rank)]
        )
        np.testing.assert_allclose(
            [factors[key] for key in side_keys], expected, atol=1e-9
        )
    actual_singular_values = assemble_vectors(result_df, "strength")[keys[0][0]]
    np.testing.assert_allclose(
        actual_singular_values,
        np.pad(singular_values[:effective_rank], (0, 8 - effective_rank)),
    )


@pytest.mark.parametrize(
    "query",
    [
        exports.principal_factors,
        layout.matrix_core,
        recommendations.approx_recommend_top_items,
        recommendations.approx_similar_users,
        recommendations.segment_users,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []
