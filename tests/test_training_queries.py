"""Tests that the training queries match a sequential, per-rating reference implementation."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from stratafit.operators.factors import init_factors
from stratafit.operators.ratings import count_ratings_by_id
from stratafit.queries import factorization, gradients, imports, streams, training
from stratafit.sources.purchases import derive_purchase_ratings
from stratafit.sources.tables import load_table
from stratafit.training.alternating import BiasedModel
from stratafit.training.settings import Settings
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    assert_same_vectors,
    connect_duckdb,
    assemble_vectors,
    read_published_text,
    make_ratings_df,
    collect_rows,
    collect_vectors,
)

ONE_EPOCH_SETTINGS = Settings(rank=8, num_blocks=10, iterations=10, beta=0.8, reg=1.0)


def random_initial_vectors(spark, ratings, rank):
    return collect_vectors(init_factors(make_ratings_df(spark, ratings), rank, seed=42))


def first_elements(df, column):
    return {key: vector[0] for key, vector in assemble_vectors(df, column).items()}


def query_rows_with_positive_ids(data_dir, sql):
    return [
        row
        for row in connect_duckdb(data_dir).execute(sql).fetchall()
        if min(row[:2]) >= 1
    ]


def load_warm_start(data_dir):
    ratings = slow.history(data_dir)
    return ratings, slow.warm_start(ratings, slow.load_saved_vectors(data_dir))


def test_random_initialization_is_uniform_and_uncorrelated(spark, data_dir):
    result = gradients.init_factors(spark, data_dir)
    assert first_elements(result, "n") == slow.counts(slow.history(data_dir))
    vectors = assemble_vectors(result)
    assert len({tuple(vector) for vector in vectors.values()}) == len(vectors)
    for side in ("user", "item"):
        values = np.array(list(slow.filter_by_side(vectors, side).values()))
        m = len(values)
        assert values.shape[1] == 10 and 0 <= values.min() and values.max() < 1
        assert np.abs(np.sort(values, axis=0).T - np.arange(m) / m).max() <= 3 / m**0.5
        assert np.abs(np.corrcoef(values.T) - np.eye(10)).max() <= 6 / m**0.5


def test_every_rating_is_joined_to_saved_or_initialized_vectors(spark, any_dir):
    ratings = slow.history(any_dir)
    saved = slow.load_saved_vectors(any_dir)
    counts = slow.counts(ratings)
    vectors = random_initial_vectors(spark, ratings, 8) | saved
    expected = []
    for user_id, item_id, rating in ratings:
        user, item = ("user", user_id), ("item", item_id)
        metadata = (user not in saved, item not in saved, counts[user], counts[item])
        for factor, elements in enumerate(
            zip(vectors[user].tolist(), vectors[item].tolist())
        ):
            expected.append((user_id, item_id, rating, factor, *elements, *metadata))
    assert sorted(collect_rows(gradients.attach_factors(spark, any_dir))) == sorted(
        expected
    )


def test_fit_nzsl(spark, data_dir):
    result = training.fit_nzsl(spark, data_dir)
    initial = assemble_vectors(result, "start_value")
    settings = replace(ONE_EPOCH_SETTINGS, rank=10, reg=0)
    assert_same_vectors(
        assemble_vectors(result), slow.train(slow.history(data_dir), initial, settings)
    )


def test_hot_id_replicas_give_mse_close_to_exact_sgd(spark, data_dir):
    result = training.fit_with_hot_id_replicas(spark, data_dir)
    ratings = slow.history(data_dir)
    counts = slow.counts(ratings)
    assert first_elements(result, "n_ratings") == counts
    assert first_elements(result, "n_replicas")[counts.most_common(1)[0][0]] > 1
    exact = slow.train(
        ratings,
        random_initial_vectors(spark, ratings, 20),
        replace(ONE_EPOCH_SETTINGS, beta=0.6),
    )
    assert slow.mse(ratings, assemble_vectors(result)) < 1.1 * slow.mse(ratings, exact)


def test_continue_training(spark, any_dir):
    result = training.continue_training(spark, any_dir)
    assert_same_vectors(
        assemble_vectors(result),
        slow.train(*load_warm_start(any_dir), ONE_EPOCH_SETTINGS),
    )


def test_train_stratum(spark, any_dir):
    result, (ratings, initial) = training.train_stratum(
        spark, any_dir
    ), load_warm_start(any_dir)
    assert_same_vectors(
        assemble_vectors(result),
        slow.train(ratings, initial, ONE_EPOCH_SETTINGS, iterations=[3]),
    )
    update_counts = slow.counts([row for row in ratings if (row[0] - row[1]) % 10 == 3])
    assert first_elements(result, "n_updates") == {
        key: update_counts[key] for key in initial
    }


def test_resume_training(spark, data_dir):
    expected = slow.train(
        *load_warm_start(data_dir), replace(ONE_EPOCH_SETTINGS, iterations=12)
    )
    assert_same_vectors(
        assemble_vectors(training.resume_training(spark, data_dir)), expected
    )


def test_loss_history(spark, any_dir):
    ratings, initial = load_warm_start(any_dir)
    expected = [
        (
            loss,
            t + 1,
            sum((u - i) % 10 == t for u, i, _ in ratings),
            slow.mse(ratings, state),
        )
        for loss, reg in (("l2", 1), ("nzsl", 0))
        for t, state in enumerate(
            slow.states(ratings, initial, replace(ONE_EPOCH_SETTINGS, reg=reg))
        )
    ]
    assert_same_rows(collect_rows(training.loss_history(spark, any_dir)), expected)


def test_fit_alternating(spark, any_dir):
    ratings, state = load_warm_start(any_dir)
    for side in ("user", "item") * 3:
        state |= slow.solve_ridge(ratings, side, state, reg=1)
    expected = {key: state[key] for key in slow.counts(ratings)}
    assert_same_vectors(
        assemble_vectors(training.fit_alternating(spark, any_dir)), expected, 1e-8
    )


def test_holdout_predictions_beat_mean_baseline(spark, data_dir):
    rows = collect_rows(training.holdout_predictions(spark, data_dir))
    is_holdout = "(rated_on >= DATE '2024-07-01')"
    holdout = slow.select(data_dir, f"FROM used WHERE {is_holdout}")
    assert_same_rows([row[:4] for row in rows], holdout)
    train_ratings = [
        row[:3]
        for row in slow.select(data_dir, f"FROM used WHERE {is_holdout} IS NOT TRUE")
    ]
    counts = slow.counts(train_ratings)
    mean = np.mean([rating for _, _, rating in train_ratings])
    for user, item, _, _, is_known, prediction in rows:
        assert is_known == bool(counts["user", user] and counts["item", item])
        assert is_known or prediction == pytest.approx(mean)
    actual, predicted = np.array([(row[2], row[5]) for row in rows]).T
    assert np.mean((actual - predicted) ** 2) < 0.9 * np.mean((actual - mean) ** 2)


def test_biases_and_factors_each_reduce_mse_on_new_ratings(spark, data_dir, tmp_path):
    result = training.fit_with_biases(spark, data_dir, tmp_path)
    reloaded = BiasedModel.load(spark, tmp_path).predict(
        result.select(result.columns[:4])
    )
    assert_same_rows(collect_rows(reloaded), collect_rows(result))
    pdf = result.toPandas()
    ratings = slow.history(data_dir)
    assert len(pdf) == pdf.feed_id.nunique() == len(slow.load_feed_ratings(data_dir))
    assert np.allclose(pdf.global_mean, np.mean([rating for _, _, rating in ratings]))
    baseline = pdf.global_mean + pdf.user_bias + pdf.item_bias
    assert np.allclose(pdf.prediction, baseline + pdf.interaction)
    new_users = pdf[~pdf.user_id.isin({user for user, _, _ in ratings})]
    assert (
        len(new_users)
        and not new_users.user_bias.any()
        and not new_users.interaction.any()
    )
    predictions = (pdf.prediction, baseline, pdf.global_mean)
    full_mse, bias_mse, mean_mse = (
        ((pdf.rating - predicted) ** 2).mean() for predicted in predictions
    )
    assert full_mse < 0.97 * bias_mse and full_mse < 0.75 * mean_mse


@pytest.mark.parametrize(
    ("query", "sql", "settings"),
    [
        (
            factorization.factorize_files,
            imports.READ_RATINGS_CSV_SQL,
            Settings(20, 10, 10, 0.6),
        ),
        (
            factorization.factorize_item_folder,
            imports.READ_ITEM_FILES_SQL,
            Settings(10, 10, 20),
        ),
    ],
    ids=["triples", "item_files"],
)
def test_written_matrices_match_trained_model(spark, any_dir, query, sql, settings):
    cells = query(spark, any_dir).selectExpr(
        "IF(matrix = 'W', 'user', 'item') AS side",
        "IF(matrix = 'W', row_idx, col_idx) + 1 AS id",
        "IF(matrix = 'W', col_idx, row_idx) AS factor",
        *("is_gap", "start_value", "value"),
    )
    ratings = query_rows_with_positive_ids(any_dir, sql)
    zeros = {
        (side, id_): np.zeros(settings.rank)
        for side, ids in zip(("user", "item"), zip(*ratings))
        for id_ in range(1, max(ids) + 1)
    }
    initial = random_initial_vectors(spark, ratings, settings.rank)
    assert_same_vectors(
        assemble_vectors(cells, "start_value"), zeros | initial, tolerance=0
    )
    assert_same_vectors(
        assemble_vectors(cells), zeros | slow.train(ratings, initial, settings)
    )
    assert first_elements(cells, "is_gap") == {key: key not in initial for key in zeros}


def test_final_tracked_mse_matches_written_matrices(spark, data_dir, tmp_path):
    rows = sorted(
        collect_rows(
            factorization.factorize_with_error_tracking(spark, data_dir, tmp_path)
        )
    )
    ratings = query_rows_with_positive_ids(data_dir, imports.READ_RATINGS_CSV_SQL)
    states = slow.states(
        ratings,
        random_initial_vectors(spark, ratings, 10),
        replace(ONE_EPOCH_SETTINGS, reg=0),
    )
    errors = [
        (t, len(ratings), slow.mse(ratings, state)) for t, state in enumerate(states, 1)
    ]
    assert_same_rows(rows, errors)
    written_vectors = {
        (side, id_): np.array(line.split(","), dtype=float)
        for side in ("user", "item")
        for id_, line in enumerate(
            read_published_text(tmp_path / f"{side}s").split(), start=1
        )
    }
    assert slow.mse(ratings, written_vectors) == pytest.approx(rows[-1][2], rel=1e-4)


def test_purchases_map_to_ratings_from_one_to_five(spark, awkward_dir):
    tables = (load_table(spark, awkward_dir, name) for name in ("orders", "lineitem"))
    expected = [(1, 1, 2.0), (1, 2, 5.0), (2, 2, 1.0), (3, 4, 3.0)]
    assert_same_rows(collect_rows(derive_purchase_ratings(*tables)), expected)


def test_factorize_purchases(spark, data_dir):
    ratings = slow.select(
        data_dir,
        """SELECT o_custkey + 1, l_partkey + 1, least(greatest(ceil(max(l_quantity) / 10), 1), 5)
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey
        WHERE o_custkey + l_partkey IS NOT NULL AND isfinite(l_quantity) GROUP BY ALL""",
    )
    states = slow.states(
        ratings, random_initial_vectors(spark, ratings, 4), Settings(4, 4, 4, 0.8, 0.1)
    )
    errors = [
        (t, len(ratings), slow.mse(ratings, state)) for t, state in enumerate(states, 1)
    ]
    assert_same_rows(
        collect_rows(factorization.factorize_purchases(spark, data_dir)), errors
    )
    assert errors[-1][2] < errors[0][2]


def test_stream_user_updates(spark, any_dir):
    result = streams.stream_user_updates(spark, any_dir)
    result = result.selectExpr("'user' AS side", "user_id AS id", "*")
    saved = slow.load_saved_vectors(any_dir)
    expected = {}
    update_counts = {}
    for user, item, rating in slow.load_feed_ratings(any_dir):
        if (h := saved.get(("item", item))) is not None:
            key = ("user", user)
            w = expected.get(key, saved.get(key, np.full(8, 0.5)))
            n = update_counts.get(key, 0)
            expected[key] = w + 2 * (100 + n) ** -0.8 * (rating - w @ h) * h
            update_counts[key] = n + 1
    assert_same_vectors(assemble_vectors(result), expected)
    assert first_elements(result, "n_updates") == update_counts


def test_stream_train_model(spark, any_dir):
    result = streams.stream_train_model(spark, any_dir)
    saved = slow.load_saved_vectors(any_dir)
    feed = slow.load_feed_ratings(any_dir)
    trained = assemble_vectors(result)
    counts = slow.counts(feed)
    assert first_elements(result, "n_seen") == {
        key: counts[key] for key in [*saved, *counts]
    }
    assert all(np.isfinite(vector).all() for vector in trained.values())
    assert all(
        (trained[key] == vector).all()
        for key, vector in saved.items()
        if not counts[key]
    )
    matched = [
        (u, i, r) for u, i, r in feed if ("user", u) in saved and ("item", i) in saved
    ]
    assert slow.mse(matched, trained) < 0.95 * slow.mse(matched, saved)
