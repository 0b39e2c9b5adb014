"""Queries that evaluate the saved model on historical and new ratings."""

from pyspark.sql import DataFrame, SparkSession

from stratafit.functions.vectors import max_abs
from stratafit.model import Model
from stratafit.operators import evaluation, factors, scoring
from stratafit.plans.lineage import materialize
from stratafit.plans.sizing import ensure_parallelism
from stratafit.queries.imports import MATRIX_LINES_SQL
from stratafit.queries.inputs import (
    INPUTS_SQL,
    SAVED_RANK,
    SEED,
    history,
    load_feed_ratings,
    load_saved_model,
)
from stratafit.sources.dense import LINE_VALUES_EXPR
from stratafit.sources.tables import load_factors, load_table

PREVIOUS_RANK = 4


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's prediction and residual for every rating."""
    return scoring.predict(history(spark, data_dir), load_saved_model(spark, data_dir))


PREDICT_SQL = f"""{INPUTS_SQL}
SELECT user_id, item_id, rating, known, prediction, residual FROM scored
"""


def reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each request's dense submatrix and compare it with the observed ratings."""
    requests = load_table(spark, data_dir, "score_requests")
    return scoring.reconstruct(
        requests, history(spark, data_dir), load_saved_model(spark, data_dir)
    )


RECONSTRUCT_SQL = f"""{INPUTS_SQL}
SELECT request_id, user_id, item_id, coalesce(total, 0) AS observed,
    coalesce(list_dot_product(w, h), 0) AS prediction, observed - prediction AS diff
FROM (SELECT DISTINCT request_id, user_id FROM score_requests WHERE user_id IS NOT NULL)
JOIN (SELECT DISTINCT request_id, item_id FROM score_requests WHERE item_id IS NOT NULL)
    USING (request_id)
LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
LEFT JOIN (SELECT user_id, item_id, sum(rating) AS total FROM used GROUP BY ALL)
    USING (user_id, item_id)
"""


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MSE on the rating history, once with duplicate cells kept and once summed."""
    errors = evaluation.reconstruction_error(
        history(spark, data_dir), load_saved_model(spark, data_dir)
    )
    return errors.drop("n_cells")


RECONSTRUCTION_ERROR_SQL = f"""{INPUTS_SQL}
SELECT unnest(['keep', 'sum']) AS duplicates, count(*) AS n,
    unnest([avg(residual ^ 2), avg((total - prediction) ^ 2)]) AS mse
FROM (SELECT *, sum(rating) OVER (PARTITION BY user_id, item_id) AS total FROM scored)
"""


def approx_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the MSE from a 5% sample of the ratings."""
    ratings = history(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    row_key = "_metadata.file_name, _metadata.row_index"
    return evaluation.estimate_mse(ratings, model, 0.05, SEED, row_key=row_key)


def regularized_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's training loss: squared error plus user and item L2 penalties."""
    ratings = history(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    return evaluation.regularized_loss(ratings, model, reg=1.0)


REGULARIZED_LOSS_SQL = f"""{INPUTS_SQL},
lengths AS (
    SELECT side, list_dot_product(features, features) AS squares
    FROM vectors JOIN counts USING (side, id))
SELECT *, squared_error + user_penalty + item_penalty AS loss FROM (
    SELECT count(*) AS n, coalesce(sum(residual ^ 2), 0) AS squared_error,
        (SELECT coalesce(sum(squares), 0) FROM lengths WHERE side = 'user') AS user_penalty,
        (SELECT coalesce(sum(squares), 0) FROM lengths WHERE side = 'item') AS item_penalty
    FROM scored)
"""


def full_matrix_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-user squared error of the full product against the zero-filled rating matrix."""
    return evaluation.full_matrix_error(
        history(spark, data_dir), load_saved_model(spark, data_dir)
    )


FULL_MATRIX_ERROR_SQL = f"""{INPUTS_SQL},
ids AS (SELECT side, id FROM counts UNION SELECT side, id FROM vectors),
matrix AS (
    SELECT user_id, total, (coalesce(total, 0) - coalesce(list_dot_product(w, h), 0)) ^ 2 AS square
    FROM (SELECT u.id AS user_id, i.id AS item_id FROM (FROM ids WHERE side = 'user') u
          LEFT JOIN (FROM ids WHERE side = 'item') i ON true)
    LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
    LEFT JOIN (SELECT user_id, item_id, sum(rating) AS total FROM used GROUP BY ALL)
        USING (user_id, item_id))
SELECT user_id, count(total) AS n_cells,
    coalesce(sum(square) FILTER (total IS NOT NULL), 0) AS sq_diff_rated, sum(square) AS sq_diff_all
FROM matrix GROUP BY user_id
"""


def error_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics per user and item, to find those the model fits poorly or cannot score."""
    return evaluation.error_by_id(
        history(spark, data_dir), load_saved_model(spark, data_dir)
    )


ERROR_BY_ID_SQL = f"""{INPUTS_SQL},
ends AS (
    SELECT unnest(['user', 'item']) AS side, unnest([user_id, item_id]) AS id,
        IF(known, residual, NULL) AS e
    FROM scored)
SELECT side, id, count(*) AS n, count(e) AS n_known, avg(e) AS mean_residual, avg(e * e) AS mse,
    max(abs(e)) AS max_abs_residual
FROM ends GROUP BY ALL
"""


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error on the feed, bucketed by the user's and item's historical rating counts."""
    return evaluation.error_by_support(
        load_feed_ratings(spark, data_dir),
        history(spark, data_dir),
        load_saved_model(spark, data_dir),
    )


ERROR_BY_SUPPORT_SQL = f"""{INPUTS_SQL},
bands AS (SELECT side, id, pow(10, floor(log10(n + 0.5)))::BIGINT AS band FROM counts)
SELECT coalesce(u.band, 0) AS user_band, coalesce(i.band, 0) AS item_band, count(*) AS n,
    count(residual) AS n_known, avg(residual ^ 2) AS mse
FROM scored_messages
LEFT JOIN (FROM bands WHERE side = 'user') u ON u.id = user_id
LEFT JOIN (FROM bands WHERE side = 'item') i ON i.id = item_id
GROUP BY ALL
"""


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 5th, 50th and 95th percentiles of each item's residuals."""
    ratings = history(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    return evaluation.residual_quantiles(ratings, model, percents=(5, 50, 95))


def _load_previous_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the model exported as ``w.csv`` and ``h.csv``, skipping zero vectors and malformed lines."""
    lines = load_table(spark, data_dir, "matrix_lines").filter(
        "file_name IN ('w.csv', 'h.csv')"
    )
    parsed = ensure_parallelism(lines, "line_no").selectExpr(
        "IF(file_name = 'w.csv', 'user', 'item') AS side",
        "line_no AS id",
        f"{LINE_VALUES_EXPR} AS features",
    )
    nonzero_factors = materialize(parsed).filter(f"{max_abs('features')} > 0")
    return factors.model_from_valid_factors(nonzero_factors, PREVIOUS_RANK)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model with the previous export and two mean baselines on the feed."""
    models = {
        "current": load_saved_model(spark, data_dir),
        "previous": _load_previous_model(spark, data_dir),
    }
    return evaluation.compare_models(
        load_feed_ratings(spark, data_dir), history(spark, data_dir), models
    )


COMPARE_MODELS_SQL = f"""{INPUTS_SQL}, {MATRIX_LINES_SQL},
old AS MATERIALIZED (
    SELECT * FROM matrix_numbers WHERE len(numbers) = {PREVIOUS_RANK}
    AND list_count(numbers) = {PREVIOUS_RANK} AND len([x FOR x IN numbers IF x != 0]) > 0),
residuals AS (
    SELECT [residual, rating - list_dot_product(a.numbers, b.numbers),
        rating - (SELECT avg(rating) FROM used), rating - item_mean] AS each
    FROM scored_messages
    LEFT JOIN (SELECT item_id, avg(rating) AS item_mean FROM used GROUP BY ALL) USING (item_id)
    LEFT JOIN (FROM old WHERE file_name = 'w.csv') a ON a.line_no = user_id
    LEFT JOIN (FROM old WHERE file_name = 'h.csv') b ON b.line_no = item_id)
SELECT model, count(each[i]) AS n_covered, avg(each[i] ^ 2) AS mse_covered,
    count(*) FILTER (list_count(each) = 4) AS n_common,
    avg(each[i] ^ 2) FILTER (list_count(each) = 4) AS mse_common
FROM (VALUES (1, 'current'), (2, 'previous'), (3, 'global_mean'), (4, 'item_mean')) m(i, model)
LEFT JOIN residuals ON true GROUP BY model
"""


def audit_saved_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the saved model for missing, invalid, zero and unused vectors."""
    return factors.audit_factors(
        load_factors(spark, data_dir), history(spark, data_dir), SAVED_RANK
    )


AUDIT_SAVED_FACTORS_SQL = f"""{INPUTS_SQL}
SELECT side, id, coalesce(n, 0) AS n_ratings,
    CASE WHEN features IS NULL THEN 'missing'
        WHEN len(features) != {SAVED_RANK} THEN 'bad_length'
        WHEN sound IS NULL THEN 'not_finite'
        WHEN len([x FOR x IN sound IF x != 0]) = 0 THEN 'zero'
        WHEN n IS NULL THEN 'unused' ELSE 'ok' END AS status,
    sqrt(list_dot_product(sound, sound)) AS norm
FROM counts FULL JOIN factors USING (side, id)
LEFT JOIN (SELECT side, id, features AS sound FROM vectors) USING (side, id)
"""
