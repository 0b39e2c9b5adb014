"""Queries that expose individual training steps: initialization, factor lookup and gradients."""

from pyspark.sql import DataFrame, SparkSession

from stratafit.model import explode_factors
from stratafit.operators import factors, gradients
from stratafit.operators.ratings import RATING_COLUMNS
from stratafit.queries.inputs import (
    INPUTS_SQL,
    SAVED_RANK,
    SEED,
    history,
    load_saved_model,
)

# Step size of the first SGD update with a decay exponent of 0.8.
INITIAL_STEP_SIZE = 100**-0.8


def init_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize seeded random rank-10 factors for every rated id, with its rating count."""
    return factors.init_factors(history(spark, data_dir), rank=10, seed=SEED).elements(
        "n"
    )


def attach_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to its saved user and item vectors, randomly initializing missing ones."""
    ratings = history(spark, data_dir)
    joined_df = gradients.attach_factors(
        ratings, load_saved_model(spark, data_dir), SEED
    )
    factor_exprs = ("factor", "value AS w", "h[factor] AS h")
    return explode_factors(
        joined_df,
        "w",
        *RATING_COLUMNS,
        *factor_exprs,
        "w_fresh",
        "h_fresh",
        "n_user",
        "n_item",
    )


def _compute_sgd_steps(spark: SparkSession, data_dir: str, reg: float) -> DataFrame:
    ratings = history(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    joined_df = gradients.attach_factors(ratings, model, with_counts=reg > 0)
    updated_df = gradients.sgd_step(joined_df, SAVED_RANK, INITIAL_STEP_SIZE, reg)
    return explode_factors(
        updated_df,
        "w_new",
        *RATING_COLUMNS,
        "factor",
        "value AS w_new",
        "h_new[factor] AS h_new",
    )


def _build_sgd_step_sql(reg: float) -> str:
    return f"""{INPUTS_SQL},
attached AS (
    SELECT user_id, item_id, rating,
        coalesce(w, repeat([0.5::DOUBLE], {SAVED_RANK})) AS old_w,
        coalesce(h, repeat([0.5::DOUBLE], {SAVED_RANK})) AS old_h,
        rating - list_dot_product(old_w, old_h) AS e,
        count(*) OVER (PARTITION BY user_id) AS n_user,
        count(*) OVER (PARTITION BY item_id) AS n_item
    FROM scored)
SELECT user_id, item_id, rating, f - 1 AS factor,
    old_w[f] + 2 * pow(100, -0.8) * (e * old_h[f] - {reg} * old_w[f] / n_user) AS w_new,
    old_h[f] + 2 * pow(100, -0.8) * (e * old_w[f] - {reg} * old_h[f] / n_item) AS h_new
FROM attached, range(1, {SAVED_RANK + 1}) positions(f)
"""


def sgd_step_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one independent SGD step per rating from the saved model, with L2 regularization."""
    return _compute_sgd_steps(spark, data_dir, reg=1.0)


SGD_STEP_L2_SQL = _build_sgd_step_sql(reg=1.0)


def sgd_step_nzsl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one independent SGD step per rating from the saved model, without regularization."""
    return _compute_sgd_steps(spark, data_dir, reg=0.0)


SGD_STEP_NZSL_SQL = _build_sgd_step_sql(reg=0.0)


def loss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full loss gradient at the saved model to find ids far from convergence."""
    gradient_df = gradients.loss_gradient(
        history(spark, data_dir), load_saved_model(spark, data_dir), reg=1.0
    )
    return explode_factors(
        gradient_df, "gradient", "side", "id", "factor", "n", "value AS gradient"
    )


LOSS_GRADIENT_SQL = f"""{INPUTS_SQL},
ends AS (
    SELECT 'user' AS side, user_id AS id, w AS own, h AS other, residual FROM scored
    UNION ALL SELECT 'item', item_id, h, w, residual FROM scored)
SELECT side, id, factor, count(*) AS n,
    2 * coalesce(any_value(own[factor + 1]), 0)
        - 2 * sum(residual * coalesce(other[factor + 1], 0)) AS gradient
FROM ends, range({SAVED_RANK}) f(factor) GROUP BY side, id, factor
"""
