"""Model error metrics: overall, per id, by support, and estimated from samples."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stratafit.functions.vectors import dot, double_literal, seeded_value
from stratafit.model import SIDES, Model
from stratafit.operators.linalg import multiply, triangular_factor
from stratafit.operators.ratings import (
    CELL_KEY,
    RATING_COLUMNS,
    aggregate_cells,
    get_distinct_ids,
    count_ratings_for_side,
)
from stratafit.operators.scoring import predict, score, join_vectors
from stratafit.plans.joins import lookup
from stratafit.plans.lineage import materialize
from stratafit.plans.summaries import aggregate, combine_single_rows, union_all
from stratafit.validation import require_int, require_non_negative, require_positive

# The rank error of approx_percentile is at most 1 / QUANTILE_ACCURACY of a group's rows.
QUANTILE_ACCURACY = 1_000
COPY_BATCH_SIZE = 1 << 16

COUNT_EXPRS = ("count(*) AS n", "count_if(known) AS n_known")
KNOWN_MSE_EXPR = "avg(residual * residual) FILTER (WHERE known) AS mse"


def reconstruction_error(ratings: DataFrame, model: Model) -> DataFrame:
    """Compute the mean squared error over all ratings under two duplicate-handling strategies.

    ``keep`` evaluates each rating as is. ``sum`` replaces each rating with the sum of its cell,
    as in a sparse matrix built from the triples. Each cell is scored once for both strategies.
    """
    cell_stats = aggregate(
        ratings,
        CELL_KEY,
        "count(*) AS n_obs",
        "sum(rating) AS total",
        "var_pop(rating) AS spread",
    )
    metrics = score(cell_stats, model, keys_like=ratings).selectExpr(
        "coalesce(sum(n_obs), 0) AS n",
        "count(*) AS n_cells",
        "sum(n_obs * (spread + pow(total / n_obs - prediction, 2))) / sum(n_obs) AS kept",
        "sum(n_obs * pow(total - prediction, 2)) / sum(n_obs) AS summed",
    )
    return metrics.selectExpr(
        "*", "stack(2, 'keep', kept, 'sum', summed) AS (duplicates, mse)"
    ).select("duplicates", "n", "n_cells", "mse")


def estimate_mse(
    ratings: DataFrame,
    model: Model,
    fraction: float,
    seed: int,
    row_key: str | None = None,
) -> DataFrame:
    """Estimate the mean squared error and its standard error from a Bernoulli sample.

    Only sampled rows are scored. Exact duplicates are sampled independently by hashing the seed,
    the rating and a per-duplicate key. If the SQL expression ``row_key`` supplies that key,
    sampling happens during the scan. Otherwise duplicates are numbered, which requires a shuffle
    but makes the sample independent of the storage layout.
    """
    require_positive("fraction", fraction, high=1)
    require_int("seed", seed)
    keyed, duplicate_key = (
        (ratings, f"xxhash64({row_key})")
        if row_key
        else (_number_duplicates(ratings), "copy")
    )
    random_expr = seeded_value(
        "rating", "xxhash64(user_id, item_id)", duplicate_key, seed
    )
    sample = keyed.filter(f"{random_expr} < {double_literal(fraction)}").select(
        *RATING_COLUMNS
    )
    predictions = predict(materialize(sample), model)
    return combine_single_rows(
        ratings.selectExpr("count(*) AS n_ratings"),
        predictions.selectExpr(
            "count(*) AS n_sampled",
            "avg(residual * residual) AS mse",
            "try_divide(stddev_samp(residual * residual), sqrt(count(*))) AS std_error",
        ),
    )


def _number_duplicates(ratings: DataFrame) -> DataFrame:
    """Add a ``copy`` column that numbers the rows in each group of exact duplicates."""
    return (
        aggregate(ratings, RATING_COLUMNS, "count(*) AS n")
        .selectExpr("*", f"explode(sequence(1L, n, {COPY_BATCH_SIZE}L)) AS first")
        .selectExpr("*", f"least(n, first + {COPY_BATCH_SIZE - 1}) AS last")
        .selectExpr("*", "explode(sequence(first, last)) AS copy")
    )


def regularized_loss(ratings: DataFrame, model: Model, reg: float) -> DataFrame:
    """Compute the training loss, broken down into squared error and each side's L2 penalty."""
    require_non_negative("reg", reg)
    errors = predict(ratings, model).selectExpr(
        "count(*) AS n", "coalesce(sum(residual * residual), 0) AS squared_error"
    )
    rated_vectors = model.vectors.join(
        get_distinct_ids(ratings), ["side", "id"], "left_semi"
    )
    squared_norms = rated_vectors.selectExpr(
        "side", f"{dot('features', 'features', model.rank)} AS squares"
    )
    penalties = squared_norms.selectExpr(
        *(
            f"{double_literal(reg)} * coalesce(sum(squares) FILTER (WHERE side = '{side}'), 0)"
            f" AS {side}_penalty"
            for side in SIDES
        )
    )
    return combine_single_rows(errors, penalties).selectExpr(
        "*", "squared_error + user_penalty + item_penalty AS loss"
    )


def full_matrix_error(ratings: DataFrame, model: Model) -> DataFrame:
    """Compute each user's squared error between ``WH`` and the zero-filled matrix of cell sums.

    The product is never materialized. With ``H = QR``, a user's squared predictions over all items
    sum to ``|Rw|^2``, so only the rated cells need a correction.
    """
    r_factor = triangular_factor(model.items(), "h", model.rank)
    projected = model.users().select(
        "user_id", multiply("w", r_factor.T).alias("image")
    )
    error_terms = union_all(
        [
            projected.selectExpr(
                "user_id", f"{dot('image', 'image', model.rank)} AS unrated"
            ),
            score(aggregate_cells(ratings), model, keys_like=ratings).selectExpr(
                "user_id",
                "pow(value - prediction, 2) AS rated",
                "-pow(prediction, 2) AS unrated",
            ),
        ]
    )
    return aggregate(
        error_terms,
        ["user_id"],
        "count(rated) AS n_cells",
        "coalesce(sum(rated), 0) AS sq_diff_rated",
        "coalesce(sum(rated), 0) + greatest(sum(unrated), 0) AS sq_diff_all",
    )


def error_by_id(ratings: DataFrame, model: Model) -> DataFrame:
    """Compute rating counts and residual statistics over ``known`` ratings per user and item."""
    unpivoted = predict(ratings, model).selectExpr(
        "IF(known, residual, NULL) AS error",
        "stack(2, true, user_id, false, item_id) AS (is_user, id)",
    )
    # Each task shuffles partial aggregates for every item it sees, so both means share one count.
    sums = aggregate(
        unpivoted,
        ["is_user", "id"],
        "count(*) AS n",
        "count(error) AS n_known",
        "sum(error) AS total",
        "sum(error * error) AS squares",
        "max(abs(error)) AS max_abs_residual",
    )
    return sums.selectExpr(
        "IF(is_user, 'user', 'item') AS side",
        "id",
        "n",
        "n_known",
        "try_divide(total, n_known) AS mean_residual",
        "try_divide(squares, n_known) AS mse",
        "max_abs_residual",
    )


def error_by_support(
    new_ratings: DataFrame, history: DataFrame, model: Model
) -> DataFrame:
    """Compute the error on new ratings, bucketed by each side's past rating count in powers of 10."""
    counts = (count_ratings_for_side(history, side) for side in SIDES)
    with_support = lookup(predict(new_ratings, model), *counts, keys_like=new_ratings)
    band_exprs = [
        f"coalesce(bigint(rpad('1', length(string(n_{side})), '0')), 0) AS {side}_band"
        for side in SIDES
    ]
    return aggregate(with_support, band_exprs, *COUNT_EXPRS, KNOWN_MSE_EXPR)


def residual_quantiles(
    ratings: DataFrame, model: Model, percents: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles of each item's ``known`` residuals using mergeable sketches."""
    for percent in percents:
        require_int("percent", percent, low=0, high=100)
    fractions = ", ".join(double_literal(percent / 100) for percent in percents)
    item_quantiles = aggregate(
        predict(ratings, model).filter("known"),
        ["item_id"],
        "count(*) AS n",
        f"approx_percentile(residual, array({fractions}), {QUANTILE_ACCURACY}) AS quantiles",
    )
    stack_args = ", ".join(
        f"{percent}L, n, quantiles[{i}]" for i, percent in enumerate(percents)
    )
    return item_quantiles.selectExpr(
        "item_id", f"stack({len(percents)}, {stack_args}) AS (percent, n, residual)"
    )


def compare_models(
    new_ratings: DataFrame, history: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Compare models on new ratings against global-mean and item-mean baselines from ``history``.

    Each is evaluated on the rows it covers and, for a fair comparison, on the rows covered by all.
    """
    global_mean = history.selectExpr("avg(rating)").first()[0]
    item_means = aggregate(history, ["item_id"], "avg(rating) AS item_mean")
    predictions = lookup(new_ratings.select(*RATING_COLUMNS), item_means).selectExpr(
        "*",
        f"{'double(NULL)' if global_mean is None else double_literal(global_mean)} AS global_mean",
    )
    for name, model in models.items():
        predictions = join_vectors(
            predictions, model, keys_like=new_ratings
        ).selectExpr("* EXCEPT (w, h)", f"{dot('w', 'h', model.rank)} AS `{name}`")
    model_names = [*models, "global_mean", "item_mean"]
    is_common = " AND ".join(f"`{name}` IS NOT NULL" for name in model_names)
    metric_structs = ", ".join(
        f"""struct(
            '{name}' AS model,
            count(`{name}`) AS n_covered,
            avg(pow(rating - `{name}`, 2)) AS mse_covered,
            count_if({is_common}) AS n_common,
            avg(pow(rating - `{name}`, 2)) FILTER (WHERE {is_common}) AS mse_common)"""
        for name in model_names
    )
    return predictions.selectExpr(f"array({metric_structs}) AS results").selectExpr(
        "inline(results)"
    )
