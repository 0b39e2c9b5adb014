"""Gradients of the training loss, per rating and aggregated per vector.

The loss is the sum of ``(rating - dot(w, h))^2`` plus ``reg`` times the squared L2 norm of every
rated vector. SGD steps distribute a vector's penalty evenly across its ratings.
"""

from pyspark.sql import DataFrame

from stratafit.functions.vectors import (
    build_vector,
    constant_vector,
    dot,
    double_literal,
    seeded_vector,
)
from stratafit.model import SIDES, Model
from stratafit.operators.factors import NEUTRAL_VALUE
from stratafit.operators.ratings import CELL_KEY, count_ratings_for_side
from stratafit.operators.scoring import get_vector_lookup, join_vectors
from stratafit.plans.concurrency import parallel_map
from stratafit.plans.joins import LookupJoiner, VectorTable
from stratafit.plans.lineage import materialize_with_count
from stratafit.plans.sizing import ensure_parallelism
from stratafit.plans.summaries import aggregate
from stratafit.validation import require_non_negative


def attach_factors(
    ratings: DataFrame, model: Model, seed: int | None = None, with_counts: bool = True
) -> DataFrame:
    """Add ``w`` and ``h``, with ``w_fresh`` and ``h_fresh`` set where the model has no vector.

    Missing vectors are randomly initialized from ``seed``, or filled with ``NEUTRAL_VALUE`` if no
    seed is given. ``with_counts`` adds the user and item rating counts, ``n_user`` and ``n_item``.
    """

    def default_vector_expr(side: str) -> str:
        if seed is None:
            return constant_vector(NEUTRAL_VALUE, model.rank)
        return seeded_vector(f"'{side}'", f"{side}_id", model.rank, seed)

    def build_lookup_table(side: str) -> DataFrame | VectorTable:
        if not with_counts:
            return get_vector_lookup(model, side)
        # Pre-join counts and vectors by id so that the ratings need only one join per side.
        vectors = model.users() if side == "user" else model.items()
        counts_with_vectors = count_ratings_for_side(ratings, side).join(
            vectors, f"{side}_id", "left"
        )
        return VectorTable(*materialize_with_count(counts_with_vectors), model.rank + 1)

    joiner = LookupJoiner(ensure_parallelism(ratings, *CELL_KEY), keys_like=ratings)
    return joiner.join_wide(
        *parallel_map(ratings.sparkSession, build_lookup_table, SIDES)
    ).selectExpr(
        "* EXCEPT (w, h)",
        f"coalesce(w, {default_vector_expr('user')}) AS w",
        f"coalesce(h, {default_vector_expr('item')}) AS h",
        "w IS NULL AS w_fresh",
        "h IS NULL AS h_fresh",
    )


def sgd_step(
    ratings_with_factors: DataFrame, rank: int, step: float | str, reg: float = 0.0
) -> DataFrame:
    """Add ``w_new`` and ``h_new`` by taking one independent SGD step per rating from ``w`` and ``h``.

    ``step`` is a number or a column name. Regularization requires ``n_user`` and ``n_item``.
    """
    require_non_negative("reg", reg)
    step_expr = step if isinstance(step, str) else double_literal(step)

    def update_expr(vector_col: str, other_col: str, count_col: str) -> str:
        penalty = f" - {double_literal(reg)} * own / {count_col}" if reg else ""
        element_expr = f"own + 2 * {step_expr} * (_residual * other{penalty})"
        return f"zip_with({vector_col}, {other_col}, (own, other) -> {element_expr})"

    return ratings_with_factors.selectExpr(
        "*", f"rating - {dot('w', 'h', rank)} AS _residual"
    ).selectExpr(
        *ratings_with_factors.columns,
        f"{update_expr('w', 'h', 'n_user')} AS w_new",
        f"{update_expr('h', 'w', 'n_item')} AS h_new",
    )


def loss_gradient(ratings: DataFrame, model: Model, reg: float) -> DataFrame:
    """Return ``(side, id, n, gradient)`` for every rated id, treating missing vectors as zeros."""
    require_non_negative("reg", reg)
    rank = model.rank
    residuals = join_vectors(ratings, model).selectExpr(
        "*", f"rating - coalesce({dot('w', 'h', rank)}, 0) AS residual"
    )
    unpivoted = residuals.selectExpr(
        "residual",
        "stack(2, 'user', user_id, h, 'item', item_id, w) AS (side, id, other)",
    )
    sum_exprs = ", ".join(
        f"coalesce(sum(residual * other[{i}]), 0)" for i in range(rank)
    )
    weighted_sums = aggregate(
        unpivoted, ["side", "id"], "count(*) AS n", f"array({sum_exprs}) AS pull"
    )
    gradient_expr = build_vector(
        rank,
        lambda i: f"2 * {double_literal(reg)} * coalesce(features[{i}], 0) - 2 * pull[{i}]",
    )
    vectors = model.vectors.select("side", "id", "features")
    return weighted_sums.join(vectors, ["side", "id"], "left").selectExpr(
        "side", "id", "n", f"{gradient_expr} AS gradient"
    )
