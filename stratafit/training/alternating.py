"""Alternating least squares (ALS): solve for all users with items fixed, then vice versa.

Each pass is fully parallel, so it scales with the cluster regardless of data skew. Ratings are not
reshuffled between passes; see :mod:`stratafit.operators.passes`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.errors import EmptyInputError
from stratafit.functions.vectors import (
    build_vector,
    constant_vector,
    dot,
    double_literal,
    seeded_value,
)
from stratafit.model import OTHER_SIDE, Model
from stratafit.operators.factors import NEUTRAL_VALUE
from stratafit.operators.passes import UpdateRule, UserChunks, stage_user_chunks
from stratafit.operators.ratings import RATING_COLUMNS, filter_valid_ratings
from stratafit.operators.ridge import (
    count_moments,
    moments,
    solve_moments,
    solve_ridge,
    solve_moments_column,
)
from stratafit.plans.joins import LookupJoiner, VectorTable, lookup
from stratafit.plans.lineage import materialize, materialize_with_count
from stratafit.plans.summaries import union_all
from stratafit.storage.models import model_of, save_model
from stratafit.storage.versions import VersionStore
from stratafit.validation import require_int, require_positive


def _run_als(
    ratings: DataFrame,
    init_items: Callable[[DataFrame], DataFrame],
    penalties: Sequence[float],
    passes: int,
    global_mean: float | None = None,
) -> DataFrame:
    """Run ALS and return ``(side, id, n, features)``.

    ``init_items`` adds the initial ``features`` to a DataFrame of item ids. If ``global_mean`` is
    given, the first element of every vector is a bias term relative to it.
    """
    require_int("passes", passes, low=1)
    for penalty in penalties:
        require_positive("reg", penalty)
    with stage_user_chunks(ratings, len(penalties)) as user_chunks:
        rated_items_df = user_chunks.wanted if user_chunks else ratings
        items_df = init_items(rated_items_df.selectExpr("item_id AS id").distinct())
        if user_chunks:
            factors_by_side = _fit_partition_local(
                user_chunks, items_df, penalties, passes, global_mean
            )
        else:
            factors_by_side = _fit_with_joins(
                ratings, items_df, penalties, passes, global_mean
            )
    return union_all(
        df.selectExpr(f"'{side}' AS side", "*") for side, df in factors_by_side.items()
    )


def _fit_partition_local(
    user_chunks: UserChunks,
    items_df: DataFrame,
    penalties: Sequence[float],
    passes: int,
    global_mean: float | None,
) -> dict[str, DataFrame]:
    """Run ALS on staged user chunks and return the factor vectors keyed by side.

    The ``sums`` array of each id holds its rating count, followed by the moments of its ratings.
    """

    def compute_terms(y: np.ndarray, x: np.ndarray) -> np.ndarray:
        ones = np.ones((len(y), 1))
        if global_mean is not None:
            x, y = np.hstack([ones, x[:, 1:]]), y - global_mean - x[:, 0]
        return np.hstack([ones, moments(x, y)])

    rank = len(penalties)
    num_moments = count_moments(len(penalties))
    update_rule = UpdateRule(
        rank,
        1 + num_moments,
        compute_terms,
        lambda sums: solve_moments(sums[:, 1:], penalties),
    )
    features_col = solve_moments_column(
        F.slice("sums", 2, num_moments), penalties
    ).alias("features")
    for _ in range(passes):
        fixed_df = materialize(items_df)
        items_df = user_chunks.item_sums(fixed_df, update_rule).select(
            "id", F.expr("bigint(sums[0]) AS n"), features_col
        )
    return {
        "user": user_chunks.user_vectors(fixed_df, update_rule),
        "item": materialize(items_df),
    }


def _fit_with_joins(
    ratings: DataFrame,
    items_df: DataFrame,
    penalties: Sequence[float],
    passes: int,
    global_mean: float | None,
) -> dict[str, DataFrame]:
    """Run ALS with joins and return the factor vectors keyed by side.

    Supports any number of ratings per user, at the cost of shuffling the ratings in every pass.
    """
    regression_exprs = ["features AS x", "rating AS y"]
    if global_mean is not None:
        x_expr = f"array_prepend(slice(features, 2, {len(penalties) - 1}), 1D) AS x"
        regression_exprs = [
            x_expr,
            f"rating - {double_literal(global_mean)} - features[0] AS y",
        ]
    # Cluster ratings by user so that partial aggregation reduces the data before the shuffle.
    joiner = LookupJoiner(materialize(LookupJoiner(ratings).clustered("user_id")))
    fixed_df, num_vectors = materialize_with_count(items_df)
    factors_by_side = {}
    for side in ("user", "item") * passes:
        lookup_df = fixed_df.selectExpr(f"id AS {OTHER_SIDE[side]}_id", "features")
        vector_table = VectorTable(lookup_df, num_vectors, len(penalties))
        # A shuffle join spreads each id's rows across partitions. Recluster them before aggregating,
        # because a row's normal equation terms are several times larger than the row itself.
        can_broadcast = vector_table.fits_broadcast()
        joined_df = (
            joiner.join(vector_table)
            if can_broadcast
            else joiner.clustered(f"{side}_id", vector_table)
        )
        observations_df = joined_df.selectExpr(f"{side}_id AS id", *regression_exprs)
        fixed_df, num_vectors = materialize_with_count(
            solve_ridge(observations_df, ["id"], penalties)
        )
        factors_by_side[side] = fixed_df
    return factors_by_side


def fit_als(ratings: DataFrame, saved: Model, reg: float, passes: int) -> Model:
    """Minimize the regularized squared loss, warm-starting from the saved item vectors."""

    def init_items(item_ids_df: DataFrame) -> DataFrame:
        neutral_expr = constant_vector(NEUTRAL_VALUE, saved.rank)
        return item_ids_df.join(saved.side("item"), "id", "left").selectExpr(
            "id", f"coalesce(features, {neutral_expr}) AS features"
        )

    ratings = filter_valid_ratings(ratings).select(*RATING_COLUMNS)
    return Model(_run_als(ratings, init_items, [reg] * saved.rank, passes), saved.rank)


@dataclass(frozen=True)
class BiasedModel:
    """Predicts ``global_mean`` plus the user and item biases plus the dot product of their vectors."""

    factors: Model
    global_mean: float

    def save(self, path: str) -> "BiasedModel":
        """Publish the biases and vectors as one table and return the stored model."""
        stored_factors = save_model(self.factors, path, global_mean=self.global_mean)
        return BiasedModel(stored_factors, self.global_mean)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BiasedModel":
        """Load the current model version from ``path``."""
        version = VersionStore(spark, path).current()
        return cls(model_of(spark, version), version.notes["global_mean"])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and its four component columns; terms involving an unknown id are 0."""
        users_df = self.factors.side("user").selectExpr(
            "id AS user_id", "bias AS u", "features AS w"
        )
        items_df = self.factors.side("item").selectExpr(
            "id AS item_id", "bias AS i", "features AS h"
        )
        terms_df = lookup(df, users_df, items_df).selectExpr(
            *df.columns,
            f"{double_literal(self.global_mean)} AS global_mean",
            "coalesce(u, 0) AS user_bias",
            "coalesce(i, 0) AS item_bias",
            f"coalesce({dot('w', 'h', self.factors.rank)}, 0) AS interaction",
        )
        prediction_expr = "global_mean + user_bias + item_bias + interaction"
        return terms_df.selectExpr("*", f"{prediction_expr} AS prediction")


def fit_with_biases(
    ratings: DataFrame,
    rank: int = 4,
    reg: float = 8.0,
    bias_reg: float = 3.0,
    passes: int = 4,
    seed: int = 42,
) -> BiasedModel:
    """Fit a bias and a factor vector for every rated id, centered on the global mean rating.

    The bias is solved as an intercept: a leading vector element whose regressor is the constant 1.
    """
    require_int("rank", rank, low=1)
    ratings = filter_valid_ratings(ratings).select(*RATING_COLUMNS)
    global_mean = ratings.selectExpr("avg(rating)").first()[0]
    if global_mean is None:
        raise EmptyInputError
    random_expr = build_vector(
        rank, lambda i: seeded_value("'item'", "id", i, seed) + " - 0.5D"
    )
    init_expr = f"array_prepend({random_expr}, 0D) AS features"
    penalties = [bias_reg] + [reg] * rank
    factors_expr = f"slice(features, 2, {rank})"
    fitted_df = _run_als(
        ratings,
        lambda ids_df: ids_df.selectExpr("id", init_expr),
        penalties,
        passes,
        global_mean,
    )
    vectors_df = fitted_df.selectExpr(
        "side", "id", "n", "features[0] AS bias", f"{factors_expr} AS features"
    )
    return BiasedModel(Model(vectors_df, rank), global_mean)
