"""Initialize, validate and densify factor tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stratafit.errors import MatrixTooLargeError
from stratafit.functions.vectors import (
    all_finite,
    constant_vector,
    is_valid_vector,
    max_abs,
    seeded_vector,
    sum_terms,
)
from stratafit.model import SIDES, Model, join_by_id
from stratafit.operators.ratings import count_ratings_by_id
from stratafit.plans.numbering import fill_missing_ids
from stratafit.storage.quarantine import Quarantine
from stratafit.validation import require_choice, require_int

# Mean of the random initialization, used as the default for ids added to a trained model.
NEUTRAL_VALUE = 0.5

# About 2.5 TB of text in scientific notation.
MAX_DENSE_CELLS = 10**11


def _vector_error_expr(rank: int) -> str:
    """Return SQL for the validation error of ``features``, or null if the vector is valid."""
    return f"""CASE
        WHEN features IS NULL THEN 'missing'
        WHEN size(features) != {rank} THEN 'bad_length'
        WHEN NOT {all_finite("features")} THEN 'not_finite'
    END"""


def model_from_valid_factors(factors: DataFrame, rank: int) -> Model:
    """Build a model from the ``(side, id, features)`` rows that have ``rank`` finite values."""
    require_int("rank", rank, low=1)
    return Model(factors.filter(is_valid_vector("features", rank)), rank)


def init_factors(ratings: DataFrame, rank: int, seed: int) -> Model:
    """Initialize each rated id with its rating count ``n`` and seeded uniform values in [0, 1)."""
    return cold_start(count_ratings_by_id(ratings), rank, seed)


def cold_start(counts: DataFrame, rank: int, seed: int) -> Model:
    """Initialize a model with seeded random vectors for the ids in ``(side, id, n)``."""
    require_int("rank", rank, low=1)
    require_int("seed", seed)
    features_expr = seeded_vector("side", "id", rank, seed)
    return Model(counts.selectExpr("*", f"{features_expr} AS features"), rank)


def warm_start(saved_model: Model, counts: DataFrame) -> Model:
    """Initialize a model from all saved vectors, with defaults for new ids in ``(side, id, n)``."""
    default_vector = constant_vector(NEUTRAL_VALUE, saved_model.rank)
    joined = join_by_id(
        counts, saved_model.vectors.select("side", "id", "features"), "full"
    )
    vectors = joined.selectExpr(
        "side",
        "id",
        "coalesce(n, 0) AS n",
        f"coalesce(features, {default_vector}) AS features",
    )
    return Model(vectors, saved_model.rank)


@dataclass(frozen=True)
class DenseFactors:
    """Dense factor table with one ``(id, is_gap, features)`` row per id from 1 to ``last_id``."""

    rows: DataFrame
    last_id: int
    rank: int


def require_dense_size(side: str, last_id: int, rank: int, max_cells: int) -> None:
    """Raise ``MatrixTooLargeError`` if the dense matrix would exceed ``max_cells`` cells."""
    if last_id * rank > max_cells:
        raise MatrixTooLargeError(
            f"{side} ids up to {last_id} at rank {rank} need {last_id * rank} cells, above the"
            f" limit of {max_cells}; renumber the ids or raise the limit"
        )


def densify(
    factors: DataFrame,
    side: str,
    rank: int,
    quarantine: Quarantine | None = None,
    max_cells: int = MAX_DENSE_CELLS,
) -> DenseFactors:
    """Fill one side's id gaps in ``(side, id, features)`` with zero vectors, so position equals id.

    Invalid vectors are dropped, as are ids below 1, which have no row position.
    """
    require_choice("side", side, SIDES)
    vectors = factors.filter(f"side = '{side}'").select("id", "features")
    is_valid = f"(id >= 1 AND {is_valid_vector('features', rank)})"
    last_id, rejected_count = vectors.selectExpr(
        f"coalesce(max(id) FILTER (WHERE {is_valid}), 0)",
        f"count_if({is_valid} IS NOT TRUE)",
    ).first()
    if quarantine:
        reason_expr = f"coalesce({_vector_error_expr(rank)}, 'low_id') AS reason"
        rejected = vectors.filter(f"{is_valid} IS NOT TRUE").selectExpr(
            "*", reason_expr
        )
        quarantine.take(f"{side}_vectors", rejected, rejected_count)
    require_dense_size(side, last_id, rank, max_cells)
    dense_rows = fill_missing_ids(vectors.filter(is_valid), last_id).selectExpr(
        "id",
        "features IS NULL AS is_gap",
        f"coalesce(features, {constant_vector(0.0, rank)}) AS features",
    )
    return DenseFactors(dense_rows, last_id, rank)


def audit_factors(factors: DataFrame, ratings: DataFrame, rank: int) -> DataFrame:
    """Return the ``status`` and ``norm`` of every id that has ratings or a row in ``factors``."""
    joined = join_by_id(count_ratings_by_id(ratings), factors, "full")
    validated = joined.selectExpr(
        "*", f"{_vector_error_expr(rank)} AS damage", f"{max_abs('features')} AS peak"
    )
    # Scale by the largest absolute value to avoid overflow or underflow when squaring.
    sum_of_squares = sum_terms(rank, lambda i: f"pow(features[{i}] / peak, 2)")
    return validated.selectExpr(
        "side",
        "id",
        "coalesce(n, 0) AS n_ratings",
        """CASE
            WHEN damage IS NOT NULL THEN damage
            WHEN peak = 0 THEN 'zero'
            WHEN n IS NULL THEN 'unused'
            ELSE 'ok'
        END AS status""",
        f"""CASE
            WHEN damage IS NOT NULL THEN NULL
            WHEN peak = 0 THEN 0D
            ELSE peak * sqrt({sum_of_squares})
        END AS norm""",
    )
