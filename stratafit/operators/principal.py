"""Convert a model to orthogonal factors of decreasing strength, preserving its predictions."""

import numpy as np
from pyspark.sql import DataFrame

from stratafit.functions.vectors import dot, double_literal
from stratafit.model import SIDES, Model
from stratafit.operators.linalg import triangular_factor
from stratafit.plans.summaries import aggregate, union_all

# Factors below this fraction of the largest singular value are rounding noise and are set to zero.
MIN_FACTOR_STRENGTH = 1e-6


def compute_principal_factors(model: Model) -> tuple[Model, list[float]]:
    """Return the model in the singular vector basis of ``W @ H``, and the singular values.

    Both sides are scaled by the square roots of the singular values. Each factor's sign is chosen
    so that its largest-magnitude item value is positive, breaking ties by the smaller id. The
    result is empty if either side is empty.

    The full product is never formed: it has the same singular values as the product of the two
    sides' triangular factors, so each side only needs to be multiplied by one small matrix.
    """
    if any(model.side(side).isEmpty() for side in SIDES):
        return (
            Model(model.vectors.select("side", "id", "features").limit(0), model.rank),
            [],
        )
    user_r, item_r = (
        triangular_factor(model.side(side), "features", model.rank) for side in SIDES
    )
    u, singular_values, vt = np.linalg.svd(user_r @ item_r.T)
    singular_values[singular_values < MIN_FACTOR_STRENGTH * singular_values[0]] = 0
    scales = np.divide(
        1, np.sqrt(singular_values), out=np.zeros(model.rank), where=singular_values > 0
    )
    transforms = {"user": item_r.T @ vt.T * scales, "item": user_r.T @ u * scales}

    loadings = _transform_factors(model, "item", transforms["item"]).selectExpr(
        "id", "posexplode(features)"
    )
    top_loadings = aggregate(
        loadings, ["pos"], "min_by(col, struct(-abs(col), id))"
    ).collect()
    signs = np.array([-1 if loading < 0 else 1 for _, loading in sorted(top_loadings)])
    vectors = union_all(
        _transform_factors(model, side, transforms[side] * signs) for side in SIDES
    )
    return Model(vectors, model.rank), singular_values.tolist()


def _transform_factors(model: Model, side: str, matrix: np.ndarray) -> DataFrame:
    """Multiply one side by ``matrix``, summing in a fixed order to keep equal vectors identical."""
    columns = ", ".join(
        f"array({', '.join(map(double_literal, column))})" for column in matrix.T
    )
    features = f"transform(array({columns}), axis -> {dot('features', 'axis', model.rank)} + 0)"
    return model.side(side).selectExpr(
        f"'{side}' AS side", "id", f"{features} AS features"
    )
