"""Per-id ridge regression, used to fit one side of the model while the other is held fixed."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.functions.arrays import to_lists, to_matrix
from stratafit.model import Model
from stratafit.operators.ratings import RATING_COLUMNS
from stratafit.operators.scoring import join_vectors
from stratafit.plans.summaries import aggregate
from stratafit.validation import require_positive


def solve_ridge(
    observations: DataFrame, keys: Sequence[str], penalties: Sequence[float]
) -> DataFrame:
    """Fit ``features`` per key, minimizing ``sum((y - features @ x)^2) + penalties @ features^2``.

    ``observations`` has a vector ``x`` and a target ``y``; ``penalties`` has one value per element.
    The normal equations are plain sums, so Spark pre-aggregates hot keys before the shuffle and
    Python solves one small system per key. ``n`` is the row count for the key.
    """
    for penalty in penalties:
        require_positive("reg", penalty)
    rank = len(penalties)
    upper_idx = np.triu_indices(rank)
    sum_exprs = [f"sum(x{f} * y)" for f in range(rank)] + [
        f"sum(x{i} * x{j})" for i, j in zip(*upper_idx)
    ]
    flat_df = observations.selectExpr(
        *keys, "y", *(f"x[{f}] AS x{f}" for f in range(rank))
    )
    moments_df = aggregate(
        flat_df, keys, "count(*) AS n", f"array({', '.join(sum_exprs)}) AS moments"
    )
    return moments_df.select(
        *keys, "n", solve_moments_column("moments", penalties).alias("features")
    )


def count_moments(rank: int) -> int:
    """Return the number of distinct sums in the normal equations for ``rank`` unknowns."""
    return rank * (rank + 3) // 2


def moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return each observation's contribution to the sums in :func:`solve_ridge`."""
    i, j = np.triu_indices(x.shape[1])
    return np.hstack([x * y[:, None], x[:, i] * x[:, j]])


def solve_moments(sums: np.ndarray, penalties: Sequence[float]) -> np.ndarray:
    """Solve the regularized normal equations for each row of summed :func:`moments`."""
    rank = len(penalties)
    i, j = np.triu_indices(rank)
    gram = np.empty((len(sums), rank, rank))
    gram[:, i, j] = gram[:, j, i] = sums[:, rank:]
    return np.linalg.solve(gram + np.diag(penalties), sums[:, :rank, None])[:, :, 0]


def solve_moments_column(sums: Column | str, penalties: Sequence[float]) -> Column:
    """Apply :func:`solve_moments` to a column using an Arrow UDF."""

    @F.arrow_udf("array<double>")
    def solve(rows: pa.Array) -> pa.Array:
        return to_lists(
            solve_moments(to_matrix(rows, count_moments(len(penalties))), penalties)
        )

    return solve(sums)


def fold_in(ratings: DataFrame, model: Model, reg: float) -> Model:
    """Fit vectors for ids missing from the model, using ratings that pair them with known ids."""
    one_sided_df = join_vectors(ratings.select(*RATING_COLUMNS), model).filter(
        "(w IS NULL) != (h IS NULL)"
    )
    observations = one_sided_df.selectExpr(
        "IF(w IS NULL, 'user', 'item') AS side",
        "IF(w IS NULL, user_id, item_id) AS id",
        "coalesce(w, h) AS x",
        "rating AS y",
    )
    return Model(
        solve_ridge(observations, ["side", "id"], [reg] * model.rank), model.rank
    )
