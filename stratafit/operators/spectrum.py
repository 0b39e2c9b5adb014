"""Compute the largest singular values of the rating matrix by block Krylov iteration.

Let ``A`` be the matrix and ``M = A.T @ A``. Each pass multiplies a block of item vectors by ``M``
and extends an orthonormal basis with the orthogonalized result (Musco and Musco, NIPS 2015). The
basis is a table with one row per item. Only the projection of ``M`` onto it, a square matrix with a
few dozen rows, is collected to the driver.
"""

import numpy as np
from pyspark.sql import DataFrame

from stratafit.errors import NotConvergedError
from stratafit.functions.vectors import seeded_vector
from stratafit.operators.linalg import multiply, triangular_factor
from stratafit.operators.passes import UpdateRule, UserChunks, stage_user_chunks
from stratafit.operators.ratings import HAS_NON_POSITIVE_ID, aggregate_cells
from stratafit.plans.joins import LookupJoiner, VectorTable
from stratafit.plans.lineage import (
    materialize,
    materialize_with_count,
    observe_metrics,
    rewrite,
)
from stratafit.plans.summaries import aggregate, create_local_dataframe
from stratafit.storage.filesystem import temporary_folder
from stratafit.validation import require_int

OVERSAMPLING_COLUMNS = 6
MAX_PASSES = 40
# Iteration stops once every estimate has converged to within this relative tolerance.
TOLERANCE = 0.005
# Singular values below this fraction of the largest are indistinguishable from zero.
NOISE_FLOOR = 3e-7


def compute_singular_values(
    ratings: DataFrame, count: int, seed: int, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return ``(place, singular_value, energy_share)`` for the matrix of cell sums, largest first.

    ``energy_share`` is the cumulative fraction of the squared Frobenius norm explained by the
    values up to ``place``. Ids below 1 are excluded from the matrix. Raises ``NotConvergedError``
    if the estimates are still increasing after ``max_passes``.
    """
    require_int("count", count, low=1)
    positive_id_df = ratings.filter(f"NOT {HAS_NON_POSITIVE_ID}")
    cells, observation = observe_metrics(
        aggregate_cells(positive_id_df).drop("n_obs"), energy="sum(value * value)"
    )
    cells = materialize(cells)
    energy = observation.get["energy"]
    values = np.zeros(count)
    if energy:
        with (
            temporary_folder(ratings.sparkSession, "spectrum") as folder,
            stage_user_chunks(
                cells.withColumnRenamed("value", "rating"), count + OVERSAMPLING_COLUMNS
            ) as chunks,
        ):
            values = _estimate_singular_values(
                cells, chunks or LookupJoiner(cells), count, seed, max_passes, folder
            )
    energy_shares = (
        (np.cumsum(values**2) / energy).tolist() if energy else [None] * count
    )
    return create_local_dataframe(
        ratings.sparkSession,
        zip(range(1, count + 1), values.tolist(), energy_shares),
        "place bigint, singular_value double, energy_share double",
    )


def _multiply_block(cells: LookupJoiner, block: VectorTable, key: str) -> DataFrame:
    """Multiply the matrix or its transpose by ``block``, returning ``(key, block)``."""
    sum_exprs = ", ".join(f"sum(value * block[{f}])" for f in range(block.width))
    return aggregate(cells.join(block), [key], f"array({sum_exprs}) AS block")


def _multiply_gram_matrix(
    cells: UserChunks | LookupJoiner, block: VectorTable
) -> DataFrame:
    """Return ``M @ block`` as ``(item_id, block)``. Cells staged as chunks are not reshuffled."""
    if isinstance(cells, LookupJoiner):
        by_user = materialize_with_count(_multiply_block(cells, block, "user_id"))
        return _multiply_block(cells, VectorTable(*by_user, block.width), "item_id")
    step = UpdateRule(
        block.width,
        block.width,
        lambda values, vectors: values[:, None] * vectors,
        np.asarray,
    )
    return cells.item_sums(block.table.toDF("id", "features"), step).toDF(
        "item_id", "block"
    )


def _estimate_singular_values(
    matrix: DataFrame,
    cells: UserChunks | LookupJoiner,
    count: int,
    seed: int,
    max_passes: int,
    folder: str,
) -> np.ndarray:
    width = count + OVERSAMPLING_COLUMNS
    # Scaling the random initial block by the column norms saves about half a pass.
    column_norms = aggregate(matrix, ["item_id"], "sqrt(sum(value * value)) AS length")
    random_expr = seeded_vector("'item'", "item_id", width, seed)
    initial_block = column_norms.selectExpr(
        "item_id", f"transform({random_expr}, x -> (x - 0.5D) * length) AS row"
    )
    # Each row holds the current basis (`basis_size` columns) followed by `width` new columns.
    krylov_df, n_items = materialize_with_count(initial_block)
    basis_size = 0
    projected = np.zeros((0, 0))
    values = np.zeros(count)

    for _ in range(max_passes):
        r = triangular_factor(krylov_df, "row", basis_size + width)
        r_basis = r[:basis_size, :basis_size]
        r_cross = r[:basis_size, basis_size:]
        r_new = r[basis_size:, basis_size:]
        if basis_size:
            projected = np.pad(projected, (0, width))
            projected[:, -width:] = r_basis.T @ r_cross
            previous = values
            values = _compute_ritz_values(projected, r_basis, count)
            if (
                values - previous <= TOLERANCE * values + NOISE_FLOOR * values[0]
            ).all():
                return values

        _, norms, directions = np.linalg.svd(r_new)
        is_independent = norms > NOISE_FLOOR**2 * max(values[0] ** 2, norms[0])
        if not is_independent.any():
            return values
        scaled = directions[is_independent].T / norms[is_independent]
        block_transform = np.vstack(
            [-np.linalg.solve(r_basis, r_cross) @ scaled, scaled]
        )
        basis = krylov_df.withColumn(
            "block", multiply("row", block_transform)
        ).selectExpr(
            "item_id", "block", f"concat(slice(row, 1, {basis_size}), block) AS basis"
        )
        width = int(is_independent.sum())
        basis_size += width
        block = VectorTable(
            materialize(basis.select("item_id", "block")), n_items, width
        )
        joined = basis.drop("block").join(
            _multiply_gram_matrix(cells, block), "item_id"
        )
        krylov_df = rewrite(
            joined.selectExpr("item_id", "concat(basis, block) AS row"), folder
        )
    raise NotConvergedError(
        f"singular values were still rising after {max_passes} passes"
    )


def _compute_ritz_values(
    projected: np.ndarray, r_basis: np.ndarray, count: int
) -> np.ndarray:
    """Estimate singular values from the upper triangle of ``Q.T @ M @ Q``.

    ``r_basis``, the triangular factor of ``Q``, corrects for slight loss of orthogonality.
    """
    r_inverse = np.linalg.inv(r_basis)
    symmetric = np.triu(projected) + np.triu(projected, 1).T
    eigenvalues = np.linalg.eigvalsh(r_inverse.T @ symmetric @ r_inverse)[::-1]
    return np.sqrt(np.pad(eigenvalues, (0, count))[:count].clip(min=0))
