"""Queries that run the end-to-end job, from input files or purchases to a fitted model."""

import sys

from pyspark.sql import DataFrame, SparkSession

from stratafit.functions.vectors import seeded_value
from stratafit.jobs.factorize import FactorizeJob, factorize
from stratafit.model import SIDES, Model
from stratafit.plans.concurrency import parallel_map
from stratafit.plans.lineage import new_temp_path
from stratafit.plans.summaries import union_all
from stratafit.queries.imports import (
    restore_item_files,
    restore_previous_matrices,
    restore_triples,
)
from stratafit.queries.inputs import PREVIOUS_RANK
from stratafit.sources.dense import read_dense_matrix
from stratafit.sources.purchases import derive_purchase_ratings
from stratafit.sources.tables import load_table
from stratafit.storage.quarantine import Quarantine
from stratafit.training.fitting import fit_with_history
from stratafit.training.settings import Settings

# Maps each side to (matrix name, id index column, factor index column).
ORIENTATION = {"user": ("W", "row_idx", "col_idx"), "item": ("H", "col_idx", "row_idx")}


def _read_exported_cells(
    spark: SparkSession, job: FactorizeJob, model: Model
) -> DataFrame:
    """Read every cell of both exported matrices, along with its random initial value."""

    def read_side(side: str) -> DataFrame:
        matrix, id_col, factor_col = ORIENTATION[side]
        counts = model.side(side).selectExpr(f"id - 1 AS {id_col}", "n")
        if id_col == "row_idx":
            cells = read_dense_matrix(spark, job.output_path(side), row_labels=counts)
        else:
            cells = read_dense_matrix(spark, job.output_path(side)).join(
                counts, id_col, "left"
            )
        initial_value_expr = seeded_value(
            f"'{side}'", f"{id_col} + 1", factor_col, job.settings.seed
        )
        return cells.selectExpr(
            f"'{matrix}' AS matrix",
            "row_idx",
            "col_idx",
            "n IS NULL AS is_gap",
            f"IF(n IS NULL, 0D, {initial_value_expr}) AS start_value",
            "value",
        )

    return union_all(parallel_map(spark, read_side, SIDES))


def factorize_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a rank-20 model on the triples files and return the cells of W and transposed H."""
    output_dir = output_dir or new_temp_path(spark, "factorized")
    job = FactorizeJob(
        restore_triples(spark, data_dir),
        f"{output_dir}/w",
        f"{output_dir}/h",
        Settings(rank=20, num_blocks=10, iterations=10, beta=0.6, reg=1.0),
        input_format="triples",
    )
    result = factorize(spark, job, Quarantine(f"{output_dir}/quarantine"))
    return _read_exported_cells(spark, job, result.model)


def factorize_item_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a rank-10 model for two epochs on the per-item files and return the cells of W and H.

    The input files are also consolidated into triples.
    """
    output_dir = output_dir or new_temp_path(spark, "factorized")
    job = FactorizeJob(
        restore_item_files(spark, data_dir),
        f"{output_dir}/w",
        f"{output_dir}/h",
        Settings(rank=10, num_blocks=10, iterations=20, beta=0.8, reg=1.0),
        triples_path=f"{output_dir}/triples",
    )
    result = factorize(spark, job, Quarantine(f"{output_dir}/quarantine"))
    return _read_exported_cells(spark, job, result.model)


def factorize_with_error_tracking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train without regularization, write five-decimal files and return the error per iteration."""
    output_dir = output_dir or new_temp_path(spark, "factorized")
    job = FactorizeJob(
        restore_triples(spark, data_dir),
        f"{output_dir}/users",
        f"{output_dir}/items",
        Settings(rank=10, num_blocks=10, iterations=10, beta=0.8, reg=0.0),
        input_format="triples",
        output_format="fixed",
        track_error=True,
    )
    return factorize(spark, job, Quarantine(f"{output_dir}/quarantine")).history


def retrain_matrix_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Warm-start from the previous W and H and train for one epoch on the triples files.

    Returns the cells of three plain files: the updated W and H, and the training errors. Progress
    is also printed to stderr.
    """
    output_dir = output_dir or new_temp_path(spark, "retrained")
    paths = {name: f"{output_dir}/{name}" for name in ("W", "H", "progress")}
    job = FactorizeJob(
        restore_triples(spark, data_dir),
        paths["W"],
        paths["H"],
        Settings(rank=PREVIOUS_RANK, num_blocks=10, iterations=10, beta=0.8, reg=1.0),
        input_format="triples",
        one_file=True,
        start_paths=restore_previous_matrices(spark, data_dir),
        start_format="fixed",
        progress_path=paths["progress"],
    )
    factorize(spark, job, Quarantine(f"{output_dir}/quarantine"), screen=sys.stderr)

    def read_output(name: str) -> DataFrame:
        return read_dense_matrix(spark, paths[name]).selectExpr(
            f"'{name}' AS file",
            "row_idx + 1 AS line_no",
            "col_idx + 1 AS col_no",
            "value",
        )

    return union_all(parallel_map(spark, read_output, list(paths)))


def factorize_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rank-4 model to customer purchases and return the error after each of four iterations."""
    orders, lineitem = (
        load_table(spark, data_dir, name) for name in ("orders", "lineitem")
    )
    settings = Settings(rank=4, num_blocks=4, iterations=4, beta=0.8, reg=0.1)
    _, errors = fit_with_history(derive_purchase_ratings(orders, lineitem), settings)
    return errors
