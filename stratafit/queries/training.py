"""Queries that train on the rating history."""

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stratafit.functions.vectors import seeded_value
from stratafit.model import Model
from stratafit.plans.lineage import new_temp_path
from stratafit.queries.inputs import (
    SAVED_RANK,
    history,
    load_feed_ratings,
    load_saved_model,
)
from stratafit.sources.tables import load_table
from stratafit.storage.models import save_model
from stratafit.storage.quarantine import Quarantine
from stratafit.training import alternating, fitting, holdout
from stratafit.training.recovery import fit_with_recovery
from stratafit.training.replicas import fit_with_replicas
from stratafit.training.resuming import fit_resumable
from stratafit.training.settings import Settings, choose_num_blocks
from stratafit.training.sweeps import sweep

FIRST_EPOCH_SETTINGS = Settings(
    rank=20, num_blocks=10, iterations=10, beta=0.6, reg=1.0
)
WARM_START_SETTINGS = Settings(
    rank=SAVED_RANK, num_blocks=10, iterations=10, beta=0.8, reg=1.0
)


def _publish_model(model: Model, output_dir: str | None) -> Model:
    return save_model(
        model, output_dir or new_temp_path(model.vectors.sparkSession, "model")
    )


def _initial_value_expr(settings: Settings) -> str:
    return f"{seeded_value('side', 'id', 'factor', settings.seed)} AS start_value"


def fit_l2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return rank-20 factors after one L2-regularized epoch, with their initial values."""
    ratings = load_table(spark, data_dir, "ratings")
    model = fitting.fit(ratings, FIRST_EPOCH_SETTINGS, quarantine=Quarantine())
    return _publish_model(model, output_dir).elements(
        "n AS n_ratings", _initial_value_expr(FIRST_EPOCH_SETTINGS)
    )


def fit_nzsl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return rank-10 factors after one epoch of plain squared loss, with their initial values."""
    settings = Settings(rank=10, num_blocks=10, iterations=10, beta=0.8, reg=0.0)
    model = fitting.fit(
        load_table(spark, data_dir, "ratings"), settings, quarantine=Quarantine()
    )
    return _publish_model(model, output_dir).elements(_initial_value_expr(settings))


def fit_with_hot_id_replicas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_blocks: int = FIRST_EPOCH_SETTINGS.num_blocks,
) -> DataFrame:
    """Train as in :func:`fit_l2`, replicating hot ids across blocks to avoid straggler tasks.

    More blocks spread the same epoch over more tasks; see :func:`choose_num_blocks`.
    """
    model = fit_with_replicas(
        history(spark, data_dir), FIRST_EPOCH_SETTINGS.on_grid(num_blocks)
    )
    return _publish_model(model, output_dir).elements("n AS n_ratings", "n_replicas")


def continue_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the saved model for one more epoch and publish the result as a new model."""
    model = fitting.fit(
        history(spark, data_dir), WARM_START_SETTINGS, load_saved_model(spark, data_dir)
    )
    return _publish_model(model, output_dir).elements()


def train_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the saved model for a single iteration on stratum 3 and return its factors."""
    ratings = history(spark, data_dir)
    saved_model = load_saved_model(spark, data_dir)
    return fitting.train_stratum(
        ratings, WARM_START_SETTINGS, saved_model, iteration=3
    ).elements("n_updates")


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error after each iteration of one more epoch, with and without regularization."""
    ratings = history(spark, data_dir)
    saved_model = load_saved_model(spark, data_dir)
    return fitting.compute_loss_history(
        ratings, WARM_START_SETTINGS, {"l2": 1.0, "nzsl": 0.0}, saved_model
    )


def fit_until_converged(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the error per epoch, stopping once it improves by under 2% or after five epochs."""
    ratings = history(spark, data_dir)
    saved_model = load_saved_model(spark, data_dir)
    model, epoch_metrics_df = fitting.fit_until_converged(
        ratings, WARM_START_SETTINGS, min_gain=0.02, max_epochs=5, saved=saved_model
    )
    _publish_model(model, output_dir)
    return epoch_metrics_df


def resume_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop a 12-iteration run after five, resume from its checkpoint and return the factors."""
    run_path = output_dir or new_temp_path(spark, "run")
    ratings = history(spark, data_dir)
    settings = replace(WARM_START_SETTINGS, iterations=12)
    fit_resumable(
        ratings, settings, run_path, load_saved_model(spark, data_dir), stop_after=5
    )
    return fit_resumable(ratings, settings, run_path).elements()


def fit_with_divergence_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_blocks: int | None = None,
) -> DataFrame:
    """Train an epoch with oversized initial steps, publish the recovered model and return the log.

    If ``num_blocks`` is omitted, the grid size and task count scale with the number of ratings.
    """
    ratings = history(spark, data_dir)
    divergent_settings = replace(FIRST_EPOCH_SETTINGS, beta=0.2).on_grid(
        num_blocks or choose_num_blocks(ratings.count())
    )
    model, log_df = fit_with_recovery(ratings, divergent_settings)
    _publish_model(model, output_dir)
    return log_df


def sweep_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report training and feed error for eight hyperparameter sets and publish the best model."""
    best_model, report_df = sweep(
        history(spark, data_dir),
        load_feed_ratings(spark, data_dir),
        Settings(num_blocks=10, iterations=10),
        ranks=(10, 20),
        betas=(0.6, 0.8),
        regs=(0.1, 1.0),
    )
    _publish_model(best_model, output_dir)
    return report_df


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ratings before July 2024 and predict the held-out ratings from then on."""
    ratings = load_table(spark, data_dir, "ratings")
    return holdout.holdout_predictions(
        ratings, first_held_out=datetime.date(2024, 7, 1)
    )


def fit_alternating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit factors with three passes of alternating least squares (ALS) as a baseline for SGD."""
    ratings = history(spark, data_dir)
    saved_model = load_saved_model(spark, data_dir, ["item"])
    model = alternating.fit_als(ratings, saved_model, reg=1.0, passes=3)
    return _publish_model(model, output_dir).elements()


def fit_with_biases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit factors and bias terms on the rating history only, then predict the feed ratings."""
    model = alternating.fit_with_biases(history(spark, data_dir))
    published_model = model.save(output_dir or new_temp_path(spark, "model"))
    return published_model.predict(load_feed_ratings(spark, data_dir))
