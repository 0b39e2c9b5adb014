"""Entry points for training for a fixed number of iterations or until convergence."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.model import Model
from stratafit.operators.blocks import select_stratum
from stratafit.operators.factors import cold_start, warm_start
from stratafit.operators.ratings import count_ratings_by_id, filter_valid_ratings
from stratafit.plans.summaries import create_local_dataframe
from stratafit.storage.quarantine import Quarantine
from stratafit.training.grid import RatingGrid, lay_out, build_unstored_grid
from stratafit.training.settings import Settings
from stratafit.training.tracking import state_errors
from stratafit.training.trainer import ProgressCallback, Trainer, settle
from stratafit.validation import require_int, require_non_negative


def initialize_model(
    ratings: DataFrame | RatingGrid, settings: Settings, saved: Model | None
) -> Model:
    """Initialize seeded random vectors, or warm-start from ``saved`` with neutral vectors for new ids."""
    counts_df = (
        ratings.counts
        if isinstance(ratings, RatingGrid)
        else count_ratings_by_id(ratings)
    )
    if saved is None:
        return cold_start(counts_df, settings.rank, settings.seed)
    return warm_start(saved, counts_df)


def fit(
    ratings: DataFrame,
    settings: Settings,
    saved: Model | None = None,
    quarantine: Quarantine | None = None,
) -> Model:
    """Fit a factor vector for every rated user and item, from scratch or from a saved model.

    Raises ``EmptyInputError`` if there are no valid ratings, and ``DivergenceError`` if a value
    becomes non-finite.
    """
    with lay_out(
        filter_valid_ratings(ratings, quarantine), settings.num_blocks
    ) as grid:
        initial_model = initialize_model(grid, settings, saved)
        return Trainer(grid, settings).train(initial_model, range(settings.iterations))


def fit_with_history(
    ratings: DataFrame,
    settings: Settings,
    saved: Model | None = None,
    report: ProgressCallback | None = None,
) -> tuple[Model, DataFrame]:
    """Like :func:`fit`, but also return ``(iteration, n_ratings, mse)`` for each iteration.

    The MSE is computed over all ratings. If given, ``report`` is called with each error during
    training, which costs one pass over the data per iteration.
    """
    with lay_out(ratings, settings.num_blocks) as grid:
        trainer = Trainer(grid, settings)
        initial_model = initialize_model(grid, settings, saved)
        model, errors = trainer.train_tracked(
            initial_model, range(settings.iterations), report
        )
    rows = [
        (iteration, grid.total, mse)
        for iteration, mse in enumerate(errors[:, 0].tolist(), start=1)
    ]
    schema = "iteration bigint, n_ratings bigint, mse double"
    return model, create_local_dataframe(ratings.sparkSession, rows, schema)


def train_stratum(
    ratings: DataFrame, settings: Settings, saved: Model, iteration: int
) -> Model:
    """Run a single iteration (0-based); ``n_updates`` is the number of updates applied to each id.

    Only the ratings in that iteration's stratum are shuffled. The rest are only counted, within
    their existing partitions.
    """
    require_int("iteration", iteration, low=0)
    ratings = filter_valid_ratings(ratings)
    num_blocks = settings.num_blocks
    grid = build_unstored_grid(ratings, num_blocks)
    initial_model = initialize_model(ratings, settings, saved)
    trained_model = Trainer(grid, settings).plan(
        initial_model, range(iteration, iteration + 1)
    )
    update_counts_df = count_ratings_by_id(
        select_stratum(ratings, num_blocks, iteration % num_blocks)
    )
    vectors_df = trained_model.vectors.join(
        update_counts_df.toDF("side", "id", "n_updates"), ["side", "id"], "left"
    )
    return settle(Model(vectors_df.fillna(0, "n_updates"), trained_model.rank))


def compute_loss_history(
    ratings: DataFrame,
    settings: Settings,
    penalties: Mapping[str, float],
    saved: Model | None = None,
) -> DataFrame:
    """Train one variant per named regularization penalty, with all other settings equal.

    Returns ``(loss, iteration, n_visited, mse)``, where ``loss`` is the name of the penalty.
    """
    variants = [replace(settings, reg=reg) for reg in penalties.values()]
    with lay_out(ratings, settings.num_blocks) as grid:
        initial_model = initialize_model(grid, settings, saved)
        stacked_features = F.expr(f"flatten(array_repeat(features, {len(variants)}))")
        stacked_model = Model(
            initial_model.vectors.withColumn("features", stacked_features),
            initial_model.rank * len(variants),
        )
        _, errors = Trainer(grid, *variants).train_tracked(
            stacked_model, range(settings.iterations)
        )
    rows = [
        (loss_name, iteration + 1, grid.sizes[iteration % grid.num_blocks], mse)
        for loss_name, mse_history in zip(penalties, errors.T.tolist())
        for iteration, mse in enumerate(mse_history)
    ]
    schema = "loss string, iteration bigint, n_visited bigint, mse double"
    return create_local_dataframe(ratings.sparkSession, rows, schema)


def fit_until_converged(
    ratings: DataFrame,
    settings: Settings,
    min_gain: float,
    max_epochs: int,
    saved: Model | None = None,
) -> tuple[Model, DataFrame]:
    """Train up to ``max_epochs``, stopping when the relative MSE improvement is below ``min_gain``.

    Returns the final model and ``(epoch, mse, gain, converged)``, where epoch 0 is the initial
    model. ``settings.iterations`` is ignored.
    """
    require_non_negative("min_gain", min_gain)
    require_int("max_epochs", max_epochs, low=0)
    num_blocks = settings.num_blocks
    with lay_out(ratings, num_blocks) as grid:
        trainer = Trainer(grid, settings)
        model = settle(initialize_model(grid, settings, saved))
        (mse,) = state_errors(grid, model, model.rank)
        rows = [(0, mse, None, False)]
        for epoch in range(max_epochs):
            model = trainer.train(
                model, range(epoch * num_blocks, (epoch + 1) * num_blocks)
            )
            previous_mse, (mse,) = mse, state_errors(grid, model, model.rank)
            gain = 1 - mse / previous_mse if previous_mse else 0.0
            rows.append((epoch + 1, mse, gain, gain < min_gain))
            if gain < min_gain:
                break
    schema = "epoch bigint, mse double, gain double, converged boolean"
    return model, create_local_dataframe(ratings.sparkSession, rows, schema)
