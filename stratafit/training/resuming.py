"""Checkpointed training that can resume after the Spark application fails."""

from dataclasses import asdict

from pyspark.sql import DataFrame

from stratafit.errors import StateMismatchError
from stratafit.model import Model
from stratafit.operators.ratings import filter_valid_ratings
from stratafit.storage.models import model_of, save_model
from stratafit.storage.versions import VersionStore
from stratafit.training.fitting import initialize_model
from stratafit.training.grid import lay_out
from stratafit.training.settings import Settings
from stratafit.training.trainer import SPAN, Trainer, split_into_spans
from stratafit.validation import require_int


def fit_resumable(
    ratings: DataFrame,
    settings: Settings,
    path: str,
    saved_model: Model | None = None,
    stop_after: int | None = None,
    save_every: int = 1,
) -> Model:
    """Train a model, writing a checkpoint to ``path`` every ``save_every`` iterations.

    If ``path`` already has a checkpoint, training resumes from it and ``saved_model`` is ignored.
    The result matches an uninterrupted run, and a completed run is returned unchanged. A checkpoint
    created with different settings or ratings raises ``StateMismatchError``. ``stop_after`` stops
    the run once that many iterations are complete in total, e.g. to fit a maintenance window.
    """
    require_int("save_every", save_every, low=1, high=SPAN)
    target_iterations = settings.iterations
    if stop_after is not None:
        require_int("stop_after", stop_after, low=0)
        target_iterations = min(target_iterations, stop_after)

    spark = ratings.sparkSession
    run_fingerprint = {
        "settings": asdict(settings),
        "ratings": _ratings_checksum(ratings),
    }
    model, iterations_done = None, 0
    if checkpoint := VersionStore(spark, path).latest():
        for name, value in run_fingerprint.items():
            if checkpoint.notes.get(name) != value:
                raise StateMismatchError(
                    f"{path} holds a run with other {name}: {checkpoint.notes.get(name)}, not {value}"
                )
        model = model_of(spark, checkpoint)
        iterations_done = checkpoint.notes["iterations_done"]
        if iterations_done >= target_iterations:
            return model

    with lay_out(ratings, settings.num_blocks) as grid:
        trainer = Trainer(grid, settings)
        model = model or initialize_model(grid, settings, saved_model)
        for span in split_into_spans(
            range(iterations_done, target_iterations), save_every
        ):
            trained_model = trainer.plan(model, span)
            model = save_model(
                trained_model, path, iterations_done=span.stop, **run_fingerprint
            )
    return model


def _ratings_checksum(ratings: DataFrame) -> str:
    """Return an order-independent checksum of the valid ratings."""
    checksum_expr = "sum(CAST(hash(user_id, item_id, rating) AS decimal(28)))"
    return (
        filter_valid_ratings(ratings)
        .selectExpr(f"concat_ws(':', count(*), {checksum_expr})")
        .first()[0]
    )
