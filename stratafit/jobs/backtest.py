"""Walk-forward backtest that compares incremental refreshes with a frozen baseline model."""

import datetime
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.errors import InvalidArgumentError
from stratafit.jobs.refresh import KEY_COLUMNS, train_incremental
from stratafit.model import Model
from stratafit.operators.evaluation import COUNT_EXPRS, KNOWN_MSE_EXPR
from stratafit.operators.ratings import (
    RATING_COLUMNS,
    count_ratings_by_id,
    filter_valid_ratings,
)
from stratafit.operators.scoring import predict, score
from stratafit.plans.lineage import rewrite
from stratafit.plans.summaries import aggregate, create_local_dataframe, union_all
from stratafit.storage.filesystem import temporary_folder
from stratafit.training.settings import Settings

REPORT_SCHEMA = "model bigint, period bigint, n bigint, n_known bigint, mse double, mse_common double"
EMPTY_PERIOD_METRICS = (0, 0, None, None)


def backtest(
    feed: DataFrame,
    history: DataFrame,
    base_model: Model,
    boundaries: Sequence[datetime.date],
    settings: Settings,
) -> DataFrame:
    """Evaluate the base model, and each successive refresh of it, on all later periods.

    Period 1 covers everything before the first boundary, and each boundary starts a new period. A
    boundary is a timezone-aware datetime, or a date, interpreted as midnight UTC. Messages are
    deduplicated, and those with a null ``rated_at`` are dropped. Model 0 is ``base_model``, which
    is not modified. Model ``p`` is model ``p - 1`` refreshed with period ``p``, so no model is
    evaluated on its training data.

    ``mse`` covers the ``n_known`` rows for which a model has both vectors. Refreshes add vectors,
    so compare models by ``mse_common``, which covers only the rows known to model 0.
    """
    if settings.rank != base_model.rank:
        raise InvalidArgumentError(
            f"the saved model has rank {base_model.rank}, not {settings.rank}"
        )
    starts = F.array(*map(F.lit, _parse_boundaries(boundaries))).cast(
        "array<timestamp>"
    )
    period = F.size(F.filter(starts, lambda start: start <= F.col("rated_at"))) + 1
    timestamped = filter_valid_ratings(feed).filter("rated_at IS NOT NULL")
    messages = timestamped.select(
        "feed_id", *RATING_COLUMNS, period.alias("period")
    ).distinct()
    periods = range(1, len(boundaries) + 2)
    model = base_model
    rows = []
    with temporary_folder(feed.sparkSession, "backtest") as temp_dir:
        flagged = score(messages, base_model, timestamped).selectExpr(
            "period", *RATING_COLUMNS, "known AS is_common"
        )
        messages = rewrite(flagged.sortWithinPartitions("period"), temp_dir)
        history_counts = rewrite(
            count_ratings_by_id(filter_valid_ratings(history)), temp_dir
        )
        for model_index, next_period in enumerate(periods):
            errors = _compute_errors_by_period(
                messages.filter(f"period >= {next_period}"), model
            )
            rows += [
                (model_index, p, *errors.get(p, EMPTY_PERIOD_METRICS))
                for p in periods[model_index:]
            ]
            if next_period in errors and next_period < max(errors):
                counts = union_all(
                    [
                        history_counts,
                        count_ratings_by_id(messages.filter(f"period < {next_period}")),
                    ]
                )
                model = train_incremental(
                    messages.filter(f"period = {next_period}"), counts, model, settings
                )
                model = Model(
                    rewrite(model.vectors.select(*KEY_COLUMNS, "features"), temp_dir),
                    model.rank,
                )
    return create_local_dataframe(feed.sparkSession, rows, REPORT_SCHEMA)


def _compute_errors_by_period(messages: DataFrame, model: Model) -> dict[int, tuple]:
    common_mse_expr = "avg(residual * residual) FILTER (WHERE is_common)"
    metrics = aggregate(
        predict(messages, model),
        ["period"],
        *COUNT_EXPRS,
        KNOWN_MSE_EXPR,
        common_mse_expr,
    )
    return {row.period: row[1:] for row in metrics.collect()}


def _parse_boundaries(boundaries: Sequence[datetime.date]) -> list[datetime.datetime]:
    timestamps = []
    for boundary in boundaries:
        if type(boundary) is datetime.date:
            boundary = datetime.datetime.combine(
                boundary, datetime.time(), datetime.timezone.utc
            )
        if not isinstance(boundary, datetime.datetime) or boundary.tzinfo is None:
            raise InvalidArgumentError(
                f"boundary {boundary!r} is neither a day nor a time with a zone"
            )
        timestamps.append(boundary)
    if any(first >= second for first, second in pairwise(timestamps)):
        raise InvalidArgumentError("each boundary must be later than the one before it")
    return timestamps
