"""Online training of factor vectors from the rating feed."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratafit.errors import DivergenceError
from stratafit.functions.vectors import seeded_vector
from stratafit.model import Model
from stratafit.operators.adaptation import adapt_users
from stratafit.operators.ratings import RATING_COLUMNS, count_ratings_by_id
from stratafit.plans.joins import lookup
from stratafit.plans.lineage import materialize, materialize_with_count
from stratafit.plans.numbering import top_k_per_group
from stratafit.streaming.monitoring import deduplicate_valid_messages
from stratafit.streaming.tables import Reducer, MergeOnReadTable, start_upsert_stream
from stratafit.training.grid import lay_out
from stratafit.training.replicas import train_with_replicas
from stratafit.training.settings import Settings, choose_num_blocks
from stratafit.training.trainer import Trainer, settle

log = logging.getLogger(__name__)

KEY_COLUMNS = ["side", "id"]

# Step size multipliers, tried in order until the batch trains without diverging.
RETRY_STEP_SCALES = (1.0, 0.1, 0.01)


def _latest_by_counter(counter_col: str, *keys: str) -> Reducer:
    """Build a reducer that keeps the latest row per key, by a strictly increasing counter."""
    return lambda df: top_k_per_group(df, keys, [F.desc(counter_col)], 1).drop("place")


class StreamingUserUpdater:
    """Updates user vectors with one SGD step per rating, keeping item vectors fixed.

    The result is independent of batch boundaries, provided that messages are first delivered in
    ``feed_id`` order. Ratings of items without a vector are skipped.
    """

    def __init__(self, model: Model, path: str, beta: float = 0.8, tau0: float = 100.0):
        self.model = model
        self.beta = beta
        self.tau0 = tau0
        self.table = MergeOnReadTable(
            model.vectors.sparkSession, path, _latest_by_counter("n_updates", "user_id")
        )
        self.table.start_with(
            model.users().selectExpr("user_id", "0L AS n_updates", "w")
        )

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming the feed, triggering every ``interval``, or until caught up if None."""
        return start_upsert_stream(
            self.table, deduplicate_valid_messages(feed_df), self._changes, interval
        )

    def read(self) -> DataFrame:
        """Return ``(user_id, n_updates, w)`` for all users, including those never updated."""
        return self.table.read()

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        batch_df = materialize(batch_df)
        messages_df = lookup(batch_df, self.model.items()).filter("h IS NOT NULL")
        users_df = self.table.read(batch_df.select("user_id").distinct())
        return adapt_users(messages_df, users_df, self.model.rank, self.beta, self.tau0)


class StreamingModelTrainer:
    """Trains on each micro-batch and publishes the user and item vectors atomically.

    Only the vectors of ids in the batch are trained and written. ``settings`` applies to each
    batch; a ``beta`` of 0 gives a constant step size, so the model never stops adapting. A vector's
    regularization penalty is divided across all of its messages so far, including the current batch.

    With ``scale_out``, the grid is sized per batch and hot ids are trained as replicas.
    """

    def __init__(
        self, saved: Model, path: str, settings: Settings, scale_out: bool = False
    ):
        self.settings = replace(settings, rank=saved.rank)
        self.scale_out = scale_out
        self.table = MergeOnReadTable(
            saved.vectors.sparkSession, path, _latest_by_counter("n_seen", *KEY_COLUMNS)
        )
        self.table.start_with(
            saved.vectors.selectExpr(*KEY_COLUMNS, "0L AS n_seen", "features")
        )

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming the feed, triggering every ``interval``, or until caught up if None."""
        return start_upsert_stream(
            self.table, deduplicate_valid_messages(feed_df), self._changes, interval
        )

    def read(self) -> Model:
        """Return the current model; ``n_seen`` is the number of feed ratings per id."""
        return Model(self.table.read(), self.settings.rank)

    def _changes(self, batch_df: DataFrame) -> DataFrame | None:
        batch_df, batch_size = materialize_with_count(batch_df)
        if not batch_size:
            return None
        rank = self.settings.rank
        counts_df = count_ratings_by_id(batch_df)
        init_expr = seeded_vector("side", "id", rank, self.settings.seed)
        initial_df = counts_df.join(
            self.table.read(counts_df.select(KEY_COLUMNS)), KEY_COLUMNS, "left"
        ).selectExpr(
            *KEY_COLUMNS,
            "n + coalesce(n_seen, 0) AS n",
            f"coalesce(features, {init_expr}) AS features",
        )
        trained_model = self._train(
            batch_df.select(*RATING_COLUMNS),
            batch_size,
            settle(Model(initial_df, rank)),
        )
        return trained_model.vectors.withColumnRenamed("n", "n_seen")

    def _train(
        self, ratings: DataFrame, batch_size: int, initial_model: Model
    ) -> Model:
        for multiplier in RETRY_STEP_SCALES:
            settings = replace(
                self.settings, step_scale=self.settings.step_scale * multiplier
            )
            try:
                if self.scale_out:
                    return train_with_replicas(
                        ratings,
                        initial_model,
                        settings.on_grid(choose_num_blocks(batch_size)),
                    )
                with lay_out(ratings, settings.num_blocks) as grid:
                    return Trainer(grid, settings).train(
                        initial_model, range(settings.iterations)
                    )
            except DivergenceError:
                if multiplier == RETRY_STEP_SCALES[-1]:
                    raise
                log.warning("a batch diverged at step scale %g", settings.step_scale)
