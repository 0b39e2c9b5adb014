"""Incremental refresh of a stored model, training only on newly arrived ratings."""

from pyspark.sql import DataFrame

from stratafit.functions.vectors import constant_vector
from stratafit.model import Model
from stratafit.operators.factors import NEUTRAL_VALUE
from stratafit.operators.ratings import (
    deduplicate_feed,
    count_ratings_by_id,
    filter_valid_ratings,
)
from stratafit.plans.lineage import materialize_with_count
from stratafit.plans.summaries import aggregate, union_all
from stratafit.storage.models import model_of, save_model
from stratafit.storage.versions import VersionStore
from stratafit.training.grid import lay_out
from stratafit.training.settings import Settings
from stratafit.training.trainer import Trainer

KEY_COLUMNS = ["side", "id"]


def refresh_model(
    feed: DataFrame,
    history: DataFrame,
    base_model: Model,
    path: str,
    settings: Settings,
) -> Model:
    """Train on the feed's new messages and upsert the affected vectors into the model at ``path``.

    ``base_model`` is the starting point if no model is stored yet. ``history`` only contributes to
    the rating counts that scale the regularization penalty. The ``action`` column records what the
    latest refresh did to each vector.

    The refresh is idempotent: every published model tracks the messages it has processed, so a
    rerun, or a feed that overlaps an earlier one, never applies a message twice.
    """
    spark = feed.sparkSession
    message_store = VersionStore(spark, f"{path}/messages")
    messages = deduplicate_feed(feed)
    processed_versions = []
    if latest := VersionStore(spark, path).latest():
        base_model = model_of(spark, latest)
        processed_versions = latest.notes.get("absorbed", [])
    if processed_versions:
        processed_ids = spark.read.parquet(
            *map(message_store.folder, processed_versions)
        )
        messages = messages.join(processed_ids, "feed_id", "left_anti")
    messages, count = materialize_with_count(messages)
    if processed_versions and not count:
        return base_model

    model = train_incremental(
        messages,
        count_ratings_by_id(filter_valid_ratings(history)),
        base_model,
        settings,
    )
    new_version = message_store.publish(messages.select("feed_id").write.parquet)
    return save_model(model, path, absorbed=[*processed_versions, new_version.number])


def train_incremental(
    messages: DataFrame,
    history_counts: DataFrame,
    base_model: Model,
    settings: Settings,
) -> Model:
    """Train the base model on valid messages and return the result with each vector's ``action``.

    ``history_counts`` holds ``(side, id, n)`` rows that sum to each id's number of earlier ratings.
    """
    is_empty = messages.isEmpty()
    updates = (
        base_model.vectors.limit(0)
        if is_empty
        else _train(messages, history_counts, base_model, settings)
    )
    existing = base_model.vectors.selectExpr(*KEY_COLUMNS, "features AS old")
    upserted = existing.join(
        updates.selectExpr(*KEY_COLUMNS, "features AS new"), KEY_COLUMNS, "full"
    ).selectExpr(
        *KEY_COLUMNS,
        "coalesce(new, old) AS features",
        """CASE
            WHEN old IS NULL THEN 'inserted'
            WHEN new IS NULL THEN 'unchanged'
            ELSE 'updated'
        END AS action""",
    )
    return Model(upserted, base_model.rank)


def _train(
    messages: DataFrame,
    history_counts: DataFrame,
    base_model: Model,
    settings: Settings,
) -> DataFrame:
    """Train and return only the vectors whose ids appear in the messages."""
    with lay_out(messages, settings.num_blocks) as grid:
        all_counts = union_all(
            [
                count_ratings_by_id(grid.ratings).selectExpr("*", "true AS is_new"),
                history_counts,
            ]
        )
        counts = aggregate(
            all_counts, KEY_COLUMNS, "sum(n) AS n", "any(is_new) AS is_new"
        ).filter("is_new")
        default_vector = constant_vector(NEUTRAL_VALUE, base_model.rank)
        initial_vectors = counts.join(
            base_model.vectors.select(*KEY_COLUMNS, "features"), KEY_COLUMNS, "left"
        ).selectExpr(
            *KEY_COLUMNS, "n", f"coalesce(features, {default_vector}) AS features"
        )
        trainer = Trainer(grid, settings)
        return trainer.train(
            Model(initial_vectors, base_model.rank), range(settings.iterations)
        ).vectors
