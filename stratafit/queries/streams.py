"""Queries that backfill a streaming job from stored input and return its final table.

The input is replayed in several batches, and the job is restarted from its checkpoint for each.
"""

from pyspark.sql import DataFrame, SparkSession

from stratafit.model import explode_factors
from stratafit.plans.lineage import new_temp_path
from stratafit.queries.imports import ITEM_LINES_SQL
from stratafit.queries.inputs import INPUTS_SQL, NUM_BLOCKS, history, load_saved_model
from stratafit.sources.tables import load_table
from stratafit.streaming.ingest import ItemFileIngest
from stratafit.streaming.learning import StreamingModelTrainer, StreamingUserUpdater
from stratafit.streaming.monitoring import (
    DailyError,
    LatestRatings,
    StreamingRatingCounts,
    quarantine_feed,
)
from stratafit.streaming.sources import replay_feed, replay_files
from stratafit.training.settings import Settings

NUM_FEED_BATCHES = 3

# Train one pass per micro-batch, on a block grid that scales with the batch size.
MICRO_BATCH_SETTINGS = Settings(
    num_blocks=1, iterations=1, beta=0.0, step_scale=0.01, reg=0.02
)


def stream_ingest_item_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest per-item files into a ratings table as they arrive in a directory."""
    ingest_job = ItemFileIngest(spark, new_temp_path(spark, "ingested"), NUM_BLOCKS)
    replay_files(
        load_table(spark, data_dir, "item_files"), NUM_FEED_BATCHES, ingest_job.start
    )
    return ingest_job.read()


STREAM_INGEST_ITEM_FILES_SQL = f"""
WITH {ITEM_LINES_SQL}
SELECT file_name, user_id, item_id, rating, (user_id % 10 - item_id % 10 + 20) % 10 AS stratum
FROM item_lines WHERE is_accepted
"""


def stream_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the rating count of each user and item from the feed."""
    counts_job = StreamingRatingCounts(
        history(spark, data_dir), new_temp_path(spark, "counts")
    )
    replay_feed(
        load_table(spark, data_dir, "rating_feed"), NUM_FEED_BATCHES, counts_job.start
    )
    return counts_job.read()


STREAM_RATING_COUNTS_SQL = f"""{INPUTS_SQL},
ends AS (SELECT unnest(['user', 'item']) AS side, unnest([user_id, item_id]) AS id FROM messages)
SELECT side, id, coalesce(arrived, 0) AS n_new, coalesce(arrived, 0) + coalesce(n, 0) AS n
FROM counts FULL JOIN (SELECT *, count(*) AS arrived FROM ends GROUP BY ALL) USING (side, id)
"""


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user-item pair, handling updates, late data and duplicates."""
    latest_job = LatestRatings(spark, new_temp_path(spark, "cells"))
    quarantine_path = new_temp_path(spark, "rejects")
    feed = load_table(spark, data_dir, "rating_feed")
    replay_feed(
        feed,
        NUM_FEED_BATCHES,
        latest_job.start,
        lambda stream: quarantine_feed(stream, quarantine_path),
    )
    return latest_job.read()


STREAM_LATEST_RATINGS_SQL = f"""{INPUTS_SQL}
SELECT user_id, item_id, rating, feed_id FROM messages
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, feed_id DESC) = 1
"""


def stream_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's daily error on the feed to detect when it needs retraining."""
    error_job = DailyError(
        load_saved_model(spark, data_dir), new_temp_path(spark, "daily-error")
    )
    replay_feed(
        load_table(spark, data_dir, "rating_feed"), NUM_FEED_BATCHES, error_job.start
    )
    return error_job.read()


STREAM_DAILY_ERROR_SQL = f"""{INPUTS_SQL}
SELECT make_timestamp(epoch_us(rated_at))::DATE AS day, count(*) AS n, count(residual) AS n_known,
    avg(residual) AS mean_residual, avg(residual ^ 2) AS mse
FROM scored_messages WHERE rated_at IS NOT NULL GROUP BY ALL
"""


def stream_user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply feed ratings sequentially to the user vectors and return the updated vectors."""
    updater = StreamingUserUpdater(
        load_saved_model(spark, data_dir), new_temp_path(spark, "users")
    )
    replay_feed(
        load_table(spark, data_dir, "rating_feed"), NUM_FEED_BATCHES, updater.start
    )
    updated_df = updater.read().filter("n_updates > 0")
    return explode_factors(updated_df, "w", "user_id", "factor", "n_updates", "value")


def stream_train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train user and item factors on each micro-batch of the feed and return the final factors."""
    saved_model = load_saved_model(spark, data_dir)
    model_path = new_temp_path(spark, "model")
    trainer = StreamingModelTrainer(
        saved_model, model_path, MICRO_BATCH_SETTINGS, scale_out=True
    )
    replay_feed(
        load_table(spark, data_dir, "rating_feed"), NUM_FEED_BATCHES, trainer.start
    )
    return trainer.read().elements("n_seen")
