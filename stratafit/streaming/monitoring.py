"""Streaming jobs that maintain rating counts, latest ratings and model error metrics.

Messages can be redelivered and can arrive arbitrarily late, so these jobs use no watermarks.
Jobs that must count each message once deduplicate on ``feed_id`` using Spark's state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratafit.functions.days import utc_day
from stratafit.jobs.history import latest_per_cell
from stratafit.model import Model
from stratafit.operators.ratings import (
    RATING_COLUMNS,
    count_ratings_by_id,
    find_invalid_ratings,
    filter_valid_ratings,
)
from stratafit.operators.scoring import predict
from stratafit.plans.lineage import materialize
from stratafit.plans.summaries import aggregate, create_local_dataframe
from stratafit.sources.tables import SCHEMAS
from stratafit.streaming.tables import (
    Reducer,
    MergeOnReadTable,
    start_upsert_stream,
    start_stream,
)


def deduplicate_valid_messages(feed_df: DataFrame) -> DataFrame:
    """Drop invalid messages and deduplicate on ``feed_id``, keeping the first delivery."""
    return filter_valid_ratings(feed_df).dropDuplicates(["feed_id"])


def quarantine_feed(
    feed_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append the stream's invalid rows, with their ``reason``, to a Parquet table."""
    writer = (
        find_invalid_ratings(feed_df)
        .writeStream.format("parquet")
        .option("path", str(path))
    )
    return start_stream(writer, path, interval)


def _sum_by(*keys: str) -> Reducer:
    def sum_value_columns(df: DataFrame) -> DataFrame:
        sum_exprs = [
            f"sum({name}) AS {name}" for name in df.columns if name not in keys
        ]
        return aggregate(df, keys, *sum_exprs)

    return sum_value_columns


class StreamingRatingCounts:
    """Maintains rating counts per id as ``(side, id, n_new, n)``.

    ``n_new`` counts feed ratings only, while ``n`` also includes historical ratings.
    """

    def __init__(self, history_df: DataFrame, path: str):
        self.table = MergeOnReadTable(
            history_df.sparkSession, path, _sum_by("side", "id")
        )
        counts_df = count_ratings_by_id(filter_valid_ratings(history_df))
        self.table.start_with(counts_df.selectExpr("side", "id", "0L AS n_new", "n"))

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming the feed, triggering every ``interval``, or until caught up if None."""

        def count_batch_ratings(batch_df: DataFrame) -> DataFrame:
            return count_ratings_by_id(materialize(batch_df)).selectExpr(
                "*", "n AS n_new"
            )

        return start_upsert_stream(
            self.table,
            deduplicate_valid_messages(feed_df),
            count_batch_ratings,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self.table.read()


class LatestRatings:
    """Maintains the latest rating for each user-item pair.

    The result is independent of arrival order, so no streaming state is needed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeOnReadTable(spark, path, latest_per_cell)
        self.table.start_with(create_local_dataframe(spark, [], SCHEMAS["rating_feed"]))

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming the feed, triggering every ``interval``, or until caught up if None."""
        return start_upsert_stream(
            self.table, filter_valid_ratings(feed_df), latest_per_cell, interval
        )

    def read(self) -> DataFrame:
        """Return the latest ``(user_id, item_id, rating, feed_id)`` for each user-item pair."""
        return self.table.read().select(*RATING_COLUMNS, "feed_id")


class DailyError:
    """Tracks prediction error on incoming ratings by UTC event date, including late data."""

    def __init__(self, model: Model, path: str):
        spark = model.vectors.sparkSession
        self.model = model
        self.table = MergeOnReadTable(spark, path, _sum_by("day"))
        schema = "day date, n bigint, n_known bigint, residuals double, squares double"
        self.table.start_with(create_local_dataframe(spark, [], schema))

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming the feed, triggering every ``interval``, or until caught up if None."""

        def aggregate_daily_errors(batch_df: DataFrame) -> DataFrame:
            return aggregate(
                predict(materialize(batch_df), self.model),
                [f"{utc_day('rated_at')} AS day"],
                "count(*) AS n",
                "count_if(known) AS n_known",
                "sum(residual) FILTER (WHERE known) AS residuals",
                "sum(residual * residual) FILTER (WHERE known) AS squares",
            )

        timestamped_df = deduplicate_valid_messages(
            feed_df.filter("rated_at IS NOT NULL")
        )
        return start_upsert_stream(
            self.table, timestamped_df, aggregate_daily_errors, interval
        )

    def read(self) -> DataFrame:
        """Return one row per day; error metrics cover ``known`` rows and are null if there are none."""
        return self.table.read().selectExpr(
            "day",
            "n",
            "n_known",
            "try_divide(residuals, n_known) AS mean_residual",
            "try_divide(squares, n_known) AS mse",
        )
