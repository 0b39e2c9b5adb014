"""Streaming sources for ratings, and helpers to backfill streaming jobs by replaying stored data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratafit.plans.lineage import new_temp_path
from stratafit.plans.sizing import cores
from stratafit.session import override_conf
from stratafit.sources.archives import restore_files
from stratafit.sources.tables import SCHEMAS
from stratafit.sources.text import LISTING_PARALLELISM_KEY
from stratafit.validation import require_int


def read_feed_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read feed messages as a stream from the Parquet files arriving in ``input_dir``.

    The jobs in this package accept any streaming DataFrame with the same schema.
    """
    reader = spark.readStream.schema(SCHEMAS["rating_feed"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(input_dir))


def replay_feed(
    feed_df: DataFrame, deliveries: int, *jobs: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay a stored feed through the jobs in ``feed_id`` order, restarting them for each range."""
    require_int("deliveries", deliveries, low=1)
    staging_dir = new_temp_path(feed_df.sparkSession, "inbox")
    probabilities = ", ".join(str(i / deliveries) for i in range(deliveries))
    quantiles = feed_df.selectExpr(
        f"approx_percentile(feed_id, array({probabilities}), 100)"
    ).first()[0]
    boundaries = sorted(set((quantiles or [])[1:]))
    lower_filters = ["true", *(f"feed_id >= {boundary}" for boundary in boundaries)]
    upper_filters = [*(f"feed_id < {boundary}" for boundary in boundaries), "true"]
    for lower_filter, upper_filter in zip(lower_filters, upper_filters):
        feed_df.filter(f"{lower_filter} AND {upper_filter}").write.mode(
            "append"
        ).parquet(staging_dir)
        _await_all(
            [job(read_feed_stream(feed_df.sparkSession, staging_dir)) for job in jobs]
        )


def replay_files(
    files_df: DataFrame, deliveries: int, job: Callable[[str], StreamingQuery]
) -> None:
    """Replay archived ``(file_name, file_text)`` rows through a job that watches a directory.

    Files are hashed by name into ``deliveries`` buckets, and the job is restarted for each bucket.
    """
    require_int("deliveries", deliveries, low=1)
    staging_dir = new_temp_path(files_df.sparkSession, "inbox")
    for bucket in range(deliveries):
        restore_files(
            files_df.filter(f"pmod(xxhash64(file_name), {deliveries}) = {bucket}"),
            staging_dir,
        )
        with override_conf(
            files_df.sparkSession, LISTING_PARALLELISM_KEY, cores(files_df.sparkSession)
        ):
            _await_all([job(staging_dir)])


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
