"""Recommended Spark configuration for these jobs. The library itself works with any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = str(15 << 19)

DEFAULT_SPARK_CONF = {
    # Arrow batches use off-heap executor memory and, by default, are large for wide rows.
    BATCH_BYTES: SMALL_BATCH_BYTES,
    # Clean up checkpoints that no DataFrame references, so long runs do not exhaust storage.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs build many small plans; these three settings remove most of that overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "stratafit") -> SparkSession.Builder:
    """Return a builder with ``DEFAULT_SPARK_CONF`` applied, which later calls can override."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)


@contextmanager
def override_conf(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
