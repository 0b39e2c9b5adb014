"""Helpers for choosing partition counts and join strategies from session config and plan statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Size estimates are in compressed bytes, so the in-memory size per task is much larger.
BYTES_PER_TASK = 4 << 20


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for a stage of large or unknown size."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores(spark))


def choose_num_partitions(df: DataFrame) -> int:
    """Return a size-based partition count between the core count and :func:`parallelism`."""
    spark = df.sparkSession
    target_partitions = ceil_div(estimate_size_bytes(df), BYTES_PER_TASK)
    return min(parallelism(spark), max(cores(spark), target_partitions))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate that the optimizer uses to choose a join strategy."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast the DataFrame without a hint."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Rows are hashed on their input partition id as well as ``keys``, so a hot key is not collected
    into one task. A large input already has enough partitions and is returned without a shuffle.
    """
    num_partitions = cores(df.sparkSession)
    if estimate_size_bytes(df) > 4 * num_partitions * BYTES_PER_TASK:
        return df
    return df.repartition(num_partitions, F.spark_partition_id(), *keys)


def ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
