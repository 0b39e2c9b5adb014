"""Lineage truncation backed by shared storage, so that results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratafit.errors import InvalidArgumentError


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``); only local mode may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise InvalidArgumentError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stratafit-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/stratafit/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and store it as a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def rewrite(rows: DataFrame, folder: str) -> DataFrame:
    """Truncate lineage by writing the rows to Parquet under ``folder`` and reading them back.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates, so iterative
    self-joins soon produce estimates with millions of digits. Parquet files report their true size.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the named SQL aggregates during the next action."""
    observation = Observation()
    metrics = [F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    return rows.observe(observation, *metrics), observation


def observe_counts(rows: DataFrame, **conditions: str) -> tuple[DataFrame, Observation]:
    """Count the rows matching each named SQL condition during the next action."""
    # Observed expressions are interpreted (no codegen), so precompute the conditions as columns.
    flagged = rows.selectExpr(
        "*", *(f"{sql} AS _{name}" for name, sql in conditions.items())
    )
    flagged, observation = observe_metrics(
        flagged, **{name: f"count_if(_{name})" for name in conditions}
    )
    return flagged.drop(*(f"_{name}" for name in conditions)), observation


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows in the same pass."""
    rows, observation = observe_metrics(rows, n="count(*)")
    return materialize(rows), observation.get["n"]
