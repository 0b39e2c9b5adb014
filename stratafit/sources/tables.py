"""Load Parquet tables from a data directory using explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stratafit.model import SIDES
from stratafit.plans.summaries import union_all

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, rated_on date",
    "rating_feed": (
        "feed_id bigint, user_id bigint, item_id bigint, rating double, rated_at timestamp"
    ),
    "rating_lines": "file_name string, line_no bigint, line string",
    "item_files": "file_name string, file_text string",
    "matrix_lines": "file_name string, line_no bigint, line string",
    "user_factors": "user_id bigint, features array<double>",
    "item_factors": "item_id bigint, features array<double>",
    "score_requests": "request_id bigint, user_id bigint, item_id bigint",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
}


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table from ``data_dir`` using its schema in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_factors(
    spark: SparkSession, data_dir: str, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Load the factor tables for ``sides`` as ``(side, id, features)``, including invalid vectors."""
    return union_all(
        load_table(spark, data_dir, f"{side}_factors").selectExpr(
            f"'{side}' AS side", f"{side}_id AS id", "features"
        )
        for side in sides
    )
