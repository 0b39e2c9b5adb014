"""Inputs shared by most queries, as DataFrames and as DuckDB common table expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stratafit.model import SIDES, Model
from stratafit.operators.factors import model_from_valid_factors
from stratafit.operators.ratings import (
    RATING_COLUMNS,
    deduplicate_feed,
    filter_valid_ratings,
)
from stratafit.sources.dense import (
    filter_valid_vectors,
    filter_valid_lines,
    parse_row_vectors,
)
from stratafit.sources.tables import load_factors, load_table
from stratafit.storage.quarantine import Quarantine

SAVED_RANK = 8
NUM_BLOCKS = 10
SEED = 42

# The previous model version is archived as two matrices, each with one line per id.
PREVIOUS_MATRICES = ("w.csv", "h.csv")
PREVIOUS_RANK = 4


def history(
    spark: SparkSession, data_dir: str, quarantine: Quarantine | None = None
) -> DataFrame:
    """Load the valid ``(user_id, item_id, rating)`` rows of the rating history."""
    return filter_valid_ratings(
        load_table(spark, data_dir, "ratings"), quarantine
    ).select(*RATING_COLUMNS)


def load_feed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid, deduplicated messages of the rating feed."""
    return deduplicate_feed(load_table(spark, data_dir, "rating_feed"))


def load_saved_model(
    spark: SparkSession, data_dir: str, sides: Sequence[str] = SIDES
) -> Model:
    """Load the current model's valid vectors, reading only the tables for the given sides."""
    return model_from_valid_factors(load_factors(spark, data_dir, sides), SAVED_RANK)


def load_previous_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous model as ``(side, id, features)``, skipping missing and invalid vectors."""
    lines = load_table(spark, data_dir, "matrix_lines").filter(
        f"file_name IN {PREVIOUS_MATRICES}"
    )
    return filter_valid_vectors(
        parse_row_vectors(filter_valid_lines(lines))
    ).selectExpr(
        f"IF(file_name = '{PREVIOUS_MATRICES[0]}', 'user', 'item') AS side",
        "id",
        "features",
    )


INPUTS_SQL = f"""
WITH used AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)),
messages AS (
    SELECT DISTINCT * FROM rating_feed
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)),
counts AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n FROM used GROUP BY ALL
    UNION ALL SELECT 'item', item_id, count(*) FROM used GROUP BY ALL),
factors AS (
    SELECT 'user' AS side, user_id AS id, features FROM user_factors
    UNION ALL SELECT 'item', item_id, features FROM item_factors),
vectors AS MATERIALIZED (
    SELECT * FROM factors WHERE len(features) = {SAVED_RANK}
    AND len(list_filter(features, lambda x: isfinite(x))) = {SAVED_RANK}),
users AS (SELECT id AS user_id, features AS w FROM vectors WHERE side = 'user'),
items AS (SELECT id AS item_id, features AS h FROM vectors WHERE side = 'item'),
scored AS (
    SELECT *, w IS NOT NULL AND h IS NOT NULL AS known,
        coalesce(list_dot_product(w, h), 0) AS prediction, rating - prediction AS residual
    FROM used LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)),
scored_messages AS (
    SELECT *, rating - list_dot_product(w, h) AS residual
    FROM messages LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id))
"""
