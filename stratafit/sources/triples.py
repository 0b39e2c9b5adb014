"""Read headerless ``user,item,rating`` text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.functions.numbers import (
    ID_PATTERN,
    RATING_PATTERN,
    is_blank,
    matches_pattern,
    pad_pattern,
)
from stratafit.operators.ratings import HAS_NON_POSITIVE_ID
from stratafit.plans.lineage import materialize
from stratafit.sources.deliveries import open_input_path
from stratafit.sources.text import (
    CLASSIFIED_COLUMNS,
    IS_ACCEPTED,
    extract_accepted_ratings,
    add_hidden_file_rejections,
    add_unread_file_rejections,
)
from stratafit.storage.quarantine import Quarantine
from stratafit.storage.versions import resolve_input

TRIPLE_PATTERN = ",".join(
    pad_pattern(field) for field in (ID_PATTERN, ID_PATTERN, RATING_PATTERN)
)
REJECTION_REASON_EXPR = (
    "IF(size(split(line, ',', 4)) != 3, 'field_count', 'bad_number')"
)


def classify_triples(lines_df: DataFrame) -> DataFrame:
    """Classify ``(file_name, line)`` rows, as described in :mod:`stratafit.sources.text`."""
    return lines_df.selectExpr(
        "*",
        "try_cast(substring_index(line, ',', 1) AS bigint) AS user_id",
        "try_cast(substring_index(substring_index(line, ',', 2), ',', -1) AS bigint) AS item_id",
        "try_cast(substring_index(line, ',', -1) AS double) AS rating",
    ).selectExpr(
        "*",
        f"""CASE
            WHEN {matches_pattern("line", TRIPLE_PATTERN)} THEN IF(
                user_id IS NOT NULL AND item_id IS NOT NULL AND abs(rating) < double('inf'),
                'accepted',
                'out_of_range')
            WHEN {is_blank("line")} THEN 'skipped'
            ELSE {REJECTION_REASON_EXPR}
        END AS verdict""",
    )


def scan_triples(spark: SparkSession, path: str) -> DataFrame:
    """Read and classify lines of triples from a file, directory or glob pattern.

    The lines are materialized so that the text is parsed only once. A line that starts with a byte
    order mark is not a valid triple, whether or not the file is compressed.
    """
    input_path = resolve_input(spark, path).folder
    line_expr = F.expr(f"IF({IS_ACCEPTED} AND NOT {HAS_NON_POSITIVE_ID}, NULL, line)")
    with open_input_path(spark, input_path) as source:
        classified_df = (
            classify_triples(source.lines)
            .withColumn("line", line_expr)
            .select(*CLASSIFIED_COLUMNS)
        )
        classified_df = add_unread_file_rejections(
            materialize(classified_df), source.unreadable, "unreadable_file"
        )
    return add_hidden_file_rejections(classified_df, input_path)


def read_triples(
    spark: SparkSession, path: str, quarantine: Quarantine | None = None
) -> DataFrame:
    """Read triples as ``(user_id, item_id, rating)``, keeping duplicates and ids below 1."""
    return extract_accepted_ratings(scan_triples(spark, path), quarantine)
