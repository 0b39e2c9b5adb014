"""Queries that ingest text files. Archived files are restored to the file system before reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.jobs import files
from stratafit.plans.lineage import new_temp_path
from stratafit.plans.sizing import ensure_parallelism
from stratafit.queries.inputs import PREVIOUS_MATRICES
from stratafit.sources import dense
from stratafit.sources.archives import (
    restore_files,
    restore_ordered_lines,
    restore_unordered_lines,
)
from stratafit.sources.item_files import classify_item_files, read_item_folder
from stratafit.sources.tables import load_table
from stratafit.sources.triples import classify_triples, read_triples
from stratafit.storage.quarantine import Quarantine
from stratafit.storage.versions import publish_table


def restore_triples(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived rating triples to a temporary directory and return its path."""
    lines = load_table(spark, data_dir, "rating_lines")
    return restore_unordered_lines(lines, new_temp_path(spark, "triples"))


def restore_item_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived per-item files to a temporary directory and return its path."""
    return restore_files(
        load_table(spark, data_dir, "item_files"), new_temp_path(spark, "items")
    )


def restore_previous_matrices(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Restore the previous model's archived W and H matrices and return their directories."""
    lines = load_table(spark, data_dir, "matrix_lines")
    return tuple(
        restore_ordered_lines(
            lines.filter(F.col("file_name") == name), new_temp_path(spark, name)
        )
        for name in PREVIOUS_MATRICES
    )


TRIPLE_LINES_SQL = r"""
triple_fields AS (
    SELECT *, [trim(x, E' \t\r') FOR x IN string_split(line, ',')] AS f FROM rating_lines),
triple_lines AS (
    SELECT file_name, f = [''] AS is_skipped,
        IF(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS user_id,
        IF(regexp_full_match(f[2], '[+-]?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS item_id,
        IF(regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?'), try_cast(f[3] AS DOUBLE), NULL)
            AS rating,
        len(f) = 3 AND user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating) IS TRUE
            AS is_accepted
    FROM triple_fields)
"""

ITEM_LINES_SQL = r"""
item_texts AS (
    SELECT file_name, [trim(x, E' \t\r') FOR x IN string_split(file_text, E'\n')] AS lines
    FROM item_files),
item_heads AS (
    SELECT *, regexp_extract(lines[1], '^([0-9]+):$', 1) AS item_text,
        try_cast(item_text AS BIGINT) AS item_id,
        CASE WHEN item_id IS NULL THEN 'bad_header'
            WHEN len([x FOR x IN lines IF regexp_full_match(x, '[0-9]+:')]) > 1 THEN 'second_header'
        END AS fault
    FROM item_texts),
item_fields AS (
    SELECT *, [trim(x, E' \t\r') FOR x IN string_split(line, ',')] AS f
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM item_heads)),
item_lines AS (
    SELECT *, line = '' OR (line_no = 1 AND fault IS NULL) AS is_skipped,
        IF(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS user_id,
        IF(regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?'), try_cast(f[2] AS DOUBLE), NULL)
            AS rating,
        fault IS NULL AND user_id IS NOT NULL AND isfinite(rating) IS TRUE AS is_accepted
    FROM item_fields)
"""

MATRIX_LINES_SQL = r"""
matrix_numbers AS (
    SELECT file_name, line_no, [
        IF(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(x AS DOUBLE)), try_cast(x AS DOUBLE), NULL)
        FOR x IN [trim(y, E' \t\r') FOR y IN string_split(line, ',')]] AS numbers
    FROM matrix_lines WHERE trim(line, E' \t\r') != ''),
regular AS (
    SELECT * FROM matrix_numbers
    QUALIFY len(numbers) = first(len(numbers)) OVER (PARTITION BY file_name ORDER BY line_no))
"""


def read_ratings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read ratings from ``user,item,rating`` CSV files, quarantining malformed lines."""
    quarantine = Quarantine(output_dir or new_temp_path(spark, "quarantine"))
    return read_triples(spark, restore_triples(spark, data_dir), quarantine)


READ_RATINGS_CSV_SQL = f"""
WITH {TRIPLE_LINES_SQL} SELECT user_id, item_id, rating FROM triple_lines WHERE is_accepted
"""


def read_item_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read ratings from a directory of per-item files, quarantining malformed files and lines."""
    quarantine = Quarantine(output_dir or new_temp_path(spark, "quarantine"))
    return read_item_folder(spark, restore_item_files(spark, data_dir), quarantine)


READ_ITEM_FILES_SQL = f"""
WITH {ITEM_LINES_SQL} SELECT user_id, item_id, rating FROM item_lines WHERE is_accepted
"""


def consolidate_item_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite a directory of per-item files as rating triples and return the output lines."""
    output_dir = output_dir or new_temp_path(spark, "consolidated")
    input_dir = restore_item_files(spark, data_dir)
    quarantine = Quarantine(f"{output_dir}/quarantine")
    return files.consolidate(spark, input_dir, f"{output_dir}/triples", quarantine)


CONSOLIDATE_ITEM_FILES_SQL = f"""
WITH {ITEM_LINES_SQL}
SELECT concat_ws(',', f[1], item_text, f[2]) AS line FROM item_lines WHERE is_accepted
"""


def validate_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a per-file validation report for both rating formats, quarantining malformed lines."""
    return files.validate_input_files(
        classify_triples(
            ensure_parallelism(load_table(spark, data_dir, "rating_lines"), "line_no")
        ),
        classify_item_files(
            ensure_parallelism(load_table(spark, data_dir, "item_files"), "file_name")
        ),
        Quarantine(output_dir or new_temp_path(spark, "quarantine")),
    )


VALIDATE_RATING_FILES_SQL = f"""
WITH {TRIPLE_LINES_SQL}, {ITEM_LINES_SQL},
totals AS (
    SELECT format, file_name, fault, count(*) FILTER (is_accepted) AS n_accepted,
        count(*) FILTER (NOT is_accepted AND NOT is_skipped) AS n_rejected,
        count(*) FILTER (is_accepted AND least(user_id, item_id) < 1) AS n_low_id
    FROM (SELECT 'triples' AS format, * FROM triple_lines
          UNION ALL BY NAME SELECT 'item' AS format, * FROM item_lines)
    GROUP BY ALL)
SELECT format, file_name, coalesce(fault, IF(n_rejected > 0, 'bad_lines', 'ok')) AS status,
    n_accepted, n_rejected, n_low_id
FROM totals
"""


def _load_valid_matrix_lines(
    spark: SparkSession, data_dir: str, quarantine: Quarantine
) -> DataFrame:
    lines = ensure_parallelism(
        load_table(spark, data_dir, "matrix_lines"), "file_name", "line_no"
    )
    return dense.filter_valid_lines(lines, quarantine)


def read_dense_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per cell of every archived matrix, quarantining ragged lines."""
    quarantine = Quarantine(output_dir or new_temp_path(spark, "quarantine"))
    return dense.cells(_load_valid_matrix_lines(spark, data_dir, quarantine))


READ_DENSE_MATRIX_SQL = f"""
WITH {MATRIX_LINES_SQL}
SELECT file_name, line_no - 1 AS row_idx, generate_subscripts(numbers, 1) - 1 AS col_idx,
    unnest(numbers) AS value
FROM regular
"""


def import_saved_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the archived matrices as a factor table. Files named ``ht_*`` are transposed."""
    quarantine = Quarantine()
    lines = _load_valid_matrix_lines(spark, data_dir, quarantine)
    vectors = dense.parse_matrix_vectors(
        lines, is_transposed="startswith(file_name, 'ht_')"
    )
    published_df = publish_table(
        dense.filter_valid_vectors(vectors, quarantine),
        output_dir or new_temp_path(spark, "imported"),
    )
    return published_df.selectExpr(
        "file_name", "id", "inline(arrays_zip(factors, features)) AS (factor, value)"
    )


IMPORT_SAVED_MATRICES_SQL = f"""
SELECT file_name, IF(starts_with(file_name, 'ht_'), col_idx, row_idx) + 1 AS id,
    IF(starts_with(file_name, 'ht_'), row_idx, col_idx) AS factor, value
FROM ({READ_DENSE_MATRIX_SQL})
QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY file_name, id)
    AND bool_or(value != 0) OVER (PARTITION BY file_name, id)
"""


def evaluate_saved_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE of the ``w.csv`` and ``h.csv`` matrices on the rating triples."""
    w_path, h_path = restore_previous_matrices(spark, data_dir)
    triples_path = restore_triples(spark, data_dir)
    return files.evaluate_saved_matrices(
        spark, triples_path, w_path, h_path, quarantine=Quarantine()
    )


EVALUATE_SAVED_MATRICES_SQL = f"""
WITH {TRIPLE_LINES_SQL}, {MATRIX_LINES_SQL},
whole AS MATERIALIZED (SELECT * FROM regular WHERE list_count(numbers) = len(numbers)),
predicted AS (
    SELECT user_id, item_id, rating, sum(rating) OVER (PARTITION BY user_id, item_id) AS total,
        IF(len(w.numbers) = len(h.numbers), list_dot_product(w.numbers, h.numbers), 0) AS prediction
    FROM triple_lines
    LEFT JOIN (FROM whole WHERE file_name = 'w.csv') w ON w.line_no = user_id
    LEFT JOIN (FROM whole WHERE file_name = 'h.csv') h ON h.line_no = item_id
    WHERE is_accepted AND user_id >= 1 AND item_id >= 1)
SELECT unnest(['keep', 'sum']) AS duplicates, count(*) AS n,
    count(DISTINCT (user_id, item_id)) AS n_cells,
    unnest([avg((rating - prediction) ^ 2), avg((total - prediction) ^ 2)]) AS mse
FROM predicted
"""
