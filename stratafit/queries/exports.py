"""Queries that export ratings and the saved model as text and return the exported contents."""

from pyspark.sql import DataFrame, SparkSession

from stratafit.functions.vectors import double_literal
from stratafit.model import SIDES, explode_factors
from stratafit.operators import principal
from stratafit.operators.factors import DenseFactors, densify
from stratafit.plans.concurrency import parallel_map
from stratafit.plans.lineage import new_temp_path
from stratafit.plans.summaries import union_all
from stratafit.queries.imports import IMPORT_SAVED_MATRICES_SQL
from stratafit.queries.inputs import (
    INPUTS_SQL,
    SAVED_RANK,
    history,
    load_previous_factors,
    load_saved_model,
)
from stratafit.sinks.dense import (
    write_columns,
    write_fixed_point,
    write_matrices,
    write_rows,
)
from stratafit.sinks.triples import write_triples
from stratafit.sources.dense import cells, read_dense_matrix
from stratafit.sources.tables import load_factors
from stratafit.sources.text import read_numbered_lines
from stratafit.storage.models import save_model
from stratafit.storage.quarantine import Quarantine


def _load_dense_factors(spark: SparkSession, data_dir: str, side: str) -> DenseFactors:
    return densify(
        load_factors(spark, data_dir, [side]), side, SAVED_RANK, Quarantine()
    )


def _to_one_based(cells_df: DataFrame) -> DataFrame:
    return cells_df.selectExpr(
        "row_idx + 1 AS line_no", "col_idx + 1 AS col_no", "value"
    )


def write_ratings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the rating history as ``user,item,rating`` lines."""
    path = output_dir or new_temp_path(spark, "ratings")
    return write_triples(history(spark, data_dir, Quarantine()), path)


WRITE_RATINGS_CSV_SQL = rf"""{INPUTS_SQL}
SELECT concat_ws(',', user_id, item_id, regexp_replace((rating + 0)::VARCHAR, '\.0$', '')) AS line
FROM used
"""


def densify_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved factors with zero vectors for missing ids, so that position equals id."""
    dense_factors = union_all(
        _load_dense_factors(spark, data_dir, side).rows.selectExpr(
            f"'{side}' AS side", "*"
        )
        for side in SIDES
    )
    return explode_factors(
        dense_factors, "features", "side", "id", "factor", "is_gap", "value"
    )


DENSIFY_FACTORS_SQL = f"""{INPUTS_SQL},
positions AS (SELECT side, unnest(range(1, max(id) + 1)) AS id FROM vectors GROUP BY side)
SELECT side, id, factor, features IS NULL AS is_gap, coalesce(features[factor + 1], 0) AS value
FROM positions LEFT JOIN vectors USING (side, id), range({SAVED_RANK}) f(factor)
"""


def write_user_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export matrix W, where line ``n`` is user ``n``, and return its cells."""
    path = output_dir or new_temp_path(spark, "w")
    write_rows(_load_dense_factors(spark, data_dir, "user"), path)
    return _to_one_based(read_dense_matrix(spark, path))


WRITE_USER_MATRIX_SQL = f"""
SELECT id AS line_no, factor + 1 AS col_no, value FROM ({DENSIFY_FACTORS_SQL}) WHERE side = 'user'
"""


def write_item_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export transposed matrix H, where column ``n`` is item ``n``, and return its cells."""
    path = output_dir or new_temp_path(spark, "h")
    write_columns(_load_dense_factors(spark, data_dir, "item"), path)
    return _to_one_based(read_dense_matrix(spark, path))


WRITE_ITEM_MATRIX_SQL = f"""
SELECT factor + 1 AS line_no, id AS col_no, value FROM ({DENSIFY_FACTORS_SQL}) WHERE side = 'item'
"""


def write_factors_fixed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export user and item factors with five decimals, one line per id, and return the lines."""
    output_dir = output_dir or new_temp_path(spark, "fixed")

    def export_side(side: str) -> DataFrame:
        path = f"{output_dir}/{side}s"
        write_fixed_point(_load_dense_factors(spark, data_dir, side), path)
        return read_numbered_lines(spark, path).selectExpr(f"'{side}' AS side", "*")

    return union_all(parallel_map(spark, export_side, SIDES))


WRITE_FACTORS_FIXED_SQL = f"""
SELECT side, id AS line_no,
    string_agg(IF(is_gap, '0', printf('%.5f', value)), ',' ORDER BY factor) AS line
FROM ({DENSIFY_FACTORS_SQL}) GROUP BY side, id
"""


def publish_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the previous model, then the saved one, to the same paths, reading back each release."""
    output_dir = output_dir or new_temp_path(spark, "matrices")
    paths = {"W": f"{output_dir}/w", "H": f"{output_dir}/h"}
    previous_factors = load_previous_factors(spark, data_dir)
    previous_ranks = dict(
        previous_factors.selectExpr("side", "size(features)").distinct().collect()
    )
    releases = [
        (previous_factors, {side: previous_ranks.get(side, 1) for side in SIDES}),
        (load_factors(spark, data_dir), dict.fromkeys(SIDES, SAVED_RANK)),
    ]

    def read_matrix_as_text(matrix: str) -> DataFrame:
        lines = read_numbered_lines(spark, paths[matrix])
        cells_df = _to_one_based(
            cells(lines.selectExpr("*", "'' AS file_name", "0L AS first_col"))
        )
        return cells_df.selectExpr(f"'{matrix}' AS matrix", "*")

    snapshots = []
    for release_number, (factors, ranks) in enumerate(releases, start=1):
        write_matrices(factors, ranks, *paths.values())
        release_cells = union_all(parallel_map(spark, read_matrix_as_text, list(paths)))
        snapshots.append(release_cells.selectExpr(f"{release_number}L AS release", "*"))
    return union_all(snapshots)


PUBLISH_MATRICES_SQL = f"""
WITH previous AS (
    SELECT IF(file_name = 'w.csv', 'user', 'item') AS side, id, factor, value
    FROM ({IMPORT_SAVED_MATRICES_SQL}) WHERE file_name IN ('w.csv', 'h.csv')),
positions AS (
    SELECT side, factor, unnest(range(1, max(id) + 1)) AS id FROM previous GROUP BY side, factor),
releases AS (
    SELECT 1::BIGINT AS release, side, id, factor, coalesce(value, 0) AS value
    FROM positions LEFT JOIN previous USING (side, id, factor)
    UNION ALL SELECT 2, side, id, factor, value FROM ({DENSIFY_FACTORS_SQL}))
SELECT release, IF(side = 'user', 'W', 'H') AS matrix, IF(side = 'user', id, factor + 1) AS line_no,
    IF(side = 'user', factor + 1, id) AS col_no, value
FROM releases
"""


def principal_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Orthogonalize the saved factors, order them by descending strength and publish a new model."""
    model, strengths = principal.compute_principal_factors(
        load_saved_model(spark, data_dir)
    )
    published_model = save_model(
        model, output_dir or new_temp_path(spark, "model"), strengths=strengths
    )
    strength_literals = ", ".join(map(double_literal, strengths or [0]))
    return published_model.elements(f"array({strength_literals})[position] AS strength")
