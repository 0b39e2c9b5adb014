"""Read dense matrices stored as headerless CSV, indexed by line and field position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.functions.numbers import SCIENTIFIC_FORMAT, is_blank, parse_decimal
from stratafit.functions.vectors import all_finite, max_abs
from stratafit.plans.joins import lookup
from stratafit.plans.lineage import materialize, observe_metrics
from stratafit.plans.summaries import aggregate, union_all
from stratafit.sources.text import read_numbered_lines
from stratafit.sources.wide_lines import has_wide_lines, read_line_fragments
from stratafit.storage.quarantine import Quarantine
from stratafit.storage.versions import resolve_input

MAX_UNSPLIT_LINE_BYTES = 1 << 20

LINE_COLUMNS = ("file_name", "line_no", "line")
COMMA_COUNT_EXPR = "octet_length(line) - octet_length(replace(line, ',', ''))"
LINE_VALUES_EXPR = f"transform(split(line, ','), field -> {parse_decimal('field')})"


def filter_valid_lines(
    lines_df: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Keep ``(file_name, line_no, line)`` rows whose field count matches their file's first line.

    Blank lines are skipped without renumbering, and ragged lines are quarantined. The result has
    an additional ``first_col`` column, which is always 0 because these are complete lines.
    """
    non_blank_df = lines_df.filter(f"NOT {is_blank('line')}").selectExpr(
        "*", f"{COMMA_COUNT_EXPR} AS commas"
    )
    expected_commas_df = aggregate(
        non_blank_df, ["file_name"], "min_by(commas, line_no) AS first_commas"
    )
    joined_df = lookup(non_blank_df, expected_commas_df)
    if quarantine:
        ragged_df = joined_df.filter("commas != first_commas")
        quarantine.take(
            "matrix_lines", ragged_df.selectExpr(*LINE_COLUMNS, "'ragged' AS reason")
        )
    return joined_df.filter("commas = first_commas").selectExpr(
        *LINE_COLUMNS, "0L AS first_col"
    )


def filter_valid_fragments(
    fragments_df: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Like :func:`filter_valid_lines`, but for the line fragments of a single matrix.

    Only the first fragment of a ragged line is quarantined.
    """
    is_non_blank = f"sum(n_fields) > 1 OR NOT every({is_blank('line')})"
    widths_df = aggregate(
        fragments_df, ["line_no"], f"IF({is_non_blank}, sum(n_fields), NULL) AS width"
    )
    widths_df, observation = observe_metrics(
        widths_df.dropna(), first="coalesce(min_by(width, line_no), 0)"
    )
    joined_df = lookup(fragments_df, materialize(widths_df))
    expected_width = observation.get["first"]
    if quarantine:
        ragged_df = joined_df.filter(f"width != {expected_width} AND first_col = 0")
        quarantine.take(
            "matrix_lines", ragged_df.selectExpr(*LINE_COLUMNS, "'ragged' AS reason")
        )
    return joined_df.filter(f"width = {expected_width}").select(
        *LINE_COLUMNS, "first_col"
    )


def read_matrix_lines(
    spark: SparkSession,
    path: str,
    quarantine: Quarantine | None = None,
    whole_line_bytes: int = MAX_UNSPLIT_LINE_BYTES,
) -> DataFrame:
    """Read the valid lines of a matrix file, a directory of part files, or a published export.

    If lines exceed ``whole_line_bytes``, they are split across tasks and returned as fragments with
    a ``first_col`` offset. The cells are the same either way. Exports are valid by construction, so
    they skip the validation in :func:`filter_valid_lines`.
    """
    version = resolve_input(spark, path)
    width = version.notes.get("width")
    file_name_col = F.lit(str(path)).alias("file_name")
    if width is None:
        if has_wide_lines(spark, version.folder, whole_line_bytes):
            fragments_df = read_line_fragments(spark, version.folder)
            return filter_valid_fragments(
                fragments_df.select(file_name_col, "*"), quarantine
            )
        lines_df = read_numbered_lines(spark, version.folder)
        return filter_valid_lines(lines_df.select(file_name_col, "*"), quarantine)
    if width * len(SCIENTIFIC_FORMAT % 0) > whole_line_bytes:
        return read_line_fragments(spark, version.folder).select(
            file_name_col, "line_no", "line", "first_col"
        )
    return read_numbered_lines(spark, version.folder).select(
        file_name_col, "*", F.expr("0L AS first_col")
    )


def get_matrix_shape(regular: DataFrame) -> tuple[int | None, int | None]:
    """Return a matrix's last valid line number and field count, both None if no line is valid."""
    return tuple(
        regular.selectExpr(
            "max(line_no)", f"max(first_col + {COMMA_COUNT_EXPR} + 1)"
        ).first()
    )


def cells(regular: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode valid lines into 0-indexed ``(file_name, row_idx, col_idx, value)`` rows.

    ``value`` is null for any field that is not a finite number.
    """
    return regular.selectExpr(
        "*", "posexplode(split(line, ',')) AS (col, field)"
    ).selectExpr(
        "file_name",
        "line_no - 1 AS row_idx",
        "first_col + col AS col_idx",
        f"{parse_decimal('field')} AS value",
        *extra_columns,
    )


def read_dense_matrix(
    spark: SparkSession,
    path: str,
    quarantine: Quarantine | None = None,
    whole_line_bytes: int = MAX_UNSPLIT_LINE_BYTES,
    row_labels: DataFrame | None = None,
) -> DataFrame:
    """Read a tall or wide matrix as ``(row_idx, col_idx, value)``.

    ``row_labels`` must be unique on ``row_idx``. Its other columns are left-joined onto each row's
    cells. The join runs before the explode, because there are far fewer lines than cells.
    """
    lines_df = read_matrix_lines(spark, path, quarantine, whole_line_bytes)
    label_columns = []
    if row_labels is not None:
        label_columns = row_labels.drop("row_idx").columns
        line_labels_df = row_labels.selectExpr("row_idx + 1 AS line_no", *label_columns)
        lines_df = lines_df.join(line_labels_df, "line_no", "left")
    return cells(lines_df, *label_columns).drop("file_name")


def parse_row_vectors(regular: DataFrame) -> DataFrame:
    """Parse matrices with one line per id into ``(file_name, id, factors, features)``."""
    parsed_df = regular.selectExpr(
        "file_name", "line_no AS id", f"{LINE_VALUES_EXPR} AS features"
    )
    return parsed_df.selectExpr(
        "file_name", "id", "sequence(0L, size(features) - 1L) AS factors", "features"
    )


def parse_column_vectors(regular: DataFrame) -> DataFrame:
    """Like :func:`parse_row_vectors` for transposed matrices; ``factors`` omits dropped lines."""
    columns_df = aggregate(
        cells(regular),
        ["file_name", "col_idx + 1 AS id"],
        "sort_array(collect_list(struct(row_idx, value))) AS cells",
    )
    return columns_df.selectExpr(
        "file_name", "id", "cells.row_idx AS factors", "cells.value AS features"
    )


def parse_matrix_vectors(regular: DataFrame, is_transposed: str) -> DataFrame:
    """Parse one vector per file and id. ``is_transposed`` is a SQL predicate on ``file_name``."""
    return union_all(
        [
            parse_row_vectors(regular.filter(f"NOT ({is_transposed})")),
            parse_column_vectors(regular.filter(is_transposed)),
        ]
    )


def filter_valid_vectors(
    vectors_df: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Drop all-zero vectors (missing ids), and quarantine and drop vectors with invalid values."""
    vectors_df = materialize(vectors_df)
    if quarantine:
        invalid_df = vectors_df.filter(f"NOT {all_finite('features')}")
        quarantine.take("vectors", invalid_df.selectExpr("*", "'null_value' AS reason"))
    return vectors_df.filter(f"{all_finite('features')} AND {max_abs('features')} > 0")
