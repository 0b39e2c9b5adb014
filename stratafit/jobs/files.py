"""Jobs that validate and consolidate text input files, and evaluate saved matrices against them."""

from pyspark.sql import DataFrame, SparkSession

from stratafit.errors import StateMismatchError
from stratafit.model import SIDES, Model
from stratafit.operators.evaluation import reconstruction_error
from stratafit.operators.factors import model_from_valid_factors
from stratafit.operators.ratings import HAS_NON_POSITIVE_ID
from stratafit.plans.concurrency import parallel_map
from stratafit.plans.lineage import materialize, observe_metrics
from stratafit.plans.summaries import aggregate, union_all
from stratafit.sinks.triples import write_item_lines
from stratafit.sources.dense import (
    parse_column_vectors,
    get_matrix_shape,
    read_matrix_lines,
    filter_valid_vectors,
    parse_row_vectors,
)
from stratafit.sources.item_files import scan_item_folder
from stratafit.sources.text import (
    CLASSIFIED_COLUMNS,
    IS_ACCEPTED,
    IS_REJECTED,
    filter_accepted_lines,
    extract_accepted_ratings,
    reject_non_positive_ids,
    get_rejected_lines,
)
from stratafit.sources.triples import scan_triples
from stratafit.storage.quarantine import Quarantine
from stratafit.storage.versions import resolve_input


def validate_input_files(
    triples: DataFrame, item_lines: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Aggregate classified lines into one row per ``format`` and file, with ``status`` and counts."""
    lines = union_all(
        [
            triples.selectExpr(*CLASSIFIED_COLUMNS, "'triples' AS format"),
            item_lines.selectExpr(
                *CLASSIFIED_COLUMNS, "file_fault", "'item' AS format"
            ),
        ]
    )
    if quarantine:
        quarantine.take("rating_lines", get_rejected_lines(lines, "format"))
    file_stats = aggregate(
        lines,
        ["format", "file_name", "file_fault"],
        f"count_if({IS_ACCEPTED}) AS n_accepted",
        f"count_if({IS_REJECTED} AND verdict != 'empty_file') AS n_rejected",
        f"count_if({IS_ACCEPTED} AND {HAS_NON_POSITIVE_ID}) AS n_low_id",
    )
    status_expr = (
        "coalesce(file_fault, IF(n_rejected > 0, 'bad_lines', 'ok')) AS status"
    )
    return file_stats.selectExpr(
        "format", "file_name", status_expr, "n_accepted", "n_rejected", "n_low_id"
    )


def consolidate(
    spark: SparkSession,
    input_dir: str,
    triples_path: str,
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Publish a directory of per-item files as triples, and return the written lines."""
    accepted = filter_accepted_lines(scan_item_folder(spark, input_dir), quarantine)
    return write_item_lines(accepted, triples_path)


def read_saved_model(
    spark: SparkSession,
    w_path: str,
    h_path: str,
    h_is_transposed: bool = False,
    quarantine: Quarantine | None = None,
) -> Model:
    """Load a model from two dense matrices.

    The rank is the width of W; vectors of any other length are treated as missing.
    """
    _require_same_run(spark, w_path, h_path)

    def read_factors(side: str) -> DataFrame:
        path = w_path if side == "user" else h_path
        lines = read_matrix_lines(spark, path, quarantine and quarantine.section(side))
        parse = (
            parse_column_vectors
            if side == "item" and h_is_transposed
            else parse_row_vectors
        )
        return parse(lines).selectExpr(f"'{side}' AS side", "id", "features")

    factor_dfs = parallel_map(spark, read_factors, SIDES)
    rank_expr = "coalesce(max(IF(side = 'user', size(features), NULL)), 1)"
    factors, observation = observe_metrics(union_all(factor_dfs), rank=rank_expr)
    return model_from_valid_factors(materialize(factors), observation.get["rank"])


def read_warm_start_model(
    spark: SparkSession,
    w_path: str,
    h_path: str,
    rank: int,
    square_h_is_transposed: bool = True,
    quarantine: Quarantine | None = None,
) -> Model:
    """Load a warm-start model from the vectors of length ``rank`` in two dense matrices.

    Missing vectors and those with an unparseable value are skipped. H is treated as transposed if
    it has ``rank`` rows and a different number of columns. A square H is ambiguous, so
    ``square_h_is_transposed`` determines its orientation.
    """
    _require_same_run(spark, w_path, h_path)

    def read_factors(side: str) -> DataFrame:
        side_quarantine = quarantine and quarantine.section(side)
        lines = materialize(
            read_matrix_lines(
                spark, w_path if side == "user" else h_path, side_quarantine
            )
        )
        height, width = get_matrix_shape(lines)
        is_transposed = height == rank and (width != rank or square_h_is_transposed)
        parse = (
            parse_column_vectors
            if side == "item" and is_transposed
            else parse_row_vectors
        )
        vectors = filter_valid_vectors(parse(lines), side_quarantine)
        if side_quarantine:
            wrong_length = vectors.filter(f"size(features) != {rank}")
            side_quarantine.take(
                "misfit_vectors",
                wrong_length.selectExpr("id", "'bad_length' AS reason"),
            )
        return vectors.selectExpr(f"'{side}' AS side", "id", "features")

    return model_from_valid_factors(
        union_all(parallel_map(spark, read_factors, SIDES)), rank
    )


def evaluate_saved_matrices(
    spark: SparkSession,
    ratings_path: str,
    w_path: str,
    h_path: str,
    h_is_transposed: bool = False,
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Compute the reconstruction error of two saved matrices on the triples whose ids they cover."""
    classified = reject_non_positive_ids(scan_triples(spark, ratings_path))
    model = read_saved_model(spark, w_path, h_path, h_is_transposed, quarantine)
    return reconstruction_error(extract_accepted_ratings(classified, quarantine), model)


def _require_same_run(spark: SparkSession, w_path: str, h_path: str) -> None:
    run_ids = {resolve_input(spark, path).notes.get("run") for path in (w_path, h_path)}
    if len(run_ids - {None}) > 1:
        raise StateMismatchError(
            f"{w_path} and {h_path} were written by different runs"
        )
