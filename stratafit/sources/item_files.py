"""Read per-item rating files: a header such as ``17:``, followed by ``user,rating,date`` lines.

A file must have exactly one header, on its first line. Otherwise the whole file is rejected, as its
ratings could be attributed to the wrong item. Other errors reject single lines. Dates are ignored.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from stratafit.functions.numbers import (
    WHITESPACE_PATTERN,
    ID_PATTERN,
    RATING_PATTERN,
    is_blank,
    matches_pattern,
    pad_pattern,
)
from stratafit.plans.joins import VectorTable, lookup
from stratafit.plans.lineage import materialize, materialize_with_count
from stratafit.plans.sizing import ceil_div, cores, estimate_size_bytes
from stratafit.plans.summaries import aggregate, union_all
from stratafit.sources.deliveries import InputFileSet, open_input_path, open_input_files
from stratafit.sources.mounted import fetch_folder, mounted_folder
from stratafit.sources.names import FILE_NAME_EXPR, IS_COMPRESSED, URI_FILE_NAME_EXPR
from stratafit.sources.text import (
    extract_accepted_ratings,
    list_scanned_files,
    file_names,
    scan_files,
    add_hidden_file_rejections,
    add_unread_file_rejections,
)
from stratafit.storage.quarantine import Quarantine
from stratafit.storage.versions import resolve_input

HEADER_PATTERN = f"{WHITESPACE_PATTERN}([0-9]++):{WHITESPACE_PATTERN}"
ENTRY_PATTERN = f"{pad_pattern(ID_PATTERN)},{pad_pattern(RATING_PATTERN)}(?:,.*+)?"
END_OF_LINE = r"(?:\n|\z)"

MAX_WHOLE_FILE_BYTES = 16 << 20
# One file's metadata takes about as much memory as a vector of this length.
FILE_METADATA_WIDTH = 16


def _extract_item_id_text(text_expr: str) -> str:
    return rf"regexp_extract({text_expr}, r'\A{HEADER_PATTERN}{END_OF_LINE}', 1)"


def _classify_annotated_lines(lines_df: DataFrame) -> DataFrame:
    """Classify lines with file-level ``item_text``, ``has_second_header`` and ``is_empty`` columns.

    A whitespace-only file is represented by one empty line, which becomes its rejection record.
    """
    return (
        lines_df.selectExpr(
            "*",
            "substring_index(line, ',', 1) AS user_text",
            "substring_index(substring_index(line, ',', 2), ',', -1) AS rating_text",
            "try_cast(item_text AS bigint) AS item_id",
        )
        .selectExpr(
            "*",
            "try_cast(user_text AS bigint) AS user_id",
            "try_cast(rating_text AS double) AS rating",
            """CASE
                WHEN item_id IS NULL THEN 'bad_header'
                WHEN has_second_header THEN 'second_header'
            END AS file_fault""",
        )
        .selectExpr(
            "* EXCEPT (has_second_header, is_empty)",
            f"""CASE
                WHEN file_fault IS NULL AND {matches_pattern("line", ENTRY_PATTERN)} THEN IF(
                    user_id IS NOT NULL AND abs(rating) < double('inf'), 'accepted', 'out_of_range')
                WHEN is_empty THEN 'empty_file'
                WHEN {is_blank("line")} THEN 'skipped'
                WHEN file_fault IS NOT NULL THEN file_fault
                WHEN {matches_pattern("line", HEADER_PATTERN)} THEN 'skipped'
                WHEN NOT contains(line, ',') THEN 'field_count'
                ELSE 'bad_number'
            END AS verdict""",
        )
    )


def classify_item_files(files_df: DataFrame) -> DataFrame:
    """Classify the lines of ``(file_name, file_text)`` rows without a shuffle.

    In addition to the columns described in :mod:`stratafit.sources.text`, each line has the raw
    ``user_text``, ``item_text`` and ``rating_text``, and ``file_fault`` if its file is rejected.
    """
    annotated_df = files_df.selectExpr(
        "*",
        f"{_extract_item_id_text('file_text')} AS item_text",
        rf"file_text RLIKE r'\n{HEADER_PATTERN}{END_OF_LINE}' AS has_second_header",
        r"file_text RLIKE r'\A[ \t\r\n]*+\z' AS is_empty",
    )
    explode_expr = r"explode(IF(is_empty, array(''), split(file_text, '\n'))) AS line"
    return _classify_annotated_lines(
        annotated_df.selectExpr("* EXCEPT (file_text)", explode_expr)
    )


def classify_item_lines(lines_df: DataFrame) -> DataFrame:
    """Like :func:`classify_item_files`, but for :class:`InputFileSet` lines, read only once.

    One pass extracts each file's header and another joins it back, so files can be any size.
    """
    position_expr = "struct(split, monotonically_increasing_id()) AS position"
    lines_df = materialize(lines_df.selectExpr("*", position_expr))
    file_metadata = aggregate(
        lines_df,
        ["file"],
        f"{_extract_item_id_text('min_by(line, position)')} AS item_text",
        f"count_if({matches_pattern('line', HEADER_PATTERN)}) > 1 AS has_second_header",
        f"every({is_blank('line')}) AS is_empty",
        "min(position) AS first",
    )
    file_metadata = VectorTable(
        *materialize_with_count(file_metadata), FILE_METADATA_WIDTH
    )
    annotated_df = lookup(lines_df, file_metadata).filter(
        "NOT is_empty OR position = first"
    )
    passthrough_expr = "* EXCEPT (line, file, split, position, first)"
    return _classify_annotated_lines(
        annotated_df.selectExpr(passthrough_expr, "IF(is_empty, '', line) AS line")
    )


def classify_empty_files(file_names_df: DataFrame) -> DataFrame:
    """Return an ``empty_file`` rejection record for each ``file_name``.

    ``verdict`` is a literal, so Spark prunes this branch when reading only accepted ratings.
    """
    rejection_exprs = (
        "'' AS line",
        "'bad_header' AS file_fault",
        "'empty_file' AS verdict",
    )
    return file_names_df.selectExpr("file_name", *rejection_exprs)


def add_empty_file_rejections(
    classified_df: DataFrame, file_names_df: DataFrame
) -> DataFrame:
    """Append a rejection record for each ``file_name`` that produced no lines."""
    combined_df = union_all(
        [file_names_df, classified_df.selectExpr("file_name", "true AS has_lines")]
    )
    empty_files_df = aggregate(
        combined_df, ["file_name"], "count(has_lines) AS n"
    ).filter("n = 0")
    return union_all([classified_df, classify_empty_files(empty_files_df)])


def scan_item_folder(
    spark: SparkSession, path: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Classify the lines of all files in a directory, materialized so that each is parsed once."""
    input_dir = resolve_input(spark, path).folder
    if mounted_dir := mounted_folder(spark, input_dir):
        files_df = decode_fetched_files(
            fetch_folder(spark, mounted_dir, whole_file_bytes)
        )
        return add_hidden_file_rejections(
            materialize(classify_fetched_files(files_df)), input_dir
        )
    scan_df = scan_files(spark, spark.read.format("binaryFile"), input_dir)
    classified_df = materialize(
        classify_item_scan(scan_df, input_dir, whole_file_bytes)
    )
    file_names_df = file_names(list_scanned_files(scan_df, input_dir))
    return add_hidden_file_rejections(
        add_empty_file_rejections(classified_df, file_names_df), input_dir
    )


def decode_fetched_files(fetched_df: DataFrame) -> DataFrame:
    """Decode ``(uri, content)`` to ``(file_name, file_text, uri)``; keep URIs of unread files only."""
    return fetched_df.selectExpr(
        f"{URI_FILE_NAME_EXPR} AS file_name",
        "string(content) AS file_text",
        "IF(content IS NULL, uri, NULL) AS uri",
    )


def classify_fetched_files(files_df: DataFrame) -> DataFrame:
    """Classify ``(file_name, file_text, uri)`` rows. Files with a URI are read line by line."""
    files_df = materialize(files_df)
    classified_df = classify_item_files(files_df.filter("uri IS NULL"))
    unread_df = files_df.filter("uri IS NOT NULL")
    # Safe to collect: Spark's scan of these files keeps their paths on the driver anyway.
    if not (uris := [uri for (uri,) in unread_df.select("uri").collect()]):
        return classified_df.drop("uri")
    classified_by_line_df = _classify_input_files(
        open_input_files(files_df.sparkSession, uris)
    )
    return union_all(
        [
            classified_df.drop("uri"),
            add_empty_file_rejections(
                classified_by_line_df, unread_df.select("file_name")
            ),
        ]
    )


def split_by_read_mode(
    scan_df: DataFrame, whole_file_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split a batch or streaming binary scan into ``(file_name, file_text)`` and ``(file_name, uri)``.

    Uncompressed files up to ``whole_file_bytes`` are read whole. Larger files, and any with a
    compression extension, are left to :func:`classify_files_by_line`. File size does not affect
    classification.
    """
    file_name_expr = f"{FILE_NAME_EXPR} AS file_name"
    is_read_by_line = _is_read_by_lines(whole_file_bytes)
    whole_files_df = scan_df.filter(f"NOT {is_read_by_line}").selectExpr(
        file_name_expr, "string(content) AS file_text"
    )
    return whole_files_df, scan_df.filter(is_read_by_line).selectExpr(
        file_name_expr, "_metadata.file_path AS uri"
    )


def classify_item_scan(
    scan_df: DataFrame, input_dir: str, whole_file_bytes: int
) -> DataFrame:
    """Classify the files in a binary scan of ``input_dir``. Small files need no shuffle."""
    whole_files_df, unread_df = split_by_read_mode(scan_df, whole_file_bytes)
    num_partitions = max(
        cores(scan_df.sparkSession),
        ceil_div(estimate_size_bytes(scan_df), MAX_WHOLE_FILE_BYTES),
    )
    classified_dfs = [classify_item_files(whole_files_df.coalesce(num_partitions))]
    if not unread_df.isEmpty():
        classified_dfs.append(
            classify_files_by_line(
                unread_df, input_dir, _is_read_by_lines(whole_file_bytes)
            )
        )
    return union_all(classified_dfs)


def classify_files_by_line(
    files_df: DataFrame, input_dir: str, file_filter: str
) -> DataFrame:
    """Classify files selected as in :func:`open_input_path`, without loading any file whole."""
    return _classify_input_files(
        open_input_path(files_df.sparkSession, input_dir, files_df, file_filter)
    )


def _classify_input_files(
    input_context: AbstractContextManager[InputFileSet],
) -> DataFrame:
    with input_context as input_files:
        classified_df = classify_item_lines(input_files.lines)
    return add_unread_file_rejections(
        classified_df, input_files.unreadable, "unreadable_file"
    )


def _is_read_by_lines(whole_file_bytes: int) -> str:
    return f"(_metadata.file_size > {whole_file_bytes} OR {IS_COMPRESSED})"


def read_item_folder(
    spark: SparkSession, path: str, quarantine: Quarantine | None = None
) -> DataFrame:
    """Read a directory of per-item files as ``(user_id, item_id, rating)``."""
    return extract_accepted_ratings(scan_item_folder(spark, path), quarantine)
