"""Read lines from input files, detecting compression by content rather than by extension alone.

Spark's text source decompresses any file ending in ``.gz``, fails the job on the first corrupt
archive, and silently strips a byte order mark (BOM). Tasks therefore inspect the files first:

- An uncompressed file with a compression extension is read from a staged copy with an escaped name.
- A compressed file that cannot be fully decompressed is rejected entirely, never partially read.
- A file that starts with a BOM has it restored on its first line.

Only the first few bytes of an uncompressed file are read. Only flagged files are collected to the
driver, and they are a subset of the file listing it already holds.
"""

import hashlib
import shutil
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from stratafit.functions.arrays import replace_column
from stratafit.plans.summaries import union_all
from stratafit.sources.names import FILE_NAME_EXPR, infer_codec, escape_file_name
from stratafit.sources.text import (
    BYTE_ORDER_MARK,
    list_scanned_files,
    scan_lines,
    scan_named_files,
)
from stratafit.storage.filesystem import (
    HadoopPath,
    TaskFolder,
    list_indexed_files,
    make_task_file_opener,
    temporary_folder,
)

FILE = "xxhash64(_metadata.file_path)"
SPLIT = "_metadata.file_block_start"
INSPECTION_SCHEMA = "file bigint, uri string, finding string"
BOM_BYTES = BYTE_ORDER_MARK.encode()
MAGIC_PREFIX_BYTES = 4
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class InputFileSet:
    """The ``(file_name, file, split, line)`` rows of readable files, and names of unreadable ones.

    ``file`` is a hash of the full path. Line order is preserved within each ``split``.
    """

    lines: DataFrame
    unreadable: list[str]


def build_file_filter(files: Iterable[int]) -> str:
    """Build a SQL predicate that prunes a scan to the files with the given path hashes."""
    hashes = ", ".join(map(str, files))
    return f"({FILE} IN ({hashes}))" if hashes else "false"


def open_input_path(
    spark: SparkSession,
    path: str,
    files: DataFrame | None = None,
    file_filter: str = "true",
) -> AbstractContextManager[InputFileSet]:
    """Inspect a file, directory or glob pattern and open it for reading within a ``with`` block.

    To read a subset, pass ``files`` with the ``uri`` of each file and a ``file_filter`` predicate
    on ``_metadata`` that selects the same files.
    """
    scan = scan_lines(spark, path).filter(file_filter)
    return _opened(scan, list_scanned_files(scan, path) if files is None else files)


def open_input_files(
    spark: SparkSession, uris: Sequence[str]
) -> AbstractContextManager[InputFileSet]:
    """Like :func:`open_input_path`, but open only the given files, not their whole directory."""
    scan = scan_named_files(spark, uris)
    return _opened(scan, list_indexed_files(scan))


@contextmanager
def _opened(scan: DataFrame, files: DataFrame) -> Iterator[InputFileSet]:
    spark = scan.sparkSession

    def select_lines(predicate: str) -> DataFrame:
        metadata_exprs = (
            f"{FILE_NAME_EXPR} AS file_name",
            f"{FILE} AS file",
            f"{SPLIT} AS split",
        )
        return scan.filter(predicate).selectExpr(*metadata_exprs, "line")

    with temporary_folder(spark, "staged") as staging_dir, ExitStack() as stack:
        files_by_status = _inspect_files(files, TaskFolder.make(spark, staging_dir))
        is_bom_split = (
            f"({build_file_filter(files_by_status['marked'])} AND {SPLIT} = 0)"
        )
        is_excluded = build_file_filter(
            files_by_status["misnamed"] | files_by_status["damaged"]
        )
        line_dfs = [select_lines(f"NOT {is_excluded} AND NOT {is_bom_split}")]
        if files_by_status["marked"]:
            line_dfs.append(
                select_lines(is_bom_split).mapInArrow(_prepend_bom, line_dfs[0].schema)
            )
        if files_by_status["misnamed"]:
            line_dfs.append(
                stack.enter_context(
                    open_input_path(spark, f"{staging_dir}/[!_.]*")
                ).lines
            )
        yield InputFileSet(
            union_all(line_dfs),
            list(map(_file_name_from_uri, files_by_status["damaged"].values())),
        )


def inspect_file(
    uri: str, open_file: Callable[[], BinaryIO], staging_folder: TaskFolder
) -> str | None:
    """Return the file's status, or None if it needs no special handling.

    The status is ``marked`` (starts with a BOM), ``damaged`` (corrupt archive) or ``misnamed``
    (extension does not match the content). A misnamed file is also copied to ``staging_folder``.
    """
    with open_file() as file:
        prefix = file.read(MAGIC_PREFIX_BYTES)
    compression = infer_codec(_file_name_from_uri(uri))
    if compression and prefix and not prefix.startswith(compression.signature):
        # Files in different directories may share a name.
        parent_hash = hashlib.sha256(uri.rpartition("/")[0].encode()).hexdigest()
        with open_file() as file, staging_folder.create(
            f"{parent_hash}/{escape_file_name(_file_name_from_uri(uri))}"
        ) as staged_file:
            shutil.copyfileobj(file, staged_file, CHUNK_BYTES)
        return "misnamed"
    if compression and prefix and compression.codec:
        try:
            with open_file() as file, pa.CompressedInputStream(
                file, compression.codec
            ) as decompressed:
                prefix = _verify_and_read_prefix(decompressed)
        except OSError:
            # Rule out a storage error: in that case the raw read also fails and the task is retried.
            with open_file() as file:
                _verify_and_read_prefix(file)
            return "damaged"
    return "marked" if prefix.startswith(BOM_BYTES) else None


def _inspect_files(
    files: DataFrame, staging_folder: TaskFolder
) -> dict[str | None, dict[int, str]]:
    """Return ``{status: {path_hash: uri}}``. Files Arrow cannot open use Hadoop on the driver."""

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statuses, opener = [], make_task_file_opener()
            for uri in batch["uri"].to_pylist():
                try:
                    statuses.append(
                        inspect_file(uri, partial(opener, uri), staging_folder)
                    )
                except (OSError, pa.ArrowException):
                    statuses.append("out_of_reach")
            yield batch.append_column(
                "finding", pa.array(statuses, pa.string())
            ).drop_null()

    keyed_df = files.selectExpr("xxhash64(uri) AS file", "uri")
    files_by_status = defaultdict(dict)
    for path_hash, uri, status in keyed_df.mapInArrow(
        inspect_partition, INSPECTION_SCHEMA
    ).collect():
        if status == "out_of_reach":
            status = inspect_file(
                uri, HadoopPath(files.sparkSession, unquote(uri)).open, staging_folder
            )
        files_by_status[status][path_hash] = uri
    return files_by_status


def _prepend_bom(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prepend a BOM to the first line of each file. Expects only each file's first split."""
    previous_hash = None
    for batch in batches:
        path_hashes = batch["file"].to_numpy()
        lines = batch["line"]
        is_first_line = np.append(
            path_hashes[0] != previous_hash, path_hashes[1:] != path_hashes[:-1]
        )
        lines_with_bom = pc.binary_replace_slice(lines, 0, 0, BYTE_ORDER_MARK)
        yield replace_column(
            batch, "line", pc.if_else(is_first_line, lines_with_bom, lines)
        )
        previous_hash = path_hashes[-1]


def _verify_and_read_prefix(file: BinaryIO) -> bytes:
    """Read a file to the end to verify that it is readable, and return its first bytes."""
    prefix = file.read(MAGIC_PREFIX_BYTES)
    while file.read(CHUNK_BYTES):
        pass
    return prefix


def _file_name_from_uri(uri: str) -> str:
    return unquote(uri.rpartition("/")[2])
