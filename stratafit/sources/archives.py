"""Restore input text files that were archived in tables, so file-based jobs can be rerun.

File names that are unsafe for Spark or the file system are escaped on write and unescaped on read.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.plans.numbering import fill_missing_ids
from stratafit.plans.sizing import ensure_parallelism
from stratafit.plans.summaries import aggregate
from stratafit.sinks.text import write_ordered_lines
from stratafit.sources.names import escape_file_name
from stratafit.storage.filesystem import HadoopPath, TaskFolder

LINES_PER_PART = 1 << 16


def restore_files(files_df: DataFrame, folder: str) -> str:
    """Write each ``(file_name, file_text)`` row as a file in ``folder``, and return that path."""
    output_df = files_df.selectExpr("'' AS subfolder", "file_name", "file_text")
    TaskFolder.fill(folder, ensure_parallelism(output_df, "file_name"), _write_files)
    return folder


def restore_unordered_lines(lines_df: DataFrame, folder: str) -> str:
    """Restore ``(file_name, line_no, line)`` rows for formats where line order does not matter.

    Files are split into parts of bounded length. Part ``n`` is written to subdirectory ``n`` under
    the original file name to avoid collisions. Returns a glob pattern matching all subdirectories.
    """
    parts_df = aggregate(
        lines_df,
        [f"concat((line_no - 1) DIV {LINES_PER_PART}, '/') AS subfolder", "file_name"],
        r"concat(array_join(collect_list(line), '\n'), '\n') AS file_text",
    )
    HadoopPath(lines_df.sparkSession, f"{folder}/0").make_folder()
    TaskFolder.fill(folder, parts_df, _write_files)
    return f"{folder}/[!_.]*"


def restore_ordered_lines(lines_df: DataFrame, folder: str) -> str:
    """Restore one file's ``(line_no, line)`` rows as part files, leaving missing lines blank."""
    numbered_df = lines_df.filter("line_no >= 1").selectExpr("line_no AS id", "line")
    num_lines = numbered_df.selectExpr("coalesce(max(id), 0)").first()[0]
    line_col = F.expr("coalesce(line, '')")
    write_ordered_lines(
        fill_missing_ids(numbered_df, num_lines),
        num_lines,
        line_col,
        folder,
        LINES_PER_PART,
    )
    return folder


def _write_files(folder: TaskFolder, batches: Iterator[pa.RecordBatch]) -> None:
    for batch in batches:
        path_parts = zip(batch["subfolder"].to_pylist(), batch["file_name"].to_pylist())
        for (subfolder, name), text in zip(path_parts, batch["file_text"]):
            if "/" in name:
                raise ValueError(f"{name!r} is not a plain file name")
            with folder.create(subfolder + escape_file_name(name)) as file:
                file.write(text.as_buffer())
