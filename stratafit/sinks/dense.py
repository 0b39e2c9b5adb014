"""Export one side of a model as a dense text matrix, indexed by id.

An export is a directory of part files that contain complete lines and form the matrix when
concatenated in name order. Its size depends on the maximum id rather than the number of ids, hence
the cell limit; sparse ids can be reindexed with :func:`stratafit.operators.ratings.compact_ids`.

With ``publish=False`` a writer only stages its output, so several can be committed together. With
``one_file`` the parts are merged into a single file, which overwrites any file at the path.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.errors import InvalidArgumentError
from stratafit.functions.arrays import to_matrix
from stratafit.functions.numbers import (
    FIVE_DECIMALS_FORMAT,
    SCIENTIFIC_FORMAT,
    format_lines,
    format_vector,
)
from stratafit.model import SIDES
from stratafit.operators.factors import MAX_DENSE_CELLS, DenseFactors, densify
from stratafit.plans.concurrency import parallel_map
from stratafit.plans.sizing import ceil_div
from stratafit.sinks.text import (
    partition_by_id_range,
    write_ordered_lines,
    write_fragments,
)
from stratafit.storage.filesystem import HadoopPath
from stratafit.storage.releases import StagedOutput, draft, commit_release
from stratafit.validation import require_choice

VALUES_PER_PART = 1 << 20

# About 25 GB of text, which a single writer can merge into one file within minutes.
MAX_SINGLE_FILE_CELLS = 10**9


def write_rows(
    dense: DenseFactors, path: str, publish: bool = True, one_file: bool = False
) -> StagedOutput:
    """Write one line per id in scientific notation that round-trips exactly (the W layout)."""
    text = format_vector("features", dense.rank, SCIENTIFIC_FORMAT)
    return _write_output(
        dense, path, publish, one_file, _make_line_writer(dense, text), dense.rank
    )


def write_fixed_point(
    dense: DenseFactors, path: str, publish: bool = True, one_file: bool = False
) -> StagedOutput:
    """Write one line per id with five decimals. Only missing ids are written as ``0,...,0``."""
    values = format_vector("features", dense.rank, FIVE_DECIMALS_FORMAT)
    text = F.when(F.col("is_gap"), ",".join("0" * dense.rank)).otherwise(values)
    return _write_output(
        dense, path, publish, one_file, _make_line_writer(dense, text), dense.rank
    )


def write_columns(
    dense: DenseFactors, path: str, publish: bool = True, one_file: bool = False
) -> StagedOutput:
    """Write one line per factor and one column per id in scientific notation (the H layout).

    A line spans the entire item catalogue, which is too large for a Spark row. Each line is
    therefore assembled from :func:`format_column_fragments` and written to its own part file.
    """

    def write(output_dir: str) -> None:
        write_fragments(format_column_fragments(dense), dense.rank, output_dir)

    return _write_output(dense, path, publish, one_file, write, dense.last_id)


def format_column_fragments(dense: DenseFactors) -> DataFrame:
    """Return ``(part, place, bytes)`` rows: the fragment of line ``part`` starting at id ``place``.

    Each task formats all factors for one id range, so parallelism scales with the matrix size
    rather than the rank. Each fragment includes its trailing comma or newline.
    """
    rank, last_id = dense.rank, dense.last_id

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = format_lines(
                to_matrix(batch["features"], rank).T, SCIENTIFIC_FORMAT
            ).encode()
            delimiter = b"\n" if batch["id"][-1].as_py() == last_id else b","
            yield pa.record_batch(
                {
                    "part": np.arange(rank, dtype=np.int32),
                    "place": pa.repeat(batch["id"][0], rank),
                    "bytes": [line + delimiter for line in lines.split(b"\n")],
                }
            )

    partitioned_df = partition_by_id_range(
        dense.rows.drop("is_gap"), last_id, ceil_div(VALUES_PER_PART, rank)
    )
    return partitioned_df.mapInArrow(
        format_partition, "part int, place bigint, bytes binary"
    )


OUTPUT_FORMATS = {
    "matrices": {"user": write_rows, "item": write_columns},
    "fixed": {"user": write_fixed_point, "item": write_fixed_point},
}


def default_max_cells(one_file: bool) -> int:
    """Return the default limit on the number of cells in an exported matrix."""
    return MAX_SINGLE_FILE_CELLS if one_file else MAX_DENSE_CELLS


def write_matrices(
    factors_df: DataFrame,
    ranks: Mapping[str, int],
    w_path: str,
    h_path: str,
    output_format: str = "matrices",
    max_cells: int | None = None,
    one_file: bool = False,
) -> None:
    """Export both sides of ``(side, id, features)``, committing only after both are written."""
    require_choice("output_format", output_format, OUTPUT_FORMATS)
    spark = factors_df.sparkSession
    paths = dict(zip(SIDES, (w_path, h_path)))
    if HadoopPath(spark, w_path).uri() == HadoopPath(spark, h_path).uri():
        raise InvalidArgumentError("each matrix needs a path of its own")

    def stage_side(side: str) -> StagedOutput:
        dense = densify(
            factors_df,
            side,
            ranks[side],
            max_cells=max_cells or default_max_cells(one_file),
        )
        write = OUTPUT_FORMATS[output_format][side]
        return write(dense, paths[side], publish=False, one_file=one_file)

    commit_release(*parallel_map(spark, stage_side, SIDES))


def _make_line_writer(dense: DenseFactors, text: Column) -> Callable[[str], None]:
    lines_per_part = ceil_div(VALUES_PER_PART, dense.rank)
    return lambda output_dir: write_ordered_lines(
        dense.rows, dense.last_id, text, output_dir, lines_per_part
    )


def _write_output(
    dense: DenseFactors,
    path: str,
    publish: bool,
    one_file: bool,
    write: Callable[[str], None],
    width: int,
) -> StagedOutput:
    staged_output = draft(dense.rows.sparkSession, path, write, one_file, width=width)
    if publish:
        commit_release(staged_output)
    return staged_output
