"""Read comma-separated lines that are too long for a single task or Spark row.

The text source uses a comma as its record delimiter, so it can split a file mid-line. Each input
split joins its fields into *fragments* of bounded length and tracks row and column offsets relative
to its own start. One summary row per split then gives that split's absolute line and column.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import attrgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession

from stratafit.functions.arrays import to_ragged_lists
from stratafit.plans.joins import lookup
from stratafit.plans.lineage import materialize
from stratafit.plans.summaries import aggregate, create_local_dataframe
from stratafit.sources.names import infer_codec
from stratafit.sources.text import BYTE_ORDER_MARK, list_scanned_files, scan_lines
from stratafit.storage.filesystem import HadoopPath

SPLIT_COLUMNS = ("file", "start", "size")
SPLIT_FRAGMENT_SCHEMA = "file string, start bigint, size bigint, row bigint, col bigint, n bigint, text binary"
LINE_FRAGMENT_SCHEMA = "line_no bigint, first_col bigint, n_fields bigint, line string"
SPLIT_OFFSET_SCHEMA = "split struct<file: string, start: bigint>, line_no bigint, first_col bigint, end_line bigint"


def has_wide_lines(spark: SparkSession, path: str, max_bytes: int) -> bool:
    """Return whether the first non-blank line extends past the first ``max_bytes`` of its file."""
    for (uri,) in sorted(list_scanned_files(scan_lines(spark, path), path).collect()):
        with HadoopPath(spark, unquote(uri)).open(unpack=True) as file:
            head = file.read(max_bytes + 1)
        if len(head) > max_bytes or head.strip():
            return len(head) > max_bytes and b"\n" not in head.lstrip()
    return False


def read_line_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory's files in name order, as ``(line_no, first_col, n_fields, line)``.

    ``line`` holds ``n_fields`` complete fields starting at ``first_col``, up to one Arrow batch of
    them. Line numbers are 1-based and column indices are 0-based.
    """
    fields_df = scan_lines(spark, path, separator=",").selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_size AS size",
        "binary(line) AS text",
    )
    fragments_df = materialize(
        fields_df.mapInArrow(_assemble_fragments, SPLIT_FRAGMENT_SCHEMA)
    )
    split_stats_df = aggregate(
        fragments_df,
        SPLIT_COLUMNS,
        "sum(length(text) + 1) AS bytes",
        "max(struct(row, col + n AS fields, length(text) AS bytes)) AS last",
    )
    offsets, trailing_fields = _compute_split_offsets(sorted(split_stats_df.collect()))
    fragments_df = fragments_df.selectExpr(
        "struct(file, start) AS split", "row", "col", "n", "text"
    )
    joined_df = lookup(
        fragments_df, create_local_dataframe(spark, offsets, SPLIT_OFFSET_SCHEMA)
    ).filter("line_no + row < end_line")
    return joined_df.selectExpr(
        "line_no + row AS line_no",
        "IF(row = 0, first_col, 0) + col AS first_col",
        "n AS n_fields",
        "string(text) AS line",
    ).union(create_local_dataframe(spark, trailing_fields, LINE_FRAGMENT_SCHEMA))


def _assemble_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join fields into fragments, with ``row`` and ``col`` relative to the start of their split."""
    current_split, row, col = None, 0, 0
    for batch in batches:
        boundary_masks = (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("file", "start")
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(pc.or_(*boundary_masks)) + 1, len(batch)]
        ):
            if (
                split := [batch[name][start] for name in SPLIT_COLUMNS]
            ) != current_split:
                current_split, row, col = split, 0, 0
            joined = pc.binary_join(
                to_ragged_lists(batch["text"][start:end], [end - start]), b","
            )
            fragments = pc.split_pattern(joined, "\n").values
            field_counts = (
                pc.count_substring(fragments, ",").to_numpy().astype(np.int64) + 1
            )
            rows = row + np.arange(len(fragments))
            cols = np.pad([col], (0, len(fragments) - 1))
            split_columns = {
                name: pa.repeat(value, len(fragments))
                for name, value in zip(SPLIT_COLUMNS, split)
            }
            yield pa.record_batch(
                split_columns
                | {"row": rows, "col": cols, "n": field_counts, "text": fragments}
            )
            row, col = rows[-1], cols[-1] + field_counts[-1]


def _compute_split_offsets(
    split_stats: Sequence[Row],
) -> tuple[list[tuple], list[tuple]]:
    """Return the offsets of each split and the trailing empty fields that the reader omits.

    Each offset holds the split's starting line and column and its file's exclusive end line.
    """
    offsets, trailing_fields, line_no = [], [], 1
    for file, group in groupby(split_stats, attrgetter("file")):
        splits, split_starts, col = list(group), [], 0
        for split in splits:
            split_starts.append(({"file": file, "start": split.start}, line_no, col))
            line_no += split.last.row
            col = split.last.fields + (0 if split.last.row else col)
        # Byte counts include one comma per record, so they overcount unless the file ends in a comma.
        size_diff = splits[0].size - sum(split.bytes for split in splits)
        ends_in_comma = not infer_codec(file) and size_diff in (
            0,
            len(BYTE_ORDER_MARK.encode()),
        )
        if ends_in_comma:
            trailing_fields.append((line_no, col, 1, ""))
        ends_in_newline = col == 1 and not splits[-1].last.bytes and not ends_in_comma
        line_no += not ends_in_newline
        offsets += [(*split_start, line_no) for split_start in split_starts]
    return offsets, trailing_fields
