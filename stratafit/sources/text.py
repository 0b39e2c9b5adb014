"""Read text files as lines and split classified lines into ratings and rejected records.

A *classified* line has ``file_name``, ``line``, ``user_id``, ``item_id``, ``rating`` and a
``verdict``: ``accepted``, ``skipped`` (no rating, but not an error), or a rejection reason. The
three numeric columns are only meaningful for accepted lines, whose raw text may be omitted.
"""

import os
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stratafit.operators.ratings import HAS_NON_POSITIVE_ID, RATING_COLUMNS
from stratafit.plans.joins import lookup
from stratafit.plans.lineage import materialize
from stratafit.plans.sizing import cores
from stratafit.plans.summaries import aggregate, create_local_dataframe
from stratafit.session import override_conf
from stratafit.sources.mounted import mounted_folder
from stratafit.sources.names import URI_FILE_NAME_EXPR
from stratafit.storage.filesystem import (
    HadoopPath,
    is_metadata_file,
    list_indexed_files,
)
from stratafit.storage.quarantine import Quarantine

Reader = DataFrameReader | DataStreamReader

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

CLASSIFIED_COLUMNS = ("file_name", "line", *RATING_COLUMNS, "verdict")
IS_ACCEPTED = "verdict = 'accepted'"
IS_REJECTED = "verdict NOT IN ('accepted', 'skipped')"

# Hadoop's default local file system looks for a checksum file next to each file, and cannot build
# the checksum path if the file name contains a colon.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# By default, Spark runs a separate listing task for each file path passed to the reader.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def is_direct_child(
    spark: SparkSession, directory: str, uri_col: str = "_metadata.file_path"
) -> str:
    """Return a SQL predicate that excludes files in subdirectories of ``directory``."""
    depth = len(re.split("/+", HadoopPath(spark, directory).uri()))
    return f"size(split({uri_col}, '/+')) <= {depth + 1}"


def scan_files(spark: SparkSession, reader: Reader, path: str) -> DataFrame:
    """Load a file, or the files in a directory excluding its subdirectories."""
    # Without recursiveFileLookup, one partition-style subdirectory makes Spark ignore all other files.
    scan_df = reader.options(recursiveFileLookup=True, **RAW_LOCAL_FS_OPTIONS).load(
        str(path)
    )
    return scan_df.filter(is_direct_child(spark, path))


def scan_lines(
    spark: SparkSession, path: str, reader: Reader | None = None, separator: str = "\n"
) -> DataFrame:
    """Return a splittable text scan delimited only by ``separator``; ``reader`` may be streaming."""
    reader = (reader or spark.read).format("text").schema("line string")
    return scan_files(spark, reader.option("lineSep", separator), path)


def scan_named_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Scan the given files like :func:`scan_lines`, without listing their parent directory."""
    reader = spark.read.options(__globPaths__=False, **RAW_LOCAL_FS_OPTIONS).schema(
        "line string"
    )
    with override_conf(spark, LISTING_PARALLELISM_KEY, cores(spark)):
        return reader.text(
            [unquote(uri) for uri in uris], lineSep="\n", recursiveFileLookup=True
        )


def list_scanned_files(scan_df: DataFrame, path: str) -> DataFrame:
    """Return the ``uri`` of every file in a scan of ``path``, including empty files."""
    return list_indexed_files(scan_df).filter(
        is_direct_child(scan_df.sparkSession, path, "uri")
    )


def file_names(files: DataFrame) -> DataFrame:
    """Extract ``file_name`` from each ``uri`` in a file listing."""
    return files.selectExpr(f"{URI_FILE_NAME_EXPR} AS file_name")


def add_unread_file_rejections(
    classified_df: DataFrame, names: Sequence[str], reason: str
) -> DataFrame:
    """Append one rejected row for each named file that was not read."""
    if not names:
        return classified_df
    rows = [(name, "", reason) for name in names]
    schema = "file_name string, line string"
    rejected_df = create_local_dataframe(
        classified_df.sparkSession, rows, f"{schema}, verdict string"
    )
    return classified_df.unionByName(rejected_df, allowMissingColumns=True)


def add_hidden_file_rejections(classified_df: DataFrame, path: str) -> DataFrame:
    """Append a rejected row for each data file starting with ``_`` or ``.``, which Spark skips."""
    spark = classified_df.sparkSession
    hadoop_path = HadoopPath(spark, path)
    if directory := mounted_folder(spark, path):
        names = (entry.name for entry in os.scandir(directory))
    elif hadoop_path.exists() and not hadoop_path.is_folder():
        names = [hadoop_path.uri().rpartition("/")[2]]
    else:
        names = hadoop_path.names("[_.]*")
    hidden_names = [
        name
        for name in names
        if name.startswith(("_", ".")) and not is_metadata_file(name)
    ]
    hidden_files = [
        name
        for name in hidden_names
        if not HadoopPath(spark, f"{path}/{name}").is_folder()
    ]
    return add_unread_file_rejections(classified_df, hidden_files, "hidden_file")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory's part files in name order, as 1-based ``(line_no, line)`` rows.

    Input splits are numbered in parallel; one row per split is collected to compute the offsets.
    """
    lines_df = materialize(
        scan_lines(spark, path).selectExpr(
            "struct(_metadata.file_name AS file, _metadata.file_block_start AS start) AS split",
            "monotonically_increasing_id() AS serial",
            "line",
        )
    )
    split_stats = aggregate(lines_df, ["split"], "min(serial)", "count(*)").collect()
    offsets, next_line_no = [], 1
    for split, first_row_id, line_count in sorted(split_stats):
        offsets.append((split.asDict(), next_line_no - first_row_id))
        next_line_no += line_count
    offsets_df = create_local_dataframe(
        spark, offsets, "split struct<file: string, start: bigint>, shift bigint"
    )
    return lookup(lines_df, offsets_df).selectExpr("serial + shift AS line_no", "line")


def reject_non_positive_ids(classified_df: DataFrame) -> DataFrame:
    """Mark ratings with an id below 1 as rejected, since they cannot index a dense matrix."""
    other_cols = [name for name in classified_df.columns if name != "verdict"]
    verdict_expr = (
        f"IF({IS_ACCEPTED} AND {HAS_NON_POSITIVE_ID}, 'low_id', verdict) AS verdict"
    )
    return classified_df.selectExpr(*other_cols, verdict_expr)


def get_rejected_lines(classified_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rejected lines as ``(*extra_cols, file_name, line, reason)``."""
    rejected_df = classified_df.filter(IS_REJECTED)
    return rejected_df.selectExpr(*extra_cols, "file_name", "line", "verdict AS reason")


def filter_accepted_lines(
    classified_df: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Return the accepted lines, sending rejected lines to ``quarantine`` if provided."""
    if quarantine:
        quarantine.take("rating_lines", get_rejected_lines(classified_df))
    return classified_df.filter(IS_ACCEPTED)


def extract_accepted_ratings(
    classified_df: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Apply :func:`filter_accepted_lines` and select ``(user_id, item_id, rating)``."""
    return filter_accepted_lines(classified_df, quarantine).select(*RATING_COLUMNS)
