"""Read directories of many small files from a shared file system mounted on every node.

Spark's file sources stat, log and plan each file on a single driver thread, which takes far longer
than reading it. This module lists the directory itself and leaves the remaining work to tasks.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import quote, unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratafit.plans.lineage import materialize, observe_metrics
from stratafit.plans.sizing import ceil_div, cores
from stratafit.sources.names import infer_codec
from stratafit.storage.filesystem import HadoopPath

FETCHED_FILE_SCHEMA = "uri string, content binary"

FILES_PER_TASK, BYTES_PER_TASK = 4000, 16 << 20
FILES_PER_BATCH, BYTES_PER_BATCH = 10_000, 4 << 20


def resolve_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if ``path`` does not use the ``file:`` scheme."""
    uri = HadoopPath(spark, path).uri()
    return uri.removeprefix("file:") if uri.startswith("file:") else None


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """Like :func:`resolve_mounted_path`, but also return None for a single file or glob pattern."""
    directory = resolve_mounted_path(spark, path)
    return directory if directory and os.path.isdir(directory) else None


def iter_visible_files(directory: str) -> Iterator[list[str]]:
    """Yield bounded batches of the URI-encoded file names that Spark would read in a directory."""
    with os.scandir(directory) as entries:
        names = (uri_encode(entry.name) for entry in entries if _is_visible(entry))
        while batch := list(islice(names, FILES_PER_BATCH)):
            yield batch


def list_folder(spark: SparkSession, directory: str) -> DataFrame:
    """List the files from :func:`iter_visible_files` as ``(uri, size)``.

    A single task streams the listing without holding it in memory.
    """

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names in iter_visible_files(directory):
            uris = build_file_uris(directory, names)
            yield pa.record_batch(
                {"uri": uris, "size": [os.path.getsize(_path(uri)) for uri in uris]}
            )

    return spark.range(1, numPartitions=1).mapInArrow(
        list_files, "uri string, size bigint"
    )


def fetch_folder(
    spark: SparkSession, directory: str, whole_file_bytes: int
) -> DataFrame:
    """Read all visible files in a directory in parallel with :func:`fetch_files`."""
    listing_df, observation = observe_metrics(
        list_folder(spark, directory), n="count(*)", size="sum(size)"
    )
    listing_df = materialize(listing_df)
    totals = observation.get
    partition_estimates = ceil_div(totals["n"], FILES_PER_TASK), ceil_div(
        totals["size"] or 0, BYTES_PER_TASK
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from fetch_files(batch["uri"].to_pylist(), whole_file_bytes)

    return listing_df.repartition(
        max(cores(spark), *partition_estimates), "uri"
    ).mapInArrow(fetch_partition, FETCHED_FILE_SCHEMA)


def fetch_files(uris: Iterable[str], whole_file_bytes: int) -> Iterator[pa.RecordBatch]:
    """Read files into record batches matching ``FETCHED_FILE_SCHEMA``.

    ``content`` is null for non-empty files that exceed ``whole_file_bytes`` or have a compression
    extension.
    """
    schema = pa.schema({"uri": pa.string(), "content": pa.binary()})
    rows = []
    batch_bytes = 0
    for uri in uris:
        with open(_path(uri), "rb", buffering=0) as file:
            size = os.fstat(file.fileno()).st_size
            can_read_whole = size <= whole_file_bytes and not infer_codec(
                os.path.basename(file.name)
            )
            rows.append(
                {
                    "uri": uri,
                    "content": file.readall() if can_read_whole or not size else None,
                }
            )
        batch_bytes += size
        if batch_bytes >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def uri_encode(path: str) -> str:
    """Percent-encode a file name or path for use in a URI."""
    return quote(os.fsencode(path))


def build_file_uris(directory: str, encoded_names: Iterable[str]) -> list[str]:
    """Build ``file:`` URIs from a directory and URI-encoded file names."""
    base_uri = f"file:{uri_encode(directory)}/"
    return [base_uri + name for name in encoded_names]


def _path(uri: str) -> str:
    return os.fsdecode(unquote_to_bytes(uri.removeprefix("file:")))


def _is_visible(entry: os.DirEntry) -> bool:
    is_hidden = entry.name.startswith(".") or (
        entry.name.startswith("_") and "=" not in entry.name
    )
    return not is_hidden and not entry.name.endswith("._COPYING_") and entry.is_file()
