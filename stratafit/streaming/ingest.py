"""Streaming ingestion of per-item rating files into a training-ready ratings table."""

from functools import partial
from math import inf
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratafit.functions.grid import stratum_expr
from stratafit.operators.ratings import RATING_COLUMNS
from stratafit.plans.lineage import materialize
from stratafit.plans.sizing import parallelism
from stratafit.plans.summaries import create_local_dataframe, union_all
from stratafit.sources.item_files import (
    MAX_WHOLE_FILE_BYTES,
    split_by_read_mode,
    classify_empty_files,
    classify_fetched_files,
    decode_fetched_files,
)
from stratafit.sources.mounted import list_folder, mounted_folder, resolve_mounted_path
from stratafit.sources.names import FILE_NAME_EXPR
from stratafit.sources.text import (
    IS_ACCEPTED,
    list_scanned_files,
    file_names,
    get_rejected_lines,
    scan_files,
    add_hidden_file_rejections,
)
from stratafit.storage.filesystem import HadoopPath
from stratafit.streaming.arrivals import read_file_stream, stop_when_caught_up
from stratafit.streaming.tables import MergeOnReadTable, start_upsert_stream
from stratafit.validation import require_int, require_non_negative

INGEST_SCHEMA = (
    "file_name string, user_id bigint, item_id bigint, rating double, stratum bigint,"
    " line string, verdict string"
)
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class ItemFileIngest:
    """Ingests each new file exactly once, quarantining invalid input without failing the stream.

    Accepted and rejected records share one table, so they are committed atomically. A file must be
    fully written when it appears in the directory, and is validated exactly as in the batch reader.

    Empty and hidden files produce no rows in the stream, so quarantining them requires a full
    directory listing. The first batch after each start lists the directory; later batches do so
    only if the last listing is at least ``listing_seconds`` old. Ratings are ingested regardless
    of this interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        num_blocks: int,
        listing_seconds: float = 3600,
    ):
        require_int("num_blocks", num_blocks, low=1)
        require_non_negative("listing_seconds", listing_seconds)
        self.num_blocks = num_blocks
        self.listing_seconds = listing_seconds
        self._listed_at = -inf
        self.table = MergeOnReadTable(spark, path, fold=lambda df: df)
        self._recorded = create_local_dataframe(spark, [], INGEST_SCHEMA)
        self.table.start_with(self._recorded)

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int = 100_000,
    ) -> StreamingQuery:
        """Start ingesting ``input_dir``, triggering every ``interval``, or until caught up if None."""
        require_int("files_per_batch", files_per_batch, low=1)
        spark = self.table.spark
        compute_changes = partial(self._changes, input_dir)
        self._recorded = self.table.read().filter(
            "verdict IN ('empty_file', 'hidden_file')"
        )
        self._listed_at = -inf
        if (mounted_dir := mounted_folder(spark, input_dir)) and (
            log_path := self._arrivals_log()
        ):
            limits = files_per_batch, MAX_WHOLE_FILE_BYTES
            fetched_df = read_file_stream(
                spark, mounted_dir, log_path, *limits, keeps_looking=bool(interval)
            )
            files_df = decode_fetched_files(
                fetched_df.filter("content IS NULL OR length(content) > 0")
            )
            query = start_upsert_stream(
                self.table, files_df, compute_changes, interval or "0 seconds"
            )
            return query if interval else stop_when_caught_up(query)
        # Moved files retain their modification time, so effectively disable the file age limit.
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        scan_df = scan_files(
            spark, reader.format("binaryFile").schema(BINARY_FILE_SCHEMA), input_dir
        )
        read_mode_dfs = split_by_read_mode(scan_df, MAX_WHOLE_FILE_BYTES)
        files_df = union_all(df.coalesce(parallelism(spark)) for df in read_mode_dfs)
        return start_upsert_stream(self.table, files_df, compute_changes, interval)

    def read(self) -> DataFrame:
        """Return all accepted ratings with their source file and stratum."""
        return (
            self.table.read()
            .filter(IS_ACCEPTED)
            .select("file_name", *RATING_COLUMNS, "stratum")
        )

    def quarantined(self) -> DataFrame:
        """Return all rejected lines with their source file and rejection reason."""
        return get_rejected_lines(self.table.read())

    def _arrivals_log(self) -> str | None:
        """Return the mounted path of the file arrivals log.

        Returns None if the table is not mounted, or if the checkpoint already contains a metadata
        log from Spark's built-in file source.
        """
        spark = self.table.spark
        checkpoint_path = f"{self.table.path}/_stream"
        if HadoopPath(spark, f"{checkpoint_path}/sources/0").names("[0-9]*"):
            return None
        return resolve_mounted_path(spark, f"{checkpoint_path}/arrivals")

    def _unread_files(self, input_dir: str) -> DataFrame:
        """Return rejection records for empty and hidden files that are not yet quarantined.

        Only the first batch after a start scans the table for existing records. Later batches
        deduplicate against the previous listing.
        """
        spark = self.table.spark
        if mounted_dir := mounted_folder(spark, input_dir):
            empty_files_df = file_names(
                list_folder(spark, mounted_dir).filter("size = 0")
            )
        else:
            scan_df = scan_files(spark, spark.read.format("binaryFile"), input_dir)
            non_empty_files_df = scan_df.selectExpr(
                f"{FILE_NAME_EXPR} AS file_name"
            ).coalesce(parallelism(spark))
            empty_files_df = file_names(list_scanned_files(scan_df, input_dir)).join(
                non_empty_files_df, "file_name", "left_anti"
            )
        rejected_df = materialize(
            add_hidden_file_rejections(classify_empty_files(empty_files_df), input_dir)
        )
        recorded_df, self._recorded = self._recorded, rejected_df
        return rejected_df.join(recorded_df, "file_name", "left_anti")

    def _changes(self, input_dir: str, files_df: DataFrame) -> DataFrame:
        dfs = [classify_fetched_files(files_df)]
        if monotonic() - self._listed_at >= self.listing_seconds:
            dfs.append(self._unread_files(input_dir))
            self._listed_at = monotonic()
        classified_df = union_all(dfs).filter("verdict != 'skipped'")
        return classified_df.selectExpr(
            "* EXCEPT (line)",
            f"{stratum_expr(self.num_blocks)} AS stratum",
            f"IF({IS_ACCEPTED}, NULL, line) AS line",
        )
