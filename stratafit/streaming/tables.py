"""Merge-on-read tables that a stream updates incrementally, writing only each batch's changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stratafit.session import override_conf
from stratafit.storage.filesystem import HadoopPath
from stratafit.storage.versions import (
    Version,
    VersionStore,
    publish_table,
    get_table_schema,
)

MAX_LAYERS = 16

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

Reducer = Callable[[DataFrame], DataFrame]


class MergeOnReadTable:
    """A table stored as delta layers, which ``fold`` merges into one row per key at read time.

    ``fold`` might sum counts or keep the latest row. It must be associative: merging all layers at
    once or in stages must give the same result. Each batch publishes one layer. At ``max_layers``,
    the recent layers are compacted, and an older layer is included once their combined size reaches
    its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold: Reducer,
        max_layers: int = MAX_LAYERS,
    ):
        self.spark = spark
        self.path = str(path)
        self.fold = fold
        self.max_layers = max_layers
        self.versions = VersionStore(spark, path)

    def start_with(self, initial_df: DataFrame) -> None:
        """Initialize the table's data and schema. Does nothing if the table already exists."""
        if self.versions.latest() is None:
            publish_table(initial_df, self.path, batch=-1, beneath=[])

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch has already been committed."""
        return self.versions.current().notes["batch"] >= batch_id

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Atomically commit a batch's changes together with its batch id."""
        current_version = self.versions.current()
        changes_df, layers = changes_df.select(
            get_table_schema(current_version).names
        ), _layer_versions(current_version)
        if len(layers) >= self.max_layers:
            sizes = [
                HadoopPath(self.spark, self.versions.folder(n)).size() for n in layers
            ]
            compact_from = len(layers) // 2
            while compact_from and sizes[compact_from - 1] <= sum(sizes[compact_from:]):
                compact_from -= 1
            changes_df, layers = (
                self.fold(
                    changes_df.union(self._scan(current_version, layers[compact_from:]))
                ),
                layers[:compact_from],
            )
        publish_table(changes_df, self.path, batch=batch_id, beneath=layers)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, optionally filtered to the keys in ``keys_df``."""
        current_version = self.versions.current()
        df = self._scan(current_version, _layer_versions(current_version))
        return self.fold(
            df if keys_df is None else df.join(keys_df, keys_df.columns, "left_semi")
        )

    def _scan(self, version: Version, layers: list[int]) -> DataFrame:
        return self.spark.read.schema(get_table_schema(version)).parquet(
            *map(self.versions.folder, layers)
        )


def _layer_versions(version: Version) -> list[int]:
    """Return the version numbers of the table's layers, oldest first."""
    return [*version.notes["beneath"], version.number]


def start_upsert_stream(
    table: MergeOnReadTable,
    stream_df: DataFrame,
    compute_changes: Callable[[DataFrame], DataFrame | None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts ``compute_changes(batch_df)`` into the table exactly once per batch.

    Spark may replay the last batch after a restart; the table detects this by batch id.
    ``compute_changes`` should materialize the batch if it reads it more than once. Streaming state,
    such as deduplication keys, is unbounded, so it is kept in RocksDB unless the session configures
    another state store provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Evaluate the replayed batch anyway so that the state store advances.
            batch_df.write.format("noop").mode("append").save()
        elif (changes_df := compute_changes(batch_df)) is not None:
            table.upsert(changes_df, batch_id)

    spark = stream_df.sparkSession
    with override_conf(
        spark,
        STATE_STORE_PROVIDER_KEY,
        spark.conf.get(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER),
    ):
        return start_stream(
            stream_df.writeStream.foreachBatch(process_batch), table.path, interval
        )


def start_stream(
    writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    """Start a query, triggering every ``interval`` (e.g. ``"1 minute"``), or until caught up if None.

    The checkpoint is stored inside the output directory so that the two stay in sync.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{path}/_stream")
        .trigger(**trigger)
        .start()
    )
