"""A streaming source for large numbers of small files arriving in a mounted directory.

Each micro-batch is logged as a numbered manifest of new file names, and the offset is the manifest
count. A manifest is persisted before its offset is reported, so a replayed batch has the same files.
The files themselves are opened on the executors.
"""

import os
from collections.abc import Iterator
from contextlib import suppress
from threading import Thread

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stratafit.plans.sizing import ceil_div, cores
from stratafit.sources.mounted import (
    FETCHED_FILE_SCHEMA,
    FILES_PER_TASK,
    fetch_files,
    build_file_uris,
    iter_visible_files,
)


def read_file_stream(
    spark: SparkSession,
    directory: str,
    log_dir: str,
    files_per_batch: int,
    whole_file_bytes: int,
    keeps_looking: bool,
) -> DataFrame:
    """Stream each file in ``directory`` once, in the format returned by :func:`fetch_files`.

    ``log_dir`` must also be a mounted directory. If ``keeps_looking`` is true, the source polls for
    new files; otherwise it only reads the files present at startup.
    """
    spark.dataSource.register(_FileArrivalDataSource)
    return spark.readStream.format(_FileArrivalDataSource.name()).load(
        directory=directory,
        log=log_dir,
        files_per_batch=files_per_batch,
        whole_file_bytes=whole_file_bytes,
        keeps_looking=keeps_looking,
        cores=cores(spark),
    )


def stop_when_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Stop the query once all available data has been processed.

    This emulates the ``availableNow`` trigger, which runs only one batch for Python data sources.
    """

    def drain_and_stop() -> None:
        # The query retains its exception and raises it to any caller that awaits termination.
        with suppress(StreamingQueryException):
            query.processAllAvailable()
            query.stop()

    Thread(target=drain_and_stop, daemon=True).start()
    return query


class _FileArrivalDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "stratafit_arrivals"

    def schema(self) -> str:
        return FETCHED_FILE_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FileArrivalStreamReader(self.options)


class _FileArrivalStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.directory = options["directory"]
        self.log = options["log"]
        self.files_per_batch, self.whole_file_bytes, self.cores = (
            int(options[name])
            for name in ("files_per_batch", "whole_file_bytes", "cores")
        )
        self.keeps_looking = options["keeps_looking"] == "true"
        self._waiting = None

    def initialOffset(self) -> dict:
        return {"lists": 0}

    def latestOffset(self) -> dict:
        os.makedirs(self.log, exist_ok=True)
        manifest_count = sum(name.isdecimal() for name in os.listdir(self.log))
        if self._waiting is None or (self.keeps_looking and not len(self._waiting)):
            self._waiting = self._new_names()
        if not len(self._waiting):
            return {"lists": manifest_count}
        names = self._waiting[: self.files_per_batch]
        manifest = pa.table(
            {"directory": pa.repeat(self.directory, len(names)), "name": names}
        )
        pq.write_table(manifest, f"{self.log}/_draft")
        os.replace(f"{self.log}/_draft", f"{self.log}/{manifest_count}")
        self._waiting = self._waiting[len(names) :]
        return {"lists": manifest_count + 1}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        input_partitions = []
        for manifest_id in range(start["lists"], end["lists"]):
            file_count = pq.read_metadata(f"{self.log}/{manifest_id}").num_rows
            size = min(FILES_PER_TASK, ceil_div(file_count, self.cores))
            input_partitions += [
                InputPartition((manifest_id, start_row, size))
                for start_row in range(0, file_count, size)
            ]
        return input_partitions

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        manifest_id, start_row, size = partition.value
        with pq.ParquetFile(f"{self.log}/{manifest_id}") as manifest:
            names = manifest.read(["name"])["name"].slice(start_row, size).to_pylist()
        return fetch_files(
            build_file_uris(self.directory, names), self.whole_file_bytes
        )

    def _new_names(self) -> pa.ChunkedArray:
        schema = pa.schema({"directory": pa.string(), "name": pa.string()})
        directory_filter = pc.field("directory") == self.directory
        seen_names = pq.read_table(
            self.log, columns=["name"], schema=schema, filters=directory_filter
        )["name"]
        names = pa.chunked_array(
            map(pa.array, iter_visible_files(self.directory)), pa.string()
        )
        return names.filter(pc.invert(pc.is_in(names, seen_names)))
