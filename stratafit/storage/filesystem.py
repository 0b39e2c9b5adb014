"""File system utilities that use the same URI schemes and credentials as Spark."""

import io
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, cached_property
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from stratafit.plans.lineage import new_temp_path

# Metadata that Hadoop's output committers and this package write alongside the data files.
METADATA_FILE_PREFIXES = (
    "_SUCCESS",
    "_PUBLISHED",
    "_CURRENT",
    "_temporary",
    "_spark_metadata",
)


def is_metadata_file(name: str) -> bool:
    return name.startswith(METADATA_FILE_PREFIXES) or (
        name.startswith(".") and name.endswith(".crc")
    )


class _JavaStream(io.BufferedIOBase):
    def __init__(self, stream):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        return bytes(
            self._stream.readAllBytes() if size < 0 else self._stream.readNBytes(size)
        )

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


class HadoopPath:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(str(path))
        self._configuration = spark._jsc.hadoopConfiguration()
        self._fs = self._path.getFileSystem(self._configuration)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether the path exists or has any matches as a glob pattern."""
        return self.exists() or bool(self._fs.globStatus(self._path))

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names in this directory that match a glob pattern.

        If the path is itself a glob, every matching directory is listed.
        """
        if self.exists():
            directories = [self._path] if self.is_folder() else []
        else:
            matches = self._fs.globStatus(self._path) or []
            directories = [
                status.getPath() for status in matches if status.isDirectory()
            ]
        # Hadoop's own globbing fails if any name in the directory contains a colon.
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        statuses = (
            status
            for directory in directories
            for status in self._fs.listStatus(directory, glob_filter)
        )
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def open(self, unpack: bool = False) -> io.BufferedIOBase:
        """Open the file for binary reading; if ``unpack``, decompress it based on its extension."""
        stream = self._fs.open(self._path)
        if unpack:
            codec_factory = getattr(
                self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
            )
            if (
                codec := codec_factory(self._configuration).getCodec(self._path)
            ) is not None:
                stream = codec.createInputStream(stream)
        return _JavaStream(stream)

    def read_text(self) -> str:
        with self.open() as file:
            return file.read().decode()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._path.suffix(".draft")
        self._write(temp_path, text, overwrite=False)
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"could not create {self.uri()}")

    def update_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        self._write(self._path, text, overwrite=True)

    def move_to(self, path: str) -> None:
        """Rename the file or directory to ``path``, which must not already exist."""
        target = self._path_class(str(path))
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"could not move {self.uri()} to {path}")

    def _write(self, path, text: str, overwrite: bool) -> None:
        stream = self._fs.create(path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TaskFolder:
    """A directory that Spark tasks write to through PyArrow file systems.

    Use this for files that Spark's writers cannot produce: those with a specific name, or with a
    line too long for a row. Writes must be idempotent: a retried task must write the same bytes.
    """

    def __init__(self, uri: str):
        self._uri = uri.replace("s3a://", "s3://", 1).removeprefix("file:")

    @classmethod
    def make(cls, spark: SparkSession, path: str) -> "TaskFolder":
        """Create the directory on the driver so that tasks can verify the storage is shared."""
        hadoop_path = HadoopPath(spark, path)
        hadoop_path.make_folder()
        return cls(hadoop_path.uri())

    @classmethod
    def fill(
        cls,
        path: str,
        df: DataFrame,
        write_fn: Callable[["TaskFolder", Iterator[pa.RecordBatch]], None],
    ) -> None:
        """Create the directory and call ``write_fn`` to write each partition of ``df`` to it."""
        output_dir = cls.make(df.sparkSession, path)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            write_fn(output_dir, batches)
            yield from ()

        df.mapInArrow(write_partition, "unused int").write.format("noop").mode(
            "append"
        ).save()

    def open(self, name: str) -> pa.NativeFile:
        file_system, base_path = self._root
        return file_system.open_input_stream(f"{base_path}/{name}", compression=None)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically; ``name`` may include a subdirectory."""
        file_system, base_path = self._root
        if "/" in name:
            file_system.create_dir(f"{base_path}/{name.rpartition('/')[0]}")
        # On object stores, a file only becomes visible once closed, and renames are expensive.
        use_rename = file_system.type_name in ("local", "hdfs")
        write_name = f"_temporary-{uuid.uuid4().hex}" if use_rename else name
        with file_system.open_output_stream(
            f"{base_path}/{write_name}", compression=None
        ) as file:
            yield file
        if use_rename:
            file_system.move(f"{base_path}/{write_name}", f"{base_path}/{name}")

    @cached_property
    def _root(self) -> tuple[pyarrow.fs.FileSystem, str]:
        file_system, base_path = pyarrow.fs.FileSystem.from_uri(self._uri)
        if file_system.get_file_info(base_path).type == pyarrow.fs.FileType.NotFound:
            raise OSError(f"{self._uri} is not on storage that this executor shares")
        return file_system, base_path


def make_task_file_opener() -> Callable[[str], pa.NativeFile]:
    """Return a function that opens URIs listed by Spark, caching one connection per directory."""
    get_task_folder = cache(TaskFolder)

    def open_file(uri: str) -> pa.NativeFile:
        parent, _, name = unquote(uri).rpartition("/")
        return get_task_folder(parent).open(name)

    return open_file


def concatenate_files(spark: SparkSession, source_dir: str, path: str) -> None:
    """Concatenate the non-hidden files in a directory, in name order, into a new file.

    A file can have only one writer, so this runs as a single task. It streams the raw bytes rather
    than loading the files into memory.
    """
    parts_dir = TaskFolder.make(spark, source_dir)
    part_names = HadoopPath(spark, source_dir).names("[!_.]*")
    parent, _, output_name = path.rpartition("/")

    def copy_parts(output_dir: TaskFolder, _: Iterator[pa.RecordBatch]) -> None:
        with output_dir.create(output_name) as file:
            for name in part_names:
                with parts_dir.open(name) as part:
                    shutil.copyfileobj(part, file)

    TaskFolder.fill(parent, spark.range(1, numPartitions=1), copy_parts)


def list_indexed_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each file in a scan's file index, including empty files with no rows.

    The DataFrame is built inside the JVM, so the paths are never transferred to Python.
    """
    spark = scan_df.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan_df._jdf.inputFiles())
        .toSeq()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    files_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    # Strip the empty host that the file index includes, to match ``_metadata.file_path``.
    return files_df.selectExpr("replace(value, ':///', ':/') AS uri")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory on the cluster's shared storage and delete it on exit."""
    temp_dir = new_temp_path(spark, label)
    hadoop_path = HadoopPath(spark, temp_dir)
    hadoop_path.make_folder()
    try:
        yield temp_dir
    finally:
        hadoop_path._fs.delete(hadoop_path._path, True)
