"""Versioned outputs that a rerun replaces atomically.

Each write goes to a new directory ``v000001``, ``v000002``, ... under the output path and is
committed by writing a marker file in it. Readers use the latest committed version, so a failed job
leaves the previous output current, readers never see mixed versions, and a mistyped path cannot
destroy data. Expiring old versions is left to the storage retention policy. For external tools, the
``_CURRENT`` file under the output path holds the directory name of the current version.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratafit.errors import InvalidArgumentError, MissingInputError
from stratafit.storage.filesystem import HadoopPath

PUBLISHED_MARKER_FILE = "_PUBLISHED.json"
CURRENT_POINTER_FILE = "_CURRENT"

# Ids and model parameters have high cardinality; attempting dictionary encoding doubles write time.
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class Version:
    """A fully written version directory and its metadata (``notes``)."""

    number: int
    folder: str
    notes: dict


class VersionStore:
    """Manages the versions under an output path, with a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def newest_first(self) -> Iterator[Version]:
        """Yield published versions from newest to oldest, skipping uncommitted ones."""
        for number in reversed(self._numbers()):
            marker = HadoopPath(
                self.spark, f"{self.folder(number)}/{PUBLISHED_MARKER_FILE}"
            )
            if marker.exists():
                yield Version(
                    number, self.folder(number), json.loads(marker.read_text())
                )

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def current(self) -> Version:
        """Return the latest version, or raise ``MissingInputError`` if none is published."""
        version = self.latest()
        if version is None:
            raise MissingInputError(f"nothing has been published at {self.path}")
        return version

    def require_writable(self) -> None:
        hadoop_path = HadoopPath(self.spark, self.path)
        if hadoop_path.exists() and not hadoop_path.is_folder():
            raise InvalidArgumentError(
                f"output path {self.path} is a file, but outputs are folders"
            )

    def prepare(self, write: Callable[[str], object], **notes) -> Version:
        """Call ``write`` with a new version directory, which readers ignore until it is committed."""
        self.require_writable()
        number = max(self._numbers(), default=0) + 1
        write(self.folder(number))
        return Version(number, self.folder(number), notes)

    def publish(self, write: Callable[[str], object], **notes) -> Version:
        """Prepare a version and commit it."""
        return commit(self.spark, self.prepare(write, **notes))

    def folder(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def _numbers(self) -> list[int]:
        names = HadoopPath(self.spark, self.path).names("v" + "[0-9]" * 6 + "*")
        return sorted(int(name[1:]) for name in names if name[1:].isdecimal())


def commit(spark: SparkSession, version: Version, **extra_notes) -> Version:
    """Commit a prepared version, making it the current one."""
    notes = version.notes | extra_notes
    HadoopPath(spark, f"{version.folder}/{PUBLISHED_MARKER_FILE}").write_text(
        json.dumps(notes)
    )
    path, _, name = version.folder.rpartition("/")
    HadoopPath(spark, f"{path}/{CURRENT_POINTER_FILE}").update_text(f"{name}\n")
    return replace(version, notes=notes)


def resolve_input(spark: SparkSession, path: str) -> Version:
    """Resolve a path or glob to its current version, or to itself as version 0 if unversioned."""
    hadoop_path = HadoopPath(spark, path)
    marker = HadoopPath(spark, f"{path}/{PUBLISHED_MARKER_FILE}")
    if not hadoop_path.is_folder():
        if not hadoop_path.matches_anything():
            raise MissingInputError(f"input path {path} does not exist")
        return Version(0, str(path), {})
    if marker.exists():
        return Version(0, str(path), json.loads(marker.read_text()))
    return VersionStore(spark, path).latest() or Version(0, str(path), {})


def publish_table(df: DataFrame, path: str, **notes) -> DataFrame:
    """Publish ``df`` as a Parquet table and return a DataFrame that reads the new version."""
    spark = df.sparkSession
    schema = df.schema.jsonValue()
    version = VersionStore(spark, path).publish(
        df.write.parquet, schema=schema, **notes
    )
    return read_version(spark, version)


def get_table_schema(version: Version) -> StructType:
    return StructType.fromJson(version.notes["schema"])


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    return spark.read.schema(get_table_schema(version)).parquet(version.folder)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by :func:`publish_table`."""
    return read_version(spark, VersionStore(spark, path).current())
