"""Publish text outputs at the exact path requested, so external tools can read them directly.

A release is fully staged next to its destination and then renamed into place, so the path never
holds partial or mixed output. The previous release is kept in the hidden sibling directory
``.<name>.releases``, where it can be restored or expired; nothing is deleted. Directory renames are
atomic on HDFS and POSIX file systems, but not on object stores.

A multi-output release needs several renames, so a write-ahead *journal* listing them all is first
written next to each path. Writing the last copy commits the release: if it is then interrupted, the
next job to write to any of its paths completes it. The remaining steps are derived from file system
state alone, so recovery is idempotent wherever a job fails. Each path supports only one writer at
a time.
"""

import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from stratafit.errors import InvalidArgumentError
from stratafit.storage.filesystem import (
    HadoopPath,
    is_metadata_file,
    concatenate_files,
    temporary_folder,
)
from stratafit.storage.versions import PUBLISHED_MARKER_FILE

log = logging.getLogger(__name__)

PENDING, CLOSED = ".pending", ".closed"


@dataclass(frozen=True)
class StagedOutput:
    """A fully written file or directory staged at ``source``, awaiting release to ``path``."""

    spark: SparkSession
    path: str
    source: str
    notes: dict


class JournalEntry(NamedTuple):
    """A journaled rename from ``source`` to ``path``."""

    source: str
    path: str


def require_replaceable(spark: SparkSession, path: str, one_file: bool = False) -> None:
    """Recover any interrupted release at ``path``, then raise if it cannot be safely replaced.

    A directory may only replace a previous release. A single file may also replace any file.
    """
    recover_release(spark, path)
    hadoop_path = HadoopPath(spark, path)
    if hadoop_path.exists() and not hadoop_path.is_folder() and not one_file:
        raise InvalidArgumentError(
            f"output path {path} is a file; only one-file output replaces that"
        )
    is_release = HadoopPath(spark, f"{path}/{PUBLISHED_MARKER_FILE}").exists()
    for name in hadoop_path.names("*" if one_file else "[!_.]*"):
        if not (is_release and name.startswith("part-") or is_metadata_file(name)):
            raise InvalidArgumentError(
                f"output path {path} holds {name}, which is no earlier output"
            )


def draft(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], object],
    one_file: bool = False,
    **notes,
) -> StagedOutput:
    """Stage an output for ``path`` by calling ``write_fn`` with a new directory path.

    With ``one_file``, the part files are concatenated into a single file and ``notes`` are not saved.
    """
    require_replaceable(spark, path, one_file)
    path = HadoopPath(spark, path).uri()
    staging_path = f"{_releases_dir(path)}/{_generate_release_id()}"
    if one_file:
        with temporary_folder(spark, "parts") as temp_dir:
            write_fn(f"{temp_dir}/parts")
            concatenate_files(spark, f"{temp_dir}/parts", staging_path)
    else:
        write_fn(staging_path)
    return StagedOutput(spark, path, staging_path, notes)


def commit_release(*staged_outputs: StagedOutput) -> None:
    """Move staged outputs into place, archiving all previous ones first so old and new never mix.

    Directories released together share a ``run`` ID in their metadata, so readers can check that
    they belong to the same release. Hidden user files at a destination are preserved.
    """
    spark = staged_outputs[0].spark
    run_id = _generate_release_id()
    for output in staged_outputs:
        recover_release(spark, output.path)
        if HadoopPath(spark, output.source).is_folder():
            notes = output.notes | {"run": run_id if len(staged_outputs) > 1 else None}
            HadoopPath(spark, f"{output.source}/{PUBLISHED_MARKER_FILE}").write_text(
                json.dumps(notes)
            )
    moves = [JournalEntry(output.source, output.path) for output in staged_outputs]
    for journal in _journal_locations(spark, run_id, moves):
        journal.write_text(json.dumps([move._asdict() for move in moves]))
    _apply_moves(spark, moves)
    _finalize_journals(_journal_locations(spark, run_id, moves))


def recover_release(spark: SparkSession, path: str) -> bool:
    """Complete any interrupted release that includes ``path``; return whether one was recovered.

    If a copy of the journal is missing, either none or all of its moves have been applied.
    """
    releases_dir = _releases_dir(HadoopPath(spark, path).uri())
    recovered = False
    for name in HadoopPath(spark, releases_dir).names(f"*{PENDING}"):
        entries = json.loads(HadoopPath(spark, f"{releases_dir}/{name}").read_text())
        moves = [JournalEntry(**entry) for entry in entries]
        journals = _journal_locations(spark, name.removesuffix(PENDING), moves)
        if all(journal.exists() for journal in journals):
            log.warning(
                "finishing a stopped release of %s",
                ", ".join(move.path for move in moves),
            )
            _apply_moves(spark, moves)
            recovered = True
        _finalize_journals(journals)
    return recovered


def _apply_moves(spark: SparkSession, moves: Sequence[JournalEntry]) -> None:
    pending_moves = [move for move in moves if HadoopPath(spark, move.source).exists()]
    for source, path in pending_moves:
        if (current := HadoopPath(spark, path)).exists():
            current.move_to(f"{source}-replaced-{_generate_release_id()}")
    for source, path in pending_moves:
        HadoopPath(spark, source).move_to(path)
    for move in moves:
        if HadoopPath(spark, move.path).is_folder():
            _restore_hidden_files(spark, move)


def _restore_hidden_files(spark: SparkSession, move: JournalEntry) -> None:
    """Move hidden user files from the replaced directories back to the destination.

    There can be several replaced directories if the path was recreated after an interruption.
    """
    releases_dir, _, release_id = move.source.rpartition("/")
    for replaced_dir in reversed(
        HadoopPath(spark, releases_dir).names(f"{release_id}-replaced-*")
    ):
        hidden_names = HadoopPath(spark, f"{releases_dir}/{replaced_dir}").names(
            "[_.]*"
        )
        for name in (name for name in hidden_names if not is_metadata_file(name)):
            if HadoopPath(spark, f"{move.path}/{name}").exists():
                log.warning(
                    "an older %s stays in %s/%s", name, releases_dir, replaced_dir
                )
            else:
                HadoopPath(spark, f"{releases_dir}/{replaced_dir}/{name}").move_to(
                    f"{move.path}/{name}"
                )


def _journal_locations(
    spark: SparkSession, run_id: str, moves: Sequence[JournalEntry]
) -> list[HadoopPath]:
    return [
        HadoopPath(spark, f"{_releases_dir(move.path)}/{run_id}{PENDING}")
        for move in moves
    ]


def _finalize_journals(journals: Sequence[HadoopPath]) -> None:
    """Mark pending journals as closed, keeping them as a record of the release."""
    for journal in journals:
        if journal.exists():
            journal.move_to(journal.uri().removesuffix(PENDING) + CLOSED)


def _releases_dir(uri: str) -> str:
    parent, _, name = uri.rpartition("/")
    return f"{parent}/.{name}.releases"


def _generate_release_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
