"""Tests for atomic, non-destructive output publishing and for quarantining rejected rows."""

from itertools import count
from math import nan

import pytest

from stratafit.errors import InvalidArgumentError, MissingInputError, RejectedInputError
from stratafit.operators.ratings import to_sparse_matrix, filter_valid_ratings
from stratafit.storage.filesystem import HadoopPath, temporary_folder
from stratafit.storage.quarantine import Quarantine
from stratafit.storage.releases import draft, commit_release
from stratafit.storage.versions import VersionStore, publish_table, read_table
from tests.support import read_published_text, make_ratings_df, collect_rows


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    def write_then_fail(folder):
        spark.range(5, 6).write.parquet(folder)
        raise InterruptedError

    publish_table(spark.range(1), tmp_path)
    with pytest.raises(InterruptedError):
        VersionStore(spark, tmp_path).publish(write_then_fail)
    assert collect_rows(read_table(spark, tmp_path)) == [(0,)]
    publish_table(spark.range(7, 8), tmp_path)
    assert collect_rows(read_table(spark, tmp_path)) == [(7,)]
    current = tmp_path / (tmp_path / "_CURRENT").read_text().strip()
    assert collect_rows(spark.read.parquet(str(current))) == [(7,)]


def make_drafts(spark, tmp_path, text):
    def write(folder):
        HadoopPath(spark, f"{folder}/part-{text}").write_text(f"{text}\n")

    return [draft(spark, tmp_path / name, write) for name in "wh"]


@pytest.mark.parametrize("moves", range(4))
def test_interrupted_release_never_mixes_old_and_new_outputs(
    spark, tmp_path, monkeypatch, moves
):
    def move_or_fail(*args):
        if next(move_counter) == moves:
            raise InterruptedError
        original_move(*args)

    commit_release(*make_drafts(spark, tmp_path, "old"))
    move_counter = count()
    original_move = HadoopPath.move_to
    monkeypatch.setattr(HadoopPath, "move_to", move_or_fail)
    with pytest.raises(InterruptedError):
        commit_release(*make_drafts(spark, tmp_path, "new"))
    contents = {read_published_text(tmp_path / name) for name in "wh"} - {""}
    assert contents in (set(), {"old\n"}, {"new\n"})
    commit_release(*make_drafts(spark, tmp_path, "new"))
    assert [read_published_text(tmp_path / name) for name in "wh"] == ["new\n"] * 2


def test_release_preserves_previous_release_and_unmanaged_files(spark, tmp_path):
    commit_release(*make_drafts(spark, tmp_path, "old"))
    (tmp_path / "w/_notes").write_text("keep")
    commit_release(*make_drafts(spark, tmp_path, "new"))
    assert (tmp_path / "w/_notes").read_text() == "keep"
    assert [part.read_text() for part in tmp_path.glob(".w.releases/*/part-*")] == [
        "old\n"
    ]
    (tmp_path / "h/mine.csv").write_text("keep\n")
    with pytest.raises(InvalidArgumentError, match="mine.csv"):
        make_drafts(spark, tmp_path, "newer")


def test_publish_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    publish_table(spark.range(1), tmp_path)
    with pytest.raises(InvalidArgumentError, match="is a file"):
        publish_table(spark.range(1), tmp_path / "notes.txt")
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_reading_unpublished_table_raises_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_table(spark, tmp_path / "nothing")


def test_temporary_folder_is_deleted_on_exit(spark):
    with temporary_folder(spark, "test") as folder:
        HadoopPath(spark, f"{folder}/file").write_text("text")
    assert not HadoopPath(spark, folder).exists()


def test_quarantine_stores_rejected_rows_with_reason(spark, tmp_path, caplog):
    ratings = make_ratings_df(spark, [(1, 1, 0.0), (None, 1, 2.0), (2, 2, None)])
    quarantine = Quarantine(tmp_path)
    assert collect_rows(filter_valid_ratings(ratings, quarantine.section("old"))) == [
        (1, 1, 0.0)
    ]
    assert (
        quarantine.counts == {"old_ratings": 2}
        and "left out 2 old ratings" in caplog.text
    )
    rejected = set(collect_rows(read_table(spark, tmp_path / "old_ratings")))
    assert rejected == {(None, 1, 2.0, "missing_id"), (2, 2, None, "bad_rating")}


def test_strict_mode_fails_only_on_rejected_rows(spark):
    strict = Quarantine(strict=True)
    assert to_sparse_matrix(make_ratings_df(spark, [(1, 1, 1.0)]), strict).count() == 1
    with pytest.raises(RejectedInputError, match="low_id"):
        to_sparse_matrix(make_ratings_df(spark, [(0, 1, 1.0)]), strict)
