"""Tests that a mounted folder of per-item files is read without per-file lookups on the driver."""

import gzip
import time

import pytest
from pyspark.errors import StreamingQueryException

from stratafit.streaming.ingest import ItemFileIngest
from tests.support import collect_rows

TEXT = b"3:\n1,5\n"
# The special-character file names and the invalid files are synthetic test cases.
VALID_FILES = {"a": TEXT, "b [1]*%41+.txt": TEXT, "c {1,2}%41.gz": gzip.compress(TEXT)}
INVALID_FILES = {"_hidden": TEXT, "nothing": b""}
EXPECTED_REJECTS = [("_hidden", "", "hidden_file"), ("nothing", "", "empty_file")]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox/below").mkdir(parents=True)
    for name, content in (
        VALID_FILES | INVALID_FILES | {"below/d": TEXT, "e._COPYING_": TEXT}
    ).items():
        (tmp_path / "inbox" / name).write_bytes(content)
    return tmp_path / "inbox"


def forbid_folder_scans(monkeypatch) -> None:
    for module in ("streaming.ingest", "sources.item_files", "sources.text"):
        monkeypatch.delattr(f"stratafit.{module}.scan_files")


def collect_file_names(lines_df) -> list[str]:
    return sorted(name for (name,) in collect_rows(lines_df.select("file_name")))


def test_stream_reads_files_in_tasks_and_recovers_from_crash(spark, inbox, monkeypatch):
    def failing_upsert(changes, batch_id):
        raise InterruptedError("made-up crash")

    forbid_folder_scans(monkeypatch)
    failing_ingest, restarted_ingest = (
        ItemFileIngest(spark, inbox.parent / "table", 10) for _ in range(2)
    )
    failing_ingest.table.upsert = failing_upsert
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        failing_ingest.start(inbox, files_per_batch=3).awaitTermination()
    restarted_ingest.start(inbox, files_per_batch=3).awaitTermination()
    assert restarted_ingest.table.versions.current().notes["batch"] == 1
    assert collect_file_names(restarted_ingest.read()) == list(VALID_FILES)
    assert sorted(collect_rows(restarted_ingest.quarantined())) == EXPECTED_REJECTS


def test_running_stream_picks_up_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    ingest = ItemFileIngest(spark, tmp_path / "table", 10)
    query = ingest.start(tmp_path / "inbox", "100 milliseconds")
    deadline = time.monotonic() + 120
    try:
        for expected_count, name in enumerate("ab", start=1):
            (tmp_path / name).write_bytes(TEXT)
            (tmp_path / name).rename(tmp_path / "inbox" / name)
            while (
                ingest.read().count() < expected_count and time.monotonic() < deadline
            ):
                query.processAllAvailable()
    finally:
        query.stop()
    assert collect_file_names(ingest.read()) == ["a", "b"]


def test_table_started_with_file_source_does_not_reingest_files(
    spark, inbox, monkeypatch
):
    ingest = ItemFileIngest(spark, inbox.parent / "table", 10)
    with monkeypatch.context() as patch:
        patch.setattr("stratafit.streaming.ingest.mounted_folder", lambda *_: None)
        ingest.start(inbox).awaitTermination()
    (inbox / "late").write_bytes(TEXT)
    ingest.start(inbox).awaitTermination()
    assert collect_file_names(ingest.read()) == [*VALID_FILES, "late"]
    assert sorted(collect_rows(ingest.quarantined())) == EXPECTED_REJECTS
