"""Tests that the batch reader opens mounted files in tasks and validates them like a file scan."""

from stratafit.sources.item_files import scan_item_folder
from stratafit.sources.text import filter_accepted_lines, get_rejected_lines
from tests.support import collect_rows
from tests.test_many_files import (
    INVALID_FILES,
    VALID_FILES,
    EXPECTED_REJECTS,
    forbid_folder_scans,
    collect_file_names,
)


def test_mounted_folder_read_matches_file_scan(spark, tmp_path, monkeypatch):
    for name, content in (VALID_FILES | INVALID_FILES).items():
        (tmp_path / name).write_bytes(content)
    with monkeypatch.context() as patch:
        patch.setattr("stratafit.sources.item_files.mounted_folder", lambda *_: None)
        scanned_df = scan_item_folder(spark, tmp_path)
    forbid_folder_scans(monkeypatch)
    for lines_df in (scanned_df, scan_item_folder(spark, tmp_path)):
        assert collect_file_names(filter_accepted_lines(lines_df)) == list(VALID_FILES)
        assert sorted(collect_rows(get_rejected_lines(lines_df))) == EXPECTED_REJECTS
