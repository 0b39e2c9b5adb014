"""Tests for content-based file format detection. The corrupt and misnamed files are synthetic."""

import bz2
import gzip
from collections import Counter

import pytest

from stratafit.errors import RejectedInputError
from stratafit.plans.summaries import create_local_dataframe
from stratafit.queries import imports, streams
from stratafit.sources.item_files import scan_item_folder
from stratafit.sources.names import (
    STAGED_NAME_MARKER,
    original_name_expr,
    escape_file_name,
)
from stratafit.sources.text import (
    filter_accepted_lines,
    extract_accepted_ratings,
    get_rejected_lines,
)
from stratafit.sources.triples import scan_triples
from stratafit.storage.quarantine import Quarantine
from stratafit.streaming.ingest import ItemFileIngest
from tests import awkward
from tests.support import collect_rows

FILE_NAMES = [
    "b.gz",
    "b 12:30.txt",
    "c:%3A.BZ2",
    "d.snappy",
    "e.zst",
    "f.deflate",
    "gz",
]
ITEM_FILE = "7:\n1,5\nbad\n"
TRIPLE_FILE = "1,7,5\nbad\n"


def scan_items_by_line(spark, path):
    return scan_item_folder(spark, path, whole_file_bytes=1)


READERS = [
    (scan_item_folder, ITEM_FILE),
    (scan_items_by_line, ITEM_FILE),
    (scan_triples, TRIPLE_FILE),
]


def count_accepted_lines_by_file(lines_df) -> Counter:
    return Counter(
        name
        for (name,) in collect_rows(filter_accepted_lines(lines_df).select("file_name"))
    )


@pytest.mark.parametrize(("scan", "text"), READERS)
def test_reads_plain_text_regardless_of_file_name(spark, tmp_path, scan, text):
    for name in FILE_NAMES:
        (tmp_path / name).write_text(text)
    lines_df = scan(spark, tmp_path)
    assert collect_rows(extract_accepted_ratings(lines_df)) == [(1, 7, 5.0)] * len(
        FILE_NAMES
    )
    assert set(collect_rows(get_rejected_lines(lines_df))) == {
        (name, "bad", "field_count") for name in FILE_NAMES
    }


@pytest.mark.parametrize("name", FILE_NAMES[:2])
def test_accepts_unusually_named_file_as_input_path(spark, tmp_path, name):
    (tmp_path / name).write_text(TRIPLE_FILE)
    assert count_accepted_lines_by_file(scan_triples(spark, tmp_path / name)) == {
        name: 1
    }


@pytest.mark.parametrize(("scan", "text"), READERS)
def test_rejects_entire_corrupt_archive_and_reads_other_files(
    spark, tmp_path, scan, text
):
    valid_content = text.replace("bad\n", "").encode()
    large_content = (
        valid_content + "".join(f"{user},7,5\n" for user in range(50_000)).encode()
    )
    valid_files = {
        "good.gz": gzip.compress(valid_content),
        "good.bz2": bz2.compress(valid_content),
        "plain": valid_content,
    }
    corrupt_files = {
        "cut.gz": gzip.compress(large_content)[:-2000],
        "cut.bz2": bz2.compress(large_content)[:-20],
        "checksum.gz": gzip.compress(valid_content)[:-8] + bytes(8),
    }
    for name, content in (valid_files | corrupt_files).items():
        (tmp_path / name).write_bytes(content)
    lines_df = scan(spark, tmp_path)
    assert count_accepted_lines_by_file(lines_df) == dict.fromkeys(valid_files, 1)
    expected_rejected = {(name, "", "unreadable_file") for name in corrupt_files}
    assert set(collect_rows(get_rejected_lines(lines_df))) == expected_rejected
    with pytest.raises(RejectedInputError, match="unreadable_file"):
        extract_accepted_ratings(lines_df, Quarantine(strict=True))


@pytest.mark.parametrize(("scan", "text"), READERS)
def test_byte_order_mark_is_handled_consistently_across_formats(
    spark, tmp_path, configure, scan, text
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    content = f"\ufeff{text}2,7,4".encode()
    files = {
        "a": content,
        "b.gz": gzip.compress(content),
        "c.bz2": bz2.compress(content),
    }
    files |= {"misnamed.gz": content, "d 1:2+%": content}
    for name, file_bytes in files.items():
        (tmp_path / name).write_bytes(file_bytes)
    rows = collect_rows(scan(spark, tmp_path).select("file_name", "line", "verdict"))
    counts_per_file = [
        Counter(row[1:] for row in rows if row[0] == name) for name in files
    ]
    assert all(counts == counts_per_file[0] for counts in counts_per_file)
    bom_verdicts = [
        verdict
        for line, verdict in counts_per_file[0].elements()
        if line and "\ufeff" in line
    ]
    assert bom_verdicts == ["bad_number" if scan is scan_triples else "bad_header"]


def test_validates_files_on_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.gz").write_bytes(gzip.compress("\ufeff1,1,1\n2,2,2".encode()))
    (tmp_path / "in/b.gz").write_text("3,3,3")
    (tmp_path / "in/c.gz").write_bytes(gzip.compress(b"4,4,4")[:-3])
    mount_key = "fs.viewfs.mounttable.deliveries.link./data"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    lines_df = scan_triples(spark, "viewfs://deliveries/data/in")
    assert sorted(collect_rows(extract_accepted_ratings(lines_df))) == [
        (2, 2, 2.0),
        (3, 3, 3.0),
    ]
    expected_rejected = [
        ("a.gz", "\ufeff1,1,1", "bad_number"),
        ("c.gz", "", "unreadable_file"),
    ]
    assert sorted(collect_rows(get_rejected_lines(lines_df))) == expected_rejected


def test_stream_matches_batch_validation_and_continues_past_bad_files(spark, tmp_path):
    text = ITEM_FILE.encode()
    input_dir = tmp_path / "inbox"
    files = dict.fromkeys(FILE_NAMES, text) | {
        "nothing": b"",
        "nothing.gz": gzip.compress(b""),
    }
    files |= {
        "good.gz": gzip.compress(text),
        "cut.gz": gzip.compress(text)[:-3],
        "_hidden": text,
    }
    files["marked.gz"] = gzip.compress(f"\ufeff{ITEM_FILE}".encode())
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / name).write_bytes(content)
    ingest = ItemFileIngest(spark, tmp_path / "table", num_blocks=2)
    ingest.start(input_dir, files_per_batch=7).awaitTermination()
    lines_df = scan_item_folder(spark, input_dir)
    streamed_counts = Counter(row[0] for row in collect_rows(ingest.read()))
    assert (
        streamed_counts
        == count_accepted_lines_by_file(lines_df)
        == dict.fromkeys([*FILE_NAMES, "good.gz"], 1)
    )
    assert sorted(collect_rows(ingest.quarantined())) == sorted(
        collect_rows(get_rejected_lines(lines_df))
    )


def test_escaped_file_names_are_unique_and_round_trip(spark):
    names = [
        *FILE_NAMES,
        *map(escape_file_name, FILE_NAMES[:3]),
        "a+b%25.txt",
        f"é{STAGED_NAME_MARKER}",
    ]
    escaped_names = [escape_file_name(name) for name in names]
    assert len(set(escaped_names)) == len(names) and not any(
        ":" in name for name in escaped_names
    )
    listing_df = create_local_dataframe(
        spark, [(name.replace("%", "%25"),) for name in escaped_names], "listed string"
    )
    assert collect_rows(listing_df.selectExpr(original_name_expr("listed"))) == list(
        zip(names)
    )


def test_archived_file_names_are_preserved_in_batch_and_stream(spark, tmp_path):
    names = [*FILE_NAMES, escape_file_name(FILE_NAMES[0])]
    tables = {
        "item_files": [(name, ITEM_FILE) for name in names],
        "rating_lines": [(name, 1, "1,7,5") for name in names],
    }
    data_dir = awkward.write_tables(tmp_path, tables)
    for query in (imports.read_item_files, imports.read_ratings_csv):
        assert collect_rows(query(spark, data_dir)) == [(1, 7, 5.0)] * len(names)
    streamed_rows = collect_rows(streams.stream_ingest_item_files(spark, data_dir))
    assert sorted(row[0] for row in streamed_rows) == sorted(names)
