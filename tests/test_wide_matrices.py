"""Tests for splitting one wide matrix line across tasks. The malformed matrices are synthetic."""

import gzip
import io
import random

import numpy as np
import pytest

from stratafit.operators.factors import densify
from stratafit.sinks import dense as sinks
from stratafit.sources.dense import read_dense_matrix, read_matrix_lines
from stratafit.sources.text import read_numbered_lines
from stratafit.sources.wide_lines import has_wide_lines, read_line_fragments
from stratafit.storage.quarantine import Quarantine
from stratafit.storage.versions import read_table
from tests.support import make_model, read_published_text, collect_rows

MATRIX = np.random.default_rng(0).normal(size=(2, 3000)) * 10.0 ** (
    np.arange(3000) % 300 - 150
)
CELLS = [(*index, value) for index, value in np.ndenumerate(MATRIX)]


def matrix_to_text(matrix) -> str:
    np.savetxt(buffer := io.StringIO(), matrix, delimiter=",")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def items(spark):
    vectors = {("item", id_): column for id_, column in enumerate(MATRIX.T, start=1)}
    return densify(make_model(spark, vectors).vectors, "item", rank=2)


def test_formatting_parallelism_exceeds_rank(items, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "VALUES_PER_PART", 500)
    partition_ids = sinks.format_column_fragments(items).selectExpr(
        "spark_partition_id()"
    )
    assert len(set(collect_rows(partition_ids))) == 12
    sinks.write_columns(items, tmp_path / "h")
    sinks.write_columns(items, tmp_path / "h.csv", one_file=True)
    assert (
        read_published_text(tmp_path / "h")
        == (tmp_path / "h.csv").read_text()
        == matrix_to_text(MATRIX)
    )


def test_wide_export_is_read_back_in_fragments(spark, items, tmp_path, configure):
    sinks.write_columns(items, tmp_path / "h")
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    assert read_matrix_lines(spark, tmp_path / "h", whole_line_bytes=1000).count() == 8
    assert (
        sorted(collect_rows(read_dense_matrix(spark, tmp_path / "h", None, 1000)))
        == CELLS
    )


def test_wide_line_in_external_file_is_split_across_tasks(spark, tmp_path, configure):
    (tmp_path / "h.csv").write_text(matrix_to_text(MATRIX))
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    lines = read_matrix_lines(spark, tmp_path / "h.csv", whole_line_bytes=1000)
    fragments = collect_rows(
        lines.filter("line_no = 1").selectExpr("spark_partition_id()", "length(line)")
    )
    assert len(dict(fragments)) >= 4 and max(size for _, size in fragments) < 20_100
    assert (
        sorted(collect_rows(read_dense_matrix(spark, tmp_path / "h.csv", None, 1000)))
        == CELLS
    )


@pytest.mark.parametrize(("split_bytes", "batch_rows"), [(7, 1000), (19, 2), (1000, 3)])
def test_fragments_reassemble_into_original_lines(
    spark, tmp_path, configure, split_bytes, batch_rows
):
    rng = random.Random(split_bytes)
    texts = ["", ",", "\n", "\ufeff1,", "1,\n", ",\n,", "\ufeff1,2"]
    texts += ["".join(rng.choices(",,\n\r 1é", k=rng.randrange(30))) for _ in range(12)]
    for index, text in enumerate(texts):
        (tmp_path / f"part-{index:02d}").write_bytes(text.encode())
    expected = dict(collect_rows(read_numbered_lines(spark, tmp_path)))
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.openCostInBytes", 0)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    fields_by_line = {}
    for line_no, first_col, count, line in sorted(
        collect_rows(read_line_fragments(spark, tmp_path))
    ):
        assert (
            first_col == len(fields_by_line.setdefault(line_no, []))
            and count == line.count(",") + 1
        )
        fields_by_line[line_no] += line.split(",")
    assert {
        line_no: ",".join(fields) for line_no, fields in fields_by_line.items()
    } == expected


def test_blank_and_ragged_lines_are_validated_as_in_narrow_matrix(
    spark, tmp_path, configure
):
    (tmp_path / "m.csv").write_text(
        " \r\n1,x,3,,5\r\n\n1,2,3,4\n,,,,\n1,2,3,4,5,6\n7\n.5,2,3,4,"
    )
    expected = sorted(collect_rows(read_dense_matrix(spark, tmp_path / "m.csv")))
    configure("spark.sql.files.maxPartitionBytes", 5)
    quarantine = Quarantine(tmp_path / "out")
    assert (
        sorted(
            collect_rows(read_dense_matrix(spark, tmp_path / "m.csv", quarantine, 6))
        )
        == expected
    )
    ragged = sorted(
        collect_rows(read_table(spark, tmp_path / "out/matrix_lines").select("line_no"))
    )
    assert len(expected) == 15 and ragged == [(4,), (6,), (7,)]


def test_wide_matrix_is_detected_from_first_non_empty_line(spark, tmp_path):
    (tmp_path / "a").write_text("\n")
    (tmp_path / "b.gz").write_bytes(gzip.compress(b"\n1,2,3,4,5\n"))
    assert has_wide_lines(spark, tmp_path, 8) and not has_wide_lines(
        spark, tmp_path, 10
    )
    expected = [(2, column, column + 1.0) for column in range(5)]
    assert (
        sorted(collect_rows(read_dense_matrix(spark, tmp_path, whole_line_bytes=8)))
        == expected
    )
