"""Tests that reading a dense matrix parses each field once and joins labels per line, not cell."""

from stratafit.functions.numbers import parse_decimal
from stratafit.plans.summaries import create_local_dataframe
from stratafit.sources.dense import read_dense_matrix
from tests.support import (
    collect_executed_nodes,
    get_metric_values,
    get_physical_plan,
    collect_rows,
)

FINITE_VALUES = [
    "-0.0",
    "5e-324",
    "1.7976931348623157e308",
    " -3.333333333333333148e-01",
    ".5",
    "1e-999",
]
INVALID_VALUES = ["1e999", "-1e999", "NaN", "Infinity", "1d", ""]


def test_field_is_parsed_once_without_precision_loss(spark):
    fields_df = create_local_dataframe(
        spark, [(text,) for text in FINITE_VALUES + INVALID_VALUES], "field string"
    )
    parsed_df = fields_df.repartition(1).selectExpr(
        "field", f"{parse_decimal('field')} AS value"
    )
    assert get_physical_plan(parsed_df).count("try_cast") == 1
    expected = {text: repr(float(text)) for text in FINITE_VALUES} | dict.fromkeys(
        INVALID_VALUES, "None"
    )
    assert {text: repr(value) for text, value in collect_rows(parsed_df)} == expected


def test_labels_are_joined_before_lines_are_exploded(spark, tmp_path, nothing_is_small):
    (path := tmp_path / "w.csv").write_text("1,2,3,4,5\n0,0,0,0,0\n")
    labels_df = create_local_dataframe(
        spark, [(0, 7), (9, 8)], "row_idx bigint, n bigint"
    )
    cells_df = read_dense_matrix(spark, str(path), row_labels=labels_df)
    assert (
        max(
            get_metric_values(
                collect_executed_nodes(cells_df), "Exchange", "shuffleRecordsWritten"
            )
        )
        <= 2
    )
    labeled_cells = [(0, c, c + 1.0, 7) for c in range(5)]
    unlabeled_cells = [(1, c, 0.0, None) for c in range(5)]
    assert sorted(collect_rows(cells_df)) == labeled_cells + unlabeled_cells
