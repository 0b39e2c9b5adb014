"""Tests that per-ID errors are shuffled as five partial aggregates."""

from stratafit.operators.evaluation import error_by_id
from tests.support import (
    collect_executed_nodes,
    get_metric_values,
    make_model,
    make_ratings_df,
    collect_rows,
)


def test_partial_error_aggregates_keep_shuffle_rows_narrow(spark):
    model = make_model(spark, {("user", 1): [2], ("item", 1): [1]})
    errors_df = error_by_id(
        make_ratings_df(spark, [(1, 1, 5.0), (1, 1, 1.0), (2, 1, 4.0)]), model
    )
    nodes = collect_executed_nodes(errors_df)
    shuffle_bytes, shuffle_records = (
        get_metric_values(nodes, "Exchange", m)[0]
        for m in ("dataSize", "shuffleRecordsWritten")
    )
    # Each row also uses one 8-byte word for its null bitmap and two for its grouping key.
    assert shuffle_bytes / shuffle_records <= 8 * (3 + 5)
    assert sorted(collect_rows(errors_df)) == [
        ("item", 1, 3, 2, 1.0, 5.0, 3.0),
        ("user", 1, 2, 2, 1.0, 5.0, 3.0),
        ("user", 2, 1, 0, None, None, None),
    ]
