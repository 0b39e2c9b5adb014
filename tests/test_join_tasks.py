"""Tests that ratings joined to one side's vectors use only as many partitions as the other needs."""

import pytest

from stratafit.operators.gradients import attach_factors
from stratafit.plans import joins
from tests.support import (
    collect_executed_nodes,
    make_model,
    make_ratings_df,
    collect_rows,
)

USERS, ITEMS = 60, 3
USER_BYTES = USERS * (2 * 8 + joins.VECTOR_ROW_OVERHEAD)


@pytest.mark.parametrize("tasks", [4, 6])
def test_join_partition_count_follows_vector_size_not_session_default(
    spark, configure, monkeypatch, nothing_is_small, tasks
):
    configure("spark.sql.shuffle.partitions", 23)
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", USER_BYTES // tasks)
    side_counts = (("user", USERS), ("item", ITEMS))
    model = make_model(
        spark, {(side, id_): [id_] for side, n in side_counts for id_ in range(n)}
    )
    rows = [(user, item, 1.0) for user in range(USERS) for item in range(ITEMS)]
    joined_df = attach_factors(make_ratings_df(spark, rows), model)
    joined_df = joined_df.select("user_id", "item_id", "rating", "w", "h")
    exchanges = (
        node
        for node in collect_executed_nodes(joined_df)
        if node.nodeName() == "Exchange"
    )
    wide_row_exchanges = (
        node for node in exchanges if {"rating", "h"} <= set(node.schema().fieldNames())
    )
    assert [node.numPartitions() for node in wide_row_exchanges] == [tasks]
    assert sorted(collect_rows(joined_df)) == [
        (u, i, rating, [u], [i]) for u, i, rating in rows
    ]
