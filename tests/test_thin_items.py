"""Tests that items with few ratings in a partition are shuffled as raw ratings, with equal sums."""

import numpy as np

from stratafit.operators import passes
from tests.support import (
    collect_executed_nodes,
    get_metric_values,
    make_ratings_df,
    collect_rows,
)

WIDTH, USERS, POPULAR = 200, 400, (-1, -2, -3)
RATINGS = [
    (user, item, 1.0 + user % 5) for user in range(USERS) for item in (user, *POPULAR)
]


def test_sparse_items_are_shuffled_without_partial_sums(spark, monkeypatch):
    weights = np.arange(1.0, WIDTH + 1)
    rule = passes.UpdateRule(
        1, WIDTH, lambda y, x: y[:, None] * x * weights, lambda sums: sums[:, :1]
    )
    items = spark.range(min(POPULAR), USERS).selectExpr("id", "array(1D) AS features")
    monkeypatch.setattr(passes, "SUM_BYTES_PER_TASK", 8 * WIDTH * USERS // 2)
    with passes.stage_user_chunks(make_ratings_df(spark, RATINGS), rank=1) as chunks:
        monkeypatch.setattr(passes, "_computed", lambda df: df)
        unsliced = chunks.item_sums(items, rule)
        assert (
            max(
                get_metric_values(
                    collect_executed_nodes(unsliced), "Exchange", "dataSize"
                )
            )
            < 8 * WIDTH * USERS / 5
        )
        monkeypatch.setattr(passes, "SUM_BYTES_PER_TASK", 8 * WIDTH * 2)
        assert chunks._slices(rule) == 2
        results = [
            dict(collect_rows(sums))
            for sums in (unsliced, chunks.item_sums(items, rule))
        ]
    totals = dict.fromkeys((*POPULAR, *range(USERS)), 0.0)
    for _, item, rating in RATINGS:
        totals[item] += rating * rating * (1 + len(POPULAR))
    assert (
        results == [{item: list(total * weights) for item, total in totals.items()}] * 2
    )
