"""Tests for the per-user comparison of two models' recommendations."""

from stratafit.operators import impact
from tests.support import collect_executed_nodes, get_metric_values, collect_rows

USERS, K = 300, 10


def test_recommendations_are_shuffled_as_per_user_arrays(spark, monkeypatch):
    def fake_recommend(item_offset, *_):
        columns = f"id DIV {K} AS user_id", f"id % {K} + {item_offset} AS item_id"
        return spark.range(USERS * K, numPartitions=3).selectExpr(*columns)

    monkeypatch.setattr(impact, "recommend", fake_recommend)
    exposure_df = impact.compute_exposure(0, 3, spark.range(0), K)
    assert (
        max(
            get_metric_values(
                collect_executed_nodes(exposure_df), "Exchange", "shuffleRecordsWritten"
            )
        )
        <= 2 * USERS
    )
    assert (
        collect_rows(
            exposure_df.filter("side = 'user'").select(*impact.EXPOSURE_COLUMNS)
        )
        == [(K, K, 7)] * USERS
    )
