"""Tests that streaming jobs process input exactly once across redeliveries, restarts and crashes."""

from datetime import date, datetime, timezone
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from stratafit.plans.summaries import aggregate, create_local_dataframe
from stratafit.sources.tables import SCHEMAS
from stratafit.sources.text import file_names
from stratafit.streaming.ingest import ItemFileIngest
from stratafit.streaming.learning import StreamingModelTrainer
from stratafit.streaming.monitoring import (
    DailyError,
    LatestRatings,
    StreamingRatingCounts,
    quarantine_feed,
)
from stratafit.streaming.sources import read_feed_stream
from stratafit.streaming.tables import MergeOnReadTable
from stratafit.training.settings import Settings
from tests import brute_force as slow
from tests.support import (
    assert_same_vectors,
    make_model,
    make_ratings_df,
    collect_rows,
    collect_vectors,
)

OLD, NEW = (datetime(year, 1, 1, 23, tzinfo=timezone.utc) for year in (2020, 2025))
VECTORS = {("user", 1): np.ones(2), ("item", 2): np.ones(2)}
ONE_PASS_SETTINGS = Settings(num_blocks=1, iterations=1, beta=0, step_scale=0.01)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append messages to the source directory and run the given jobs until they have caught up."""

    def run(messages, *jobs):
        input_dir = str(tmp_path / "inbox")
        create_local_dataframe(spark, messages, SCHEMAS["rating_feed"]).write.mode(
            "append"
        ).parquet(input_dir)
        for start_query in jobs:
            start_query(read_feed_stream(spark, input_dir)).awaitTermination()

    return run


def test_redelivered_message_is_deduplicated_after_restart(spark, tmp_path, deliver):
    history = make_ratings_df(spark, [(1, 9, 3.0)])
    path = tmp_path / "counts"
    deliver([(1, 1, 2, 3.0, NEW)], StreamingRatingCounts(history, path).start)
    deliver(
        [(1, 1, 2, 3.0, NEW), (2, 1, 2, 4.0, None)],
        StreamingRatingCounts(history, path).start,
    )
    counts = sorted(collect_rows(StreamingRatingCounts(history, path).read()))
    assert counts == [("item", 2, 2, 2), ("item", 9, 0, 1), ("user", 1, 2, 3)]
    assert "RocksDBStateStoreProvider" in (path / "_stream/offsets/0").read_text()


def test_late_rows_count_toward_event_date_without_overwriting_newer_rows(
    spark, tmp_path, deliver
):
    latest = LatestRatings(spark, tmp_path / "latest")
    rejects_path = str(tmp_path / "rejects")
    errors = DailyError(make_model(spark, VECTORS), tmp_path / "errors")
    jobs = (
        latest.start,
        errors.start,
        lambda feed: quarantine_feed(feed, rejects_path),
    )
    deliver([(1, 1, 2, 5.0, NEW)], *jobs)
    deliver([(2, 1, 2, 1.0, OLD), (3, None, 2, 1.0, NEW)], *jobs)
    assert collect_rows(latest.read()) == [(1, 2, 5.0, 1)]
    assert collect_rows(
        spark.read.parquet(rejects_path).select("feed_id", "reason")
    ) == [(3, "missing_id")]
    expected_errors = [
        (date(2020, 1, 1), 1, 1, -1.0, 1.0),
        (date(2025, 1, 1), 1, 1, 3.0, 9.0),
    ]
    assert sorted(collect_rows(errors.read())) == expected_errors


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_crashed_batch_is_trained_on_exactly_once(spark, tmp_path, deliver, published):
    crashing, restarted = (
        StreamingModelTrainer(
            make_model(spark, VECTORS), tmp_path / "model", ONE_PASS_SETTINGS
        )
        for _ in range(2)
    )

    def failing_upsert(changes, batch_id):
        if published:
            restarted.table.upsert(changes, batch_id)
        raise InterruptedError("made-up crash")

    crashing.table.upsert = failing_upsert
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver([(1, 1, 2, 5.0, NEW)], crashing.start)
    deliver([], restarted.start)
    deliver([(1, 1, 2, 5.0, NEW), (2, 1, 2, 4.0, NEW)], restarted.start)
    after_first_batch = slow.train([(1, 2, 5.0)], VECTORS, ONE_PASS_SETTINGS)
    expected = slow.train(
        [(1, 2, 4.0)], after_first_batch, ONE_PASS_SETTINGS, n=dict.fromkeys(VECTORS, 2)
    )
    assert_same_vectors(collect_vectors(restarted.read()), expected)


def test_diverging_batch_is_retried_with_smaller_step_size(spark, tmp_path, deliver):
    large_step_settings = Settings(num_blocks=1, iterations=1, beta=0, step_scale=5.0)
    trainer = StreamingModelTrainer(
        make_model(spark, VECTORS), tmp_path / "model", large_step_settings
    )
    deliver([(n, 1, 2, 5.0, NEW) for n in range(50)], trainer.start)
    assert slow.mse([(1, 2, 5.0)], collect_vectors(trainer.read())) < 0.1


def test_new_files_are_ingested_once_and_malformed_input_is_quarantined(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The malformed files are synthetic test data.
    for name, text in (
        ("a", "3:\n1,5\nbad\n"),
        ("z", ""),
        ("b", "no header"),
        ("c", "3:\n1,5\n"),
    ):
        (input_dir / name).write_text(text)
        ingest = ItemFileIngest(spark, tmp_path / "table", num_blocks=10)
        ingest.start(input_dir).awaitTermination()
    assert sorted(collect_rows(ingest.read())) == [
        ("a", 1, 3, 5.0, 8),
        ("c", 1, 3, 5.0, 8),
    ]
    rejected = [("a", "bad", "field_count"), ("b", "no header", "bad_header")]
    rejected.append(("z", "", "empty_file"))
    assert sorted(collect_rows(ingest.quarantined())) == rejected


@pytest.mark.parametrize(("listing_seconds", "listings"), [(3600, 1), (0, 3)])
def test_full_directory_listing_respects_listing_interval(
    spark, tmp_path, monkeypatch, listing_seconds, listings
):
    monkeypatch.setattr(
        "stratafit.streaming.ingest.file_names", listing_spy := Mock(wraps=file_names)
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, text in (("a", "3:\n1,5\n"), ("b", "4:\n1,5\n"), ("z", "")):
        (input_dir / name).write_text(text)
    ingest = ItemFileIngest(spark, tmp_path / "table", 10, listing_seconds)
    ingest.start(input_dir, files_per_batch=1).awaitTermination()
    assert listing_spy.call_count == listings and ingest.read().count() == 2
    assert collect_rows(ingest.quarantined()) == [("z", "", "empty_file")]


def test_deltas_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = MergeOnReadTable(
        spark, tmp_path, lambda df: aggregate(df, ["id"], "sum(n) AS n"), 3
    )
    table.start_with(spark.range(20_000).selectExpr("id", "id AS n"))
    for batch_id in range(6):
        table.upsert(spark.range(2).selectExpr("10L AS n", "id"), batch_id)
        underlying_versions = table.versions.current().notes["beneath"]
        assert underlying_versions[0] == 1 and len(underlying_versions) < 3
    assert sorted(collect_rows(table.read(spark.range(3)))) == [
        (0, 60),
        (1, 61),
        (2, 2),
    ]
