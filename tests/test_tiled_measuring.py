"""Tests that bucketed states are evaluated in place, with no sort and only partial sums shuffled."""

from contextlib import ExitStack, contextmanager

import pytest

from stratafit.operators.factors import init_factors
from stratafit.plans.summaries import aggregate
from stratafit.training import tracking
from stratafit.training.fitting import compute_loss_history
from stratafit.training.grid import lay_out
from stratafit.training.parking import write_bucketed_state
from stratafit.training.settings import Settings
from stratafit.training.stream import ARROW_BATCH_ROWS_KEY, vectors_to_stream
from stratafit.training.trainer import Trainer, settle
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    collect_executed_nodes,
    get_metric_values,
    make_ratings_df,
    collect_rows,
    collect_vectors,
)

RATINGS = [
    (u, i, float(u * i % 5))
    for u in range(-9, 90)
    for i in range(-4, 26)
    if (u + i) % 4
]
SETTINGS = Settings(rank=2, num_blocks=3, iterations=2)
MIN_PARKED_BYTES = "stratafit.training.parking.MIN_PARKED_BYTES"


@pytest.fixture
def measured(monkeypatch, nothing_is_small) -> list:
    """Force bucketing of all states and capture the partial sums of each pass over the ratings."""
    partial_sums = []
    monkeypatch.setattr(MIN_PARKED_BYTES, 0)
    monkeypatch.setattr(
        tracking,
        "aggregate",
        lambda sums, *args: partial_sums.append(sums) or aggregate(sums, *args),
    )
    return partial_sums


@contextmanager
def run_and_verify_errors(spark, rows):
    """Check two iterations' errors against the reference; their bucketed states last until exit."""
    ratings = make_ratings_df(spark, rows)
    initial = settle(init_factors(ratings, SETTINGS.rank, SETTINGS.seed))
    expected = [
        slow.mse(rows, state)
        for state in slow.states(rows, collect_vectors(initial), SETTINGS)
    ]
    with lay_out(ratings, SETTINGS.num_blocks) as grid, ExitStack() as stack:
        *earlier, last = Trainer(grid, SETTINGS).advance(initial, range(2), stack)
        count, errors = tracking.compute_matched_errors(
            grid, last, SETTINGS.rank, earlier
        )
        assert count == len(rows) and errors == pytest.approx(expected, rel=1e-9)
        yield


def test_each_tile_is_one_task_and_shuffles_only_partial_sums(spark, measured):
    with run_and_verify_errors(spark, RATINGS + RATINGS[:50]):
        nodes = collect_executed_nodes(measured[0].groupBy("member").sum())
    assert get_metric_values(nodes, "Exchange", "shuffleRecordsWritten") == [
        2 * SETTINGS.num_blocks
    ]
    assert "Sort" not in [node.nodeName() for node in nodes]


def test_blocks_exceeding_task_memory_are_split(spark, measured, monkeypatch):
    # The memory budget fits the ten items of one block and a third of the 33 users of another.
    monkeypatch.setattr(tracking, "ITEM_BYTES_PER_TASK", 21 * 8 * (SETTINGS.rank + 1))
    ratings = make_ratings_df(spark, RATINGS)
    model = settle(init_factors(ratings, SETTINGS.rank, SETTINGS.seed))
    with (
        lay_out(ratings, SETTINGS.num_blocks) as grid,
        write_bucketed_state(
            vectors_to_stream(model.vectors, grid, 1), grid, model
        ) as state,
    ):
        errors = tracking.state_errors(grid, state, SETTINGS.rank)
        counts = [row.n for row in measured[0].collect()]
    assert errors == pytest.approx(
        [slow.mse(RATINGS, collect_vectors(model))], rel=1e-9
    )
    assert len(counts) == 3 * SETTINGS.num_blocks**2 and sum(counts) == len(RATINGS)


def test_handles_empty_blocks(spark, measured, monkeypatch):
    monkeypatch.setattr(tracking, "RATINGS_PER_TASK", 1)
    with run_and_verify_errors(
        spark, [(3 * user, 3 * item + 1, rating) for user, item, rating in RATINGS]
    ):
        assert [row.n for row in measured[0].collect()] == [len(RATINGS)] * 2


@pytest.mark.parametrize(
    "key, value",
    [
        (ARROW_BATCH_ROWS_KEY, 5),
        (ARROW_BATCH_ROWS_KEY, 50_000),
        ("spark.sql.sources.bucketing.enabled", "false"),
        ("spark.sql.unionOutputPartitioning", "false"),
    ],
)
def test_errors_do_not_depend_on_session_config(spark, measured, configure, key, value):
    configure(key, value)
    with run_and_verify_errors(spark, RATINGS):
        assert spark.conf.get(key) == str(value)


def test_variant_errors_match_with_and_without_bucketing(spark, monkeypatch):
    def collect_history() -> list[tuple]:
        return collect_rows(
            compute_loss_history(
                make_ratings_df(spark, RATINGS), SETTINGS, {"a": 0.0, "b": 1.0}
            )
        )

    expected = collect_history()
    monkeypatch.setattr(MIN_PARKED_BYTES, 0)
    assert_same_rows(collect_history(), expected)
