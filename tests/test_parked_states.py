"""Tests that error tracking persists few states at once and avoids shuffling users or ratings."""

from contextlib import ExitStack
from dataclasses import replace
from types import SimpleNamespace

import pytest

from stratafit.operators.factors import init_factors
from stratafit.training import tracking, trainer
from stratafit.training.grid import lay_out
from stratafit.training.settings import Settings
from stratafit.training.trainer import Trainer, settle
from tests import brute_force as slow
from tests.support import (
    assert_same_vectors,
    collect_executed_nodes,
    get_metric_values,
    make_ratings_df,
    collect_vectors,
)

USERS, ITEMS = 200, 3
RATINGS = [
    (user, item, float(user * item % 5))
    for user in range(USERS)
    for item in range(ITEMS)
]
SETTINGS = Settings(rank=2, num_blocks=2, iterations=2)


@pytest.fixture(autouse=True)
def every_state_is_large(monkeypatch):
    monkeypatch.setattr("stratafit.training.parking.MIN_PARKED_BYTES", 0)


@pytest.fixture(scope="module")
def start(spark):
    return settle(
        init_factors(make_ratings_df(spark, RATINGS), SETTINGS.rank, SETTINGS.seed)
    )


def test_training_and_evaluating_bucketed_states_shuffles_only_items(
    spark, start, nothing_is_small
):
    with lay_out(make_ratings_df(spark, RATINGS), 2) as grid, ExitStack() as exit_stack:
        sgd_trainer = Trainer(grid, SETTINGS)
        *earlier_states, last_state = sgd_trainer.advance(start, range(2), exit_stack)
        for df in (
            tracking.squared_errors(grid, last_state, 2, earlier_states),
            sgd_trainer._step(last_state, 2),
        ):
            assert (
                sum(
                    get_metric_values(
                        collect_executed_nodes(df), "Exchange", "shuffleRecordsWritten"
                    )
                )
                < USERS
            )


def test_large_states_are_persisted_one_at_a_time(
    spark, start, nothing_is_small, monkeypatch
):
    def spy_state_errors(*args):
        table_counts.append(len(spark.catalog.listTables(pattern="stratafit*")))
        return tracking.state_errors(*args)

    table_counts = []
    settings = replace(SETTINGS, num_blocks=5)
    monkeypatch.setattr(tracking, "ITEM_BYTES_PER_TASK", 40)
    monkeypatch.setattr(trainer, "state_errors", spy_state_errors)
    with lay_out(make_ratings_df(spark, RATINGS), settings.num_blocks) as grid:
        model, errors = Trainer(grid, settings).train_tracked(start, range(2))
    # Each evaluation sees two tables: the ratings grid and one state.
    assert table_counts == [2, 2] and not spark.catalog.listTables(pattern="stratafit*")
    expected_states = list(slow.states(RATINGS, collect_vectors(start), settings))
    assert_same_vectors(collect_vectors(model), expected_states[-1])
    assert errors[:, 0] == pytest.approx(
        [slow.mse(RATINGS, state) for state in expected_states]
    )


def test_large_buckets_are_evaluated_by_more_tasks():
    model_stub = SimpleNamespace(rank=4, sizes={"user": 10**5, "item": 10**5})
    grids = (SimpleNamespace(total=total, lanes=range(4)) for total in (10**6, 10**8))
    assert [tracking._slices(grid, model_stub, states=4) for grid in grids] == [1, 10]


def test_evaluating_unbucketed_state_shuffles_each_user_once(
    spark, start, nothing_is_small
):
    with lay_out(make_ratings_df(spark, RATINGS), 2) as grid:
        nodes = collect_executed_nodes(
            tracking.squared_errors(grid, start, SETTINGS.rank, [])
        )
    assert (
        sum(get_metric_values(nodes, "Exchange", "shuffleRecordsWritten")) < 2 * USERS
    )


def test_item_bytes_per_task_are_bounded_for_any_item_count():
    grid = SimpleNamespace(total=1, lanes=range(10))
    for num_items in (10**5, 10**7, 10**8):
        model_stub = SimpleNamespace(rank=8, sizes={"user": 10**8, "item": num_items})
        assert (
            64 * num_items / tracking._slices(grid, model_stub, states=1)
            <= tracking.ITEM_BYTES_PER_TASK
        )
