"""Tests for evaluating multiple model states in a single pass over the ratings."""

from unittest.mock import Mock

import pytest

from stratafit.errors import DivergenceError
from stratafit.model import SIDES, Model
from stratafit.plans.joins import MEMORY_EXPANSION_FACTOR, VECTOR_ROW_OVERHEAD
from stratafit.plans.summaries import create_local_dataframe
from stratafit.training import trainer
from stratafit.training.fitting import fit_with_history
from stratafit.training.grid import lay_out
from stratafit.training.settings import Settings
from stratafit.training.stream import vectors_to_stream
from stratafit.training.tracking import squared_errors, state_errors
from stratafit.training.trainer import Trainer, settle
from tests.support import (
    collect_executed_nodes,
    get_metric_values,
    get_physical_plan,
    make_ratings_df,
)

IDS = range(1, 7)
RATINGS = [(user, item, float(user * item % 5)) for user in IDS for item in IDS]


def make_constant_model(spark, value: float) -> Model:
    rows = [(side, id_, 1, [value]) for side in SIDES for id_ in IDS]
    schema = "side string, id bigint, n bigint, features array<double>"
    return settle(Model(create_local_dataframe(spark, rows, schema), rank=1))


@pytest.mark.parametrize("states_that_fit, goes_to_all", [(3, True), (2, False)])
def test_items_are_replicated_to_all_partitions_only_if_all_states_fit(
    spark, configure, states_that_fit, goes_to_all
):
    *previous, last = (make_constant_model(spark, value) for value in (1.0, 2.0, 3.0))
    budget_bytes = states_that_fit * len(IDS) * (8 + VECTOR_ROW_OVERHEAD)
    configure(
        "spark.sql.autoBroadcastJoinThreshold", budget_bytes // MEMORY_EXPANSION_FACTOR
    )
    with lay_out(make_ratings_df(spark, [(id_, id_, 4.0) for id_ in IDS]), 2) as grid:
        earlier = [vectors_to_stream(state.vectors, grid, 0) for state in previous]
        assert state_errors(grid, last, 1, earlier) == pytest.approx([9, 0, 25])
        plan = get_physical_plan(squared_errors(grid, last, 1, earlier))
    assert ("explode" in plan) == goes_to_all and "Broadcast" not in plan


def test_ten_states_need_one_scan_and_no_shuffle_of_ratings(spark):
    model = make_constant_model(spark, 1.0)
    with lay_out(make_ratings_df(spark, RATINGS * 100), 2) as grid:
        earlier = [vectors_to_stream(model.vectors, grid, 0)] * 9
        nodes = collect_executed_nodes(squared_errors(grid, model, 1, earlier))
    assert get_metric_values(nodes, "Scan parquet", "numOutputRows") == [grid.total]
    assert get_metric_values(nodes, "Exchange", "shuffleRecordsWritten") == [
        10 * len(IDS) * (1 + 2)
    ]


def test_batched_evaluation_matches_per_iteration_errors(spark, configure, monkeypatch):
    def fit_and_track(report=None) -> tuple[list[int], list[float]]:
        monkeypatch.setattr(
            trainer, "state_errors", errors_spy := Mock(wraps=state_errors)
        )
        settings = Settings(rank=2, num_blocks=2, iterations=trainer.SPAN + 1)
        _, history = fit_with_history(
            make_ratings_df(spark, RATINGS), settings, report=report
        )
        batch_sizes = [len(call.args[3]) + 1 for call in errors_spy.call_args_list]
        return batch_sizes, [row.mse for row in sorted(history.collect())]

    monkeypatch.setattr(trainer, "SPAN", 3)
    batch_sizes, errors = fit_and_track(report=Mock())
    assert batch_sizes == [1, 1, 1, 1] and len(set(errors)) == 4
    assert fit_and_track() == ([3, 1], pytest.approx(errors))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert fit_and_track() == ([3, 1], pytest.approx(errors))


def test_loss_is_reported_before_next_iteration_is_planned(spark, monkeypatch):
    events, original_step = [], Trainer._step
    monkeypatch.setattr(
        Trainer, "_step", lambda *args: events.append("step") or original_step(*args)
    )
    settings = Settings(rank=2, num_blocks=2, iterations=2)
    fit_with_history(
        make_ratings_df(spark, RATINGS),
        settings,
        report=lambda iteration, _: events.append(iteration),
    )
    assert events == ["step", 1, "step", 2]


def test_fit_with_history_raises_on_divergence(spark):
    with pytest.raises(DivergenceError):
        fit_with_history(
            make_ratings_df(spark, RATINGS),
            Settings(20, num_blocks=1, iterations=2, beta=0),
        )
