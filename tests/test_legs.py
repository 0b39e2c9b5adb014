"""Tests that persisting high-rank vectors once per group of iterations yields the same model."""

from contextlib import ExitStack
from dataclasses import replace

import pytest

from stratafit.operators.factors import init_factors
from stratafit.training import trainer
from stratafit.training.fitting import fit
from stratafit.training.grid import lay_out
from stratafit.training.parking import write_bucketed_state
from stratafit.training.settings import Settings
from stratafit.training.stream import ARROW_BATCH_ROWS_KEY, vectors_to_stream
from tests import brute_force as slow
from tests.support import (
    assert_same_vectors,
    get_physical_plan,
    make_ratings_df,
    collect_vectors,
)

RATINGS = [
    (u, i, float(u * i % 5))
    for u in range(-3, 30)
    for i in range(14)
    if (u + 2 * i) % 3
]
SETTINGS = Settings(rank=16, num_blocks=5, iterations=7, beta=0.9)


@pytest.fixture(autouse=True)
def every_grid_is_large(monkeypatch):
    monkeypatch.setattr(trainer, "MIN_LEG_RATINGS", 0)


@pytest.fixture(scope="module")
def start(spark):
    return trainer.settle(
        init_factors(make_ratings_df(spark, RATINGS), SETTINGS.rank, SETTINGS.seed)
    )


@pytest.mark.parametrize("num_blocks", [2, 5])
def test_iteration_groups_match_reference_across_batch_boundaries(
    spark, start, configure, num_blocks
):
    configure(ARROW_BATCH_ROWS_KEY, 5)
    settings = replace(SETTINGS, num_blocks=num_blocks)
    model = fit(make_ratings_df(spark, RATINGS), settings)
    assert_same_vectors(
        collect_vectors(model), slow.train(RATINGS, collect_vectors(start), settings)
    )
    assert not spark.catalog.listTables(pattern="stratafit*")


def test_iteration_group_has_no_shuffle_or_intermediate_user_writes(spark, start):
    with lay_out(
        make_ratings_df(spark, RATINGS), SETTINGS.num_blocks
    ) as grid, ExitStack() as exit_stack:
        state = exit_stack.enter_context(
            write_bucketed_state(vectors_to_stream(start.vectors, grid, 0), grid, start)
        )
        tables_before = {table.name for table in spark.catalog.listTables()}
        result_df = trainer.Trainer(grid, SETTINGS)._leg(state, range(3), exit_stack)
        new_tables = {
            table.name for table in spark.catalog.listTables()
        } - tables_before
        assert [
            spark.table(name).filter("user_id IS NOT NULL").count()
            for name in new_tables
        ] == [0, 0]
        assert "Exchange" not in get_physical_plan(result_df)
