from threading import Event

import pytest

from stratafit.plans.concurrency import pipelined_map


def test_pipelined_map_runs_concurrently_and_preserves_order(spark):
    second_task_done = Event()

    def task(number: int) -> int:
        if number:
            second_task_done.set()
        assert second_task_done.wait(timeout=30)
        return -number

    assert pipelined_map(spark, task, iter(range(4)), at_once=2) == [0, -1, -2, -3]


def test_pipelined_map_stops_consuming_input_on_failure(spark):
    numbers = iter(range(100))
    with pytest.raises(ZeroDivisionError):
        pipelined_map(spark, lambda number: 1 / number, numbers, at_once=2)
    assert next(numbers) == 3


def test_pipelined_map_returns_empty_list_for_empty_input(spark):
    assert pipelined_map(spark, str, [], at_once=2) == []
