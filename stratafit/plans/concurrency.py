"""Run independent Spark jobs concurrently so that straggler tasks do not leave cores idle."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Argument = TypeVar("Argument")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession,
    func: Callable[[Argument], Result],
    arguments: Sequence[Argument],
) -> list[Result]:
    """Apply ``func`` to a few arguments, one thread each, inheriting the caller's job group."""
    return pipelined_map(spark, func, arguments, at_once=len(arguments))


def pipelined_map(
    spark: SparkSession,
    func: Callable[[Argument], Result],
    arguments: Iterable[Argument],
    at_once: int,
) -> list[Result]:
    """Apply ``func`` to each argument in a thread pool while the caller produces the next ones.

    The caller blocks whenever ``at_once`` calls are in flight, which provides backpressure.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = []
        for argument in arguments:
            if len(futures) >= at_once:
                futures[-at_once].result()
            futures.append(
                pool.submit(inheritable_thread_target(spark)(func), argument)
            )
        return [future.result() for future in futures]
