"""Submit independent Spark jobs concurrently to use otherwise idle cores."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def background(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Result]], Future[Result]]]:
    """Yield a function that submits an action to a thread pool, inheriting the caller's job group and tags.

    Waits for all actions on exit. If the block raises, their running Spark jobs are cancelled.
    """
    tag = f"remitlens-{uuid.uuid4().hex}"

    def run_with_tag(action: Callable[[], Result]) -> Result:
        spark.sparkContext.addJobTag(tag)
        return action()

    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        try:
            yield lambda action: pool.submit(
                inheritable_thread_target(spark)(run_with_tag), action
            )
        except BaseException:
            spark.sparkContext.cancelJobsWithTag(tag)
            raise


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run ``actions`` concurrently and return their results in order."""
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to all items concurrently and return the results in order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
