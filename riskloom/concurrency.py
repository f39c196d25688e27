"""Run independent Spark actions concurrently.

A model fit or incremental write is a sequence of short jobs that leaves executors idle when run alone.
Concurrent fits also cache their data at the same time, so for very large tables consider lowering
``spark.riskloom.concurrency``. A value of 1 runs actions sequentially.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENCY_SETTING = "spark.riskloom.concurrency"
DEFAULT_CONCURRENCY = "8"

Setting = TypeVar("Setting")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run actions concurrently in the caller's job group. Failures propagate only after all actions finish."""
    with ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENCY_SETTING, DEFAULT_CONCURRENCY))
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Setting], Result],
    settings: Iterable[Setting],
) -> dict[Setting, Result]:
    """Apply ``action`` to each setting concurrently and return the results keyed by setting."""
    settings = list(settings)
    return dict(
        zip(
            settings,
            run_concurrently(
                spark, *(partial(action, setting) for setting in settings)
            ),
        )
    )
