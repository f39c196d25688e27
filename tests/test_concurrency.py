import threading

import pytest

from riskloom.concurrency import CONCURRENCY_SETTING, map_concurrently, run_concurrently
from riskloom.session import session_settings


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    barrier = threading.Barrier(2, timeout=30)

    def get_scheduler_pool(_):
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.scheduler.pool")

    spark.sparkContext.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert map_concurrently(spark, get_scheduler_pool, "ab") == {
            "a": "nightly",
            "b": "nightly",
        }
    finally:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", None)


def test_error_is_raised_after_all_actions_finish(spark):
    completed = []
    with session_settings(spark, {CONCURRENCY_SETTING: "1"}), pytest.raises(
        ZeroDivisionError
    ):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: completed.append(1),
            lambda: completed.append(2),
        )
    assert completed == [1, 2]
    assert spark.conf.get(CONCURRENCY_SETTING, None) is None
