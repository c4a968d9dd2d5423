import threading

import pytest

from demarca.concurrency import run_concurrently


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def run_step(n_rows: int) -> tuple:
        barrier.wait()
        return spark.range(n_rows).count(), sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "nightly")
    try:
        results = run_concurrently(spark, lambda: run_step(1), lambda: run_step(2))
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(1, "nightly"), (2, "nightly")]


def test_error_is_raised_after_all_steps_finish(spark):
    results = []

    def fail():
        raise OSError("the cluster went away")

    with pytest.raises(OSError):
        run_concurrently(spark, fail, lambda: results.append(spark.range(3).count()))
    assert results == [3]
