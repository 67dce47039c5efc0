"""Tests for running steps concurrently."""

from functools import partial
from threading import Barrier

from wardflow.session import run_concurrently


def test_concurrent_steps_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = Barrier(3, timeout=30)

    def run_step(name):
        sc.setLocalProperty("step", name)
        write_barrier.wait()
        return sc.getLocalProperty("job"), sc.getLocalProperty("step")

    sc.setLocalProperty("job", "nightly")
    try:
        step_properties = run_concurrently(
            spark, [partial(run_step, name) for name in "abc"]
        )
    finally:
        sc.setLocalProperty("job", None)

    assert step_properties == [("nightly", "a"), ("nightly", "b"), ("nightly", "c")]
    assert sc.getLocalProperty("step") is None
